"""Near-duplicate groups by an n-gram Jaccard join on parity sketches.

A document's set of word shingles is sketched by dealing the shingle hashes into words by their leading
bits and XOR-ing each word. One shingle more or less changes one word only, so the number of differing
words (their Hamming distance) never exceeds the size of the symmetric difference. A similarity of 0.8
allows a quarter of the smaller set to differ. By the pigeonhole principle, if each document offers one
word more than may differ, in an order all documents share, a similar pair meets in an equal word. Words
made of many shingles come first, so common phrases seldom bring strangers together. The number of words
follows the set's size, in bands; a set near a band's edge also offers words in the band below.

Pairs that meet are checked with a second, short bit sketch by the same bound, and then exactly.
Members of a word's group are first compared with two of them, which links most real groups. Members that
are still apart from a similar one get a finer sketch and meet a few more members in turn; only then are pairs
formed between all that remain apart, each pair in about one of the words it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table
from closingbell.llm.components import connected_components
from closingbell.llm.hashing import Powers, mix, range_hashes

SHINGLE = 5
_BITS = [f"s{i}" for i in range(8)]
FINE_BITS = 4096  # tells a similarity of 0.78 from one of 0.8 in sets of up to some 2,000 shingles
TURNS = 4
_U = np.uint64


def shingle_hashes(text: str | None, powers: Powers, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits at ASCII blanks only
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    n = max(1, len(words) - width + 1)
    return np.unique(range_hashes(data, starts[:n], ends[-n:], powers))


def bit_sketch(hashes: np.ndarray, bits: int = 512) -> np.ndarray:
    """``bits`` parity bits (a power of two), 64 in a long."""
    odd = (np.bincount((hashes & _U(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _band(n: int) -> int:
    """log2 of the number of sketch words: one to two shingles a word, fewer in small sets."""
    b = n.bit_length() - 1
    return b if n >= 64 else b + 2


def sketch_words(hashes: np.ndarray) -> np.ndarray:
    """The words a set offers: one more than may differ from a similar set, per band."""
    n = len(hashes)
    need = n // 4 + 1
    offered = []
    for band in {_band(n), _band(-(-4 * n // 5))}:
        word = hashes >> _U(64 - band)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        count = np.diff(np.r_[starts, n])
        place = word[starts]
        value = np.bitwise_xor.reduceat(hashes, starts)
        if len(starts) < need:  # empty words are offered last
            empty = np.setdiff1d(np.arange(1 << band, dtype=np.uint64), place)
            place, value = np.r_[place, empty], np.r_[value, np.zeros(len(empty), np.uint64)]
            count = np.r_[count, np.zeros(len(empty), count.dtype)]
        key = mix(value ^ mix(place + _U(band << 48)))
        offered.append(key[np.lexsort((key, -count))[:need]])
    return np.concatenate(offered)


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(hashes + _U(1)).sum(dtype=np.uint64).astype(np.int64))


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = Powers()
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch[at:at + 1000]
            sets = [shingle_hashes(t, powers) for t in part["text"]]
            bits = np.array([bit_sketch(h) for h in sets], np.int64).reshape(-1, len(_BITS))
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n": [len(h) for h in sets],
                                "set_id": [_set_id(h) for h in sets],
                                "words": [sketch_words(h).view(np.int64) if len(h) else [] for h in sets]}
                               | {c: bits[:, i] for i, c in enumerate(_BITS)})


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by (key, set_id), those whose key another set has too; the rows at either end of the
    partition always pass, as their neighbours may be elsewhere."""
    held = None
    first = True
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        key, sid = rows["key"].to_numpy(), rows["set_id"].to_numpy()
        new = np.r_[True, (key[1:] != key[:-1]) | (sid[1:] != sid[:-1])]
        key, sid = key[new], sid[new]
        same = key[1:] == key[:-1]
        keep = np.r_[first, same] | np.r_[same, False]
        if held is not None:
            keep[0] |= held_kept
        first = False
        # The last row waits for its neighbour in the next batch.
        held, held_kept = pd.DataFrame({"key": key[-1:], "set_id": sid[-1:]}), bool(keep[-1])
        yield pd.DataFrame({"key": key[:-1][keep[:-1]], "set_id": sid[:-1][keep[:-1]]})
    if held is not None:
        yield held


def _may_link(a: str, b: str) -> Column:
    """The bit sketches allow 100 * intersection >= 80 * union: the difference is at most a ninth of both sizes."""
    distance = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _BITS), F.lit(0))
    return (9 * distance <= F.col(f"{a}.n") + F.col(f"{b}.n")) & (5 * F.least(f"{a}.n", f"{b}.n") >= 4 * F.greatest(f"{a}.n", f"{b}.n"))


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            good = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                p, q = shingle_hashes(x, powers), shingle_hashes(y, powers)
                common = len(np.intersect1d(p, q, assume_unique=True))
                good.append(100 * common >= 80 * (len(p) + len(q) - common))
            yield batch.loc[good, ["a", "b"]]

    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return stored(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInPandas(check, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links of 5-word Jaccard similarity 0.8 or more.

    Returns a row per input row: ``doc_id`` (unique in the input), ``n_shingles`` and ``component_id``, the
    smallest doc_id of the group. Words are compared with A-Z lowered. Null, empty and blank texts have no
    shingles and stay alone; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInPandas(_profiles, "doc_id long, n long, set_id long, words array<long>, " + ", ".join(f"{c} long" for c in _BITS)), "near-profiles")
    # Equal sets act as one document from here on.
    sets = stored(profiles.filter("n > 0").groupBy("set_id").agg(F.min(F.struct("doc_id", "n", *_BITS)).alias("x"))
                  .select("set_id", "x.*"), "near-sets")
    # Sorting by key and set spreads even a word that very many sets share over several tasks.
    met = stored(profiles.select(F.explode("words").alias("key"), "set_id").repartitionByRange("key", "set_id")
                 .sortWithinPartitions("key", "set_id").mapInPandas(_met, "key long, set_id long"), "near-met")
    texts = stored(docs.join(met.select("set_id").distinct().join(sets, "set_id").select("doc_id"), "doc_id", "left_semi"), "near-texts")

    # The members of each group that come first and last by set_id meet all the others. These are often the
    # same few in all groups of a document, so the pairs grow with the documents, not with the groups' squares.
    centres = met.groupBy("key").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).filter("lo < hi")
    pairs = (met.join(centres, "key")
             .select("set_id", F.explode(F.array("lo", "hi")).alias("c"))
             .filter("set_id != c").select(F.least("set_id", "c").alias("x"), F.greatest("set_id", "c").alias("y")).distinct())
    close = stored(pairs.join(sets.alias("p"), F.col("x") == F.col("p.set_id")).join(sets.alias("q"), F.col("y") == F.col("q.set_id"))
                   .filter(_may_link("p", "q"))
                   .select(F.least("p.doc_id", "q.doc_id").alias("a"), F.greatest("p.doc_id", "q.doc_id").alias("b"),
                           sum((F.bit_count(F.col(f"p.{c}").bitwiseXOR(F.col(f"q.{c}"))) for c in _BITS), F.lit(0)).alias("distance")),
                   "near-close")
    # Each document's closest partner first; what that leaves apart is checked next.
    nearest = stored(close.select(F.explode(F.array("a", "b")).alias("d"), F.struct("distance", "a", "b").alias("p"))
                     .groupBy("d").agg(F.min("p").alias("p")).select("p.a", "p.b").distinct(), "near-nearest")
    links = _verify(nearest, texts)
    rest = _between_components(close.join(nearest, ["a", "b"], "left_anti"), connected_components(links))
    links = stored(links.unionByName(_verify(stored(rest, "near-rest"), texts)), "near-links")

    # Members of one group that are still in different components, though their short sketches allow a link.
    roots = connected_components(links)
    member = stored(_with_roots(met.join(sets, "set_id"), roots), "near-members")
    split = member.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi").select("key")
    apart = stored(member.join(split, "key", "left_semi"), "near-apart")
    crowd = stored(apart.alias("p").join(apart.alias("q"), (F.col("p.key") == F.col("q.key")) & (F.col("p.root") != F.col("q.root")) & _may_link("p", "q"), "left_semi")
                   .select("key", "doc_id"), "near-crowd")
    if not crowd.isEmpty():
        roots = _connect_crowd(crowd, texts, links, roots)

    group = sets.select("set_id", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left") \
        .select("set_id", F.coalesce("root", "doc_id").alias("component"))
    return profiles.join(stored(group, "near-groups"), "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("node")


def _fine_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = Powers()
    for batch in batches:
        sets = [shingle_hashes(t, powers) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n": [len(h) for h in sets], "fine": [bit_sketch(h, FINE_BITS) for h in sets]})


def _may_link_finely(a: str, b: str) -> Column:
    differing = F.zip_with(f"{a}.fine", f"{b}.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return 9 * F.aggregate(differing, F.lit(0), lambda total, x: total + x) <= F.col(f"{a}.n") + F.col(f"{b}.n")


def _connect_crowd(crowd: DataFrame, texts: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """The components after all links between members of one group (rows of ``key`` and ``doc_id``) are found."""
    fine = stored(texts.join(crowd.select("doc_id").distinct(), "doc_id", "left_semi")
                  .mapInPandas(_fine_sketches, "doc_id long, n long, fine array<long>"), "near-fine")
    # In each turn one member of a group meets the others. All groups choose by the same order, so that the
    # pairs grow with the documents; the components grow together before any group's own pairs are formed.
    for turn in range(TURNS):
        member = stored(_with_roots(crowd, roots), "near-members")
        centres = member.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)), F.col("doc_id").alias("id"), "root")).alias("centre"))
        pairs = (member.join(centres, "key").filter("root != centre.root")
                 .select(F.least("doc_id", "centre.id").alias("a"), F.greatest("doc_id", "centre.id").alias("b")).distinct())
        near = (pairs.join(fine.alias("p"), F.col("a") == F.col("p.doc_id")).join(fine.alias("q"), F.col("b") == F.col("q.doc_id"))
                .filter(_may_link_finely("p", "q")).select("a", "b"))
        found = _verify(stored(near, "near-turn"), texts)
        if found.isEmpty():
            break
        links = stored(links.unionByName(found), "near-links")
        roots = connected_components(links)

    # Exact remainder. Two documents that share one of the words just before this one have met there already.
    earlier = W.partitionBy("doc_id").orderBy("key").rowsBetween(-8, -1)
    rest = stored(_with_roots(crowd, roots).withColumn("earlier", F.collect_list("key").over(earlier)).join(fine, "doc_id"), "near-rest")
    left = (rest.alias("p").join(rest.alias("q"), (F.col("p.key") == F.col("q.key")) & (F.col("p.root") < F.col("q.root"))
                                 & ~F.arrays_overlap("p.earlier", "q.earlier") & _may_link_finely("p", "q"))
            .select(F.least("p.doc_id", "q.doc_id").alias("a"), F.greatest("p.doc_id", "q.doc_id").alias("b")).distinct())
    late = _verify(stored(left, "near-left"), texts)
    return roots if late.isEmpty() else connected_components(links.unionByName(late))


def _between_components(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose ends are not yet connected."""
    of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))


def near_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
