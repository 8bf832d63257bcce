"""Phrases of several words that occur together far more often than apart, counted over whole corpora.

Every word opens a window of the next words of its piece, padded where the piece ends. Only these longest windows are
counted; a ROLLUP over their columns adds them up to the counts of all shorter phrases, and to the number of words.

Windows are cut where their next words, or all but one of them, stand together too seldom for any candidate. For that,
blocks of text ask the owners of the phrases' hashes which of their phrases are frequent, and get a bit for each one
back; no list of phrases is ever sent to all tasks. Phrases that share a 64-bit hash can only keep a window longer than
it need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table
from closingbell.llm.hashing import mix
from closingbell.llm.ordering import numbered

MAX_WORDS = 4
MIN_COUNT = 30
PER_LANGUAGE = 2000
# Bytes of text in a block, and phrases that one task adds up.
BLOCK_BYTES = 8_000_000
SHARD_PHRASES = 4_000_000
WINDOW_ROWS = 100_000  # that leave a task at once
_BREAK = b"\xff"  # no byte of UTF-8
# Lower-cases A-Z and turns the marks that end a piece into breaks.
_BYTES = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_U = np.uint64


def _block(number: int, lang: str, texts: list[bytes]) -> tuple:
    """Texts as numbers of their words; 0 separates pieces."""
    words = _BREAK.join([b"", *texts]).replace(_BREAK, b" \xff ").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    # First the lowest byte of every number, then the next ones, which are mostly zero and so compress well.
    planes = coded.indices.to_numpy().astype(np.int32).view(np.uint8).reshape(-1, 4).T
    return number, lang, planes.tobytes(), b" ".join(coded.dictionary.to_pylist())


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.int32)[:, 0]


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts in one language: ``words``, one number per word, and ``names``, the words that these stand for."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, waiting, size = ["block", "lang", "words", "names"], {}, {}
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                data = text.encode().translate(_BYTES)
                waiting.setdefault(lang, []).append(data)
                size[lang] = size.get(lang, 0) + len(data)
                if size[lang] >= BLOCK_BYTES:
                    yield pd.DataFrame([_block(number, lang, waiting.pop(lang))], columns=columns)
                    number += 1
                    size[lang] = 0
        for lang, texts in waiting.items():
            yield pd.DataFrame([_block(number, lang, texts)], columns=columns)
            number += 1

    filled = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    return filled.mapInPandas(blocks, "block long, lang string, words binary, names binary")


def marked_blocks(blocks: DataFrame, known: DataFrame | None, n_bytes: int) -> DataFrame:
    """The blocks with what is ``known`` of their phrases in ``often``, dealt so that a task holds one or a few of them.

    Python gets all rows of a task at once, so a task's memory would otherwise grow with the blocks that share it.
    """
    tasks = 1 + n_bytes // BLOCK_BYTES
    dealt = blocks.repartition(tasks, "block")
    if known is None:
        return dealt.withColumn("often", F.lit(None).cast("map<int, binary>"))
    marks = known.repartition(tasks, "block").groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("often"))
    return dealt.join(marks, "block", "left")


def _shard_starts(hashes: np.ndarray, shards: int) -> np.ndarray:
    limits = np.array([(k << 64) // shards for k in range(shards)], _U)
    return np.r_[np.searchsorted(hashes, limits), len(hashes)]


def _reach(lang: str, words: bytes, names: bytes, often: dict[int, bytes], shards: int, size: int) -> tuple[np.ndarray, ...]:
    """A block's word numbers, the words that each window may hold as far as shorter phrases tell, and its phrases of ``size`` words.

    These are all whose two shorter phrases are frequent: where they start, their distinct hashes in order, which hash
    each has, and how often each hash occurs.
    """
    ids = _numbers(words)
    one = pd.util.hash_array(np.array(names.split(b" "), object), categorize=False)
    hashes = one[ids] ^ pd.util.hash_array(np.array([lang], object))[0]
    good = ids > 0
    reach = good.astype(np.int8)
    for k in range(2, size + 1):
        start = np.flatnonzero(good[:-1] & good[1:])
        hashes[start] = mix(mix(hashes[start]) + one[ids[start + k - 1]])
        distinct, which, counts = np.unique(hashes[start], return_inverse=True, return_counts=True)
        if k < size:
            at, marks = _shard_starts(distinct, shards), np.zeros(len(distinct), bool)
            for shard in range(shards):
                if at[shard] < at[shard + 1]:
                    marks[at[shard]:at[shard + 1]] = np.unpackbits(np.frombuffer(often[k * shards + shard], np.uint8), count=at[shard + 1] - at[shard])
            good = np.zeros(len(ids), bool)
            good[start[marks[which]]] = True
            reach[good] = k
    return ids, reach, start, distinct, which, counts


def frequent_phrases(blocks: DataFrame, size: int, shards: int, min_count: int) -> DataFrame:
    """For every block and range of hashes a bit for each phrase of ``size`` words: whether all blocks together hold it often enough.

    ``blocks`` carry in ``often`` what is known of shorter phrases.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, *text, often in batch[["block", "lang", "words", "names", "often"]].itertuples(index=False):
                *_, hashes, _, counts = _reach(*text, dict(often or {}), shards, size)
                counts = np.minimum(counts, min_count).astype(np.uint16)
                at = _shard_starts(hashes, shards)
                yield pd.DataFrame([(block, k, hashes[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(at, at[1:])) if b > a],
                                   columns=["block", "shard", "hashes", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(x, _U) for x in asked["hashes"]])
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in asked["counts"]])
        _, which = np.unique(hashes, return_inverse=True)
        often = np.bincount(which, counts)[which] >= min_count
        ends = np.cumsum([len(x) // 8 for x in asked["hashes"]])
        return pd.DataFrame({"block": asked["block"], "part": size * shards + asked["shard"],
                             "bits": [np.packbits(x).tobytes() for x in np.split(often, ends[:-1])]})

    asked = blocks.mapInPandas(ask, "block long, shard int, hashes binary, counts binary")
    return asked.groupBy("shard").applyInPandas(answer, "block long, part int, bits binary")


def _windows(lang: str, words: bytes, names: bytes, often: dict[int, bytes], shards: int) -> Iterator[pd.DataFrame]:
    """A block's distinct windows with their counts."""
    ids, reach, longest, *_ = _reach(lang, words, names, often, shards, MAX_WORDS)
    reach[longest] = MAX_WORDS
    start = np.flatnonzero(ids)
    ahead = np.r_[ids, np.zeros(MAX_WORDS, np.int32)]
    # A column for each word that leads by k; 0 pads.
    leads = {k: np.where(reach[start] > k, ahead[start + k], 0) for k in range(MAX_WORDS)}
    windows = pd.DataFrame(leads).groupby(list(leads), sort=False).size().reset_index(name="n")
    text = np.array([None, *[x.decode() for x in names.split(b" ")[1:]]], object)
    for at in range(0, len(windows), WINDOW_ROWS):
        part = windows[at:at + WINDOW_ROWS]
        yield pd.DataFrame({"lang": lang} | {f"w{k + 1}": text[part[k]] for k in leads} | {"n": part["n"].to_numpy()})


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each phrase of one to four words occurs in a language: ``lang``, ``words`` (array) and ``n``.

    Phrases that occur fewer than ``min_count`` times are left out. An empty array stands for all words.
    """
    blocks = stored(word_blocks(docs), "word-blocks")
    n_bytes = blocks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = 1 + n_bytes // 4 // SHARD_PHRASES
    known = None
    for size in range(2, MAX_WORDS):
        found = stored(frequent_phrases(marked_blocks(blocks, known, n_bytes), size, shards, min_count), "frequent-phrases")
        known = found if known is None else known.unionByName(found)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, names, marks in batch[["lang", "words", "names", "often"]].itertuples(index=False):
                yield from _windows(lang, words, names, dict(marks or {}), shards)

    lead = [f"w{k + 1}" for k in range(MAX_WORDS)]
    windows = marked_blocks(blocks, known, n_bytes).mapInPandas(cut, f"lang string, {', '.join(f'{w} string' for w in lead)}, n long")
    # grouping_id has a bit for every column that is summed over.
    length = MAX_WORDS - F.bit_count(F.grouping_id())
    rolled = windows.rollup("lang", *lead).agg(F.sum("n").alias("n"), length.alias("length"))
    whole = F.size(F.array_compact(F.array(*lead))) == F.col("length")
    return (rolled.filter(whole & ((F.col("n") >= min_count) | (F.col("length") == 0)))
            .select("lang", F.array_compact(F.array(*lead)).alias("words"), "n"))


def _text(words) -> F.Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of two to four words of each language, by how little their parts occur apart.

    A phrase that occurs a times is cut in two where that leaves it the lowest score, floor(2000000 a / (l + r)) with
    the parts' counts l and r. It is left out if a longer phrase accounts for at least four fifths of its occurrences.
    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. Null and empty texts hold no words; an empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts").withColumn("size", F.size("words"))
    parts = counts.select("lang", _text("words").alias("part"), "n")
    phrases = counts.filter("size > 1").withColumn("phrase", _text("words")).withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _text(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
                       _text(F.slice("words", F.col("k") + 1, F.col("size"))).alias("right"))
    cuts = (cuts.join(parts.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
            .join(parts.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
            # Decimals, as the product may pass 64 bits; div gives the whole part exactly.
            .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: _text(F.slice("words", start, n))))))
    inside = phrases.filter("size > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = lowest.join(inside, ["lang", "phrase"], "left").filter("longer is null or 5 * longer < 4 * a")
    scored = stored(apart.select("lang", "phrase", "a", "cut.*"), "phrase-scores")
    best = numbered(scored, "lang", F.desc("score"), F.desc("a"), "phrase").filter(F.col("place") < per_language)
    totals = counts.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", (F.col("place") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of ``documents``."""
    return collocations(table(spark, tables_dir, "documents"))
