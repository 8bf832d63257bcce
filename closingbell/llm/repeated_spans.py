"""Removal of long byte strings that repeat anywhere in the corpus.

A string of ``width`` bytes that starts in two places has the same smallest gram hash in both, its
anchor. So the starts of a text are cut into segments by anchor, and only segments with equal anchors
can hold equal strings. Equal segments are settled by counting. The others meet in blocks, where a
Burrows-Wheeler transform of the segments gives common prefix lengths by breadth-first backward
extension: round by round, boundaries between suffixes that share exactly 0, 1, 2, ... bytes are
marked, and what is still unmarked after ``width`` rounds shares at least ``width`` bytes.

An anchor with more different segments than a block may hold (one passage in very many surroundings) is
resolved by counting the hash of every single string instead, which no group's size can strain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table
from closingbell.llm.hashing import Powers, range_hashes

WIDTH = 200
# Grams this long keep phrases and lines that are merely common from bringing texts together.
GRAM = 100
# Small enough for a processor's cache.
BLOCK_BYTES = 250_000
MAX_SEGMENTS = 2000
_LOW = np.uint64(0xFFFFFFFF)


def anchored_segments(data: np.ndarray, powers: Powers, width: int = WIDTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: first start, number of starts, anchor hash, segment hash."""
    if len(data) < width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(data) - gram + 1)
    grams = range_hashes(data, at, at + gram, powers)
    least = (grams & ~_LOW) | at.astype(np.uint64)  # ties go to the first place
    window, span = width - gram + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[:span - window], least[window - span:])
    anchor = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(anchor)])
    return first, count, grams[anchor[first]], range_hashes(data, first, first + count + width - 1, powers)


def repeated_starts(segments: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """Per segment, whether the string of ``width`` bytes at each start also starts elsewhere among them."""
    text = np.concatenate([np.r_[np.frombuffer(s, np.uint8).astype(np.int64) + 1, 0] for s in segments])
    n = len(text)
    # Order the suffixes by at least their first `width` bytes: seven at once, then doubling.
    rank = np.zeros(n, np.int64)
    for i in range(7):
        rank = (rank << 9) | np.roll(text, -i)
    rank = np.unique(rank, return_inverse=True)[1]
    depth = 7
    while depth < width:
        rank = np.unique(rank * n + np.roll(rank, -depth), return_inverse=True)[1]
        depth *= 2
    suffixes = np.argsort(rank, kind="stable")
    bwt = text[suffixes - 1]
    back = np.argsort(bwt, kind="stable")  # row j extends row back[j] by the byte before it
    marked = np.r_[True, bwt[back[1:]] != bwt[back[:-1]]]  # no byte in common with the row above
    rows = np.flatnonzero(~marked).astype(np.int32)
    lower, upper = back[rows - 1].astype(np.int32), back[rows].astype(np.int32)
    new = marked
    for _ in range(1, width):
        # Rows one byte longer than a pair of suffixes between which a boundary was just marked.
        passed = np.cumsum(new, dtype=np.int32)
        hit = passed[upper] != passed[lower]
        if not hit.any():
            break
        new = np.zeros(n, bool)
        new[rows[hit]] = True
        marked |= new
        rows, lower, upper = rows[~hit], lower[~hit], upper[~hit]
    shared = np.zeros(n, bool)
    shared[suffixes] = ~marked | ~np.r_[marked[1:], True]
    ends = np.cumsum([len(s) + 1 for s in segments])
    return [shared[e - len(s) - 1:e - width] for s, e in zip(segments, ends)]


def repeated_ranges(docs: DataFrame, width: int = WIDTH, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """``doc_id`` and byte ranges ``start``, ``end`` that repeated strings cover; ranges may overlap."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch[i:i + 500]
                found = [anchored_segments(np.frombuffer(t.encode(), np.uint8), powers, width) for t in part["text"]]
                first, count, anchor, digest = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found]), "first": first,
                                    "count": count, "anchor": anchor.view(np.int64), "digest": digest.view(np.int64)})

    texts = docs.select("doc_id", "text").filter(F.octet_length("text") >= width)
    segments = stored(texts.mapInPandas(cut, "doc_id long, first int, count int, anchor long, digest long"), "spans-segments")
    # Stored, so that the join below shuffles the segments anew and can split an anchor that very many share.
    anchors = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
                     .filter("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("mixed")), "spans-anchors")
    again = stored(segments.join(anchors, "anchor"), "spans-again")
    end = F.col("first") + F.col("count") + (width - 1)
    equal = again.filter("not mixed").select("doc_id", F.col("first").alias("start"), end.alias("end"))

    # One copy of each different segment goes on, with its bytes.
    mixed = again.filter("mixed")
    kinds = mixed.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "first", "count")).alias("x"), F.count(F.lit(1)).alias("n"))
    crowds = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    wanted = stored(kinds.join(crowds, "anchor").select("anchor", "digest", "n", "kinds", "x.*"), "spans-kinds")
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "n", "kinds", "first", "count")).alias("cuts"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch["text"], batch["cuts"]):
                data = text.encode()
                rows += [(c["anchor"], c["digest"], c["n"], c["kinds"], data[c["first"]:c["first"] + c["count"] + width - 1])
                         for c in cuts]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "n", "kinds", "bytes"])

    pieces = stored(texts.join(lists, "doc_id").mapInPandas(take, "anchor long, digest long, n long, kinds long, bytes binary"), "spans-pieces")
    small = pieces.filter(F.col("kinds") <= max_segments)
    size = small.agg(F.sum(F.length("bytes"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_starts(list(block["bytes"]), width)
        starts = [np.flatnonzero(f | (n > 1)) for f, n in zip(flags, block["n"])]
        some = [len(x) > 0 for x in starts]
        block = block.loc[some, ["anchor", "digest"]]
        starts = [x for x in starts if len(x)]
        return block.assign(low=[x[0] for x in starts], high=[x[-1] for x in starts])

    # The starts of a segment lie less than `width` apart, so what its repeated strings cover is one range.
    shape = "anchor long, digest long, low int, high int"
    found = small.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks))).applyInPandas(compare, shape)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            for anchor, digest, n, piece in zip(batch["anchor"], batch["digest"], batch["n"], batch["bytes"]):
                at = np.arange(len(piece) - width + 1)
                h = range_hashes(np.frombuffer(piece, np.uint8), at, at + width, powers)
                yield pd.DataFrame({"anchor": anchor, "digest": digest, "n": n, "at": at, "string": h.view(np.int64)})

    single = stored(pieces.filter(F.col("kinds") > max_segments)
                    .mapInPandas(strings, "anchor long, digest long, n long, at int, string long"), "spans-strings")
    common = single.groupBy("anchor", "string").agg(F.sum("n").alias("times")).filter("times > 1").select("anchor", "string")
    crowded = single.join(common, ["anchor", "string"]).groupBy("anchor", "digest").agg(
        F.min("at").alias("low"), F.max("at").alias("high"))
    runs = stored(found.unionByName(crowded), "spans-runs")
    differing = mixed.join(runs, ["anchor", "digest"]).select(
        "doc_id", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + width).alias("end"))
    return equal.unionByName(differing)


def remove_repeats(docs: DataFrame, width: int = WIDTH, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """Removes every byte that a repeated string of ``width`` bytes covers.

    Strings are judged on the input, in the same document or another, also where they overlap; they never
    cross documents. Returns a row per input row: ``doc_id`` (unique in the input), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (the remaining UTF-8
    bytes, which may start or end inside a character). Null and empty texts have no bytes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(docs, width, max_segments).groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("ranges"))

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                data = np.frombuffer(text.encode(), np.uint8)
                cover = np.zeros(len(data) + 1, np.int32)
                if ranges is not None:
                    bounds = np.stack(ranges)
                    np.add.at(cover, bounds[:, 0], 1)
                    np.add.at(cover, bounds[:, 1], -1)
                gone = np.cumsum(cover[:-1]) > 0
                out.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0,
                            data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())

    return (docs.join(ranges, "doc_id", "left")
            .mapInPandas(drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("kept_sha256", F.sha2("kept", 256)))


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what remains."""
    return remove_repeats(table(spark, tables_dir, "documents")).drop("kept")
