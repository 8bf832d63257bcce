"""Removal of lines that many documents share, over a corpus that gains and loses documents.

An index remembers every line long enough to judge. Cuckoo filters, one list for each shard of the line hashes,
tell whether a line came before, in this batch or an earlier one, at some two bytes a line. Only lines that did
are counted, in an exact table of the documents that hold them; a filter's rare mistakes end there with a count
of one. Documents can be taken out again: their references go, and lines that nobody holds any more leave the
filters, so the index answers as if they had never been in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table
from closingbell.llm.cuckoo import CuckooFilter

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Expected number of lines in a shard.
SHARD_SIZE = 1_000_000
# Hashes that a filter looks up and takes in at once.
STEP = 50_000
SHARD_STATE = "shard int, filters array<binary>, seen array<long>"


@dataclass(frozen=True)
class LineIndex:
    """``lines``: doc_id, 64-bit ``hash`` and 128-bit ``key`` of each document's distinct lines. ``states``: per shard
    its filters and the hashes ``seen`` more than once."""

    lines: DataFrame
    states: DataFrame
    shards: int
    min_chars: int


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit key of a line without blanks at its ends and with A-Z lower-cased; None if it is too short to judge."""
    text = line.strip(b" \t\n\v\f\r").lower()
    if len(text) < min_chars or (not text.isascii() and len(text.decode()) < min_chars):
        return None
    return hashlib.blake2b(text, digest_size=16).digest()


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, k) for i, text in enumerate(batch["text"])
                     for k in {line_key(x, min_chars) for x in (text or "").encode().split(b"\n")} - {None}]
            at, key = [i for i, _ in found], [k for _, k in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[at], "hash": np.frombuffer(b"".join(key), np.int64)[::2], "key": key})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(keys, "doc_id long, hash long, key binary")


def _spread(hashes: DataFrame, shards: int) -> DataFrame:
    """Hashes with their shards, at most two of each from one task, however common the line."""
    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b["hash"].to_numpy(np.int64) for b in batches]
        if parts:
            values, n = np.unique(np.concatenate(parts), return_counts=True)
            values = np.concatenate([values, values[n > 1]])
            yield pd.DataFrame({"shard": (values.view(np.uint64) >> np.uint64(16)) % np.uint64(shards), "hash": values})

    return hashes.select("hash").mapInPandas(thin, "shard int, hash long")


def _state(old: pd.DataFrame) -> tuple[list[CuckooFilter], np.ndarray]:
    if old.empty:
        return [], np.array([], np.int64)
    return [CuckooFilter.read(f) for f in old["filters"][0]], np.array(old["seen"][0], np.int64)


def _row(shard: int, filters: list[CuckooFilter], seen: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "filters": [[f.cells.tobytes() for f in filters]], "seen": [seen]})


def take_in(shard: tuple, new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Adds a batch's hashes to a shard. A hash that the filters already hold is noted as seen, not added again."""
    filters, seen = _state(old)
    hashes, again = new["hash"].to_numpy(np.int64), [seen]
    for k in range(0, len(hashes), STEP):
        step, n = np.unique(hashes[k:k + STEP], return_counts=True)
        known = np.isin(step, seen)
        for f in filters:
            known |= f.contains(step)
        again.append(step[known | (n > 1)])
        fresh = step[~known]
        if not (filters and filters[-1].add(fresh)):
            room = max(len(fresh), len(hashes) - k)
            filters.append(CuckooFilter.room_for(room))
            while not filters[-1].add(fresh):
                filters[-1] = CuckooFilter.room_for(room := 2 * room)
    return _row(shard[0], filters, np.unique(np.concatenate(again)))


def leave_out(shard: tuple, gone: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Removes hashes that no document holds any more. Those once seen twice are left to the exact table."""
    filters, seen = _state(old)
    hashes = np.setdiff1d(gone["hash"].to_numpy(np.int64), seen)
    for f in filters:
        held = f.contains(hashes)
        f.remove(hashes[held])
        hashes = hashes[~held]
    return _row(shard[0], filters, seen)


def _update(states: DataFrame, hashes: DataFrame, change) -> DataFrame:
    return stored(hashes.groupBy("shard").cogroup(states.groupBy("shard")).applyInPandas(change, SHARD_STATE), "line-filters")


def add_documents(docs: DataFrame, index: LineIndex | None = None, min_chars: int = MIN_CHARS) -> LineIndex:
    """The index with the lines of ``docs`` (doc_id, text) added; a new one if there is none yet."""
    lines = stored(_lines(docs, index.min_chars if index else min_chars), "lines")
    if index is None:
        shards = 1 + lines.count() // SHARD_SIZE
        index = LineIndex(lines.limit(0), docs.sparkSession.createDataFrame([], SHARD_STATE), shards, min_chars)
    states = _update(index.states, _spread(lines, index.shards), take_in)
    return LineIndex(index.lines.unionByName(lines), states, index.shards, index.min_chars)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids ``doc_ids`` lists."""
    ids = doc_ids.select("doc_id").distinct()
    rest = stored(index.lines.join(ids, "doc_id", "left_anti"), "lines")
    gone = index.lines.join(ids, "doc_id", "left_semi").select("hash").distinct().join(rest.select("hash"), "hash", "left_anti")
    return LineIndex(rest, _update(index.states, _spread(gone, index.shards), leave_out), index.shards, index.min_chars)


def line_counts(index: LineIndex) -> tuple[DataFrame, DataFrame]:
    """The exact table (doc_id, ``key``) of lines seen more than once, and each line's document count and largest doc_id."""
    seen = index.states.select(F.explode("seen").alias("hash"))
    # Stored, so that the join may split a line that very many documents hold.
    references = stored(index.lines.join(seen, "hash", "left_semi").select("doc_id", "key"), "line-references")
    return references, references.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))


def drop_shared_lines(docs: DataFrame, index: LineIndex, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drops the lines that at least ``min_documents`` documents of the index hold, except from the largest doc_id among them.

    Returns a row per document: ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept``, the other lines
    joined again. Lines are compared without blanks at their ends and with A-Z lower-cased; shorter ones than the
    index's ``min_chars`` always stay. A null or empty text is one empty line. Rows that repeat a doc_id count as
    documents of their own and lose the same lines. Null doc_ids are the smallest. An empty table gives an empty result.
    """
    references, counts = line_counts(index)
    shared = counts.filter(F.col("documents") >= min_documents)
    drops = (references.join(shared, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("drop")))
    min_chars = index.min_chars

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, drop in zip(batch["text"], batch["drop"]):
                lines = (text or "").encode().split(b"\n")
                gone = set() if drop is None else {bytes(k) for k in drop}
                kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return (ids.join(drops, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "drop")
            .mapInPandas(clean, "doc_id long, n_lines long, n_dropped long, kept string"))


def shared_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of what it keeps."""
    docs = table(spark, tables_dir, "documents")
    return (drop_shared_lines(docs, add_documents(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))
