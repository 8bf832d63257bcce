"""Exact top-k inner-product search with a three-phase uniform threshold.

Each vector's components are split into lists (slices of the dimensions). The total score of a pair is
the sum of its list scores. Phase one gathers, per query, the best entries of every list and resolves their
totals; the k-th best total found is a safe cutoff, as k vectors already reach it. Phase two hands the
cutoff T to every block of vectors and collects the entries that reach T / m in one of the m lists: a
total of T or more is impossible otherwise. Phase three resolves the totals of these entries exactly.

Vectors and queries travel in packed blocks of bounded size, so a task holds one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table

BLOCK_ROWS = 2048
TURN_BYTES = 16 << 20
LISTS = 2
_ENTRIES = "query_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of every component; vectors that are null or hold null,
    NaN or infinite components are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
            .filter(F.col("vec_id").isNotNull() & F.col("e").isNotNull() & ~F.exists("e", bad))
            .select("vec_id", F.transform("e", lambda x: F.floor(x * scale).cast("long")).alias("v")))


def _blocks(vectors: DataFrame, rows: int, block_rows: int, prefix: str) -> DataFrame:
    """Packs vectors of one length into blocks of about ``block_rows``, dealt by a hash of the id."""
    n = max(1, math.ceil(rows / block_rows))
    return (vectors.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(f"{prefix}_block"))
            .agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
            .select("dim", f"{prefix}_block", F.col("rows.vec_id").alias(f"{prefix}_ids"),
                    F.flatten("rows.v").alias(f"{prefix}_values")))


def list_scores(queries: np.ndarray, vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """The integer score matrix of each list. Doubles multiply faster and are exact below 2**53."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    cuts = np.linspace(0, v.shape[1], lists + 1).astype(int)
    return [(q[:, a:b] @ v[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])]


def _highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Marks the k highest allowed scores of every row, ties to the smaller column."""
    k = min(k, scores.shape[1])
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    kth = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > kth, scores == kth
    return (above | (level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))) & allowed


def _resolved(q_ids: np.ndarray, ids: np.ndarray, parts: list[np.ndarray], wanted: np.ndarray, k: int) -> pd.DataFrame:
    """The totals of the wanted entries only; of each query's, the k highest."""
    at, column = np.nonzero(wanted)
    found = pd.DataFrame({"query_id": q_ids[at], "vec_id": ids[column], "score": sum(p[at, column] for p in parts)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def _matrices(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, q_ids = np.asarray(row["v_ids"], np.int64), np.asarray(row["q_ids"], np.int64)
    vectors = np.asarray(row["v_values"], np.int64).reshape(len(ids), -1)
    queries = np.asarray(row["q_values"], np.int64).reshape(len(q_ids), -1)
    order = np.argsort(ids, kind="stable")  # a smaller column is a smaller id
    return q_ids, queries, ids[order], vectors[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = LISTS,
          block_rows: int = BLOCK_ROWS, turn_bytes: int = TURN_BYTES) -> DataFrame:
    """The ``k`` highest inner products of each query, ties to the smaller ``vec_id``.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``v`` (array of long); scores must fit a long. A query
    never finds its own id; vectors of another length are not compared with it. Of queries that repeat an id
    the smallest vector counts; every row of ``vectors`` is a candidate of its own. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; fewer than k rows where fewer candidates exist, none for empty
    tables.

    The vectors are stored once. Queries come to them in turns of at most ``turn_bytes``, small enough to
    broadcast.
    """
    v = stored(_blocks(vectors.select("vec_id", "v"), vectors.count(), block_rows, "v"), "topk-vectors")
    queries = stored(queries.groupBy("vec_id").agg(F.min("v").alias("v")), "topk-queries")
    n_queries, width = queries.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    turns = max(1, math.ceil(n_queries * 8 * (width or 1) / turn_bytes))
    answers = []
    for turn in range(turns):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id", F.lit("turn")), F.lit(turns)) == turn)
        q = stored(_blocks(mine, math.ceil(n_queries / turns), block_rows, "q"), "topk-turn")
        answers.append(stored(_answer(v, q, k, lists), "topk-answers"))
    return reduce(DataFrame.unionByName, answers)


def _answer(v: DataFrame, q: DataFrame, k: int, lists: int) -> DataFrame:
    """The three phases for one turn's blocks of queries."""
    def local_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                q_ids, qs, ids, vs = _matrices(row)
                parts, others = list_scores(qs, vs, lists), q_ids[:, None] != ids[None, :]
                yield _resolved(q_ids, ids, parts, np.logical_or.reduce([_highest(p, others, k) for p in parts]), k)

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                q_ids, qs, ids, vs = _matrices(row)
                cutoffs = dict(zip(row["cut_ids"], row["cutoffs"])) if row["cut_ids"] is not None else {}
                open_ended = np.array([x not in cutoffs for x in q_ids])[:, None]
                share = np.array([-(-int(cutoffs.get(x, 0)) // lists) for x in q_ids], np.int64)[:, None]
                parts = list_scores(qs, vs, lists)
                enough = np.logical_or.reduce([p >= share for p in parts]) | open_ended
                yield _resolved(q_ids, ids, parts, enough & (q_ids[:, None] != ids[None, :]), k)

    best_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    heads = v.join(F.broadcast(q), "dim").mapInPandas(local_lists, _ENTRIES)
    cutoffs = (heads.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
               .groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count(F.lit(1)).alias("found"))
               .filter(F.col("found") == k))  # with fewer entries no cutoff is safe, so all are collected
    by_block = (q.select("dim", "q_block", F.explode("q_ids").alias("query_id")).join(cutoffs, "query_id")
                .groupBy("dim", "q_block").agg(F.collect_list(F.struct("query_id", "cutoff")).alias("c"))
                .select("dim", "q_block", F.col("c.query_id").alias("cut_ids"), F.col("c.cutoff").alias("cutoffs")))
    with_cutoffs = stored(q.join(by_block, ["dim", "q_block"], "left"), "topk-cutoffs")
    entries = v.join(F.broadcast(with_cutoffs), "dim").mapInPandas(resolve, _ENTRIES)
    return (entries.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by exact integer inner product."""
    vectors = stored(integer_vectors(table(spark, tables_dir, "embeddings")), "topk-integers")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
