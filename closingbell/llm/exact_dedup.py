"""Exact deduplication with counting quotient filters.

Every input partition builds its own filter of 64-bit text fingerprints. A fingerprint is split into
a quotient, which names the run it belongs to, and a remainder, kept sorted within the run beside its
count. Runs with the same quotient merge without loss by adding the counts of equal remainders, so a
fingerprint counts more than one exactly when it occurs more than once in the corpus. Only those
documents go on to verification, which compares the length and SHA-256 of the normalised bytes.
Texts never leave the partition that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import BLANKS, stored, table

# Expected number of fingerprints in one merged run.
RUN_SIZE = 500_000


def fingerprint_runs(fingerprints: np.ndarray, quotient_bits: int) -> pd.DataFrame:
    """The filter of one partition: a row per quotient with its sorted remainders and their counts."""
    values, counts = np.unique(fingerprints.astype(np.uint64), return_counts=True)
    shift = np.uint64(64 - quotient_bits)
    quotients = (values >> shift).astype(np.int64)
    remainders = values & ((np.uint64(1) << shift) - np.uint64(1))
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(values) else np.array([], int)
    ends = np.r_[starts[1:], len(values)] if len(starts) else starts
    return pd.DataFrame({
        "quotient": quotients[starts],
        "remainders": [remainders[a:b].tobytes() for a, b in zip(starts, ends)],
        "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)],
    })


def merge_runs(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One run from many of the same quotient: distinct sorted remainders with their summed counts."""
    rest = np.concatenate([np.frombuffer(r, np.uint64) for r in remainders])
    count = np.concatenate([np.frombuffer(c, np.int64) for c in counts])
    merged, at = np.unique(rest, return_inverse=True)
    total = np.zeros(len(merged), np.int64)
    np.add.at(total, at, count)
    return merged, total


def repeated_fingerprints(prints: DataFrame, column: str, run_size: int = RUN_SIZE) -> DataFrame:
    """Values of a long column that occur more than once, with their counts."""
    # At least two quotient bits; enough that a merged run stays near run_size whatever the input.
    bits = max(6, int(np.ceil(np.log2(max(1, prints.count()) / run_size + 1))))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b["fp"].to_numpy(np.int64).view(np.uint64) for b in batches]
        if parts:
            yield fingerprint_runs(np.concatenate(parts), bits)

    def merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        rest, count = merge_runs(list(runs["remainders"]), list(runs["counts"]))
        again = count > 1
        values = rest[again] | (np.uint64(key[0]) << np.uint64(64 - bits))
        return pd.DataFrame({"fp": values.view(np.int64), "n": count[again]})

    filters = prints.select(F.col(column).alias("fp")).mapInPandas(
        build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInPandas(merge, "fp long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal once runs of blanks become one space.

    Returns a row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty, so null and empty texts
    form one group; a text of blanks only equals a single space. Rows that repeat a doc_id are all
    reported, and each counts in ``group_size``. An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), BLANKS, " ")
    prints = stored(
        docs.select("doc_id", text.alias("t"))
        .select("doc_id", F.xxhash64("t").alias("fp"), F.sha2("t", 256).alias("text_sha256"),
                F.octet_length("t").alias("bytes")),
        "exact-dedup")
    again = repeated_fingerprints(prints, "fp").select("fp")
    # Stored, so that the join below shuffles the copies anew and can split a group that is very large.
    verified = stored(prints.join(again, "fp", "left_semi")
                      .groupBy("text_sha256", "bytes")
                      .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1"), "exact-dedup-groups")
    keep_id = F.coalesce("first_id", "doc_id")
    return (prints.join(verified, ["text_sha256", "bytes"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    (keep_id.eqNullSafe(F.col("doc_id"))).alias("kept"), "text_sha256"))


def exact_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
