"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt by hash into groups of bounded size, and each group is packed on its own. Longest
pieces go first, each into the open sequence it fills best. When none has room, a new one is opened at
the length with the least cost per useful word, judged by how far the remaining pieces, the largest that
fits first, would fill it. At the end each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import WORD, stored, table

LENGTHS = (512, 1024, 2048, 4096)
GROUP_DOCS = 20_000
# Fixed cost of one more sequence, in words; it favours fewer, longer sequences when they can be filled.
SEQUENCE_COST = 16


def _filled(shrinking: list[int], after: int, room: int) -> int:
    """How many of ``room`` words the pieces from ``after`` on would fill, the largest that fits first.

    ``shrinking`` holds the sizes, longest first, with their signs changed."""
    left = room
    while left and (after := bisect_left(shrinking, -left, after)) < len(shrinking) and shrinking[after]:
        left += shrinking[after]
        after += 1
    return room - left


def best_fit(pieces: np.ndarray, lengths: Sequence[int], sequence_cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Packs piece sizes, given longest first and none above the longest length.

    Returns each piece's sequence and offset, and the final length of every sequence.
    """
    lengths = sorted(lengths)
    home, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    shrinking = (-pieces).tolist()
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some open sequence has room for exactly r more words
    sizes: list[int] = []
    used: list[int] = []
    for i, size in enumerate(pieces.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at = len(sizes)
            room = min((c for c in lengths if c >= size),
                       key=lambda c: ((c + sequence_cost) / max(1, size + _filled(shrinking, i + 1, c - size)), c))
            sizes.append(room)
            used.append(0)
        home[i], offset[i] = at, used[at]
        used[at] += size
        room -= size
        if room:
            by_room.setdefault(room, []).append(at)
            rooms |= 1 << room
    return home, offset, [next(c for c in lengths if c >= u) for u in used]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where each document's words go: a row per piece.

    Columns: ``doc_id``, ``first_word`` (from 0) and ``n_words`` of the piece, ``sequence_id``,
    ``sequence_length`` and ``offset`` in the sequence. Documents longer than the longest permitted length
    are cut into pieces of that length and a rest; no word is lost or repeated. A null or empty text is
    one piece of no words, so every row appears. Repeated rows are packed each on its own.
    """
    longest = max(lengths)
    sizes = stored(docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n")), "packing")
    groups = max(1, math.ceil(sizes.count() / group_docs))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n", "doc_id"], ascending=[False, True], kind="stable")
        n = group["n"].to_numpy(np.int64)
        parts = np.maximum(1, -(-n // longest))
        row = np.repeat(np.arange(len(n)), parts)
        first = (np.arange(len(row)) - np.repeat(parts.cumsum() - parts, parts)) * longest
        size = np.minimum(longest, n[row] - first)
        order = np.argsort(-size, kind="stable")
        home, offset, final = best_fit(size[order], lengths)
        return pd.DataFrame({
            "doc_id": group["doc_id"].to_numpy()[row[order]], "first_word": first[order], "n_words": size[order],
            "sequence_id": (key[0] << 32) + home, "sequence_length": np.array(final, np.int64)[home], "offset": offset})

    # A mix repeats a document a few times at most, so a group stays near its expected size.
    dealt = sizes.withColumn("group", F.pmod(F.xxhash64("doc_id", "n"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "doc_id long, first_word long, n_words long, sequence_id long, sequence_length long, offset long")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(table(spark, tables_dir, "documents"))
