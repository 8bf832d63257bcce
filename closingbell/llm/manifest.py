"""A Merkle manifest of a document table: one digest for all of it, and a short proof for every document.

The documents of a source, in doc_id order, are the leaves of its tree. On every level each node finds the
others of its run by equijoins on their computed indices: the index with its last bit flipped in a binary tree,
the other slots of the run in a wider one. The run's first node then emits the parent. The tops of all source
trees are the leaves of one last tree, whose top is the manifest's root.

Digests are SHA-256 over the hexadecimal text of what they cover; tables hold them as bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import stored, table
from closingbell.llm.ordering import numbered

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 3


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def digest(*digests: Column) -> Column:
    return F.unhex(F.sha2(hex_text(F.concat(*digests)), 256))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document row: every field as its length in bytes, a colon and its value, or ``-`` if null.

    ``changed`` gives other values for some fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                                     for v in values]), 256))


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds ``before`` and ``after``: the digests of the node's run on either side of it, joined."""
    slot = F.col("place") % fanout
    others = nodes.select("tree", F.col("place").alias("sibling"), F.col("hash").alias("other"))
    nothing, before, after = F.lit(b""), [], []
    for shift in range(1, fanout):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + shift) % fanout
        nodes = (nodes.withColumn("sibling", sibling).join(others, ["tree", "sibling"], "left")
                 .withColumnRenamed("other", f"other{shift}").drop("sibling"))
        found, wraps = F.coalesce(f"other{shift}", nothing), slot + shift >= fanout
        before.append(F.when(wraps, found).otherwise(nothing))
        after.append(F.when(wraps, nothing).otherwise(found))
    return nodes.select("tree", "place", "width", "hash", F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """For every leaf (``tree``, ``place``, ``width``, ``hash``) the ``top`` of its tree and its ``path`` there.

    The path lists, from the leaf up, what stands before and after the node in its run.
    """
    width = nodes.agg(F.max("width")).first()[0] or 1
    levels, tops = [], []
    while width > 1:
        tops.append(nodes.filter("width = 1"))
        parent = F.when(F.col("place") % fanout == 0, digest("hash", "after"))
        runs = stored(with_siblings(nodes.filter("width > 1"), fanout).withColumn("parent", parent), "manifest-level")
        levels.append(runs)
        nodes = runs.filter("parent is not null").select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("width") / fanout).alias("width"),
            F.col("parent").alias("hash"))
        width = -(-width // fanout)
    no_path = F.array().cast("array<struct<before: binary, after: binary>>")
    ends = [t.select("tree", "place", F.col("hash").alias("top"), no_path.alias("path")) for t in [*tops, nodes]]
    above = ends.pop()
    for runs in reversed(levels):
        up = above.withColumnRenamed("place", "up")
        above = (runs.withColumn("up", F.floor(F.col("place") / fanout)).join(up, ["tree", "up"])
                 .select("tree", "place", "top", F.concat(F.array(F.struct("before", "after")), "path").alias("path"))
                 .unionByName(ends.pop()))
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up."""
    return F.unhex(F.sha2(F.array_join(F.transform(path, lambda run: hex_text(F.concat(run["before"], run["after"]))), ""), 256))


def build_manifest(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` (source, doc_id, ``leaf`` and any other columns but those named here) with ``subroot``, ``root`` and ``path``.

    ``subroot`` is the top of the source's tree. Null sources form a source of their own, which comes first; null
    doc_ids come first in their source. Rows that repeat a doc_id are leaves of their own, ordered by digest. An
    empty table gives an empty result. The number of levels grows with the logarithm of the largest source.
    """
    # Sorts nulls before every name, and joins them.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    placed = stored(numbered(named, "tree", "doc_id", "leaf"), "manifest-leaves")
    within = stored(climb(placed.select("tree", "place", "width", F.col("leaf").alias("hash")), fanout), "manifest-paths")
    sources = within.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("hash"))
    ordered = stored(numbered(sources, "tree", "source_tree"), "manifest-sources")
    across = (climb(ordered.select("tree", "place", "width", "hash"), fanout).withColumnRenamed("top", "root").withColumnRenamed("path", "rest")
              .join(ordered.select("place", "source_tree"), "place").drop("tree", "place").withColumnRenamed("source_tree", "tree"))
    return (placed.join(within, ["tree", "place"]).join(across, "tree")
            .select(*leaves.columns, F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")))


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, and whether it notices line breaks that went missing.

    For every document with an even CRC-32 of its doc_id, the text without line feeds is folded along the stored
    path; for the others the text as it is. ``verified`` says whether that leads to the root.
    """
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, leaf_digest(text=F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = stored(table(spark, tables_dir, "documents").select("doc_id", "source", leaf_digest().alias("leaf"), joined.alias("changed")), "leaves")
    folded = fold(F.coalesce("changed", "leaf"), F.col("path"))
    return (build_manifest(leaves).withColumn("folded", folded)
            .select("doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                    hex_text(proof_digest(F.col("path"))).alias("proof_sha256"), hex_text(F.col("folded")).alias("folded_root"),
                    (F.col("folded") == F.col("root")).alias("verified")))
