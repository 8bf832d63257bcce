"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of each source are dealt into blocks by a hash. A source's target fixes how many full
passes over its blocks the mix takes and which blocks, in permuted order, a last partial pass adds;
the document on the boundary gives only its first words, so a target is met to the word. These draws
form exact per-source quotas. The quotas go down a binary tree whose leaves are the output shards: at
each node the left half receives a sample without replacement, so every shard is a fair miniature of
the whole mix, and no two shards receive the same draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.llm.common import WORD, stored, table

MAX_REPEATS = 3
DOCS_PER_BLOCK = 1000


def source_targets(totals: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the size of
    the whole corpus. No target exceeds ``max_repeats`` times its source; what that frees goes to the
    other sources by weight. Sources reach their ceiling in order of ceiling to weight, so one pass in
    that order finds the final level.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    ranked = ranked.withColumn("ceiling", max_repeats * F.col("source_size").cast("double"))
    by_ratio = W.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = ranked.withColumn("level", level)
    # The first source that stays under its ceiling sets the level for all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.struct(
        F.col("ceiling") / F.col("weight"), F.coalesce("source", F.lit("")), "level"))).over(everything)["level"]
    return levelled.withColumn("target", F.least("ceiling", F.coalesce(free * F.col("weight"), F.col("ceiling")))) \
        .drop("weight", "ceiling", "level")


def _left_share(quotas: Column, node: Column, left: Column, total: Column) -> Column:
    """Draws ``left`` of ``total`` units without replacement; returns the units drawn from each source.

    Units are visited one by one and taken with probability (still wanted) / (still unseen), which
    gives the multivariate hypergeometric distribution exactly.
    """
    def one_source(state: Column, quota: Column) -> Column:
        def unit(s: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(node, quota["key"], i), F.lit(1 << 30)) / F.lit(float(1 << 30))
            take = (chance * s["unseen"] < s["wanted"]).cast("long")
            return F.struct((s["got"] + take).alias("got"), (s["wanted"] - take).alias("wanted"),
                            (s["unseen"] - 1).alias("unseen"))
        start = F.struct(F.lit(0).cast("long").alias("got"), state["wanted"].alias("wanted"),
                         state["unseen"].alias("unseen"))
        units = F.when(quota["n"] > 0, F.sequence(F.lit(1).cast("long"), quota["n"])) \
            .otherwise(F.array().cast("array<long>"))
        end = F.aggregate(units, start, unit)
        return F.struct(end["wanted"].alias("wanted"), end["unseen"].alias("unseen"),
                        F.concat(state["out"], F.array(end["got"])).alias("out"))
    begin = F.struct(left.alias("wanted"), total.alias("unseen"), F.array().cast("array<long>").alias("out"))
    return F.aggregate(quotas, begin, one_source, lambda s: s["out"])


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Splits per-source quotas (``key``, ``n``) over ``shards``: rows of ``shard``, ``key``, ``n``.

    The vector of quotas has one entry per source, whatever the number of documents.
    """
    level = (quotas.agg(F.sort_array(F.collect_list(F.struct("key", F.col("n").cast("long").alias("n")))).alias("q"))
             .select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "q"))
    width = shards
    while width > 1:
        half = F.floor((F.col("width") + 1) / 2).cast("int")
        total = F.aggregate("q", F.lit(0).cast("long"), lambda a, x: a + x["n"])
        wanted = F.floor(total * half / F.col("width")).cast("long")
        node = F.concat_ws(":", F.col("first"), F.col("width"))
        drawn = level.withColumn("l", F.when(F.col("width") > 1, _left_share(F.col("q"), node, wanted, total)))
        pairs = F.zip_with("q", "l", lambda x, n: F.struct(x["key"].alias("key"), n.alias("n")))
        rest = F.zip_with("q", "l", lambda x, n: F.struct(x["key"].alias("key"), (x["n"] - n).alias("n")))
        both = F.array(F.struct(F.col("first").alias("first"), half.alias("width"), pairs.alias("q")),
                       F.struct((F.col("first") + half).alias("first"), (F.col("width") - half).alias("width"),
                                rest.alias("q")))
        same = F.array(F.struct("first", "width", "q"))
        level = drawn.select(F.explode(F.when(F.col("width") > 1, both).otherwise(same)).alias("x")).select("x.*")
        width = (width + 1) // 2
    return level.select(F.col("first").alias("shard"), F.explode("q").alias("x")).select("shard", "x.key", "x.n")


def mix_sources(docs: DataFrame, shards: int = 8, max_repeats: int = MAX_REPEATS,
                docs_per_block: int = DOCS_PER_BLOCK, keep: Sequence[str] = ()) -> DataFrame:
    """Decides how many words of each document the mix takes, and into which shards.

    Returns a row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``taken`` (words taken, repeats counted), ``full_passes`` (times the whole text is
    taken), ``extra_words`` (taken once more from its start) and ``shards`` (one entry per draw;
    shuffle a shard by any hash of doc_id). Choices depend only on doc_id and source, so reruns agree.
    Null and empty texts have size 0 and are never drawn; a null source is a source of its own; an
    empty table gives an empty result. Rows that repeat a doc_id are separate documents.

    ``keep`` names columns of ``docs`` to return as well. They stay where they are read, except in the one
    block per source that the mix takes in part.
    """
    source = F.col("source").cast("string")
    key = F.coalesce(F.concat(F.lit("="), source), F.lit("null")).alias("key")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sizes = stored(docs.select("doc_id", source.alias("source"), size, key), "mix")
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    plan = stored(
        source_targets(totals, max_repeats)
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size")))
                    .otherwise(0).cast("long"))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
        .withColumn("n_blocks", F.ceil(F.col("docs") / docs_per_block))
        .drop("source"), "mix-plan")

    def deal(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(plan.select("key", "n_blocks")), "key").withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("n_blocks")))

    dealt = deal(sizes)
    permuted = W.partitionBy("key").orderBy(F.xxhash64("key", "block"), "block")
    blocks = (dealt.groupBy("key", "block").agg(F.sum("size").alias("block_size"))
              .join(plan, "key")
              .withColumn("start", F.sum("block_size").over(permuted) - F.col("block_size"))
              # Words that the last, partial pass takes from this block.
              .withColumn("extra", F.greatest(F.lit(0), F.least("block_size", F.col("rest") - F.col("start")))))
    blocks = stored(blocks.select("key", "block", "block_size", "source_size", "target", "passes", "extra"),
                    "mix-blocks")

    units = (blocks.filter("block_size > 0")
             .withColumn("draws", F.col("passes") + (F.col("extra") > 0).cast("long"))
             .filter("draws > 0")
             .select("key", "block", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws"))).alias("draw"))
             .withColumn("unit", F.row_number().over(
                 W.partitionBy("key").orderBy(F.xxhash64("key", "block", "draw"), "block", "draw")).cast("long")))
    quotas = split_quotas(units.groupBy("key").agg(F.count(F.lit(1)).alias("n")), shards).filter("n > 0")
    until = F.sum("n").over(W.partitionBy("key").orderBy("shard"))
    places = (quotas.withColumn("until", until)
              .select("key", "shard", F.explode(F.sequence(F.col("until") - F.col("n") + 1, F.col("until"))).alias("unit")))
    homes = (units.join(places, ["key", "unit"]).groupBy("key", "block")
             .agg(F.sort_array(F.collect_list(F.struct("draw", "shard")))["shard"].alias("shards")))
    placed = blocks.join(homes, ["key", "block"], "left")
    if keep:
        # The blocks are few, so they are broadcast to the kept columns.
        dealt, placed = deal(docs.select("doc_id", size, key, F.struct(*keep).alias("kept"))), F.broadcast(placed)
    drawn = dealt.join(placed, ["key", "block"])

    cut = (F.col("extra") > 0) & (F.col("extra") < F.col("block_size"))
    in_block = W.partitionBy("key", "block").orderBy(F.xxhash64("doc_id", F.lit("draw")), "doc_id")
    whole = drawn.filter(~cut).withColumn("extra_words", F.when(F.col("extra") > 0, F.col("size")).otherwise(0))
    partial = drawn.filter(cut).withColumn("extra_words", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("extra") - F.sum("size").over(in_block.rowsBetween(W.unboundedPreceding, 0)) + F.col("size"))))
    both = whole.unionByName(partial)
    draws = F.when(F.col("size") > 0, F.col("passes") + (F.col("extra_words") > 0).cast("long")).otherwise(0)
    return both.select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("passes") * F.col("size") + F.col("extra_words")).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("passes")).otherwise(0).cast("int").alias("full_passes"),
        F.col("extra_words").cast("long").alias("extra_words"),
        F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), draws.cast("int")).alias("shards"),
        *[F.col("kept")[c].alias(c) for c in keep])


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    return mix_sources(table(spark, tables_dir, "documents"))
