"""Prepares a document table for training: five stages, each a Parquet table that the next one reads.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars). From the first stage to the mix, a ``row_key`` tells rows
apart that share a doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import held_out, stored, table
from closingbell.llm.exact_dedup import exact_duplicates
from closingbell.llm.language import UNKNOWN, learn_languages, predict_language
from closingbell.llm.mixing import mix_sources
from closingbell.llm.near_dedup import near_duplicates
from closingbell.llm.packing import pack_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEYED = [*COLUMNS, "row_key"]
# Most row keys that are broadcast, some 50 bytes each in memory.
BROADCAST_MAX_KEYS = 2_000_000


def row_key(docs: DataFrame) -> Column:
    """A key of its own for every row: the doc_id if that is unique, else a number that holds once it is written."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    return F.col("doc_id").cast("long") if repeated.isEmpty() else F.monotonically_increasing_id()


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids, for operators that decide by doc_id."""
    return docs.withColumn("doc_id", F.col("row_key"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for those with the given row keys.

    The keys go to the texts, which stay where they are read; only for very many keys are the texts shuffled.
    """
    dropped = stored(dropped, "dropped")
    few = dropped.count() <= BROADCAST_MAX_KEYS
    return docs.join(F.broadcast(dropped) if few else dropped, "row_key", "left_anti").select(KEYED)


def readable_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language; ``lang`` becomes the predicted language.

    Without labels there is no language to predict: then only texts without a letter go, and ``lang`` stays.
    """
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    if model.languages:
        named = predict_language(docs, model, keep=[c for c in COLUMNS if c not in ("doc_id", "lang")])
        readable = named.filter(F.col("lang_pred") != UNKNOWN).withColumnRenamed("lang_pred", "lang")
    else:
        readable = docs.filter(F.col("text").rlike(r"\p{L}"))
    return readable.withColumn("row_key", row_key(docs)).select(KEYED)


def first_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without(docs, exact_duplicates(by_row(docs)).filter("not kept").select(F.col("doc_id").alias("row_key")))


def first_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without(docs, near_duplicates(by_row(docs)).filter("component_id != doc_id").select(F.col("doc_id").alias("row_key")))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, keeps or drops documents so that sources reach their target weights.

    A document drawn several times gives as many rows. The one on the edge of its source's target gives its
    first words only.
    """
    drawn = mix_sources(by_row(docs.withColumn("id", F.col("doc_id"))), keep=["id", "text", "lang", "source"])
    # Each part is a word and the blanks after it; blanks at the start of the text are a part of their own.
    parts = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.rlike("text", F.lit(r"^[\x20\x09-\x0D]")).cast("int")
    beginning = F.array_join(F.slice(parts, F.lit(1), F.col("extra_words").cast("int") + leading), "")
    cut = (F.col("extra_words") > 0) & (F.col("extra_words") < F.col("size"))
    last = F.when(cut, beginning).when(F.col("extra_words") > 0, F.col("text"))
    texts = F.concat(F.array_repeat("text", F.col("full_passes")), F.when(last.isNotNull(), F.array(last)).otherwise(F.array().cast("array<string>")))
    return (drawn.select(F.col("id").alias("doc_id"), F.explode(texts).alias("text"), "lang", "source")
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Says which training sequence holds each piece of each document."""
    return pack_documents(docs)


STAGES = [
    ("language", readable_language),
    ("exact_dedup", first_exact_copy),
    ("near_dedup", first_near_copy),
    ("mixing", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
