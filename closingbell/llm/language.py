"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of order 0 to 2, learned from labelled texts. The tree
predicts a byte from its longest known context; a byte unseen there costs an escape and is predicted
one order lower, down to a uniform guess. With the counts frozen, the cost of every (context, byte)
pair is fixed, so a text's exact code length under a language is a sum of table entries. The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import held_out, table

# Bound of the training sample: about this many documents per language, chosen by a hash of the id.
DOCS_PER_LANGUAGE = 2000
# Byte values told apart; rarer ones share the last symbol. The tables hold SYMBOLS**3 costs a language.
SYMBOLS = 64
UNKNOWN = "und"
START = b"\n\n"  # what every text is taken to follow
_CHUNK_BYTES = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # byte value -> symbol
    bits: np.ndarray  # language x (two bytes of context, byte) -> code length in bits


def trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte triples (as 24-bit numbers) of the texts and how often they occur."""
    grams = []
    for text in texts:
        b = np.frombuffer(START + text.encode(), np.uint8).astype(np.int32)
        grams.append((b[:-2] << 16) | (b[1:-1] << 8) | b[2:])
    return np.unique(np.concatenate(grams), return_counts=True)


def context_costs(counts: np.ndarray) -> np.ndarray:
    """Code lengths in bits from a cube of counts [context, context, byte], with escapes to lower orders."""
    size = counts.shape[-1]
    lower = np.full(size, 1.0 / size)
    for table_ in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = table_.sum(-1, keepdims=True), (table_ > 0).sum(-1, keepdims=True)
        seen = table_ / np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        lower = np.where(table_ > 0, seen, escape * lower)
    return -np.log2(lower)


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learns a model from ``doc_id``, ``text`` and ``lang``; rows with a null text or lang teach nothing."""
    known = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, of which the model itself holds a megabyte each: small enough to send along.
    sample = known.join(F.broadcast(sizes), "lang").filter(chance * F.col("docs") < docs_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = trigram_counts(list(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counted = (sample.mapInPandas(count, "lang string, gram int, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    by_byte = np.bincount(counted["gram"] & 255, counted["n"], 256)
    symbol = np.full(256, SYMBOLS - 1)
    frequent = np.argsort(-by_byte, kind="stable")[:SYMBOLS - 1]
    symbol[frequent] = np.arange(SYMBOLS - 1)
    bits = np.zeros((len(languages), SYMBOLS ** 3), np.float32)
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        gram = own["gram"].to_numpy()
        cell = (symbol[gram >> 16] * SYMBOLS + symbol[(gram >> 8) & 255]) * SYMBOLS + symbol[gram & 255]
        cube = np.bincount(cell, own["n"], SYMBOLS ** 3).reshape((SYMBOLS,) * 3)
        bits[i] = context_costs(cube).ravel()
    return LanguageModel(languages, symbol.astype(np.int32), bits)


def code_lengths(model: LanguageModel, text: str) -> np.ndarray:
    """Bits that each language's model needs for the whole text."""
    data = START + text.encode()
    total = np.zeros(len(model.languages))
    for at in range(0, len(data) - 2, _CHUNK_BYTES):
        s = model.symbol[np.frombuffer(data, np.uint8, min(_CHUNK_BYTES + 2, len(data) - at), at)]
        cell = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
        total += [row[cell].sum(dtype=np.float64) for row in model.bits]
    return total


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the winner's posterior, 0 to 1) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when the model
    learned no language. Ties go to the first language by name. Repeated rows are all answered. Columns
    named in ``keep`` are carried along.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # about a megabyte a language

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            found = []
            for text, readable in zip(batch["text"], batch["readable"]):
                if not readable or not model.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                bits = code_lengths(model, text)
                best = int(bits.argmin())
                found.append((model.languages[best], 1.0 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield batch[carried].assign(lang_pred=[x for x, _ in found], score=[float(x) for _, x in found])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    carried = ["doc_id", *(keep or [])]
    rows = docs.select(*dict.fromkeys([*carried, "text"]), readable.alias("readable"))
    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return rows.mapInPandas(predict, f"{schema}, lang_pred string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
