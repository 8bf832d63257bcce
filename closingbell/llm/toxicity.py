"""Toxicity scores by weak supervision.

Labelled documents show which words and word beginnings mark toxic texts. Each of these becomes a
voter. A generative label model then weighs the voters: expectation maximisation estimates how often
each one votes on toxic and on clean texts, and voters that keep voting together beyond what the class
explains share one voice. Its posteriors, not the labels, train a linear classifier over the same
marks, which scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.common import held_out, stored, table

# Bound of the training sample: about this many documents of each label, chosen by a hash of the id.
DOCS_PER_LABEL = 8_000
# Size of the classifier: the marks with the most evidence for the class become its voters.
MAX_VOTERS = 600
MIN_SUPPORT = 5
MIN_LOG_ODDS = 3.5
PREFIXES = (4, 5, 6)
_EDGES = ".,;:!?\"'()[]|#$%&*"


def marks(text: str, wanted: frozenset | None = None) -> set[str]:
    """The distinct lower-cased words of a text, and the beginnings of its longer words (``veri~``)."""
    words = {w.strip(_EDGES) for w in set(text.lower().split())}
    if wanted is None:
        return words | {w[:n] + "~" for w in words for n in PREFIXES if len(w) > n}
    found = words & wanted
    for n in PREFIXES:
        found |= {p for p in {w[:n] + "~" for w in words if len(w) > n} if p in wanted}
    return found


def label_model(votes: np.ndarray, weights: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the positive class per row of a 0/1 vote matrix, without labels.

    ``weights`` say how many texts each row stands for. A voter either votes for the class or abstains, which says nothing unless all abstain. Voters are weighed by their
    estimated rates in both classes; correlated voters split their weight.
    """
    n, m = weights.sum(), votes.shape[1]
    silent = ~votes.any(axis=1)
    p = np.where(silent, 0.02, 0.9)
    weight = np.ones(m)
    for step in range(rounds):
        yes, no = weights * p, weights * (1 - p)
        prior = np.clip(yes.sum() / n, 1e-4, 1 - 1e-4)
        hit = (yes @ votes + 0.5) / (yes.sum() + 1.0)
        miss = (no @ votes + 0.05) / (no.sum() + 1.0)
        if step % 10 == 0:  # correlation that the class does not explain
            rest = votes - (np.outer(p, hit) + np.outer(1 - p, miss))
            cov = (rest.T * weights) @ rest / n
            scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            weight = 1.0 / np.maximum((np.clip(cov / np.outer(scale, scale), 0, 1) ** 2).sum(axis=1), 1.0)
        silence = np.log((yes @ silent + 0.5) / (yes.sum() + 1)) - np.log((no @ silent + 0.5) / (no.sum() + 1))
        gain = votes @ (weight * np.log(hit / miss)) + silence * silent
        new = 1 / (1 + np.exp(-np.clip(gain + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def fit_linear(x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels of weighted rows, by Newton steps that are halved until they help."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return weights @ (np.logaddexp(0, z) - y * z) + penalty / 2 * w @ w

    w = np.zeros(x.shape[1])
    w[-1] = np.log((weights @ y + 0.5) / (weights @ (1 - y) + 0.5))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x.T * (weights * p * (1 - p))) @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (weights * (p - y)) + penalty * w)
        while np.abs(step).max() > 1e-6 and loss(w - step) > loss(w):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        w -= step
    return w[:-1], float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL,
                   max_voters: int = MAX_VOTERS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); null texts and labels teach nothing.

    Each label has a sample of its own, so rare toxic texts are all read. Every sampled text stands for its share of
    the texts with its label.
    """
    known = labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    labelled = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    of_label = F.when(F.col("toxic") == 1, labelled.get(1, 0)).otherwise(labelled.get(0, 0))
    sample = known.filter(chance * of_label < docs_per_label)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "marks": [list(marks(t)) for t in batch["text"]]})

    # The sample is bounded, so it can be sent to the documents; their texts stay where they are.
    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id")
    seen = stored(texts.mapInPandas(read, "doc_id long, toxic int, marks array<string>"), "toxicity-sample")
    n = {r["toxic"]: r["n"] for r in seen.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return ToxicityModel({}, -30.0 if not n.get(1) else 30.0)
    hits = F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0))
    odds = F.log(((F.col("hits") + 0.5) / (n[1] + 1)) / ((F.col("n") - F.col("hits") + 0.5) / (n[0] + 1)))
    voters = (seen.select("toxic", F.explode("marks").alias("mark")).groupBy("mark")
              .agg(hits.alias("hits"), F.count(F.lit(1)).alias("n"))
              .filter((F.col("hits") >= MIN_SUPPORT) & (odds >= MIN_LOG_ODDS))
              .orderBy(F.desc(F.col("hits") * odds), "mark").limit(max_voters))
    names = [r["mark"] for r in voters.collect()]
    stands_for = {label: max(1.0, labelled[label] / docs_per_label) for label in (0, 1)}
    if not names:
        return ToxicityModel({}, float(np.log(n[1] * stands_for[1] / (n[0] * stands_for[0]))))
    place = {m: i for i, m in enumerate(names)}
    sampled = seen.select("toxic", F.array_intersect("marks", F.lit(names)).alias("votes")).toPandas()
    cast, shares = sampled["votes"], sampled["toxic"].map(stands_for).to_numpy(float)
    votes = np.zeros((len(cast), len(names)), np.float32)
    for i, found in enumerate(cast):
        votes[i, [place[m] for m in found]] = 1
    weights, bias = fit_linear(votes, label_model(votes, shares), shares)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.5) for every row.

    Null and empty texts have no marks and get the score of such a text. Repeated rows are all scored.
    """
    wanted = frozenset(model.weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.array([model.bias + sum(model.weights[m] for m in marks(t or "", wanted))
                             for t in batch["text"]], float)
            p = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p, "predicted": (p >= 0.5).astype(np.int32)})

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select("doc_id", text).mapInPandas(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels)).withColumn("held_out", held_out(F.col("doc_id")))
