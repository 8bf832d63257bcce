"""The corpus pipeline's stages on small tables. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closingbell.llm.common import stored
from closingbell.llm.mixing import mix_sources
from corpus_pipeline import first_exact_copy, first_near_copy, readable_language, weighted_mix


def test_rows_that_share_an_id(spark, documents):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(40)) for _ in range(12)]
    docs = documents(texts).unionByName(documents(texts))  # loaded twice
    docs = docs.unionByName(documents([texts[5], "a text of its own that no other row has"]))  # ids 0 and 1 once more
    for stage in (readable_language, first_exact_copy, first_near_copy):
        docs = stored(stage(spark, docs, ""), "stage")
    assert sorted(r.text for r in docs.collect()) == sorted([*texts, "a text of its own that no other row has"])
    mixed = [r.text for r in weighted_mix(spark, docs, "").collect()]
    assert sorted(mixed) == sorted([*texts, "a text of its own that no other row has"])


def test_documents_without_labels_stay(spark, documents):
    docs = documents(["some words", None, "12 !?", "", "more words"], langs=dict.fromkeys(range(5)))
    assert sorted((r.doc_id, r.lang) for r in readable_language(spark, docs, "").collect()) == [(0, None), (4, None)]


@pytest.fixture
def no_small_tables(spark):
    """Joins treat every table as large, unless the code says otherwise."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def places(docs):
    """The partition of each document."""
    return {r.doc_id: r.place for r in docs.select("doc_id", F.spark_partition_id().alias("place")).collect()}


def test_texts_stay_where_they_are_read(spark, documents, monkeypatch, no_small_tables):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(40)) for _ in range(40)]
    near = [f"{t} more" for t in texts[:5]]
    docs = stored(documents([*texts, *texts[:9], *near]).withColumn("row_key", F.col("doc_id")).repartition(4), "docs")
    before = places(docs)
    for stage, left in ((first_exact_copy, [*range(40), *range(49, 54)]), (first_near_copy, range(40))):
        assert places(stage(spark, docs, "")) == {i: before[i] for i in left}
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_MAX_KEYS", 0)  # too many keys to broadcast
    assert sorted(r.text for r in first_exact_copy(spark, docs, "").collect()) == sorted([*texts, *near])


def test_mix_keeps_columns_in_place(spark, documents, no_small_tables):
    texts = [f"{i} {'word ' * (i % 7)}" for i in range(60)]
    docs = stored(documents(texts, sources={i: "abc"[i % 3] for i in range(60)}).repartition(4), "docs")
    mixed = mix_sources(docs, docs_per_block=5, keep=["text", "key"])
    assert sorted(map(tuple, mixed.drop("text", "key").collect())) == sorted(map(tuple, mix_sources(docs, docs_per_block=5).collect()))
    assert {r.doc_id: r.text for r in mixed.collect()} == dict(enumerate(texts))
    before, after = places(docs), places(mixed)
    assert sum(before[i] == after[i] for i in before) >= 30  # only the blocks at the edge of a target move
