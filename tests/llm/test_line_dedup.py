"""Removal of shared lines against brute force, with documents coming and going. All texts are made up for the tests."""

import collections
import random

import numpy as np
import pytest

from closingbell.llm.cuckoo import CuckooFilter
from closingbell.llm.line_dedup import add_documents, drop_shared_lines, remove_documents


def key(line):
    return line.strip(" \t\n\v\f\r").encode().lower().decode()


def expected(texts, ids=None):
    """What is left of the documents ``ids`` if only they exist."""
    ids = range(len(texts)) if ids is None else ids
    holders = collections.defaultdict(set)
    for i in ids:
        for line in (texts[i] or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {}
    for i in ids:
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def result(docs, index):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_shared_lines(docs, index).collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pool = [f"a line that number {k} shares with others" for k in range(12)] + ["exactly twenty chars", "only nineteen chars",
            "é" * 20, "é" * 19, "Subscribe to our newsletter today"]
    odd = [None, "", "\n\n", "  Subscribe to OUR newsletter today\t\r\nx", "Subscribe to our newsletter today\x0b",
           "\n".join(["Subscribe to our newsletter today"] * 3), "long " * 20000]
    return odd + ["\n".join([rng.choice(pool) for _ in range(rng.randrange(6))] + [f"a line of document {i} alone {rng.random()}"])
                  for i in range(60)]


def test_shared_lines_go(documents, texts):
    docs = documents(texts)
    assert result(docs, add_documents(docs)) == expected(texts)


def test_documents_come_and_go(documents, texts):
    """Two batches give what one gives; without the second, the index answers as it did before."""
    docs = documents(texts)
    first, second = docs.filter("doc_id < 30"), docs.filter("doc_id >= 30")
    index = add_documents(first)
    assert result(first, index) == expected(texts, range(30))
    both = add_documents(second, index)
    assert result(docs, both) == expected(texts)
    back = remove_documents(both, second.select("doc_id"))
    assert result(first, back) == expected(texts, range(30))
    again = add_documents(second, back)
    assert result(docs, again) == expected(texts)


def test_empty_table_and_repeated_ids(spark, documents):
    assert drop_shared_lines(documents([]), add_documents(documents([]))).count() == 0
    line = "the same line stands in all of these rows"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_dropped) for r in drop_shared_lines(docs, add_documents(docs)).collect())
    assert got == [("1", 1), ("1", 1), ("2", 0), ("None", 1)]


def test_filter_finds_members_until_they_leave():
    h = np.random.default_rng(1).integers(-2**63, 2**63, 60_000)
    ours, others = h[:30_000], h[30_000:]
    f = CuckooFilter.room_for(len(ours))
    assert f.add(ours[:20_000]) and f.add(ours[20_000:])
    f = CuckooFilter.read(f.cells.tobytes())
    assert f.contains(ours).all() and f.contains(others).mean() < 0.001
    f.remove(ours[:15_000])
    assert f.contains(ours[15_000:]).all() and f.contains(ours[:15_000]).mean() < 0.001
    before = f.cells.copy()
    assert not f.add(np.arange(np.count_nonzero(f.cells == 0))) and (f.cells == before).all()
