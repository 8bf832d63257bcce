"""The manifest against a plain Merkle tree. All texts are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from closingbell.llm.manifest import build_manifest, fold, leaf_digest, tamper_check

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, place string, width string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def proofs(leaves, fanout):
    """The top of a tree, and for each leaf its siblings level by level."""
    found, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, k in enumerate(at):
            found[i].append((nodes[k - k % fanout:k], nodes[k + 1:k - k % fanout + fanout]))
        nodes = [h(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
        at = [k // fanout for k in at]
    return nodes[0], found


def expected(rows, fanout):
    sources = {}
    for r in rows:
        sources.setdefault(r[3], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        members = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[s] = members, *proofs([leaf(*r) for r in members], fanout)
    root, upper = proofs([trees[s][1] for s in names], fanout)
    return root, [(r, trees[s][1], trees[s][2][i] + upper[k]) for k, s in enumerate(names) for i, r in enumerate(trees[s][0])]


@pytest.fixture(scope="module")
def rows():
    out = [(i, f"line {i}\nnext" if i % 3 else f"plain {i}", "en", "big", i) for i in range(58)]
    out += [(100, "alone", None, "lone", None), (101, None, "fr", None, 3), (102, "é\n", "de", None, 1), (103, "", "de", "Z", 0),
            (7, "other text, same id", "en", "big", 1), (7, "line 7\nnext", "en", "big", 7), (None, "no id\n", "en", "big", 6)]
    return out + [(200 + i, "x" * (5000 * i), "en", f"s{i}", 5) for i in range(5)]


@pytest.mark.parametrize("fanout", [2, 3, 4])
def test_every_document_leads_to_the_root(spark, rows, fanout):
    docs = spark.createDataFrame([r + ("x", "y") for r in rows], COLUMNS)
    built = build_manifest(docs.select("doc_id", "source", leaf_digest().alias("leaf")), fanout)
    root, want = expected(rows, fanout)
    got = built.select("doc_id", F.hex("leaf"), F.hex("subroot"), F.hex("root"), F.hex(fold(F.col("leaf"), F.col("path"))),
                       F.transform("path", lambda p: F.hex(F.concat(p["before"], p["after"])))).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted([(r[0], r[1].lower(), r[2].lower(), [x.lower() for x in r[5]]) for r in got], key=key) == \
        sorted([(r[0], leaf(*r), top, ["".join(a + b) for a, b in path]) for r, top, path in want], key=key)
    assert {r[3].lower() for r in got} == {root} == {r[4].lower() for r in got}


def test_missing_line_breaks_are_noticed(spark, rows, scratch):
    spark.createDataFrame([r + ("x", "y") for r in rows], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    root, want = expected(rows, 3)
    expect = []
    for r, top, path in want:
        cut = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0
        node = leaf(r[0], r[1].replace("\n", "") if cut and r[1] else r[1], *r[2:])
        for a, b in path:
            node = h(*a, node, *b)
        expect.append((r[0], leaf(*r), top, root, h(*[x for a, b in path for x in a + b]), node, node == root))
    key = lambda r: tuple(str(x) for x in r)
    got = [tuple(r) for r in tamper_check(spark, scratch).collect()]
    assert sorted(got, key=key) == sorted(expect, key=key)
    assert 0 < sum(r[-1] for r in got) < len(got)


def test_one_document_and_none(spark, documents):
    one = build_manifest(documents(["only"]).select("doc_id", "source", leaf_digest().alias("leaf"))).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
    assert build_manifest(documents([]).select("doc_id", "source", leaf_digest().alias("leaf"))).count() == 0
