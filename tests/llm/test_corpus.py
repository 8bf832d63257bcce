"""Mixing, packing, archives, search and classifiers on small rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from closingbell.llm import licences
from closingbell.llm.language import learn_languages, predict_language
from closingbell.llm.licences import TEMPLATES, scan_licences
from closingbell.llm.mixing import mix_sources
from closingbell.llm.packing import pack_documents
from closingbell.llm.toxicity import learn_toxicity, score_toxicity
from closingbell.llm.vector_topk import integer_vectors, top_k
from closingbell.llm.warc import archive_pages, read_records, record_bytes


def test_mix_meets_its_targets(documents):
    rng = random.Random(1)
    texts = [None, "", " "] + ["w " * rng.randrange(1, 60) for _ in range(300)]
    sources = {i: rng.choice(["a", "b", "c", "c", "c", None]) for i in range(len(texts))}
    docs = documents(texts, sources=sources)
    rows = mix_sources(docs, shards=4, docs_per_block=10).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs, shards=4, docs_per_block=10).collect()))
    assert all(r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size for r in rows)
    assert all(len(r.shards) == (math.ceil(r.taken / r.size) if r.size else 0) for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    draws = collections.Counter(x for r in rows for x in r.shards)
    assert set(draws) == {0, 1, 2, 3}


def test_packing_keeps_every_word(documents):
    sizes = [0, 1, 5, 8, 9, 20, 33] + [random.Random(2).randrange(1, 16) for _ in range(200)]
    rows = pack_documents(documents([None] + ["w " * n for n in sizes[1:]]), lengths=(8, 16), group_docs=50).collect()
    pieces, bins = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_word, r.n_words))
        bins[r.sequence_id, r.sequence_length].append((r.offset, r.n_words))
    for i, n in enumerate(sizes):
        at = 0
        for first, count in sorted(pieces[i]):
            assert first == at
            at += count
        assert at == n
    assert len(bins) == len({b for b, _ in bins})
    for (_, length), parts in bins.items():
        used = 0
        for offset, count in sorted(parts):
            assert offset == used
            used += count
        assert used <= length and (length == 8 or used > 8)


def test_packing_opens_the_length_that_its_pieces_fill(documents):
    """Two pieces of 1,400 words leave a third of 4,096 empty; one of them nearly fills 1,500."""
    def share(sizes, lengths):
        rows = pack_documents(documents(["w " * n for n in sizes]), lengths=lengths).collect()
        return sum(sizes) / sum({r.sequence_id: r.sequence_length for r in rows}.values())
    assert share([1400] * 200, (1500, 4096)) > 0.9
    assert share([1360] * 200, (1500, 4096)) > 0.98  # three of these fill the longer one
    assert share([1400] * 60 + [1290] * 60, (1500, 4096)) > 0.9


def test_archive_round_trip(spark, scratch):
    html = ["<p>same</p>" * 20, None, "", "short", "short", "<p>same</p>" * 20, "WARC/1.1\r\n\r\nWARC-Type: revisit\r\n" * 9, "é" * 60]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: odd" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    archive_pages(pages, scratch)
    records = read_records(spark, scratch)
    for r in records.collect():
        payload = (html[r.page_id] or "").encode()
        assert bytes(r.payload) == payload and r.verified and r.payload_bytes == len(payload)
        assert r.refers_to == (0 if r.page_id == 5 else None)
    for r in record_bytes(records).collect():
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        block = rest[:int(fields[b"Content-Length"])]
        assert rest == block + b"\r\n\r\n"
        payload = (html[r.page_id] or "").encode()
        assert fields[b"WARC-Type"] == (b"revisit" if r.page_id == 5 else b"response")
        assert block == (b"" if r.page_id == 5 else payload)
        assert fields[b"WARC-Payload-Digest"] == b"sha256:" + hashlib.sha256(payload).hexdigest().encode()


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(80)] + [[0.5] * 6] * 30
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    whole = integer_vectors(rows)
    got = [tuple(r) for r in top_k(whole, whole.filter("vec_id % 10 = 0"), k=5, block_rows=16).collect()]
    v = {r.vec_id: r.v for r in whole.collect()}
    assert set(v) == set(range(len(vectors)))
    want = []
    for q in range(0, len(vectors), 10):
        best = sorted((-sum(a * b for a, b in zip(v[q], v[i])), i) for i in v if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(got) == want
    two = whole.filter("vec_id < 2")
    assert top_k(two, two, k=5).count() == 2
    assert top_k(two.limit(0), two.limit(0), k=5).count() == 0


@pytest.mark.parametrize("largest", [1, 40_000, 1_000_000_000])
def test_search_with_negative_tied_and_large_scores(spark, largest):
    """Integer vectors given as they are, in several turns of queries; the largest products pass 2**53."""
    rng = random.Random(largest)
    v = [[rng.choice((-largest, 0, largest, largest - 1)) for _ in range(5)] for _ in range(90)]
    v += [[-largest] * 5, [largest] * 5, [3], [-4]]  # the two short ones meet only each other
    rows = spark.createDataFrame(list(enumerate(v)), "vec_id long, v array<long>")
    got = top_k(rows, rows.filter("vec_id % 6 = 0 or vec_id > 89"), k=4, block_rows=16, turn_bytes=400)
    want = []
    for q in [i for i in range(len(v)) if i % 6 == 0 or i > 89]:
        best = sorted((-sum(a * b for a, b in zip(v[q], x)), i) for i, x in enumerate(v) if i != q and len(x) == len(v[q]))[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_language_of_unseen_texts(documents):
    rng = random.Random(4)
    stock = {"aa": ["bado", "kelu", "mira"], "bb": ["stroff", "grinz", "pfelt"]}
    langs = {i: ("aa", "bb")[i % 2] for i in range(80)}
    texts = [" ".join(rng.choices(stock[langs[i]], k=12)) for i in range(80)]
    model = learn_languages(documents(texts[:60] + [None], langs=langs | {60: None}))
    asked = documents(texts + [None, "", "123 !?", "bado " * 50_000], langs=langs)
    got = {r.doc_id: r for r in predict_language(asked, model).collect()}
    assert all(got[i].lang_pred == langs[i] for i in range(80))
    assert [got[i].lang_pred for i in range(80, 84)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = learn_languages(documents([]))
    assert {r.lang_pred for r in predict_language(documents(texts[:3]), nothing).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, documents):
    rng = random.Random(6)
    plain = [f"w{i}" for i in range(200)]
    # Invented insults: a fixed beginning with changing ends, and two fixed words.
    rude = lambda: rng.choice(["grobnik", "snarfle", f"vexo{rng.randrange(99)}"])
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [" ".join(rng.choices(plain, k=30) + ([rude(), rude()] if t else [])) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(300, None)], "doc_id long, toxic int")
    docs = documents(texts + [None, ""])
    got = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all(got[i].predicted == int(toxic[i]) for i in range(300, 400))
    assert got[400].predicted == got[401].predicted == 0
    none = learn_toxicity(docs, labels.limit(0))
    assert {r.predicted for r in score_toxicity(docs, none).collect()} == {0}


def test_rare_toxic_texts_are_learned(spark, documents):
    rng = random.Random(7)
    plain, n, every = [f"w{i}" for i in range(200)], 30_000, 2_000
    # One text in 2,000 holds invented insults; the others are plain.
    texts = [" ".join(rng.choices(plain, k=8) + (["grobnik", "snarfle"] if i % every == 0 else [])) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % every == 0)) for i in range(n) if i % 3 or i % every], "doc_id long, toxic int")
    docs = documents(texts)
    got = score_toxicity(docs, learn_toxicity(docs, labels, docs_per_label=1_000)).filter("predicted = 1")
    assert {r.doc_id for r in got.collect()} == set(range(0, n, every))


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain words"), ("a/b/y.txt", None),
             ("a/b/z.txt", "some text\nLicensed under the Apache License, Version 2.0.\nmore"), ("c/w.txt", "the public version of the work"),
             (None, ""), ("a/x.txt", "plain words")]
    rows = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r.path: (r.licence, r.found_in, r.licence_path) for r in rows}
    assert len(rows) == len(files)
    assert got["a/LICENSE"] == ("MIT", "licence_file", "a/LICENSE")
    assert got["a/x.txt"] == got["a/b/y.txt"] == ("MIT", "inherited", "a/LICENSE")
    assert got["a/b/z.txt"] == ("Apache-2.0", "header", "a/b/z.txt")
    assert got["c/w.txt"] == got[None] == (None, None, None)


def test_common_words_beside_a_notice_weigh_little(spark):
    files = [(f"{i}.txt", f"it was day {i}") for i in range(300)] + [("x.txt", "It was released under the MIT License.")]
    rows = scan_licences(spark.createDataFrame(files, "path string, text string")).filter("licence is not null").collect()
    assert [(r.path, r.licence) for r in rows] == [("x.txt", "MIT")]
    assert rows[0].similarity > 0.95


def test_terms_of_licences(spark):
    texts = {"a.b c-d": ["a.b", "c-d"], ".a-": ["a"], "a..b.-c": ["a", "b", "c"], "a. b\n-c.\n": ["a", "b", "c"], "Été v2.0, (x)": ["t", "v2.0", "x"], "-": [], "": []}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licences._terms(F.col("text")).alias("terms")).collect()
    assert {r.text: r.terms for r in rows} == texts
    assert {t: [x for x in re.split(licences._BETWEEN, t.lower()) if x] for t in texts} == texts


def test_letters_are_passed_over_at_once():
    """The pattern between terms begins with one class, not with alternatives that are each tried at every letter."""
    first = re._parser.parse(licences._BETWEEN)[0]
    assert str(first[0]) == "IN"


def test_licence_texts_and_wrapped_headers(spark):
    full = {name: text for name, text in TEMPLATES if len(text) > 1000}
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Body\n\n{text}") for name, text in full.items()]
    files += [(f"{name}/src/a.txt", "plain words") for name in full]
    # Made-up source files with the usual headers.
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    files += [("x/hash.py", "import a\n# " + "\n# ".join(gpl) + "\nrun(a)\n" * 30), ("x/star.c", "/*\n" + "\n".join(gpl) + "\n*/\n" + "int a;\n" * 30),
              ("x/mit.js", "// " + full["MIT"].replace("\n", "\n// ") + "\nlet a = 1;\n" * 30), ("x/wrapped.md", "Released under the\nMIT License.\nIt counts birds.")]
    files += [(f"y/{i}.txt", f"the number {i} is under a tree, and this is the work of version {i}") for i in range(200)]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(full) == 11
    assert {name: (got[f"{name}/LICENSE"], got[f"{name}/src/a.txt"]) for name in full} == {name: (name, name) for name in full}
    assert (got["x/hash.py"], got["x/star.c"], got["x/mit.js"], got["x/wrapped.md"]) == ("GPL-3.0-or-later", "GPL-3.0-or-later", "MIT", "MIT")
    assert not any(v for p, v in got.items() if p.startswith("y/"))


def test_archive_of_repeated_page_ids(spark, scratch):
    a, b, c = "a" * 200, "b" * 200, "c" * 200
    pages = [(1, a), (1, a), (1, b), (0, b), (None, c), (None, c), (2, "short"), (2, "short")]
    archive_pages(spark.createDataFrame([(i, "http://x", h) for i, h in pages], "page_id long, url string, html string"), scratch)
    got = [(r.page_id, bytes(r.payload).decode()) for r in read_records(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(pages, key=str)
    assert spark.read.parquet(f"{scratch}/payloads").count() == 4
