"""Collocations against plain counting. All texts are made up for the tests."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from closingbell.llm import phrases
from closingbell.llm.phrases import collocations


def expected(texts, langs, min_count, per_language):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for i, t in enumerate(texts):
        lang = langs.get(i, "en") or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (t or "").encode().lower().decode()):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, 5):
                counts[lang].update(tuple(w[k:k + n]) for k in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                best.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(best)[:per_language])]
    return sorted(rows)


@pytest.mark.parametrize("per_language,block", [(2000, 8_000_000), (7, 500)])
def test_collocations(documents, monkeypatch, per_language, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "SHARD_PHRASES", block)
    rng = random.Random(2)
    bits = ["new york city", "New\tYork", "as well as", "the", "a", "of the", "état d'âme", "x.y", "ha ha ha ha", "\x00 \x1c", "und so weiter", "rare%d"]
    texts = [None, "", " \t ", "...", "word", "very " * 9000]
    texts += ["".join(b.replace("%d", str(rng.random())) + rng.choice([" ", "  ", ", ", "\n", " "]) for b in rng.choices(bits, k=30)) for _ in range(80)]
    langs = {i: rng.choice(["en", "fr", None, "und"]) for i in range(6, len(texts))}
    got = sorted(tuple(r) for r in collocations(documents(texts, langs), 8, per_language).collect())
    assert got == expected(texts, langs, 8, per_language)
    assert len(got) > 15


def test_nothing_to_count(documents):
    assert collocations(documents([])).count() == 0
    assert collocations(documents([None, "", "too few words"])).count() == 0


def test_a_task_holds_few_blocks(spark, documents, monkeypatch):
    """However many blocks there are, and though Spark joins small partitions, they do not gather in one task."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1000)
    blocks = phrases.stored(phrases.word_blocks(documents([f"word{i} and more " * 20 for i in range(200)])), "blocks")
    n_bytes = blocks.agg(F.sum(F.octet_length("words"))).first()[0]
    known = spark.createDataFrame([(r.block, 2, b"x") for r in blocks.select("block").collect()], "block long, part int, bits binary")
    for marks in (None, known):
        tasks = phrases.marked_blocks(blocks, marks, n_bytes).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == blocks.count() > 50
        assert max(r["count"] for r in tasks) <= 15
