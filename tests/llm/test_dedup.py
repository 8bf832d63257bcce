"""Exact, near and span-level deduplication against brute force. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest

from closingbell.llm import near_dedup
from closingbell.llm.exact_dedup import exact_duplicates
from closingbell.llm.near_dedup import near_duplicates
from closingbell.llm.repeated_spans import remove_repeats


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, n) for n in (3, 5, 30, 80, 200, 600, 120, 90)]
    out = [None, "", "   ", "one", "one two\tthree", "ONE two\nthree", "Ünï cödé"]
    out += [" ".join(b) for b in base] + [" ".join(b) for b in base[2:5]]
    for b in base[2:]:  # near copies, some just above and some just below the similarity
        for edits in (1, 2, 4, 8):
            c = list(b)
            for _ in range(edits):
                c[rng.randrange(len(c))] = "changed"
            out.append("  ".join(c))
    passage = " ".join(words(rng, 90))
    out += [" ".join(words(rng, 20)) + " " + passage + " " + " ".join(words(rng, 20)) for _ in range(12)]
    out += ["repeat this line. " * 60, "xy" * 300]
    return out


def test_exact_copies(documents, texts):
    got = {r.doc_id: r for r in exact_duplicates(documents(texts)).collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        group = [j for j, u in enumerate(normal) if u == t]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), i == group[0])
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def near_groups(texts):
    """Set size and component of every text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(texts)).collect()}
    assert got == near_groups(texts)


@pytest.mark.parametrize("copies", [80, 320])
def test_compared_pairs_follow_the_number_of_near_copies(documents, monkeypatch, copies):
    """Edited copies of one text lie about as far apart as a link allows, so most pairs just miss it. How many
    others a copy is compared with depends on its own words, not on the number of copies."""
    rng = random.Random(copies)
    base = words(rng, 400)
    texts = []
    for i in range(copies):
        copy = list(base)
        for at in rng.sample(range(400), 5):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    compared = []
    verify = near_dedup._verify
    monkeypatch.setattr(near_dedup, "_verify", lambda pairs, docs: compared.append(pairs.count()) or verify(pairs, docs))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(texts)).collect()}
    assert got == near_groups(texts)
    assert sum(compared) <= 20 * copies


@pytest.mark.parametrize("max_segments", [2000, 2])
def test_repeated_spans(documents, texts, max_segments):
    """The small limit sends nearly all anchors down the path for crowded ones."""
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    got = {r.doc_id: r for r in remove_repeats(documents(texts), max_segments=max_segments).collect()}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        left = bytes(x for x, g in zip(b, gone) if not g)
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(r.kept) == left and r.kept_sha256 == hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeats])
def test_empty_table(documents, operator):
    assert operator(documents([])).count() == 0
