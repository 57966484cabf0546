"""Classes of near copies against a comparison of all pairs."""

import random

import numpy as np
import pytest

from citylens.llm import hyperminhash
from citylens.llm.hyperminhash import estimate, near_copy_classes, registers
from citylens.llm.text import mix

draw = random.Random(11)
WORDS = [f"w{n}" for n in range(5000)]


def prose(count):
    return [draw.choice(WORDS) for _ in range(count)]


def variants(base, copies, changes):
    out = []
    for _ in range(copies):
        text = list(base)
        for _ in range(draw.randrange(changes + 1)):
            text[draw.randrange(len(text))] = draw.choice(WORDS)
        out.append(" ".join(text))
    return out


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def classes(texts):
    sets = {n: shingles(t) for n, t in texts.items()}
    root = {n: n for n in sets}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for n in sets:
        for m in sets:
            both = len(sets[n] & sets[m])
            if m < n and both and 100 * both >= 85 * len(sets[n] | sets[m]):
                a, b = sorted((top(n), top(m)))
                root[b] = a
    return {n: (len(sets[n]), top(n), top(n) == n) for n in sets}


@pytest.fixture(scope="module")
def texts():
    made = [" ".join(prose(80)) for _ in range(60)]
    for length in (7, 11, 12, 20, 60, 200, 800):
        base = prose(length)
        made += variants(base, 25, max(1, length // 30)) + [" ".join(base + prose(1))] * 3
    shared = prose(60)
    made += [" ".join(shared + prose(40)) for _ in range(60)]
    draw.shuffle(made)
    odd = [None, "", " \t\n", "one two", "One  two", "one two three", " ".join(prose(30000)), "漢" * 3000, "漢" * 3000, "x" * 9000 + "y"]
    return dict(enumerate(odd + made))


@pytest.mark.parametrize("sides", [(512, 4096), (7, 20)])
def test_every_link_counts(spark, texts, sides, monkeypatch):
    monkeypatch.setattr(hyperminhash, "LEFT", sides[0])
    monkeypatch.setattr(hyperminhash, "RIGHT", sides[1])
    docs = spark.createDataFrame([(n, t, "old", 0) for n, t in texts.items()], "doc_id long, text string, node string, component_id int").repartition(5)
    assert {r[0]: tuple(r)[1:] for r in near_copy_classes(docs).collect()} == classes(texts)


def test_rows_without_or_with_equal_ids(spark):
    text = " ".join(prose(50))
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (None, "alone here"), (4, "other words")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0, r["kept"]) for r in near_copy_classes(rows).collect())
    assert got == [(0, 1, 0, True), (0, 46, 4, False), (4, 1, 4, True), (4, 46, 4, True), (4, 46, 4, True), (9, 46, 4, False)]


def test_no_documents(spark):
    assert near_copy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [8, 60, 5000])
def test_registers_estimate_similarity(size):
    tokens = mix(np.arange(200 * size, dtype=np.uint64)).reshape(200, size)
    shared = size * 3 // 4
    other = np.concatenate([tokens[:, :shared], mix(tokens[:, shared:])], 1)
    pairs = [registers([np.sort(a), np.sort(b)]) for a, b in zip(tokens, other)]
    found = [estimate(p[:1], p[1:], (np.array([size]), np.array([size])))[0, 0] for p in pairs]
    assert abs(np.mean(found) - shared / (2 * size - shared)) < 0.02
