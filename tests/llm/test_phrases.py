"""Phrases against a plain count of all of them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from citylens.llm import phrases
from citylens.llm.phrases import Summary, mine_phrases


def expected(rows, least, top, longest=5):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    count[lang, tuple(words[i:i + k])] += 1
    often = {key: n for key, n in count.items() if n >= least}
    hidden = set()
    for (lang, words), n in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if n >= often[lang, words[i:i + size]]:
                    hidden.add((lang, words[i:i + size]))
    out = []
    for (lang, words), a in often.items():
        if len(words) > 1 and (lang, words) not in hidden:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, seen = set(), Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.add((lang, seen[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [f"w{n}" for n in range(300)] + ["É", "ß", "漢字", "It's", "(x)", "\xa0"]
    fixed = ["New York City hall", "as soon as possible", "w1 w2", "of the", "w1 w1 w1"]
    text = lambda: "".join(draw.choice([*fixed, draw.choice(words), draw.choice(words)]) + draw.choice("      \t\n.,;:!?\r") for _ in range(draw.randrange(400)))
    made = [(draw.choice(["en", "en", "fr", None]), text()) for _ in range(120)]
    return made + [("en", None), ("en", ""), ("de", " . "), ("fr", "x" * 9000), ("en", "a b " * 20000), ("en", made[0][1]), ("en", made[0][1])]


def mined(spark, rows, **limits):
    table = spark.createDataFrame([(n // 2, lang, text, 7) for n, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, rank int")
    return {tuple(r) for r in mine_phrases(table.repartition(3), **limits).collect()}


def test_phrases_are_counted_and_ranked(spark, rows):
    want = expected(rows, 12, 40)
    assert len(want) > 60 and mined(spark, rows, least=12, top=40) == want


def test_many_chunks_and_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 20000)
    monkeypatch.setattr(phrases, "PART_MASS", 30000)
    assert mined(spark, rows, least=9, top=30) == expected(rows, 9, 30)


def test_no_documents(spark):
    assert not mined(spark, [(None, None)])
    assert mine_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_summaries_keep_every_frequent_code():
    rng = np.random.default_rng(1)
    codes = np.concatenate([rng.integers(0, 50000, 200000), np.repeat(np.arange(60000, 60040), 150)]).astype(np.uint32)
    rng.shuffle(codes)
    summary, exact = Summary(len(codes) // 100 + 1), np.bincount(codes)
    for part in np.array_split(codes, 37):
        summary.merge(part, np.ones(len(part), np.int64))
    assert summary.error < 100 and len(summary.codes) <= summary.capacity
    assert set(np.flatnonzero(exact >= 100)) <= set(summary.reaching(100).tolist())
    assert (summary.counts <= exact[summary.codes]).all() and (summary.counts + summary.error >= exact[summary.codes]).all()
