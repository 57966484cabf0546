"""Corpus operations on small made-up texts, against plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.llm import mixing, nearest
from citylens.llm.decontamination import find_overlaps
from citylens.llm.jaccard_join import near_duplicate_classes, records
from citylens.llm.mixing import mix_sources, pivotal
from citylens.llm.nearest import nearest_vectors
from citylens.llm.sharding import assign_shards
from citylens.llm.substring_dedup import remove_repeated_windows
from citylens.llm.token_counts import count_tokens
from citylens.llm.toxicity import score_toxicity
from citylens.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, shard string, size string"
draw = random.Random(5)
WORDS = [f"w{n}" for n in range(4000)]


def prose(count):
    return [draw.choice(WORDS) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(200), prose(70)
    rows = {n: " ".join(prose(120)) for n in range(20)}
    for n in range(20, 40):
        copy = list(base)
        for _ in range(n % 7):
            copy[draw.randrange(200)] = draw.choice(WORDS)
        rows[n] = "\n".join(" ".join(copy[k:k + 20]) for k in range(0, 200, 20))
    rows |= {n: " ".join(prose(30) + passage + prose(n)) for n in range(40, 50)}
    return rows | {50: None, 51: "", 52: " \t\n", 53: "one two", 54: "One  two", 55: "é x ü", 56: " ".join(prose(30000)), 57: rows[3]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "ab"[k % 2] if k % 5 else None, "old", None) for k, v in texts.items()], SCHEMA).repartition(5)


def words(text):
    return (text or "").encode().split()


def shingles(text):
    w = [x.lower() for x in words(text)]
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def similar(a, b):
    both = len(a & b)
    return both and 100 * both >= 75 * (len(a) + len(b) - both)


def test_repeated_windows(docs, texts):
    first = {}
    for n, text in sorted(texts.items()):
        w = words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), n)
    for row in remove_repeated_windows(docs).collect():
        w = words(texts[row["doc_id"]])
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < row["doc_id"] for j in range(k, k + 50)}
        assert row["text"].encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert {j for s in row["removed"] for j in range(s["start"], s["end"])} == gone


def test_near_duplicate_classes(docs, texts):
    sets = {n: shingles(t) for n, t in texts.items()}
    root = {n: n for n in sets}
    for _ in sets:
        root = {n: min(root[m] for m in sets if m == n or similar(sets[n], sets[m])) for n in sets}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_classes(docs).collect()}
    assert got == {n: (len(sets[n]), root[n]) for n in sets}


def test_near_copies_of_short_texts_in_large_groups(spark):
    """Short texts that hundreds of documents hold, each with a word appended in as many others."""
    variants = []
    for count in (8, 12, 16, 20, 23):
        text = prose(count)
        variants += [text, text + prose(1)]
    sets = [shingles(" ".join(v)) for v in variants]
    first = [min(m for m in range(len(sets)) if similar(sets[n], sets[m])) for n in range(len(sets))]
    assert first == [0, 0, 2, 2, 4, 4, 6, 6, 8, 8]
    rows = [(n, " ".join(variants[n % len(variants)])) for n in range(300 * len(variants))]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {n: first[n % len(variants)] for n, _ in rows}


def test_similar_texts_take_less_room_than_the_hashes_of_their_words(spark):
    texts = [" ".join(prose(400)) for _ in range(20)]
    table = spark.createDataFrame([(n, f"{texts[n // 2]} {n}") for n in range(40)], "doc_id long, text string")
    rows = records(table, 5, 75)
    sizes = [r["size"] for r in rows.where("prefix is not null").select(F.octet_length(rows.columns[-1]).alias("size")).collect()]
    assert len(sizes) == 40 and max(sizes) < 4 * 400


def test_nearest_vectors(spark):
    some = np.random.default_rng(3).normal(size=(300, 8)).round(2)
    some[100:200] = some[7]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(some)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = (some[:, None] * some).sum(2)
    assert got == {q: sorted((n for n in range(300) if n != q), key=lambda n: (-scores[q, n], n))[:5] for q in range(0, 300, 20)}


def test_nearest_vectors_in_many_blocks_and_query_sets(spark, monkeypatch):
    for name, size in {"QUERIES": 20, "PARTS": 3, "BLOCK_QUERIES": 8, "BLOCK_VECTORS": 32}.items():
        monkeypatch.setattr(nearest, name, size)
    some = np.random.default_rng(4).normal(size=(900, 6)).round(1).astype(np.float32)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(some)], "vec_id long, embedding array<float>")
    scores = (some[:, None].astype(np.float64) * some).sum(2)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).collect()}
    for q in range(0, 900, 20):
        best = sorted((n for n in range(900) if n != q), key=lambda n: (-scores[q, n], n))[:5]
        assert [got[q, r] for r in range(1, 6)] == [(n, pytest.approx(scores[q, n])) for n in best]


def test_shards_are_gapless_and_stable(docs, texts):
    old, new = ({r["doc_id"]: r for r in assign_shards(docs, (1.0,) * n).collect()} for n in (4, 5))
    assert all(new[d]["shard"] in (old[d]["shard"], 4) for d in texts)
    for shard in range(4):
        slots = sorted(r["slot"] for r in old.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs.drop("size")).collect()
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(words(texts[r["doc_id"]])) and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert len(rows) == len(texts) and sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)


@pytest.mark.parametrize("group", [4096, 8])
def test_mix_of_uneven_sizes_and_clashing_columns(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    rows = [(n % 400 if n % 5 else None, "abc"[n % 3] if n % 11 else None, [3, 40, 500][n % 7 % 3] + n % 4, n, "x") for n in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, group long, home string").withColumns(
        {c: F.lit("own") for c in ("row", "draw", "part", "extra", "late", "whole", "place", "taken", "target")})
    got = mix_sources(table).collect()
    assert sorted(r["group"] for r in got) == list(range(900)) and {(r["home"], r["row"], r["draw"], r["late"]) for r in got} == {("x", "own", "own", "own")}
    taken = Counter()
    for r in got:
        taken[r["source"], r["target"]] += r["copies"] * r["size"]
    assert len(taken) == 4 and all(abs(words_taken - target) <= (5 if group > 8 else 252) for (_, target), words_taken in taken.items())
    key = lambda r: (r["doc_id"] or -1, r["source"] or "", r["size"], r["copies"])
    assert sorted(map(key, got)) == sorted(map(key, mix_sources(table.repartition(5)).collect()))


def test_rounding_keeps_the_sum():
    rng = np.random.default_rng(1)
    part, size = rng.random(1001), rng.integers(1, 500, 1001).astype(float)
    out, left = pivotal(part, size, rng.integers(0, 1 << 62, 1001).astype(np.uint64))
    assert (out * size).sum() == pytest.approx((part * size).sum())
    assert all(v < 1e-9 or v > 1 - 1e-9 for n, v in enumerate(out) if n != left)


def test_overlaps_survive_replaced_words(spark):
    item = prose(40)
    changed = [w if k % 13 else "other" for k, w in enumerate(item)]
    docs = [(1, " ".join(prose(30) + item + prose(9))), (2, " ".join(changed)), (3, " ".join(prose(300))), (4, None), (5, " ".join(item[:10]))]
    bench = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got == {(1, 9), (2, 9)}


def test_short_benchmark_items_are_found(spark):
    items = {n: prose(n) for n in range(3, 13)}
    docs = [(n, " ".join(prose(50) + item + prose(50)).upper()) for n, item in items.items()]
    docs += [(100 * n + k, " ".join(prose(9) + items[n][:k] + ["other"] + items[n][k + 1:])) for n in (8, 9) for k in range(n)]
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["matched"] for r in find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got == {(n, n): n for n in range(5, 13)} | {(100 * n + k, n): n - 1 for n in (8, 9) for k in range(n)}


def test_toxic_words_are_found_in_held_out_texts(spark):
    made = []
    for n in range(600):
        text = prose(60)
        if n % 4 == 0:  # the insult is made up for the test
            text[10:10], text[40:40] = ["Zorgle!"], ["zorgle"]
        made.append((n, " ".join(text), int(n % 4 == 0)))
    table = spark.createDataFrame([*made, (900, None, None)], "doc_id long, text string, toxic int")
    rows = {r["doc_id"]: r for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert all((rows[n]["toxicity"] >= 0.7) == bool(toxic) for n, _, toxic in made) and rows[900]["toxicity"] < 0.7
    assert {rows[0]["text"][s["start"]:s["end"]] for s in rows[0]["toxic_spans"]} == {"Zorgle!", "zorgle"}


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(n, f"http://x/{n}", None if n % 9 == 0 else f"<p>é {n % 40}\r\n\r\n</p>") for n in range(200)], "page_id long, url string, html string")
    digests = []
    for run in ("a", "b"):
        manifest = write_archives(pages.repartition(3 if run == "a" else 5), str(tmp_path / run), shard_bytes=900, file_bytes=3000)
        digests.append({(r["file"], r["sha256"]) for r in manifest.collect()})
    assert digests[0] == digests[1] and len(digests[0]) > 3
    first = {}
    for r in sorted(read_archives(manifest, str(tmp_path / "b")).collect(), key=lambda r: r["page_id"]):
        text = b"" if r["page_id"] % 9 == 0 else f"<p>é {r['page_id'] % 40}\r\n\r\n</p>".encode()
        home = first.setdefault(hashlib.sha1(text).digest(), r["page_id"])
        assert (r["payload_bytes"], r["refers_to"]) == (len(text), None if home == r["page_id"] else home)


def test_archives_tell_rows_with_one_id_apart(spark, tmp_path):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "a"), (3, "b"), (None, "a"), (None, None), (4, "")]
    manifest = write_archives(spark.createDataFrame([(n, None, h) for n, h in rows], "page_id long, url string, html string"), str(tmp_path / "w"))
    got = [(r["page_id"] or 0, r["payload_bytes"], r["refers_to"] or 0) for r in read_archives(manifest, str(tmp_path / "w")).collect()]
    assert sorted(got) == [(0, 0, 0), (0, 1, 0), (1, 1, 0), (2, 1, 0), (2, 1, 1), (2, 1, 1), (3, 1, 2), (4, 0, 0)]


def test_token_counts_across_blocks(spark, tmp_path):
    streams = {"a.bin": [5, 6, 0, 0, 7, 8, 9, 1, 2, 3, 4, 5, 6, 0, 3], "b.bin": [0], "c.bin": []}
    for name, ids in streams.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    got = sorted(tuple(r) for r in count_tokens(spark, str(tmp_path), 0, block_bytes=6).collect())
    assert got == [("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 9, True), ("a.bin", 3, 14, 1, False), ("b.bin", 0, 0, 0, True)]


@pytest.mark.parametrize("job", [remove_repeated_windows, near_duplicate_classes, assign_shards, lambda d: mix_sources(d.drop("size"))])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0
