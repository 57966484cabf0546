"""Reordered texts against a plain version that cuts lists of units."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from citylens.llm.fill_in_middle import fill_in_middle, reordered_documents, restored


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    made = ["".join(draw.choice("abcXYZ  \n.é漢😀<>PSM") for _ in range(draw.randrange(0, 900))) for _ in range(400)]
    odd = [None, "", "a", "é", "a" * 5000, "漢" * 3000, "word " * 40000, "x<P>y", "<<S", "M>" * 300, "😀", "\n"]
    return [(n, t) for n, t in enumerate(odd + made)] + [(None, "no id here"), (3, "an id again"), (3, "an id again")]


def test_texts_are_cut_at_units(spark, texts):
    docs = spark.createDataFrame([(n, t, "old", 1) for n, t in texts], "doc_id long, text string, output string, n int").repartition(3)
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, str(r[1:]))
    assert sorted(map(tuple, rows), key=key) == sorted(((n, *expected(n, t), t or "") for n, t in texts), key=key)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_digests_of_documents(spark, texts, tmp_path):
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {(n, sha(t or ""), sha(expected(n, t)[4])) for n, t in texts}
    assert {(r["doc_id"], r["restored_sha256"], r["output_sha256"]) for r in reordered_documents(spark, str(tmp_path)).collect()} == want


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
