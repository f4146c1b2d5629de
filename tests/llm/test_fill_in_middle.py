"""Cuts against a regular expression, outputs by an exact round trip."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import fill_in_middle as fim

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\s]*\s|[^\s]+"}
#: Made up for the test: line ends in odd places, markers, astral characters, a very long line.
TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one line",
    "one\ntwo\nthree",
    "one. two! three?\nfour\n",
    "ends here\n",
    "has <P> inside\nand more",
    "almost <P\n> a marker <\nS>",
    "é🎉\n日本語\n🎉🎉",
    "long " * 30_000 + "\nlast",
    "one\ntwo\nthree",
]


def expected(doc_id, text, unit):
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, "plain", len(units), None, None
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = draws[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, "spm" if spm else "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["line", "sentence", "word"])
def test_outputs_match_a_plain_cut_and_can_be_restored(spark, unit):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    made = fim.transform(docs, unit).withColumn("back", fim.restore(F.col("fim_text"), F.col("form")))
    found = {r.doc_id: r for r in made.collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row = found[doc_id]
        assert (row.fim_text, row.form, row.n_units, row.prefix_chars, row.middle_chars) == expected(doc_id, text or "", unit)
        assert row.back == (text or "")


def test_ranks_match_plain_counts():
    classes = np.array(random.Random(1).choices(range(4), k=1_000), np.uint8)
    matrix = fim.WaveletMatrix(classes)
    for end in (0, 1, 63, 64, 65, 500, 999, 1_000):
        assert [matrix.rank(kind, end) for kind in range(4)] == [int((classes[:end] == kind).sum()) for kind in range(4)]


def test_rates_extra_columns_null_ids_and_empty_tables(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "concat('a\nb\nc ', id) as text", "id as form", "id as _draws")
    forms = {r.form: r.n for r in fim.transform(docs, rate=50, suffix_first=0).groupBy("form").agg(F.count("*").alias("n")).collect()}
    assert set(forms) == {"plain", "psm"} and 140 < forms["plain"] < 260
    made = fim.transform(docs)
    assert made.columns == ["doc_id", "text", "_draws", *fim.MADE]
    assert made.where("doc_id = 5").first()["_draws"] == 5
    assert fim.transform(docs.limit(0)).collect() == []
    assert fim.transform(docs.selectExpr("cast(null as long) as doc_id", "text").limit(1)).count() == 1
