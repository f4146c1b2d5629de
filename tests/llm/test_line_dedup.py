"""Line dedup against a brute-force version."""

import hashlib

import pytest

from repopulse.llm import line_dedup

#: Made up for the test: shared lines in several spellings, short lines, odd blanks.
DOCS = [
    (5, "A line that many share\nonly here, number five\nshort"),
    (2, "  a LINE that many share\t\nshort\na line that many share"),
    (9, "a line that many share\r\nshort\n\n"),
    (7, None),
    (8, ""),
    (11, "only here, number eleven\nonly here, number eleven"),
    (12, "ÉÉÉÉÉÉÉÉÉÉ upper stays\nééééééééèé upper stays"),
    (13, "ÉÉÉÉÉÉÉÉÉÉ UPPER stays\n\x1ca line that many share"),
    (None, "only here, number five"),
]


def key(line):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in line)
    return low.strip(" \t\n\x0b\x0c\r")


def brute_force(docs):
    first = {}
    for doc_id, text in docs:
        rank = -1 if doc_id is None else doc_id
        for line in (text or "").split("\n"):
            first[key(line)] = min(rank, first.get(key(line), rank))
    out = {}
    for doc_id, text in docs:
        rank = -1 if doc_id is None else doc_id
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == rank]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out[doc_id] = (len(lines), len(lines) - len(kept), digest)
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force(spark, batches, tmp_path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    found = line_dedup.drop_repeated_lines(docs, batches).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: (r.n_lines, r.n_dropped, digest(r.text)) for r in found} == brute_force(DOCS)


def test_other_columns_stay_and_empty_input_works(spark):
    docs = spark.createDataFrame([(1, 2.5, "one line only", 7)], "doc_id long, n_lines double, text string, _own long")
    row = line_dedup.drop_repeated_lines(docs).first()
    assert (row.doc_id, row.text, row._own, row.n_lines, row.n_dropped) == (1, "one line only", 7, 1, 0)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []
