"""Removed bytes against a count of every string of the length."""

import hashlib
import random
from collections import Counter

import pytest

from repopulse.llm import repeated_passages


def brute_force(texts, length):
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force(spark, batches, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TEXTS_TOGETHER", 3)
    draw = random.Random(batches)

    def noise(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))

    passages = [noise(n) for n in (19, 20, 21, 45, 130)]
    texts = [None, "", "short", "ab" * 40, "z" * 75, noise(200)]
    for _ in range(50):
        parts = [noise(draw.choice([0, 3, 60])) + draw.choice(passages)[draw.choice([0, 0, 5]) :] for _ in range(draw.choice([1, 3]))]
        texts.append("".join(parts) + noise(draw.choice([0, 10])))
    rows = [(i if i % 17 else None, t) for i, t in enumerate(texts)] + [(7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeated_passages.remove_repeats(docs, 20, batches).collect()
    got = sorted((r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found)
    assert got == brute_force([t for _, t in rows], 20)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []
