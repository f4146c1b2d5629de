"""Near duplicates against all pairs; the signature against the exact similarity."""

import random
from collections import Counter

import numpy as np

from repopulse.llm import near_duplicates as nd
from repopulse.operators.components import components


def weighted(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def exact(a, b):
    total = 0.0
    for i in a.keys() & b.keys():
        total += 1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in a.keys() | b.keys())
    return total


def make_texts():
    draw = random.Random(5)
    texts = {}
    for group in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([4, 40, 200, 900]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = "changed"
            texts[len(texts) * 3] = " ".join(copy)
    return texts | {1: None, 4: "", 7: " \n", 10: "Two  words", 13: "two words", 16: "same " * 50}


def test_similarity_and_signature():
    texts = [t for t in make_texts().values() if t and t.split()]
    for a, b in zip(texts, texts[1:]):
        want = exact(weighted(a), weighted(b))
        sets = nd.shingles(a)[:2], nd.shingles(b)[:2]
        assert abs(nd.similarity(*sets) - want) < 1e-9
        same = np.mean(nd.signature(*sets[0], 2000) == nd.signature(*sets[1], 2000))
        assert abs(same - want) < 0.06


def test_classes_match_all_pairs(spark):
    texts = make_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and exact(weighted(texts[a] or ""), weighted(texts[b] or "")) >= 0.8:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {r.id: r.class_id for r in nd.classes(docs).collect()} == {i: find(i) for i in texts}
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {find(i) for i in texts}
    assert nd.classes(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(260, 259), (3, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 261)}
    assert {r.node: r.component for r in found} == want


def test_documents_that_share_a_passage_stay_apart(spark, monkeypatch):
    """Bands of many texts that share three quarters of their words, in several blocks; two pairs are alike."""
    monkeypatch.setattr(nd, "BLOCK", 8)
    passage = [f"shared{i}" for i in range(75)]
    texts = [" ".join(passage + [f"own{n}x{i}" for i in range(25)]) for n in range(300)]
    texts += [texts[n] + " another" for n in (5, 299)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.id: row.class_id for row in nd.classes(docs).collect()}
    assert found == {n: n for n in range(300)} | {300: 5, 301: 299}


def test_a_block_returns_joining_links_only(spark):
    """Texts of similarity 0.786, just too low: pairs grow with the square of the texts, links do not."""
    passage = [f"shared{i}" for i in range(92)]
    texts = [" ".join(passage + [f"own{n}x{i}" for i in range(12)]) for n in range(400)]
    assert 0.78 < nd.similarity(nd.shingles(texts[0])[:2], nd.shingles(texts[1])[:2]) < 0.8
    texts += [f"{texts[7]} {tail}" for tail in ("a", "b", "c")]
    bands = [(n, text, [0] * nd.BANDS) for n, text in enumerate(texts)]
    made = spark.createDataFrame(bands, "node long, text string, bands array<long>")
    placed = made.selectExpr("0L as band", "node", "node as class")
    links = sorted(tuple(sorted(row)) for row in nd._blockwise(placed, made).collect())
    assert len(links) == 3 and {a for link in links for a in link} == {7, 400, 401, 402}


def test_rows_without_an_id_are_documents_of_their_own(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, words), (None, words), (None, "other words here"), (5, "x"), (5, "y")], "doc_id long, text string")
    assert sorted(row.text for row in nd.keep_one_of_each(docs).collect()) == ["other words here", words, "x", "y"]
