"""Held-out accuracy of the language network, and texts without an answer."""

import os
import random
from collections import Counter

from repopulse.llm import language_id


def test_held_out_accuracy(spark, sf001):
    found = language_id.run_language_id(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95


def test_texts_without_letters_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, ""), (4, "é")], "doc_id long, text string")
    labelled = spark.createDataFrame([("some words", "en"), ("x", None)], "text string, lang string")
    net = language_id.fit(labelled)
    assert [r.lang_pred for r in language_id.identify(docs, net).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]
    assert language_id.fit(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_copies_and_rare_languages(spark):
    """Made up for the test: one text copied 6,000 times, a frequent and two rare languages."""
    draw = random.Random(4)
    words = {
        "en": "the house river garden friend and was planted behind old with".split(),
        "fr": "le jardin était derrière une maison avec rivière et ami vieux".split(),
        "ru": "дом река сад друг и был посажен старый за рекой давно".split(),
        "el": "το σπίτι ποτάμι κήπος φίλος και ήταν παλιό πίσω από".split(),
    }
    prose = lambda lang: " ".join(draw.choices(words[lang], k=30))
    rows = [("copied text of the one language that fills the table", "en")] * 6000
    rows += [(prose(lang), lang) for lang, n in (("en", 5000), ("fr", 1500), ("ru", 3), ("el", 1)) for _ in range(n)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    count = Counter(r.lang for r in language_id.training_rows(labelled))
    assert count["ru"] == 3 and count["el"] == 1
    assert all(abs(count[lang] - language_id.LANGUAGE_ROWS) < 200 for lang in ("en", "fr"))
    docs = spark.createDataFrame([(lang, prose(lang)) for lang in words for _ in range(20)], "lang string, text string")
    found = language_id.identify(docs, language_id.fit(labelled)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
