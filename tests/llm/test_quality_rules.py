"""Quality measures against a brute-force count over small texts."""

import re
from collections import Counter

from repopulse.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the test: junk, repeats, odd blanks and ordinary prose.
TEXTS = [
    None,
    "",
    " \t\x0b\n",
    "a b c d e a b c d e",
    "x " * 40,
    "one line\none line\n \none line\r\nother",
    "# * $ % & | < > ## words joined by a non-breaking　blank",
    "The house by the river is old and the garden behind it was planted long ago for a friend.",
    "the cat sat on the mat and the dog lay on the rug while the cat sat on the mat and slept",
]


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    covered = {i + k for i, gram in enumerate(grams) if count[gram] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        r = rows[doc_id]
        want = brute_force(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert rows[7].kept and not rows[4].kept and not rows[0].kept


def test_each_threshold_decides(spark):
    docs = spark.createDataFrame([(1, TEXTS[7], "clash")], "doc_id long, text string, n_words string")
    passed = quality_rules.measures(docs).select(quality_rules.verdict().alias("ok")).first().ok
    for rule in quality_rules.THRESHOLDS:
        value = quality_rules.measures(docs).first()[rule.measure]
        stricter = quality_rules.Threshold(rule.measure, least=value + 1)
        assert not quality_rules.measures(docs).select(quality_rules.verdict((stricter,)).alias("ok")).first().ok
    assert passed
    assert quality_rules.judge(docs.limit(0)).collect() == []


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    plan = quality_rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_function_words_are_asked_of_listed_languages_only(spark):
    """Made up for the test: Russian prose, a short English text, and long texts without a function word."""
    russian = "Старый дом стоял у реки, а за ним рос сад, который давно посадил для друга мой дед."
    words = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    short = "Ten plain words stand here without any small helper between"
    rows = [(1, russian, "ru"), (2, short, "en"), (3, words, "en-GB"), (4, words, "fi"), (5, words, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()} == {1, 2, 4, 5}
    assert quality_rules.judge(docs.drop("lang")).where("kept").count() == 5
