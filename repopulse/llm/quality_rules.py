"""Quality rules: a table of thresholds compiled into one Spark projection.

``measures`` turns a text into counts with built-in functions only, ``RATIOS``
derives ratios from the counts, and ``verdict`` turns the threshold table into
a single boolean column. There is no user function, no shuffle and no state:
each document is judged on its own, whole text.

The share of function words is judged only where ``lang`` names a language whose
words are listed and the text is long enough to hold some; other texts, and
tables without ``lang``, pass that rule.

Defined results: a null text has no words and fails; an empty table gives an
empty result; repeated rows are judged alike; an input column named like an
output column is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.common import BLANKS, read_documents

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Languages of the function words below, and the fewest words at which their least share means a whole word.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS_FROM = 50

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on was are as by from this or an be at it "
    "le la les des et de un une est que qui dans pour pas sur avec en du au "
    "der die das und den von zu mit nicht ein eine ist im dem auf für "
    "el los las una y por con del se su al es"
).split()


#: The same words as they stand at the start of a sentence and in headings.
STOP_WORD_FORMS = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})


@dataclass(frozen=True)
class Threshold:
    """A measure and the range, both ends included, in which a text passes.

    ``where`` names a boolean column; texts for which it is false pass.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    where: str | None = None


THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("mean_word_chars", least=2, most=20),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_share", least=0.02, where="stop_words_expected"),
    Threshold("dup_line_share", most=0.3),
)

#: Each ratio's counts; a ratio has no value where the second count is 0.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_text_lines"),
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``grams``."""
    pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def starts(s: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.get(s, i)["g"].eqNullSafe(F.get(s, j)["g"])

        twice = F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            more = F.least(F.lit(WINDOW), i - acc["last"])
            return F.struct((acc["n"] + more).alias("n"), i.alias("last"))

        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(at, none, add, lambda acc: acc["n"])

    return _bound(pairs, lambda s: _bound(starts(s), covered))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that the thresholds refer to."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def size(items: Column) -> Column:
        return F.size(items).cast("long")

    named = [F.col(c) for c in docs.columns if c.lower() == "lang"]
    language = F.lower(F.regexp_extract(named[0].cast("string"), "^[A-Za-z]+", 0)) if named else F.lit("")
    listed = F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(False))
    split = docs.withColumns({"_words": words, "_lines": F.transform(lines, lambda x: F.xxhash64(x))})
    hashed = split.withColumns(
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": size(F.col("_words")),
            "n_stop_words": size(F.filter("_words", lambda w: w.isin(STOP_WORD_FORMS))),
            "stop_words_expected": listed & (size(F.col("_words")) >= STOP_WORDS_FROM),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_text_lines": size(F.col("_lines")),
            "n_dup_lines": size(F.col("_lines")) - size(F.array_distinct("_lines")),
        }
    )
    at = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.size("_hashes") - WINDOW))
    grams = F.transform(at, lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))))
    windows = hashed.withColumn("_grams", F.coalesce(grams, F.array().cast("array<long>")))
    repeats = F.size("_grams") > F.size(F.array_distinct("_grams"))
    counted = windows.withColumn(
        "n_repeat_words", F.when(repeats, _repeated_words(F.col("_grams"))).otherwise(0).cast("long")
    )
    ratios = {name: F.try_divide(*counts) for name, counts in RATIOS.items()}
    return counted.withColumns(ratios).drop("_words", "_lines", "_hashes", "_grams")


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """True where every measure lies in its range; a measure without a value passes."""
    passed = F.lit(True)
    for rule in thresholds:
        exempt = ~F.col(rule.where) if rule.where else F.lit(False)
        if rule.least is not None:
            passed &= exempt | F.coalesce(F.col(rule.measure) >= rule.least, F.lit(True))
        if rule.most is not None:
            passed &= exempt | F.coalesce(F.col(rule.measure) <= rule.most, F.lit(True))
    return passed


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``."""
    too_repetitive = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    return (
        measures(docs)
        .withColumn("base_failed", (F.col("n_words") < 10) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & verdict(thresholds))
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its counts and whether the rules keep it."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", *counts, *RATIOS, "base_failed", "kept")
