"""Secret scan with a random forest that removes false positives.

Long strings that mix letters and digits are candidates, each of a word that
holds several, as addresses and compact JSON do. Right after a secret-naming
word or an assignment, strings of any length and kind are candidates. Each is described by
its length, the changes between kinds of character, how much of it dictionary
words cover, whether it looks like a path, and the words before it. A random
forest trained on labelled findings then tells secrets from commit hashes,
paths, numbers and the like. Everything runs as built-in functions and Spark's
own forest, without user functions or Python on the executors.

Defined results: a null or empty text has no candidates; repeated rows and
repeated candidates are reported each; an empty table gives an empty result;
columns of the input other than ``doc_id`` and ``text`` are not carried over.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A long string; equals signs belong to it as padding at its end only, elsewhere they assign.
CANDIDATE = r"[A-Za-z0-9_+/.\-]{16,}(?:={1,2}(?![A-Za-z0-9_+/=.\-]))?"
#: A string of any length that ends before a long one, a quote, a bracket or a separator.
SHORT = r"""(?:(?![A-Za-z0-9_+/.\-]{16})[^"'`,;&?=:(){}\[\]<>\\])+"""
#: What may open a value after its name.
OPENING = r"""["'`(\[{<\\]+$"""
LEAST_CHARS = 16
NEAR = 3
#: Words that name a secret when they stand before it, and words that name something else.
SECRET_WORDS = "(?i)(token|secret|key|passw|pwd|auth|bearer|credential)"
#: The end of a text that names or assigns what follows; up to three characters may link them, as "is" does.
NAMED = SECRET_WORDS + r"""[\w\-"'\])]*[=:>]*( [^ ]{1,3})?$|[=:]>?$"""
OTHER_WORDS = "(?i)(commit|sha|hash|checksum|revision|id|path|file|url|version|uuid)"
#: Frequent pieces of words in identifiers and file names.
DICTIONARY = (
    "(?i)(main|test|data|file|name|user|index|build|config|image|page|source|local|share|home|lib|src|"
    "http|www|com|org|html|json|example|sample|your|here|the|and|tion|ing|ment|able|ver|ent)"
)
FEATURES = (
    "n_chars", "digit_share", "upper_share", "hex_only", "changes", "covered", "n_slashes", "n_dots",
    "secret_near", "other_near", "assigned",
)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, word_index, before, candidate) for every long string with a letter and a digit,
and every string that a secret-naming word or an assignment stands before.

    A word holds as many candidates as it has such strings. ``before`` is the text near each: the
    words before its own word, or the two strings before it in the same word, and what lies between.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")

    def places(w: Column, i: Column) -> Column:
        following = F.sequence(i, F.least(i + 2, F.size("words") - 1))
        return F.when(w.rlike(SECRET_WORDS + "|[=:]"), following).when(F.length(w) >= LEAST_CHARS, F.array(i))

    def spot(i: Column) -> Column:
        earlier = F.slice("words", F.greatest(i - NEAR + 1, F.lit(1)), F.least(i, F.lit(NEAR)))
        return F.struct(
            i.alias("word_index"), F.array_join(earlier, " ").alias("earlier"), F.get("words", i).alias("word")
        )

    split = docs.select("doc_id", words.alias("words"))
    at = F.array_distinct(F.flatten(F.filter(F.transform("words", places), lambda x: x.isNotNull())))
    long = split.withColumn("at", at).select("doc_id", F.inline(F.transform("at", spot)))
    # Words hold no blanks, so blanks can part the strings from what lies between: every second piece is a string.
    pieces = F.split(F.regexp_replace("word", f"({CANDIDATE}|{SHORT})", " $1 "), " ")
    parted = long.select("doc_id", "word_index", "earlier", pieces.alias("pieces")).where("size(pieces) > 1")

    def judged(k: Column) -> Column:
        between = F.regexp_replace(F.get("pieces", k - 1), OPENING, "")
        inside = F.array_join(F.slice("pieces", F.greatest(k - 3, F.lit(1)), F.least(k - 1, F.lit(3))), "")
        ahead = F.when(k <= 3, F.concat("earlier", F.lit(" "), inside)).otherwise(inside)
        near = F.btrim(F.regexp_replace(F.concat(ahead, between), "[ ,;&?]+", " "))
        return F.struct(F.substring_index(near, " ", -NEAR).alias("before"), F.get("pieces", k).alias("candidate"))

    strings = F.transform(F.sequence(F.lit(1), F.size("pieces") - 2, F.lit(2)), judged)
    mixed = (F.length("candidate") >= LEAST_CHARS) & F.expr("candidate rlike '[0-9]' and candidate rlike '[A-Za-z]'")
    # An address goes on after its colon; that is no assignment.
    named = F.col("before").rlike(NAMED) & F.col("candidate").rlike(r"[\p{L}\p{N}]") & ~F.startswith("candidate", F.lit("//"))
    return parted.select("doc_id", "word_index", F.inline(strings)).where(mixed | named)


def describe(found: DataFrame) -> DataFrame:
    """``found`` (before, candidate) with the features of the forest."""

    def count(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)).cast("double")

    size = F.length("candidate").cast("double")
    changes = r"(?<=[a-z])(?=[0-9A-Z])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    return found.withColumns(
        {
            "n_chars": size,
            "digit_share": count("[0-9]") / size,
            "upper_share": count("[A-Z]") / size,
            "hex_only": F.col("candidate").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
            "changes": count(changes) / size,
            "covered": 1 - F.length(F.regexp_replace("candidate", DICTIONARY, "")) / size,
            "n_slashes": count("/"),
            "n_dots": count("[.]"),
            "secret_near": F.col("before").rlike(SECRET_WORDS).cast("double"),
            "other_near": F.col("before").rlike(OTHER_WORDS).cast("double"),
            "assigned": F.col("before").rlike("[=:]$").cast("double"),
        }
    )


def train(findings: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """A forest from labelled findings: (before, candidate, is_secret 0 or 1)."""
    rows = describe(findings.where("candidate <> '' and before is not null and is_secret is not null"))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=5
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Every candidate of ``docs`` with the forest's odds and verdict."""
    judged = model.transform(describe(candidates(docs)))
    odds = F.get(vector_to_array("probability"), 1)
    return judged.select("doc_id", "word_index", "candidate", odds.alias("odds"), (odds >= 0.5).alias("is_secret"))
