"""Learn commit types from conventional prefixes and predict them for the rest.

Commits whose message carries a ``feat``/``fix``/``docs``/``chore`` prefix are
the training set; the prefix itself is cut from the text so the model learns
from the words that follow. The model is a Spark ML pipeline (tokenizer,
hashed term counts, multinomial naive Bayes): training is one distributed
aggregation over the labelled commits, and prediction is a map over the
unlabelled ones, so both scale with the commit table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.columns import COMMIT_TYPES, is_commit_type
from repopulse.sources.snapshot import read_table

NUM_FEATURES = 1 << 18
# Any conventional-looking prefix (type, optional scope, optional '!', colon).
_ANY_PREFIX = r"(?i)^[a-z]+(\([^\n]*\))?!?:\s*"


def commit_label() -> Column:
    """Index of the commit's conventional type in COMMIT_TYPES, null when none."""
    expr = F.lit(None).cast("double")
    for i, kind in reversed(list(enumerate(COMMIT_TYPES))):
        expr = F.when(is_commit_type(kind), F.lit(float(i))).otherwise(expr)
    return expr


def _text() -> Column:
    return F.coalesce(F.regexp_replace(F.col("message"), _ANY_PREFIX, ""), F.lit(""))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def labelled_commits(commits: DataFrame) -> DataFrame:
    return commits.select("project_id", "sha", _text().alias("text"), commit_label().alias("label"))


def train_commit_type_model(commits: DataFrame) -> PipelineModel:
    """Fit the model on commits that carry one of the four prefixes."""
    train = labelled_commits(commits).where(F.col("label").isNotNull())
    return _pipeline().fit(train)


def predict_commit_types(model: PipelineModel, commits: DataFrame) -> DataFrame:
    """project_id, sha, predicted_type and its probability for the given commits."""
    names = F.array(*[F.lit(k) for k in COMMIT_TYPES])
    scored = model.transform(labelled_commits(commits))
    return scored.select(
        "project_id",
        "sha",
        names[F.col("prediction").cast("int")].alias("predicted_type"),
        F.array_max(_vector_to_array("probability")).alias("confidence"),
    )


def _vector_to_array(col: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def commit_type_classifier(commits: DataFrame) -> DataFrame:
    """Predicted type for every commit without a conventional prefix."""
    model = train_commit_type_model(commits)
    unlabelled = commits.where(commit_label().isNull())
    return predict_commit_types(model, unlabelled)


def run_commit_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    return commit_type_classifier(read_table(spark, root, "commits"))
