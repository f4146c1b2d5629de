"""Held-out accuracy of the commit type model on the stored commits."""

from pyspark.sql import functions as F

from repopulse.functions.columns import COMMIT_TYPES
from repopulse.operators.classifier import (
    commit_label,
    commit_type_classifier,
    predict_commit_types,
    train_commit_type_model,
)
from repopulse.sources.snapshot import read_table


def test_held_out_accuracy_beats_majority_class(spark, sf001):
    commits = read_table(spark, sf001, "commits")
    labelled = commits.where(commit_label().isNotNull()).withColumn("label", commit_label())
    train = labelled.where(F.abs(F.hash("sha")) % 5 != 0)
    test = labelled.where(F.abs(F.hash("sha")) % 5 == 0)
    model = train_commit_type_model(train)
    scored = predict_commit_types(model, test).join(test.select("project_id", "sha", "label"), ["project_id", "sha"])
    truth = F.array(*[F.lit(k) for k in COMMIT_TYPES])[F.col("label").cast("int")]
    accuracy = scored.select(F.avg((F.col("predicted_type") == truth).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_predicts_only_unprefixed_commits(spark, sf001):
    commits = read_table(spark, sf001, "commits")
    out = commit_type_classifier(commits)
    assert out.count() == commits.where(commit_label().isNull()).count()
    assert {r[0] for r in out.select("predicted_type").distinct().collect()} <= set(COMMIT_TYPES)
