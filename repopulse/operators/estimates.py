"""Cheap estimates for very large commit tables.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries) that Spark builds per partition and merges after the shuffle, so
a project holding a large share of all commits costs no more than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.snapshot import read_table

# Relative standard deviation of the distinct-author sketch: one percent keeps
# the estimate within five percent (plus one) of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most commits / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_authors_per_project(commits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per project: exact commit count and an estimate of distinct non-null author names."""
    return commits.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.approx_count_distinct("author_name", rsd).alias("authors"),
    )


def approx_change_size_percentiles(
    commits: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per project: commit count and estimated median and 90th percentile of lines changed."""
    size = (F.col("additions") + F.col("deletions")).cast("bigint")
    return commits.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.percentile_approx(size, [0.5, 0.9], accuracy).alias("_p"),
    ).select("project_id", "commits", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def run_approx_distinct_authors_per_project(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_authors_per_project(read_table(spark, root, "commits"))


def run_approx_change_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_change_size_percentiles(read_table(spark, root, "commits"))
