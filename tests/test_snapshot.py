"""Stored tables are checked against their declared schemas, whatever file drifts."""

import os

import pytest

from repopulse.sources.snapshot import SchemaDriftError, read_table


@pytest.fixture()
def commits(spark, sf001, scratch):
    """A commits table of three part files, whose last part a test may replace."""
    folder = os.path.join(scratch, "repo_commits.parquet")
    stored = read_table(spark, sf001, "commits")
    stored.limit(50).repartition(2).write.parquet(folder)
    return scratch, folder, stored.limit(20).coalesce(1)


def test_equal_part_files_are_read(spark, commits):
    root, folder, part = commits
    part.write.mode("append").parquet(folder)
    assert read_table(spark, root, "commits").count() == 70


@pytest.mark.parametrize(
    ("drift", "message"),
    [
        (lambda df: df.drop("message"), "missing column message"),
        (lambda df: df.withColumn("additions", df.additions.cast("string")), "column additions is string"),
    ],
)
def test_one_drifted_part_file_fails(spark, commits, drift, message):
    root, folder, part = commits
    drift(part).write.mode("append").parquet(folder)
    with pytest.raises(SchemaDriftError, match=message):
        read_table(spark, root, "commits")


def test_columns_beyond_the_declared_ones_are_left_out(spark, commits):
    root, folder, part = commits
    part.withColumn("note", part.sha).write.mode("append").parquet(folder)
    assert "note" not in read_table(spark, root, "commits").columns
