"""Dashboard reports: charts, headline counts and the author picker.

All reports take the stored tables plus an optional ``ActivityFilter``. The
filter is applied to the raw stored columns first so it is pushed into the
scan; the aggregates are plain hash aggregates, which Spark splits into a
map-side partial and a final step, so a hot author (a release bot writing a
tenth of all commits) is pre-aggregated on every partition before the shuffle.
Headline counts over several tables union narrow, tagged projections and fold
them in one aggregate, so each table is scanned once and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import filters as flt
from repopulse.functions.columns import COMMIT_TYPES, day_of, is_commit_type
from repopulse.operators.selection import (
    filter_commits,
    filter_issues,
    filter_merge_requests,
    filter_projects,
)
from repopulse.sources.snapshot import Snapshot, read_snapshot, read_table

# Reference SQL (DuckDB) for the reports with no parameters set.
COMMITS_PER_AUTHOR_SQL = """
SELECT author_name, count(*) AS commits
FROM repo_commits GROUP BY author_name
ORDER BY commits DESC, author_name ASC NULLS FIRST
"""
COMMITS_PER_DAY_SQL = """
SELECT substr(committed_date, 1, 10) AS day, count(*) AS commits
FROM repo_commits GROUP BY 1 ORDER BY day ASC NULLS FIRST
"""
LINES_PER_AUTHOR_SQL = """
SELECT author_name, CAST(sum(additions) AS BIGINT) AS additions,
       CAST(sum(deletions) AS BIGINT) AS deletions
FROM repo_commits GROUP BY author_name
ORDER BY additions DESC, author_name ASC NULLS FIRST
"""
AUTHOR_LEADERBOARD_SQL = """
SELECT author_name, count(*) AS commits, CAST(sum(additions) AS BIGINT) AS additions,
       CAST(sum(deletions) AS BIGINT) AS deletions
FROM repo_commits GROUP BY author_name
ORDER BY commits DESC, additions DESC, author_name ASC NULLS FIRST
"""
MERGE_REQUEST_STATES_SQL = """
SELECT state, count(*) AS n FROM repo_merge_requests GROUP BY state
"""
ISSUE_STATES_SQL = """
SELECT state, count(*) AS n FROM repo_issues GROUP BY state
"""
ACTIVITY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM repo_projects) AS projects,
       (SELECT count(*) FROM repo_commits) AS commits,
       (SELECT count(*) FROM repo_merge_requests) AS merge_requests,
       (SELECT count(*) FROM repo_issues) AS issues
"""
COMMIT_TYPE_COUNTS_SQL = r"""
SELECT count(*) FILTER (WHERE regexp_matches(message, '^feat(\([^\n]+\))?:', 'i')) AS feat,
       count(*) FILTER (WHERE regexp_matches(message, '^fix(\([^\n]+\))?:', 'i')) AS fix,
       count(*) FILTER (WHERE regexp_matches(message, '^docs(\([^\n]+\))?:', 'i')) AS docs,
       count(*) FILTER (WHERE regexp_matches(message, '^chore(\([^\n]+\))?:', 'i')) AS chore
FROM repo_commits
"""
DASHBOARD_SUMMARY_SQL = r"""
SELECT (SELECT count(*) FROM repo_projects) AS projects,
       c.commits, (SELECT count(*) FROM repo_merge_requests) AS merge_requests,
       (SELECT count(*) FROM repo_issues) AS issues, c.feat, c.fix, c.docs, c.chore
FROM (
  SELECT count(*) AS commits,
       count(*) FILTER (WHERE regexp_matches(message, '^feat(\([^\n]+\))?:', 'i')) AS feat,
       count(*) FILTER (WHERE regexp_matches(message, '^fix(\([^\n]+\))?:', 'i')) AS fix,
       count(*) FILTER (WHERE regexp_matches(message, '^docs(\([^\n]+\))?:', 'i')) AS docs,
       count(*) FILTER (WHERE regexp_matches(message, '^chore(\([^\n]+\))?:', 'i')) AS chore
  FROM repo_commits) c
"""
NON_OWNER_NAMES_SQL = """
SELECT DISTINCT name FROM repo_members WHERE access_level < 50
"""


def _sum0(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def commits_per_author(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered commits per exact author name, most first (null is its own author)."""
    return (
        filter_commits(commits, f)
        .groupBy("author_name")
        .agg(F.count(F.lit(1)).alias("commits"))
        .orderBy(F.desc("commits"), F.asc_nulls_first("author_name"))
    )


def commits_per_day(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered commits per day of their own date text, oldest first.

    Days without commits are absent; null dates form one null day.
    """
    return (
        filter_commits(commits, f)
        .groupBy(day_of("committed_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("commits"))
        .orderBy(F.asc_nulls_first("day"))
    )


def lines_per_author(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Added and deleted lines per exact author name, most additions first."""
    return (
        filter_commits(commits, f)
        .groupBy("author_name")
        .agg(_sum0("additions").alias("additions"), _sum0("deletions").alias("deletions"))
        .orderBy(F.desc("additions"), F.asc_nulls_first("author_name"))
    )


def author_leaderboard(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Both author charts in one pass: commits, additions and deletions per author."""
    return (
        filter_commits(commits, f)
        .groupBy("author_name")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            _sum0("additions").alias("additions"),
            _sum0("deletions").alias("deletions"),
        )
        .orderBy(F.desc("commits"), F.desc("additions"), F.asc_nulls_first("author_name"))
    )


def merge_request_states(mrs: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered merge requests per observed state; unseen states are absent."""
    return filter_merge_requests(mrs, f).groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def issue_states(issues: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered issues per observed state; unseen states are absent."""
    return filter_issues(issues, f).groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def _tagged(df: DataFrame, tag: str, extra: dict[str, F.Column] | None = None) -> DataFrame:
    cols = [F.lit(tag).alias("tag")]
    for name in COMMIT_TYPES:
        cols.append((extra or {}).get(name, F.lit(False)).alias(name))
    return df.select(cols)


def _headline(snap: Snapshot, f: flt.ActivityFilter | None, with_types: bool) -> DataFrame:
    types = {k: is_commit_type(k) for k in COMMIT_TYPES} if with_types else None
    parts = (
        _tagged(filter_projects(snap.projects, f), "projects")
        .unionByName(_tagged(filter_commits(snap.commits, f), "commits", types))
        .unionByName(_tagged(filter_merge_requests(snap.merge_requests, f), "merge_requests"))
        .unionByName(_tagged(filter_issues(snap.issues, f), "issues"))
    )
    aggs = [
        F.count_if(F.col("tag") == t).alias(t)
        for t in ("projects", "commits", "merge_requests", "issues")
    ]
    if with_types:
        aggs += [F.count_if(F.col(k)).alias(k) for k in COMMIT_TYPES]
    return parts.agg(*aggs)


def activity_totals(snap: Snapshot, f: flt.ActivityFilter | None = None) -> DataFrame:
    """One row: projects (by project id only), commits, merge requests, issues."""
    return _headline(snap, f, with_types=False)


def dashboard_summary(snap: Snapshot, f: flt.ActivityFilter | None = None) -> DataFrame:
    """One row: the four headline counts plus the four commit-type counts."""
    return _headline(snap, f, with_types=True)


def commit_type_counts(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """One row: filtered commits of each conventional type; others are not counted."""
    return filter_commits(commits, f).agg(
        *[F.count_if(is_commit_type(k)).alias(k) for k in COMMIT_TYPES]
    )


def non_owner_names(members: DataFrame) -> DataFrame:
    """Distinct display names with any membership below owner level (50)."""
    return members.where(F.col("access_level") < 50).select("name").distinct()


# -- jobs over a stored snapshot ------------------------------------------------

def run_commits_per_author(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return commits_per_author(read_table(spark, root, "commits"), f)


def run_commits_per_day(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return commits_per_day(read_table(spark, root, "commits"), f)


def run_lines_per_author(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return lines_per_author(read_table(spark, root, "commits"), f)


def run_author_leaderboard(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return author_leaderboard(read_table(spark, root, "commits"), f)


def run_merge_request_states(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return merge_request_states(read_table(spark, root, "merge_requests"), f)


def run_issue_states(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return issue_states(read_table(spark, root, "issues"), f)


def run_activity_totals(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return activity_totals(read_snapshot(spark, root), f)


def run_dashboard_summary(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return dashboard_summary(read_snapshot(spark, root), f)


def run_commit_type_counts(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return commit_type_counts(read_table(spark, root, "commits"), f)


def run_non_owner_names(spark: SparkSession, root: str) -> DataFrame:
    return non_owner_names(read_table(spark, root, "members"))
