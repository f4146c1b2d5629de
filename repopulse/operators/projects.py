"""Project drill-down: the project page for a set of projects.

Every function takes the snapshot and an optional set of project ids (``None``
means every stored project) and keys its result by ``project_id``, so one call
answers the page of one project or of all of them. Only ids present in the
projects table count; activity of unknown projects is left out by a semi join
against the (small, dimension-sized) projects table, which Spark broadcasts
when its measured size allows and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.columns import (
    MISSING_DAY,
    MISSING_VALUE,
    day_or,
    preview,
)
from repopulse.operators.selection import restrict_to_ids
from repopulse.sources.snapshot import Snapshot, read_snapshot, read_table

# States every project page shows, even at zero.
MERGE_REQUEST_STATES = ("opened", "merged", "closed")
ISSUE_STATES = ("opened", "closed")

# Reference SQL (DuckDB) for every stored project.
PROJECT_DIRECTORY_SQL = """
SELECT project_id, name, path_with_namespace, coalesce(default_branch, '-') AS default_branch,
       coalesce(substr(created_at, 1, 10), '-') AS created_day
FROM repo_projects
"""
PROJECT_MEMBERS_SQL = """
SELECT project_id, user_id, name, username, access_level FROM repo_members
WHERE project_id IN (SELECT project_id FROM repo_projects)
"""
PROJECT_MERGE_REQUESTS_SQL = """
SELECT project_id, iid, title, author_name, state,
       coalesce(substr(created_at, 1, 10), '') AS created_day,
       coalesce(substr(merged_at, 1, 10), '-') AS merged_day
FROM repo_merge_requests WHERE project_id IN (SELECT project_id FROM repo_projects)
"""
PROJECT_ISSUES_SQL = """
SELECT project_id, iid, title, author_name, state, labels,
       coalesce(substr(created_at, 1, 10), '') AS created_day,
       coalesce(substr(closed_at, 1, 10), '-') AS closed_day
FROM repo_issues WHERE project_id IN (SELECT project_id FROM repo_projects)
"""
PROJECT_COMMIT_LOG_SQL = """
SELECT project_id, sha, short_id, author_name,
       coalesce(substr(committed_date, 1, 10), '') AS day,
       substr(message, 1, 80) AS message_preview, additions, deletions
FROM repo_commits WHERE project_id IN (SELECT project_id FROM repo_projects)
ORDER BY project_id, committed_date DESC NULLS LAST, sha
"""
PROJECT_AUTHOR_STATS_SQL = """
SELECT project_id, author_name, count(*) AS commits,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions,
       max(committed_date) AS last_commit
FROM repo_commits WHERE project_id IN (SELECT project_id FROM repo_projects)
GROUP BY project_id, author_name
ORDER BY project_id, last_commit DESC NULLS LAST, author_name ASC NULLS FIRST
"""
PROJECT_MERGE_REQUEST_STATES_SQL = """
WITH seeds AS (
  SELECT p.project_id, s.state, 0 AS w FROM repo_projects p,
  (VALUES ('opened'), ('merged'), ('closed')) s(state)
), facts AS (
  SELECT project_id, state, 1 AS w FROM repo_merge_requests
  WHERE project_id IN (SELECT project_id FROM repo_projects)
)
SELECT project_id, state, CAST(sum(w) AS BIGINT) AS n
FROM (SELECT * FROM seeds UNION ALL SELECT * FROM facts) GROUP BY project_id, state
"""
PROJECT_ISSUE_STATES_SQL = """
WITH seeds AS (
  SELECT p.project_id, s.state, 0 AS w FROM repo_projects p,
  (VALUES ('opened'), ('closed')) s(state)
), facts AS (
  SELECT project_id, state, 1 AS w FROM repo_issues
  WHERE project_id IN (SELECT project_id FROM repo_projects)
)
SELECT project_id, state, CAST(sum(w) AS BIGINT) AS n
FROM (SELECT * FROM seeds UNION ALL SELECT * FROM facts) GROUP BY project_id, state
"""
PROJECT_SUMMARY_SQL = """
SELECT p.project_id,
  (SELECT count(*) FROM repo_members x WHERE x.project_id = p.project_id) AS members,
  (SELECT count(*) FROM repo_commits x WHERE x.project_id = p.project_id) AS commits,
  (SELECT count(*) FROM repo_merge_requests x WHERE x.project_id = p.project_id) AS merge_requests,
  (SELECT count(*) FROM repo_issues x WHERE x.project_id = p.project_id) AS issues
FROM repo_projects p
"""


def stored_projects(snap: Snapshot, ids=None) -> DataFrame:
    """The requested ids that have a stored project row."""
    return restrict_to_ids(snap.projects, ids).select("project_id")


def _of_stored(df: DataFrame, snap: Snapshot, ids) -> DataFrame:
    """Rows of a table that belong to a requested, stored project."""
    return restrict_to_ids(df, ids).join(stored_projects(snap, ids), "project_id", "left_semi")


def project_directory(projects: DataFrame) -> DataFrame:
    """Every stored project with path, default branch and creation day ('-' when null)."""
    return projects.select(
        "project_id",
        "name",
        "path_with_namespace",
        F.coalesce(F.col("default_branch"), F.lit(MISSING_VALUE)).alias("default_branch"),
        day_or("created_at", MISSING_VALUE).alias("created_day"),
    )


def project_members(snap: Snapshot, ids=None) -> DataFrame:
    """Members of requested stored projects, owners and service accounts included."""
    return _of_stored(snap.members, snap, ids).select(
        "project_id", "user_id", "name", "username", "access_level"
    )


def project_merge_requests(snap: Snapshot, ids=None) -> DataFrame:
    """Merge requests of requested stored projects with creation and merge days."""
    return _of_stored(snap.merge_requests, snap, ids).select(
        "project_id",
        "iid",
        "title",
        "author_name",
        "state",
        day_or("created_at", MISSING_DAY).alias("created_day"),
        day_or("merged_at", MISSING_VALUE).alias("merged_day"),
    )


def project_issues(snap: Snapshot, ids=None) -> DataFrame:
    """Issues of requested stored projects with labels as stored and their days."""
    return _of_stored(snap.issues, snap, ids).select(
        "project_id",
        "iid",
        "title",
        "author_name",
        "state",
        "labels",
        day_or("created_at", MISSING_DAY).alias("created_day"),
        day_or("closed_at", MISSING_VALUE).alias("closed_day"),
    )


def project_commit_log(snap: Snapshot, ids=None) -> DataFrame:
    """Commits of requested stored projects, newest first, with an 80-character preview."""
    return (
        _of_stored(snap.commits, snap, ids)
        .select(
            "project_id",
            "sha",
            "short_id",
            "author_name",
            day_or("committed_date", MISSING_DAY).alias("day"),
            preview("message").alias("message_preview"),
            "additions",
            "deletions",
            "committed_date",
        )
        .orderBy("project_id", F.desc_nulls_last("committed_date"), "sha")
        .drop("committed_date")
    )


def project_author_stats(snap: Snapshot, ids=None) -> DataFrame:
    """Commits and changed lines per project and exact author, by latest commit."""
    return (
        _of_stored(snap.commits, snap, ids)
        .groupBy("project_id", "author_name")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.sum("additions").cast("bigint").alias("additions"),
            F.sum("deletions").cast("bigint").alias("deletions"),
            F.max("committed_date").alias("last_commit"),
        )
        .orderBy("project_id", F.desc_nulls_last("last_commit"), F.asc_nulls_first("author_name"))
    )


def _state_counts(facts: DataFrame, snap: Snapshot, ids, seeded: tuple[str, ...]) -> DataFrame:
    """Per project and state: seeded states start at 0, observed states add 1 each."""
    seeds = stored_projects(snap, ids).select(
        "project_id",
        F.explode(F.array(*[F.lit(s) for s in seeded])).alias("state"),
        F.lit(0).alias("w"),
    )
    observed = _of_stored(facts, snap, ids).select("project_id", "state", F.lit(1).alias("w"))
    return (
        seeds.unionByName(observed)
        .groupBy("project_id", "state")
        .agg(F.sum("w").cast("bigint").alias("n"))
    )


def project_merge_request_states(snap: Snapshot, ids=None) -> DataFrame:
    """Merge request counts per project and state; opened, merged, closed always shown."""
    return _state_counts(snap.merge_requests, snap, ids, MERGE_REQUEST_STATES)


def project_issue_states(snap: Snapshot, ids=None) -> DataFrame:
    """Issue counts per project and state; opened and closed always shown."""
    return _state_counts(snap.issues, snap, ids, ISSUE_STATES)


def project_summary(snap: Snapshot, ids=None) -> DataFrame:
    """Members, commits, merge requests and issues per requested stored project.

    The project rows and the four activity tables are unioned as narrow
    ``(project_id, tag)`` rows and folded in one aggregate: each table is
    scanned once, counts are pre-aggregated per partition, and no join can
    multiply rows. Projects without a stored row are dropped by the HAVING.
    """
    tag = F.col("tag")
    parts = [restrict_to_ids(snap.projects, ids).select("project_id", F.lit("project").alias("tag"))]
    for name in ("members", "commits", "merge_requests", "issues"):
        parts.append(restrict_to_ids(snap.table(name), ids).select("project_id", F.lit(name).alias("tag")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.groupBy("project_id")
        .agg(
            F.count_if(tag == "project").alias("_stored"),
            *[F.count_if(tag == n).alias(n) for n in ("members", "commits", "merge_requests", "issues")],
        )
        .where(F.col("_stored") > 0)
        .drop("_stored")
    )


# -- jobs over a stored snapshot ------------------------------------------------

def run_project_directory(spark: SparkSession, root: str) -> DataFrame:
    return project_directory(read_table(spark, root, "projects"))


def run_project_members(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_members(read_snapshot(spark, root), ids)


def run_project_merge_requests(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_merge_requests(read_snapshot(spark, root), ids)


def run_project_issues(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_issues(read_snapshot(spark, root), ids)


def run_project_commit_log(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_commit_log(read_snapshot(spark, root), ids)


def run_project_author_stats(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_author_stats(read_snapshot(spark, root), ids)


def run_project_merge_request_states(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_merge_request_states(read_snapshot(spark, root), ids)


def run_project_issue_states(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_issue_states(read_snapshot(spark, root), ids)


def run_project_summary(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_summary(read_snapshot(spark, root), ids)
