"""Snapshot health: row counts, promise checks, orphaned and shared activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.sources.snapshot import Snapshot, read_snapshot, read_table

# Reference SQL (DuckDB).
TABLE_ROW_COUNTS_SQL = """
SELECT 'projects' AS table_name, count(*) AS n FROM repo_projects
UNION ALL SELECT 'members', count(*) FROM repo_members
UNION ALL SELECT 'commits', count(*) FROM repo_commits
UNION ALL SELECT 'merge_requests', count(*) FROM repo_merge_requests
UNION ALL SELECT 'issues', count(*) FROM repo_issues
"""
ORPHAN_ACTIVITY_SQL = """
WITH a AS (
  SELECT project_id, 'members' AS t FROM repo_members
  UNION ALL SELECT project_id, 'commits' FROM repo_commits
  UNION ALL SELECT project_id, 'merge_requests' FROM repo_merge_requests
  UNION ALL SELECT project_id, 'issues' FROM repo_issues
)
SELECT project_id, count(*) FILTER (WHERE t = 'members') AS members,
       count(*) FILTER (WHERE t = 'commits') AS commits,
       count(*) FILTER (WHERE t = 'merge_requests') AS merge_requests,
       count(*) FILTER (WHERE t = 'issues') AS issues
FROM a WHERE NOT EXISTS (SELECT 1 FROM repo_projects p WHERE p.project_id = a.project_id)
GROUP BY project_id
"""
SHARED_COMMITS_ACROSS_PROJECTS_SQL = """
SELECT sha, count(DISTINCT project_id) AS projects, min(project_id) AS first_project_id
FROM repo_commits GROUP BY sha HAVING count(DISTINCT project_id) >= 2
"""
SNAPSHOT_VALIDATION_SQL = """
WITH
pk AS (SELECT project_id, count(*) AS c FROM repo_projects GROUP BY ALL),
mk AS (SELECT project_id, user_id, count(*) AS c FROM repo_members GROUP BY ALL),
ck AS (SELECT project_id, sha, count(*) AS c FROM repo_commits GROUP BY ALL),
rk AS (SELECT project_id, iid, count(*) AS c FROM repo_merge_requests GROUP BY ALL),
ik AS (SELECT project_id, iid, count(*) AS c FROM repo_issues GROUP BY ALL)
SELECT 'projects' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE project_id IS NULL) AS n FROM repo_projects
UNION ALL SELECT 'projects', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM pk
UNION ALL SELECT 'members', 'key_null', count(*) FILTER (WHERE project_id IS NULL OR user_id IS NULL) FROM repo_members
UNION ALL SELECT 'members', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM mk
UNION ALL SELECT 'members', 'orphan', count(*) FROM repo_members x
  WHERE NOT EXISTS (SELECT 1 FROM repo_projects p WHERE p.project_id = x.project_id)
UNION ALL SELECT 'commits', 'key_null', count(*) FILTER (WHERE project_id IS NULL OR sha IS NULL) FROM repo_commits
UNION ALL SELECT 'commits', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM ck
UNION ALL SELECT 'commits', 'orphan', count(*) FROM repo_commits x
  WHERE NOT EXISTS (SELECT 1 FROM repo_projects p WHERE p.project_id = x.project_id)
UNION ALL SELECT 'commits', 'counts_null',
  count(*) FILTER (WHERE additions IS NULL OR deletions IS NULL OR total IS NULL) FROM repo_commits
UNION ALL SELECT 'merge_requests', 'key_null', count(*) FILTER (WHERE project_id IS NULL OR iid IS NULL) FROM repo_merge_requests
UNION ALL SELECT 'merge_requests', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM rk
UNION ALL SELECT 'merge_requests', 'orphan', count(*) FROM repo_merge_requests x
  WHERE NOT EXISTS (SELECT 1 FROM repo_projects p WHERE p.project_id = x.project_id)
UNION ALL SELECT 'issues', 'key_null', count(*) FILTER (WHERE project_id IS NULL OR iid IS NULL) FROM repo_issues
UNION ALL SELECT 'issues', 'key_repeat', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM ik
UNION ALL SELECT 'issues', 'orphan', count(*) FROM repo_issues x
  WHERE NOT EXISTS (SELECT 1 FROM repo_projects p WHERE p.project_id = x.project_id)
UNION ALL SELECT 'issues', 'array_null',
  count(*) FILTER (WHERE assignees IS NULL OR labels IS NULL) FROM repo_issues
"""


def table_row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Exactly one row per table: table_name and its row count (0 when empty)."""
    out = None
    for name in schemas.TABLE_ORDER:
        part = tables[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_row_counts(snap: Snapshot) -> DataFrame:
    return table_row_counts_of({n: snap.table(n) for n in schemas.TABLE_ORDER})


def orphan_activity(snap: Snapshot) -> DataFrame:
    """Project ids with memberships or activity but no stored project row.

    Activity is first folded to one row per project id (map-side partial
    aggregation), so the anti join against projects only sees one row per id.
    """
    names = ("members", "commits", "merge_requests", "issues")
    union = None
    for n in names:
        part = snap.table(n).select("project_id", F.lit(n).alias("tag"))
        union = part if union is None else union.unionByName(part)
    per_project = union.groupBy("project_id").agg(
        *[F.count_if(F.col("tag") == n).alias(n) for n in names]
    )
    return per_project.join(snap.projects.select("project_id"), "project_id", "left_anti")


def shared_commits_across_projects(commits: DataFrame) -> DataFrame:
    """SHAs stored under two or more projects (forks), with the smallest project id."""
    per_pair = commits.select("sha", "project_id").distinct()
    return (
        per_pair.groupBy("sha")
        .agg(F.count("project_id").alias("projects"), F.min("project_id").alias("first_project_id"))
        .where(F.col("projects") >= 2)
    )


def _rule_rows(table: str, counts: dict[str, F.Column], df: DataFrame) -> DataFrame:
    row = df.agg(*[c.alias(r) for r, c in counts.items()])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n")) for r in counts])
        ).alias("x")
    ).select(F.lit(table).alias("table_name"), "x.rule", "x.n")


def snapshot_validation(snap: Snapshot) -> DataFrame:
    """Violations of the snapshot's promises per table and rule, zeros included.

    Rules: ``key_null`` (a key column is null), ``key_repeat`` (rows whose key
    occurs more than once), ``orphan`` (project absent from projects),
    ``counts_null`` (commit line counts) and ``array_null`` (issue arrays).
    Reports only; the tables are not altered.
    """
    stored_ids = snap.projects.select("project_id").distinct()
    out = None
    for table in schemas.TABLE_ORDER:
        df = snap.table(table)
        keys = list(schemas.KEYS[table])
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_c"), F.count_if(any_null).alias("_nulls")
        )
        key_rules = _rule_rows(
            table,
            {
                "key_null": F.coalesce(F.sum("_nulls"), F.lit(0)),
                "key_repeat": F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)),
            },
            per_key,
        )
        parts = [key_rules]
        if table != "projects":
            orphans = df.select("project_id").join(stored_ids, "project_id", "left_anti")
            parts.append(_rule_rows(table, {"orphan": F.count(F.lit(1))}, orphans))
        if table == "commits":
            bad = F.col("additions").isNull() | F.col("deletions").isNull() | F.col("total").isNull()
            parts.append(_rule_rows(table, {"counts_null": F.count_if(bad)}, df))
        if table == "issues":
            bad = F.col("assignees").isNull() | F.col("labels").isNull()
            parts.append(_rule_rows(table, {"array_null": F.count_if(bad)}, df))
        for p in parts:
            out = p if out is None else out.unionByName(p)
    return out


# -- jobs over a stored snapshot ------------------------------------------------

def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(read_snapshot(spark, root))


def run_orphan_activity(spark: SparkSession, root: str) -> DataFrame:
    return orphan_activity(read_snapshot(spark, root))


def run_shared_commits_across_projects(spark: SparkSession, root: str) -> DataFrame:
    return shared_commits_across_projects(read_table(spark, root, "commits"))


def run_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_validation(read_snapshot(spark, root))
