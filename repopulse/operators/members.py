"""Member drill-down: the member page for a set of member keys.

A key is resolved to memberships by exact username, or, only when no username
matches, by exact display name. The matched membership with the lowest
``(project_id, user_id)`` supplies the identity (username and name); all
matched memberships supply the scope, so namesakes pool their projects.
Commits then match the identity's display name and merge requests and issues
its username, inside the scope projects only; a null identity field matches
null authors.

Everything stays a DataFrame keyed by ``member_key``: the scope is never
collected to the Spark driver, and every activity table is joined to it with
equi-joins on ``(project_id, person)``. Username and display-name lookups
share one equi-join over both lookup texts (an OR condition would force a
nested loop). The
identity is a ``min_by`` aggregate, which Spark pre-aggregates per partition,
so a service account that belongs to a third of all projects does not end up
as one huge group in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.columns import MISSING_DAY, day_or, id_text, preview
from repopulse.sources.snapshot import Snapshot, read_snapshot

COMMIT_COLUMNS = (
    "project_id", "sha", "short_id", "author_name", "author_email",
    "committed_date", "message", "additions", "deletions", "total",
)

# Reference SQL (DuckDB): every distinct username as a key.
MEMBER_SCOPE_CTE = """
WITH keys AS (
  SELECT DISTINCT username AS member_key FROM repo_members WHERE username IS NOT NULL
), by_user AS (
  SELECT k.member_key, m.project_id, m.user_id, m.username, m.name
  FROM keys k JOIN repo_members m ON m.username = k.member_key
), by_name AS (
  SELECT k.member_key, m.project_id, m.user_id, m.username, m.name
  FROM keys k JOIN repo_members m ON m.name = k.member_key
  WHERE k.member_key NOT IN (SELECT member_key FROM by_user)
), matched AS (
  SELECT * FROM by_user UNION ALL SELECT * FROM by_name
), ident AS (
  SELECT member_key, username, name FROM (
    SELECT *, row_number() OVER (PARTITION BY member_key ORDER BY project_id, user_id) AS rn
    FROM matched) WHERE rn = 1
), scope AS (
  SELECT DISTINCT s.member_key, s.project_id, i.username, i.name
  FROM matched s JOIN ident i USING (member_key)
), mcommits AS (
  SELECT s.member_key, c.*
  FROM scope s JOIN repo_commits c
    ON c.project_id = s.project_id AND c.author_name IS NOT DISTINCT FROM s.name
)
"""
RESOLVE_MEMBERS_SQL = MEMBER_SCOPE_CTE + """
SELECT member_key, username, name, project_id FROM scope
"""
MEMBER_PROJECTS_SQL = MEMBER_SCOPE_CTE + """
SELECT s.member_key, p.* FROM scope s JOIN repo_projects p USING (project_id)
"""
MEMBER_COMMITS_SQL = MEMBER_SCOPE_CTE + """
SELECT * FROM mcommits
ORDER BY member_key, committed_date DESC NULLS LAST, project_id, sha
"""
MEMBER_MERGE_REQUESTS_SQL = MEMBER_SCOPE_CTE + """
SELECT s.member_key, x.project_id, x.iid, x.title, x.state,
       coalesce(substr(x.created_at, 1, 10), '') AS created_day
FROM scope s JOIN repo_merge_requests x
  ON x.project_id = s.project_id AND x.author_username IS NOT DISTINCT FROM s.username
"""
MEMBER_ISSUES_SQL = MEMBER_SCOPE_CTE + """
SELECT s.member_key, x.project_id, x.iid, x.title, x.state,
       coalesce(substr(x.created_at, 1, 10), '') AS created_day
FROM scope s JOIN repo_issues x
  ON x.project_id = s.project_id AND x.author_username IS NOT DISTINCT FROM s.username
"""
MEMBER_COMMIT_LOG_SQL = MEMBER_SCOPE_CTE + """
SELECT c.member_key, c.project_id, c.sha, c.short_id,
       CASE WHEN p.project_id IS NULL THEN CAST(c.project_id AS VARCHAR) ELSE p.name END AS project_label,
       coalesce(substr(c.committed_date, 1, 10), '') AS day,
       substr(c.message, 1, 80) AS message_preview, c.additions, c.deletions
FROM mcommits c LEFT JOIN repo_projects p ON p.project_id = c.project_id
ORDER BY c.member_key, c.committed_date DESC NULLS LAST, c.project_id, c.sha
"""
MEMBER_PROJECT_STATS_SQL = MEMBER_SCOPE_CTE + """
SELECT c.member_key, c.project_id,
       CASE WHEN max(p.project_id) IS NULL THEN CAST(c.project_id AS VARCHAR) ELSE max(p.name) END AS project_label,
       count(*) AS commits, CAST(sum(c.additions) AS BIGINT) AS additions,
       CAST(sum(c.deletions) AS BIGINT) AS deletions
FROM mcommits c LEFT JOIN repo_projects p ON p.project_id = c.project_id
GROUP BY c.member_key, c.project_id ORDER BY c.member_key, c.project_id
"""
MEMBER_PROJECT_CONTRIBUTIONS_SQL = MEMBER_SCOPE_CTE + """
SELECT s.member_key, s.project_id, p.path_with_namespace,
       count(c.sha) AS commits, CAST(coalesce(sum(c.additions), 0) AS BIGINT) AS additions,
       CAST(coalesce(sum(c.deletions), 0) AS BIGINT) AS deletions
FROM scope s JOIN repo_projects p ON p.project_id = s.project_id
LEFT JOIN mcommits c ON c.member_key = s.member_key AND c.project_id = s.project_id
GROUP BY s.member_key, s.project_id, p.path_with_namespace
"""
MEMBER_SUMMARY_SQL = MEMBER_SCOPE_CTE + """
SELECT i.member_key, i.username, i.name,
  (SELECT count(*) FROM scope s JOIN repo_projects p USING (project_id)
    WHERE s.member_key = i.member_key) AS projects,
  (SELECT count(*) FROM mcommits c WHERE c.member_key = i.member_key) AS commits,
  (SELECT count(*) FROM scope s JOIN repo_merge_requests x
     ON x.project_id = s.project_id AND x.author_username IS NOT DISTINCT FROM s.username
    WHERE s.member_key = i.member_key) AS merge_requests,
  (SELECT count(*) FROM scope s JOIN repo_issues x
     ON x.project_id = s.project_id AND x.author_username IS NOT DISTINCT FROM s.username
    WHERE s.member_key = i.member_key) AS issues
FROM ident i
"""


@dataclass(frozen=True)
class MemberScope:
    """Resolved keys: one identity per key and its distinct scope projects.

    ``identities``: member_key, username, name (one row per resolved key).
    ``scope``: member_key, username, name, project_id (one row per key and project).
    """

    identities: DataFrame
    scope: DataFrame


def _keys_frame(spark: SparkSession, members: DataFrame, keys) -> DataFrame:
    if keys is None:
        return (
            members.where(F.col("username").isNotNull())
            .select(F.col("username").alias("member_key"))
            .distinct()
        )
    if isinstance(keys, DataFrame):
        return keys.select("member_key").distinct()
    values = sorted({str(k) for k in keys})
    return spark.createDataFrame([(v,) for v in values], "member_key STRING")


def resolve_scope(members: DataFrame, keys: Iterable[str] | DataFrame | None = None) -> MemberScope:
    """Resolve member keys to identities and scope projects (see module docs).

    Every membership is offered under two lookup texts, its username (match
    kind 0) and its display name (kind 1), so one equi-join finds all
    candidates of a key; a key then keeps only its best kind, which is the
    username match whenever one exists.
    """
    spark = members.sparkSession
    k = _keys_frame(spark, members, keys)
    offers = members.select(
        "project_id",
        "user_id",
        "username",
        "name",
        F.explode(
            F.array(
                F.struct(F.col("username").alias("lookup"), F.lit(0).alias("kind")),
                F.struct(F.col("name").alias("lookup"), F.lit(1).alias("kind")),
            )
        ).alias("o"),
    ).select("project_id", "user_id", "username", "name", "o.lookup", "o.kind")
    candidates = k.join(offers, k.member_key == offers.lookup).drop("lookup")
    best = candidates.groupBy("member_key").agg(F.min("kind").alias("kind"))
    matched = candidates.join(best, ["member_key", "kind"], "left_semi")
    identities = matched.groupBy("member_key").agg(
        F.min_by(
            F.struct("username", "name"), F.struct("project_id", "user_id")
        ).alias("who")
    ).select("member_key", "who.username", "who.name")
    scope = (
        matched.select("member_key", "project_id")
        .distinct()
        .join(identities, "member_key")
        .select("member_key", "username", "name", "project_id")
    )
    return MemberScope(identities=identities, scope=scope)


def resolve_members(members: DataFrame, keys=None) -> DataFrame:
    """One row per key and scope project: member_key, username, name, project_id."""
    return resolve_scope(members, keys).scope


def member_projects(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, the stored projects in its scope with their stored columns."""
    return ms.scope.select("member_key", "project_id").join(snap.projects, "project_id").select(
        "member_key", *snap.projects.columns
    )


def _matched_commits(snap: Snapshot, ms: MemberScope) -> DataFrame:
    s = ms.scope.select("member_key", F.col("project_id").alias("_pid"), F.col("name").alias("_name"))
    c = snap.commits
    return c.join(
        s, (c.project_id == s._pid) & c.author_name.eqNullSafe(s._name)
    ).select("member_key", *COMMIT_COLUMNS)


def member_commits(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, commits under the identity's display name in scope, newest first."""
    return _matched_commits(snap, ms).orderBy(
        "member_key", F.desc_nulls_last("committed_date"), "project_id", "sha"
    )


def _matched_by_username(table: DataFrame, ms: MemberScope) -> DataFrame:
    s = ms.scope.select("member_key", F.col("project_id").alias("_pid"), F.col("username").alias("_user"))
    return table.join(
        s, (table.project_id == s._pid) & table.author_username.eqNullSafe(s._user)
    ).select(
        "member_key",
        "project_id",
        "iid",
        "title",
        "state",
        day_or("created_at", MISSING_DAY).alias("created_day"),
    )


def member_merge_requests(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, merge requests authored under the identity's username in scope."""
    return _matched_by_username(snap.merge_requests, ms)


def member_issues(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, issues authored (never merely assigned) under the identity's username."""
    return _matched_by_username(snap.issues, ms)


def _labels(snap: Snapshot) -> DataFrame:
    return snap.projects.select(
        F.col("project_id").alias("_lpid"), F.col("name").alias("_lname"), F.lit(True).alias("_stored")
    )


def _label_col() -> F.Column:
    return F.when(F.col("_stored"), F.col("_lname")).otherwise(id_text("project_id"))


def member_commit_log(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, the commit listing labelled by project name (or id when unknown)."""
    c = _matched_commits(snap, ms)
    lab = _labels(snap)
    return (
        c.join(lab, c.project_id == lab._lpid, "left")
        .select(
            "member_key",
            "project_id",
            "sha",
            "short_id",
            _label_col().alias("project_label"),
            day_or("committed_date", MISSING_DAY).alias("day"),
            preview("message").alias("message_preview"),
            "additions",
            "deletions",
            "committed_date",
        )
        .orderBy("member_key", F.desc_nulls_last("committed_date"), "project_id", "sha")
        .drop("committed_date")
    )


def _commit_totals(snap: Snapshot, ms: MemberScope) -> DataFrame:
    return _matched_commits(snap, ms).groupBy("member_key", "project_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum("additions").cast("bigint").alias("additions"),
        F.sum("deletions").cast("bigint").alias("deletions"),
    )


def member_project_stats(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key and project with matching commits, totals labelled by project."""
    t = _commit_totals(snap, ms)
    lab = _labels(snap)
    return (
        t.join(lab, t.project_id == lab._lpid, "left")
        .select(
            "member_key",
            "project_id",
            _label_col().alias("project_label"),
            "commits",
            "additions",
            "deletions",
        )
        .orderBy("member_key", "project_id")
    )


def member_project_contributions(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per key, every stored scope project with the member's totals, zeros where none."""
    stored = ms.scope.select("member_key", "project_id").join(
        snap.projects.select("project_id", "path_with_namespace"), "project_id"
    )
    t = _commit_totals(snap, ms)
    return stored.join(t, ["member_key", "project_id"], "left").select(
        "member_key",
        "project_id",
        "path_with_namespace",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("commits", "additions", "deletions")],
    )


def member_summary(snap: Snapshot, ms: MemberScope) -> DataFrame:
    """Per resolved key, identity and counts of stored projects and activity.

    The four listings are unioned as narrow ``(member_key, tag)`` rows and
    counted in one aggregate, then attached to the identities; zero counts
    come from the left join.
    """
    tag = F.col("tag")
    parts = (
        member_projects(snap, ms).select("member_key", F.lit("projects").alias("tag"))
        .unionByName(_matched_commits(snap, ms).select("member_key", F.lit("commits").alias("tag")))
        .unionByName(member_merge_requests(snap, ms).select("member_key", F.lit("merge_requests").alias("tag")))
        .unionByName(member_issues(snap, ms).select("member_key", F.lit("issues").alias("tag")))
    )
    names = ("projects", "commits", "merge_requests", "issues")
    counts = parts.groupBy("member_key").agg(*[F.count_if(tag == n).alias(n) for n in names])
    return ms.identities.join(counts, "member_key", "left").select(
        "member_key",
        "username",
        "name",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    )


# -- jobs over a stored snapshot ------------------------------------------------

def _prepare(spark: SparkSession, root: str, keys):
    snap = read_snapshot(spark, root)
    return snap, resolve_scope(snap.members, keys)


def run_resolve_members(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return _prepare(spark, root, keys)[1].scope


def run_member_projects(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_projects(*_prepare(spark, root, keys))


def run_member_commits(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_commits(*_prepare(spark, root, keys))


def run_member_merge_requests(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_merge_requests(*_prepare(spark, root, keys))


def run_member_issues(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_issues(*_prepare(spark, root, keys))


def run_member_commit_log(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_commit_log(*_prepare(spark, root, keys))


def run_member_project_stats(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_project_stats(*_prepare(spark, root, keys))


def run_member_project_contributions(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_project_contributions(*_prepare(spark, root, keys))


def run_member_summary(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return member_summary(*_prepare(spark, root, keys))
