"""Who carries which work: labels, assignees, idle members and pooled contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.text import fold
from repopulse.operators.identity import identity_graph, identity_groups
from repopulse.sources.snapshot import StoredSnapshot, read_snapshot, read_table


def _folded_label(label: Column) -> Column:
    """The label without outer white space of any kind, in lower case."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+\z", ""))


def label_usage(issues: DataFrame) -> DataFrame:
    """Issues of each project per folded label; an issue counts once for each of its labels."""
    labels = F.array_distinct(F.transform("labels", _folded_label))
    rows = issues.select("project_id", F.explode(labels).alias("label")).where("label <> ''")
    return rows.groupBy("project_id", "label").agg(F.count("*").alias("issues"))


def assignee_workload(issues: DataFrame) -> DataFrame:
    """Open and closed issues per assigned username; issues without one belong to the null username."""
    names = F.array_distinct(F.filter(F.transform("assignees", lambda a: a["username"]), lambda name: name.isNotNull()))
    rows = issues.select(F.explode_outer(names).alias("username"), "project_id", "state", "created_at")
    is_open = F.col("state") == "opened"
    return rows.groupBy("username").agg(
        F.count_if(is_open).alias("open_issues"),
        F.count_if(F.col("state") == "closed").alias("closed_issues"),
        F.count_distinct(F.when(is_open, F.col("project_id"))).alias("projects"),
        F.substring(F.min(F.when(is_open, F.col("created_at"))), 1, 10).alias("oldest_open_day"),
    )


def stale_members(snapshot: StoredSnapshot, since: str) -> DataFrame:
    """Memberships whose user did nothing in that project since the day ``since``.

    Commits know people by display name, merge requests and issues by username.
    Each side is reduced to one latest date per person and project before the join.
    """

    def latest(rows: DataFrame, person: str, date: str, name: str) -> DataFrame:
        return rows.groupBy(F.col("project_id").alias(f"{name}_project"), F.col(person).alias(f"{name}_person")).agg(
            F.max(date).alias(name)
        )

    columns = ("project_id", "author_username", "created_at")
    filed = snapshot.merge_requests.select(*columns).unionByName(snapshot.issues.select(*columns))
    commits = latest(snapshot.commits, "author_name", "committed_date", "committed")
    items = latest(filed, "author_username", "created_at", "filed")
    members = snapshot.members
    found = members.join(
        commits, (members.project_id == commits.committed_project) & members.name.eqNullSafe(commits.committed_person), "left"
    ).join(items, (members.project_id == items.filed_project) & members.username.eqNullSafe(items.filed_person), "left")
    last = F.greatest("committed", "filed")
    return found.where(last.isNull() | (last < since)).select(*members.columns, F.substring(last, 1, 10).alias("last_active_day"))


def team_contributions(snapshot: StoredSnapshot) -> DataFrame:
    """What each person did in each stored project, under all names, emails and usernames they use.

    Rows are counted per spelling first, so folding and the identity join see
    each spelling once per project.
    """

    def node(kind: str, text: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), fold(text))

    def counted(rows: DataFrame, who: list[str], person: Column, **sums: Column) -> DataFrame:
        grouped = rows.groupBy("project_id", *who).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        return grouped.select("project_id", person.alias("node"), *sums)

    one = F.lit(1).cast("long")
    by_name = F.coalesce(node("name", "author_name"), node("email", "author_email"))
    by_username = F.coalesce(node("user", "username"), node("name", "name"))
    parts = [
        counted(
            snapshot.commits, ["author_name", "author_email"], by_name,
            commits=one, additions=F.col("additions"), deletions=F.col("deletions"),
        ),
        counted(snapshot.merge_requests, ["author_username"], node("user", "author_username"), merge_requests=one),
        counted(snapshot.issues, ["author_username"], node("user", "author_username"), issues=one),
        counted(snapshot.members, ["username", "name"], by_username, memberships=one),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    groups = identity_groups(*identity_graph(snapshot.commits, snapshot.members))
    person = F.coalesce("group_id", "node").alias("person")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    done = rows.join(snapshot.projects.select("project_id"), "project_id", "left_semi").join(groups, "node", "left")
    done = done.groupBy("project_id", person).agg(
        (F.coalesce(F.sum("memberships"), F.lit(0)) > 0).alias("member"),
        *[total(name) for name in ("commits", "additions", "deletions", "merge_requests", "issues")],
    )
    whole = snapshot.commits.groupBy("project_id").agg(F.count("*").alias("all_commits"))
    share = F.coalesce(F.col("commits") / F.col("all_commits"), F.lit(0.0)).alias("commit_share")
    return done.join(whole, "project_id", "left").select(*done.columns, share)


def run_label_usage(spark: SparkSession, root: str) -> DataFrame:
    return label_usage(read_table(spark, root, "issues"))


def run_assignee_workload(spark: SparkSession, root: str) -> DataFrame:
    return assignee_workload(read_table(spark, root, "issues"))


def run_stale_members(spark: SparkSession, root: str, since: str = "2026-07-01") -> DataFrame:
    return stale_members(read_snapshot(spark, root), since)


def run_team_contributions(spark: SparkSession, root: str) -> DataFrame:
    return team_contributions(read_snapshot(spark, root))


# Reference SQL (DuckDB).
LABEL_USAGE_SQL = r"""
WITH labels AS (
    SELECT project_id, iid, lower(regexp_replace(label, '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g')) AS label
    FROM (SELECT project_id, iid, unnest(labels) AS label FROM repo_issues))
SELECT project_id, label, count(DISTINCT iid) AS issues FROM labels WHERE label <> '' GROUP BY project_id, label
"""
ASSIGNEE_WORKLOAD_SQL = """
WITH named AS (
    SELECT DISTINCT project_id, iid, a.username AS username
    FROM (SELECT project_id, iid, unnest(assignees) AS a FROM repo_issues) WHERE a.username IS NOT NULL)
SELECT n.username, count(*) FILTER (state = 'opened') AS open_issues, count(*) FILTER (state = 'closed') AS closed_issues,
       count(DISTINCT i.project_id) FILTER (state = 'opened') AS projects,
       (min(created_at) FILTER (state = 'opened'))[:10] AS oldest_open_day
FROM repo_issues i LEFT JOIN named n ON n.project_id = i.project_id AND n.iid = i.iid GROUP BY n.username
"""
STALE_MEMBERS_SQL = """
WITH c AS (SELECT project_id, author_name, max(committed_date) AS d FROM repo_commits GROUP BY ALL),
f AS (
    SELECT project_id, author_username, max(created_at) AS d
    FROM (SELECT project_id, author_username, created_at FROM repo_merge_requests
          UNION ALL SELECT project_id, author_username, created_at FROM repo_issues) GROUP BY ALL)
SELECT m.*, greatest(c.d, f.d)[:10] AS last_active_day
FROM repo_members m
LEFT JOIN c ON c.project_id = m.project_id AND c.author_name IS NOT DISTINCT FROM m.name
LEFT JOIN f ON f.project_id = m.project_id AND f.author_username IS NOT DISTINCT FROM m.username
WHERE coalesce(greatest(c.d, f.d) < '2026-07-01', true)
"""
