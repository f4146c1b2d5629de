"""Normalising decoded API records into stored rows.

One row per record occurrence, with the record's ``page`` and ``pos`` kept so
the upsert can tell which occurrence is the latest. The defaults follow the
sync's JavaScript-style rules: optional text named below turns ``""`` into
null, missing line statistics become 0 (``total`` is copied, never
recomputed), missing arrays become ``[]``. Other text is copied as sent:
never trimmed or case-folded. Project ids of member, commit, merge request and
issue rows come from the response row (the list being read), not the record.

``read`` turns pages into records: ``decode_records`` checks saved pages and fails
on broken lists, ``records_so_far`` takes what a running fetch has, and
``parse_records`` takes pages that were decoded before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.pages import decode_records
from repopulse.sources.snapshot import read_api_pages


Reader = Callable[[DataFrame, str], DataFrame]


def _text_or_null(col: str) -> Column:
    """Falsy text becomes null: an empty string, null or an absent field."""
    return F.nullif(F.col(col), F.lit(""))


def _count_or_zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


def normalize_projects(pages: DataFrame, read: Reader = decode_records) -> DataFrame:
    """Project listing records as stored project rows."""
    return read(pages, "projects").select(
        "page",
        "pos",
        F.col("rec.id").cast("bigint").alias("project_id"),
        F.col("rec.name").alias("name"),
        F.col("rec.path_with_namespace").alias("path_with_namespace"),
        _text_or_null("rec.description").alias("description"),
        F.col("rec.created_at").alias("created_at"),
        _text_or_null("rec.default_branch").alias("default_branch"),
        F.col("rec.web_url").alias("web_url"),
    )


def normalize_members(pages: DataFrame, read: Reader = decode_records) -> DataFrame:
    """Member records of each listed project as stored membership rows."""
    return read(pages, "members").select(
        "project_id",
        "page",
        "pos",
        F.col("rec.id").cast("bigint").alias("user_id"),
        F.col("rec.username").alias("username"),
        F.col("rec.name").alias("name"),
        F.col("rec.access_level").alias("access_level"),
    )


def normalize_commits(pages: DataFrame, read: Reader = decode_records) -> DataFrame:
    """Commit records as stored commit rows, line statistics flattened."""
    return read(pages, "commits").select(
        "project_id",
        "page",
        "pos",
        F.col("rec.id").alias("sha"),
        F.col("rec.short_id").alias("short_id"),
        F.col("rec.author_name").alias("author_name"),
        F.col("rec.author_email").alias("author_email"),
        F.col("rec.committed_date").alias("committed_date"),
        F.col("rec.message").alias("message"),
        _count_or_zero("rec.stats.additions").alias("additions"),
        _count_or_zero("rec.stats.deletions").alias("deletions"),
        _count_or_zero("rec.stats.total").alias("total"),
    )


def normalize_merge_requests(pages: DataFrame, read: Reader = decode_records) -> DataFrame:
    """Merge request records as stored rows, the author flattened."""
    return read(pages, "merge_requests").select(
        "project_id",
        "page",
        "pos",
        F.col("rec.iid").cast("bigint").alias("iid"),
        F.col("rec.title").alias("title"),
        _text_or_null("rec.author.username").alias("author_username"),
        _text_or_null("rec.author.name").alias("author_name"),
        F.col("rec.state").alias("state"),
        F.col("rec.created_at").alias("created_at"),
        _text_or_null("rec.merged_at").alias("merged_at"),
        _text_or_null("rec.closed_at").alias("closed_at"),
        F.col("rec.source_branch").alias("source_branch"),
        F.col("rec.target_branch").alias("target_branch"),
        _text_or_null("rec.merge_commit_sha").alias("merge_commit_sha"),
    )


def normalize_issues(pages: DataFrame, read: Reader = decode_records) -> DataFrame:
    """Issue records as stored rows: author flattened, assignees trimmed to two fields."""
    def person(a: Column) -> Column:
        return F.struct(a["username"].alias("username"), a["name"].alias("name"))

    return read(pages, "issues").select(
        "project_id",
        "page",
        "pos",
        F.col("rec.iid").cast("bigint").alias("iid"),
        F.col("rec.title").alias("title"),
        _text_or_null("rec.author.username").alias("author_username"),
        _text_or_null("rec.author.name").alias("author_name"),
        F.coalesce(F.transform(F.col("rec.assignees"), person), F.array().cast("array<struct<username:string,name:string>>")).alias("assignees"),
        F.col("rec.state").alias("state"),
        F.coalesce(F.col("rec.labels"), F.array().cast("array<string>")).alias("labels"),
        F.col("rec.created_at").alias("created_at"),
        _text_or_null("rec.closed_at").alias("closed_at"),
    )


NORMALIZERS = {
    "projects": normalize_projects,
    "members": normalize_members,
    "commits": normalize_commits,
    "merge_requests": normalize_merge_requests,
    "issues": normalize_issues,
}


def normalize(pages: DataFrame, table: str, read: Reader = decode_records) -> DataFrame:
    return NORMALIZERS[table](pages, read)


# -- jobs over saved pages ------------------------------------------------------

def run_normalize_projects(spark: SparkSession, root: str) -> DataFrame:
    return normalize_projects(read_api_pages(spark, root))


def run_normalize_members(spark: SparkSession, root: str) -> DataFrame:
    return normalize_members(read_api_pages(spark, root))


def run_normalize_commits(spark: SparkSession, root: str) -> DataFrame:
    return normalize_commits(read_api_pages(spark, root))


def run_normalize_merge_requests(spark: SparkSession, root: str) -> DataFrame:
    return normalize_merge_requests(read_api_pages(spark, root))


def run_normalize_issues(spark: SparkSession, root: str) -> DataFrame:
    return normalize_issues(read_api_pages(spark, root))


# Reference SQL (DuckDB): the records of each list normalised, over the
# decoded records of the page decoding rules.
def _records_sql() -> str:
    from repopulse.sources.pages import DECODED_RECORDS_CTE

    return DECODED_RECORDS_CTE


NORMALIZE_PROJECTS_SQL = _records_sql() + """
SELECT page, pos, CAST(rec->>'id' AS BIGINT) AS project_id, rec->>'name' AS name,
       rec->>'path_with_namespace' AS path_with_namespace,
       nullif(rec->>'description', '') AS description, rec->>'created_at' AS created_at,
       nullif(rec->>'default_branch', '') AS default_branch, rec->>'web_url' AS web_url
FROM records WHERE resource = 'projects'
"""
NORMALIZE_MEMBERS_SQL = _records_sql() + """
SELECT project_id, page, pos, CAST(rec->>'id' AS BIGINT) AS user_id, rec->>'username' AS username,
       rec->>'name' AS name, CAST(rec->>'access_level' AS BIGINT) AS access_level
FROM records WHERE resource = 'members'
"""
NORMALIZE_COMMITS_SQL = _records_sql() + """
SELECT project_id, page, pos, rec->>'id' AS sha, rec->>'short_id' AS short_id,
       rec->>'author_name' AS author_name, rec->>'author_email' AS author_email,
       rec->>'committed_date' AS committed_date, rec->>'message' AS message,
       coalesce(CAST(rec->'stats'->>'additions' AS BIGINT), 0) AS additions,
       coalesce(CAST(rec->'stats'->>'deletions' AS BIGINT), 0) AS deletions,
       coalesce(CAST(rec->'stats'->>'total' AS BIGINT), 0) AS total
FROM records WHERE resource = 'commits'
"""
NORMALIZE_MERGE_REQUESTS_SQL = _records_sql() + """
SELECT project_id, page, pos, CAST(rec->>'iid' AS BIGINT) AS iid, rec->>'title' AS title,
       nullif(rec->'author'->>'username', '') AS author_username,
       nullif(rec->'author'->>'name', '') AS author_name, rec->>'state' AS state,
       rec->>'created_at' AS created_at, nullif(rec->>'merged_at', '') AS merged_at,
       nullif(rec->>'closed_at', '') AS closed_at, rec->>'source_branch' AS source_branch,
       rec->>'target_branch' AS target_branch, nullif(rec->>'merge_commit_sha', '') AS merge_commit_sha
FROM records WHERE resource = 'merge_requests'
"""
NORMALIZE_ISSUES_SQL = _records_sql() + """
SELECT project_id, page, pos, CAST(rec->>'iid' AS BIGINT) AS iid, rec->>'title' AS title,
       nullif(rec->'author'->>'username', '') AS author_username,
       nullif(rec->'author'->>'name', '') AS author_name,
       coalesce(list_transform(CAST(rec->'assignees' AS JSON[]),
                lambda a: {'username': a->>'username', 'name': a->>'name'}), []) AS assignees,
       rec->>'state' AS state, coalesce(CAST(rec->'labels' AS VARCHAR[]), []) AS labels,
       rec->>'created_at' AS created_at, nullif(rec->>'closed_at', '') AS closed_at
FROM records WHERE resource = 'issues'
"""
