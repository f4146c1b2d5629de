"""Keeping saved daily totals of commits current after a sync.

The totals behind the commit charts have a row per project, author and day. A
refresh does not recount the commits table: it takes the old version of each
commit that was fetched or is gone off its group and adds the new version to the
group it belongs to now. Only commits with a fetched or gone key are looked up
in the stored table.

Every refresh writes a new version of the totals to its own folder, so a failed
one leaves the last totals as they are. The commits it touched are kept beside
them. The next refresh believes these rather than the stored table, so it does
not matter whether the table has been synced in between, and applying the same
responses again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions.columns import day_of
from repopulse.operators.normalize import normalize_commits
from repopulse.operators.upsert import UPSERT_COMMITS_SQL, stored_winners
from repopulse.plans.purge import complete_pages, gone_rows
from repopulse.session import fresh_dir
from repopulse.sources.snapshot import read_api_pages, read_table
from repopulse.streaming.common import committed_versions, version_path, write_version

GROUP = ["project_id", "author_name", "day"]
SUMS = ["commits", "additions", "deletions"]
TOTALS_SCHEMA = "project_id long, author_name string, day string, commits long, additions long, deletions long"
TOUCHED_SCHEMA = "project_id long, sha string, author_name string, day string, commits long, additions long, deletions long"


def _counted(commits: DataFrame, count: Column) -> DataFrame:
    """Commits as rows of the totals, by key; ``count`` is 1 for a commit that is there."""
    return commits.select(
        "project_id", "sha", "author_name", day_of("committed_date").alias("day"),
        count.cast("long").alias("commits"), *[(F.col(c) * count).cast("long").alias(c) for c in ("additions", "deletions")],
    )


def daily_totals(commits: DataFrame) -> DataFrame:
    """Commits and changed lines per project, author and day, counted from all commits."""
    return _summed(_counted(commits, F.lit(1)))


def _summed(rows: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMS]
    return rows.groupBy(*GROUP).agg(*sums).where("commits > 0")


def save_totals(totals: DataFrame, folder: str) -> None:
    """Save ``totals`` as the first version under ``folder``, for refreshes to start from."""
    spark = totals.sparkSession
    write_version(spark.createDataFrame([], TOUCHED_SCHEMA), f"{folder}/touched", 0)
    write_version(totals, f"{folder}/totals", 0)


def _version(spark: SparkSession, folder: str) -> int:
    return committed_versions(spark, f"{folder}/totals")[-1]


def saved_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The newest totals saved under ``folder``."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(version_path(f"{folder}/totals", _version(spark, folder)))


def refresh_totals(stored: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Bring the totals under ``folder`` up to date with the fetched ``pages``; return them.

    ``stored`` is the commits table before the sync of these pages or after it.
    """
    spark, keys = stored.sparkSession, list(schemas.KEYS["commits"])
    version = _version(spark, folder)
    fetched = stored_winners(normalize_commits(pages), "commits")
    gone = gone_rows(stored, *complete_pages(pages.where("resource = 'commits'")), "commits")
    now = _counted(fetched, F.lit(1)).unionByName(_counted(gone, F.lit(0)))
    write_version(now, f"{folder}/touched", version + 1)

    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(version_path(f"{folder}/touched", version + 1))
    last = spark.read.schema(TOUCHED_SCHEMA).parquet(version_path(f"{folder}/touched", version))
    unknown = touched.select(*keys).join(last.select(*keys), keys, "left_anti")
    before = _counted(stored.join(unknown, keys, "left_semi"), F.lit(1)).unionByName(
        last.join(touched.select(*keys), keys, "left_semi")
    )
    taken_off = before.select(*GROUP, *[(-F.col(name)).alias(name) for name in SUMS])
    moved = saved_totals(spark, folder).unionByName(touched.select(*GROUP, *SUMS)).unionByName(taken_off)
    write_version(_summed(moved), f"{folder}/totals", version + 1)
    return saved_totals(spark, folder)


def run_refresh_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Save the totals of the stored commits of ``root``, then refresh them with its saved pages."""
    folder, stored = fresh_dir(spark, "activity-rollup"), read_table(spark, root, "commits")
    save_totals(daily_totals(stored), folder)
    return refresh_totals(stored, read_api_pages(spark, root), folder)


# Reference SQL (DuckDB): a full recount of the upserted table without gone commits.
REFRESH_ACTIVITY_ROLLUP_SQL = f"""
WITH latest AS (
  SELECT project_id, page, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body
  FROM api_pages WHERE resource = 'commits' GROUP BY project_id, page
),
good AS (
  SELECT *, json_array_length(body) AS n FROM latest
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
ends AS (SELECT project_id, min(page) AS end_page FROM good WHERE n = 0 GROUP BY project_id),
complete AS (
  SELECT g.project_id FROM good g JOIN ends e ON g.project_id = e.project_id AND g.page BETWEEN 1 AND e.end_page
  GROUP BY g.project_id HAVING count(*) = max(e.end_page)
),
sent AS (
  SELECT DISTINCT g.project_id, unnest(json_extract_string(g.body, '$[*].id')) AS sha
  FROM good g JOIN ends e ON g.project_id = e.project_id AND g.page <= e.end_page
),
gone AS (
  SELECT project_id, sha FROM repo_commits c WHERE project_id IN (FROM complete)
    AND NOT EXISTS (SELECT 1 FROM sent s WHERE s.project_id = c.project_id AND s.sha = c.sha)
)
SELECT project_id, author_name, committed_date[:10] AS day, count(*) AS commits,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions
FROM ({UPSERT_COMMITS_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.project_id = n.project_id AND g.sha = n.sha)
GROUP BY ALL
"""
