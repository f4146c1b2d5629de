"""Work sessions: commits of one author that follow each other closely.

An author may hold a large share of all commits, so nothing sorts all commits of
an author in one task. Sessions are found within days first. A day's first commit
continues the session before it if the author's last commit on an earlier day is
near enough; that needs one row per author and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import INSTANT, micros_of
from repopulse.sources.snapshot import read_table

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def author_work_sessions(commits: DataFrame, gap_minutes: float = 120) -> DataFrame:
    """One row per session: author, first and last instant, minutes, distinct commits and projects.

    A session ends where the author's next commit, in any project, comes more
    than ``gap_minutes`` later. Authors are exact texts and null is one of them;
    commits whose date is no date-time with an offset are left out.
    """
    gap = int(gap_minutes * MINUTE)
    timed = commits.select("author_name", "project_id", "sha", micros_of("committed_date").alias("at")).where("at is not null")
    moments = timed.select("author_name", "at").distinct().withColumn("day", F.floor(F.col("at") / DAY))

    in_day = Window.partitionBy("author_name", "day").orderBy("at")
    starts = F.when(F.col("at") - F.lag("at").over(in_day) > gap, F.col("at"))
    marked = moments.withColumn("start", starts)
    days = marked.groupBy("author_name", "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("start").alias("last_start")
    )
    by_day = Window.partitionBy("author_name").orderBy("day")
    before = F.lag("last").over(by_day)
    opening = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    days = days.withColumn("opening", opening)
    running = F.last(F.coalesce("last_start", "opening"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(
        F.col("author_name").alias("_author"), F.col("day").alias("_day"), F.coalesce("opening", running).alias("carried")
    )
    same_day = marked["author_name"].eqNullSafe(days["_author"]) & (marked["day"] == days["_day"])
    latest = F.last("start", ignorenulls=True).over(in_day)
    placed = marked.withColumn("latest", latest).join(days, same_day).select(
        F.col("author_name").alias("_author"), F.col("at").alias("_at"), F.coalesce("latest", "carried").alias("session")
    )

    same_moment = timed["author_name"].eqNullSafe(placed["_author"]) & (timed["at"] == placed["_at"])
    return timed.join(placed, same_moment).groupBy("author_name", "session").agg(
        F.max("at").alias("end"), F.count_distinct("sha").alias("commits"), F.count_distinct("project_id").alias("projects")
    ).select(
        "author_name",
        F.timestamp_micros("session").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        ((F.col("end") - F.col("session")) / MINUTE).alias("minutes"),
        "commits",
        "projects",
    )


def run_author_work_sessions(spark: SparkSession, root: str, gap_minutes: float = 120) -> DataFrame:
    return author_work_sessions(read_table(spark, root, "commits"), gap_minutes)


# Reference SQL (DuckDB) for gaps of 120 minutes.
AUTHOR_WORK_SESSIONS_SQL = rf"""
WITH timed AS (
  SELECT author_name, project_id, sha, epoch_us(CAST(committed_date AS TIMESTAMPTZ)) AS t
  FROM repo_commits WHERE regexp_matches(committed_date, '{INSTANT}')
),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY author_name ORDER BY t) > 7200000000, true) AS starts FROM timed
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY author_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT author_name, make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS ended_at,
       (max(t) - min(t)) / 60000000.0 AS minutes, count(DISTINCT sha) AS commits, count(DISTINCT project_id) AS projects
FROM numbered GROUP BY author_name, session
"""
