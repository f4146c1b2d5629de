"""How work moved over time: lead times, backlogs and period digests.

Days are the first ten characters of a date's text, in its own offset. Only
lead times parse dates, since they measure the time between two instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import INSTANT, day_of, micros_of
from repopulse.sources.snapshot import StoredSnapshot, read_snapshot, read_table

HOUR = 3_600_000_000
DAY = 24 * HOUR


def merge_request_lead_time(merge_requests: DataFrame) -> DataFrame:
    """Per project: merged requests and the median and 90th percentile of their hours to merge.

    Percentiles are exact. Positions come from running counts over whole hours
    and then within an hour, so no task sorts all requests of a large project.
    """
    spans = merge_requests.select("project_id", (micros_of("merged_at") - micros_of("created_at")).alias("span"))
    values = spans.where("span is not null").groupBy("project_id", "span").agg(F.count("*").alias("n"))
    values = values.withColumn("hour", F.floor(F.col("span") / HOUR))
    project = Window.partitionBy("project_id")
    earlier = project.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = values.groupBy("project_id", "hour").agg(F.sum("n").alias("in_hour")).select(
        "project_id",
        "hour",
        F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_hour").over(project).alias("merged"),
    )
    within = Window.partitionBy("project_id", "hour").orderBy("span")
    placed = values.withColumn("upto", F.sum("n").over(within)).join(hours, ["project_id", "hour"])
    end = F.col("before") + F.col("upto")

    def percentile(share: float) -> Column:
        place = (F.col("merged") - 1) * F.lit(share)
        at = lambda k: F.max(F.when((k >= end - F.col("n")) & (k < end), F.col("span") / HOUR))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return placed.groupBy("project_id").agg(
        F.max("merged").alias("merged"), percentile(0.5).alias("median_hours"), percentile(0.9).alias("p90_hours")
    )


def issue_time_to_close(issues: DataFrame, as_of: str) -> DataFrame:
    """Per project: issues, those closed by ``as_of``, and the days after which a quarter, half and three quarters are closed.

    Issues that are still open count as open for at least their age so far (the
    Kaplan-Meier estimate), which a mean over closed issues leaves out. Running
    counts and products go over whole days and then within a day, so no task sorts
    all issues of a large project.
    """
    (now,) = issues.sparkSession.sql("SELECT unix_micros(timestamp(:day))", args={"day": as_of}).first()
    created, closed = micros_of("created_at"), micros_of("closed_at")
    was_closed = closed.isNotNull() & (closed <= now)
    age = F.greatest(F.when(was_closed, closed).otherwise(now) - created, F.lit(0))
    seen = issues.where(created <= now).select("project_id", age.alias("age"), F.coalesce(was_closed, F.lit(False)).alias("closed"))
    ages = seen.groupBy("project_id", "age").agg(F.count("*").alias("n"), F.count_if("closed").alias("ended"))
    ages = ages.withColumn("day", F.floor(F.col("age") / DAY))

    earlier_days = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day = Window.partitionBy("project_id", "day").orderBy("age")
    totals = ages.groupBy("project_id").agg(F.sum("n").alias("issues"), F.sum("ended").alias("closed"))
    younger = ages.groupBy("project_id", "day").agg(F.sum("n").alias("in_day")).select(
        "project_id", "day", F.coalesce(F.sum("in_day").over(earlier_days), F.lit(0)).alias("younger")
    )
    at_risk = F.col("issues") - F.col("younger") - F.sum("n").over(day) + F.col("n")
    still_open = 1 - F.col("ended") / at_risk
    # the logarithm of 0, at an age that no issue outlasts, is null in Spark
    steps = ages.join(younger, ["project_id", "day"]).join(totals, "project_id").select(
        *ages.columns, F.coalesce(F.log(still_open), F.lit(-1e9)).alias("step")
    )
    before = steps.groupBy("project_id", "day").agg(F.sum("step").alias("in_day")).select(
        "project_id", "day", F.coalesce(F.sum("in_day").over(earlier_days), F.lit(0.0)).alias("before")
    )
    share = F.exp(F.col("before") + F.sum("step").over(day))
    curve = steps.join(before, ["project_id", "day"]).withColumn("share", share).where("ended > 0")
    after = lambda part, name: (F.min(F.when(F.col("share") <= part + 1e-9, F.col("age"))) / DAY).alias(name)
    quarters = curve.groupBy("project_id").agg(after(0.75, "p25_days"), after(0.5, "p50_days"), after(0.25, "p75_days"))
    return totals.join(quarters, "project_id", "left")


def backlog_history(merge_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Items opened, ended and left open per project and kind, for each day on which any did so."""

    def moves(items: DataFrame, kind: str, ended: Column) -> DataFrame:
        opened = F.struct(day_of("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended"))
        closed = F.struct(F.substring(ended, 1, 10).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("ended"))
        rows = items.where("created_at is not null")
        return rows.select("project_id", F.lit(kind).alias("kind"), F.inline(F.array(opened, closed))).where("day is not null")

    merged = moves(merge_requests, "merge_requests", F.coalesce("merged_at", "closed_at"))
    days = merged.unionByName(moves(issues, "issues", F.col("closed_at"))).groupBy("project_id", "kind", "day").agg(
        F.sum("opened").alias("opened"), F.sum("ended").alias("ended")
    )
    so_far = Window.partitionBy("project_id", "kind").orderBy("day")
    return days.withColumn("open_items", F.sum(F.col("opened") - F.col("ended")).over(so_far))


def activity_digest(snapshot: StoredSnapshot, date_from: str, date_to: str) -> DataFrame:
    """What happened in each stored project from one day to another, and in as many days before."""
    first, last = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    if last < first:
        raise ValueError(f"the period ends on {date_to}, before it starts on {date_from}")
    before = (first - (last - first) - dt.timedelta(1)).isoformat()
    counted = (
        "commits", "additions", "deletions", "merge_requests_opened", "merge_requests_merged",
        "issues_opened", "issues_closed",
    )

    def events(table: DataFrame, date: str, author: str | None = None, **found: Column) -> DataFrame:
        day = day_of(date)
        period = F.when(day.between(date_from, date_to), "current").when((day >= before) & (day < date_from), "previous")
        rows = table.select(
            "project_id",
            period.alias("period"),
            F.lit(False).alias("stored"),
            (F.col(author) if author else F.lit(None).cast("string")).alias("author"),
            *[found.get(name, F.lit(0)).cast("long").alias(name) for name in counted],
        )
        return rows.where("period is not null")

    one = F.lit(1)
    periods = F.explode(F.array(F.lit("current"), F.lit("previous"))).alias("period")
    rows = snapshot.projects.select("project_id", periods).select(
        "*", F.lit(True).alias("stored"), F.lit(None).cast("string").alias("author"),
        *[F.lit(0).cast("long").alias(name) for name in counted],
    )
    for part in (
        events(
            snapshot.commits, "committed_date", "author_name",
            commits=one, additions=F.col("additions"), deletions=F.col("deletions"),
        ),
        events(snapshot.merge_requests, "created_at", merge_requests_opened=one),
        events(snapshot.merge_requests, "merged_at", merge_requests_merged=one),
        events(snapshot.issues, "created_at", issues_opened=one),
        events(snapshot.issues, "closed_at", issues_closed=one),
    ):
        rows = rows.unionByName(part)
    totals = rows.groupBy("project_id", "period").agg(
        F.max("stored").alias("stored"), F.count_distinct("author").alias("authors"),
        *[F.sum(name).alias(name) for name in counted],
    )
    return totals.where("stored").select("project_id", "period", "commits", "authors", *counted[1:])


def run_merge_request_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return merge_request_lead_time(read_table(spark, root, "merge_requests"))


def run_issue_time_to_close(spark: SparkSession, root: str, as_of: str = "2026-12-31T00:00:00Z") -> DataFrame:
    return issue_time_to_close(read_table(spark, root, "issues"), as_of)


def run_backlog_history(spark: SparkSession, root: str) -> DataFrame:
    return backlog_history(read_table(spark, root, "merge_requests"), read_table(spark, root, "issues"))


def run_activity_digest(
    spark: SparkSession, root: str, date_from: str = "2026-12-01", date_to: str = "2026-12-30"
) -> DataFrame:
    return activity_digest(read_snapshot(spark, root), date_from, date_to)


# Reference SQL (DuckDB).
MERGE_REQUEST_LEAD_TIME_SQL = rf"""
WITH spans AS (
    SELECT project_id,
           (epoch_us(try_cast(merged_at AS TIMESTAMPTZ)) - epoch_us(try_cast(created_at AS TIMESTAMPTZ))) / 3.6e9 AS hours
    FROM repo_merge_requests
    WHERE regexp_matches(created_at, '{INSTANT}') AND regexp_matches(merged_at, '{INSTANT}'))
SELECT project_id, count(*) AS merged, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM spans WHERE hours IS NOT NULL GROUP BY project_id
"""
BACKLOG_HISTORY_SQL = """
WITH items AS (
    SELECT project_id, 'merge_requests' AS kind, created_at, coalesce(merged_at, closed_at) AS ended_at
    FROM repo_merge_requests WHERE created_at IS NOT NULL
    UNION ALL SELECT project_id, 'issues', created_at, closed_at FROM repo_issues WHERE created_at IS NOT NULL),
moves AS (
    SELECT project_id, kind, created_at[:10] AS day, 1 AS opened, 0 AS ended FROM items
    UNION ALL SELECT project_id, kind, ended_at[:10], 0, 1 FROM items WHERE ended_at IS NOT NULL),
days AS (
    SELECT project_id, kind, day, sum(opened)::BIGINT AS opened, sum(ended)::BIGINT AS ended
    FROM moves GROUP BY project_id, kind, day)
SELECT *, (sum(opened - ended) OVER (PARTITION BY project_id, kind ORDER BY day))::BIGINT AS open_items FROM days
"""
ACTIVITY_DIGEST_SQL = """
WITH periods(period, a, b) AS (VALUES ('current', '2026-12-01', '2026-12-30'), ('previous', '2026-11-01', '2026-11-30')),
c AS (
    SELECT project_id, period, count(*) AS commits, count(DISTINCT author_name) AS authors,
           sum(additions)::BIGINT AS additions, sum(deletions)::BIGINT AS deletions
    FROM repo_commits JOIN periods ON committed_date[:10] BETWEEN a AND b GROUP BY ALL),
mo AS (SELECT project_id, period, count(*) AS n FROM repo_merge_requests JOIN periods ON created_at[:10] BETWEEN a AND b GROUP BY ALL),
mm AS (SELECT project_id, period, count(*) AS n FROM repo_merge_requests JOIN periods ON merged_at[:10] BETWEEN a AND b GROUP BY ALL),
io AS (SELECT project_id, period, count(*) AS n FROM repo_issues JOIN periods ON created_at[:10] BETWEEN a AND b GROUP BY ALL),
ic AS (SELECT project_id, period, count(*) AS n FROM repo_issues JOIN periods ON closed_at[:10] BETWEEN a AND b GROUP BY ALL)
SELECT project_id, period, coalesce(commits, 0) AS commits, coalesce(authors, 0) AS authors,
       coalesce(additions, 0) AS additions, coalesce(deletions, 0) AS deletions,
       coalesce(mo.n, 0) AS merge_requests_opened, coalesce(mm.n, 0) AS merge_requests_merged,
       coalesce(io.n, 0) AS issues_opened, coalesce(ic.n, 0) AS issues_closed
FROM (SELECT DISTINCT project_id FROM repo_projects) CROSS JOIN (SELECT period FROM periods)
LEFT JOIN c USING (project_id, period) LEFT JOIN mo USING (project_id, period) LEFT JOIN mm USING (project_id, period)
LEFT JOIN io USING (project_id, period) LEFT JOIN ic USING (project_id, period)
"""
ISSUE_TIME_TO_CLOSE_SQL = rf"""
WITH i AS (
  SELECT project_id, CAST(created_at AS TIMESTAMPTZ) AS opened,
         CASE WHEN regexp_matches(closed_at, '{INSTANT}') THEN CAST(closed_at AS TIMESTAMPTZ) END AS ended
  FROM repo_issues WHERE regexp_matches(created_at, '{INSTANT}')
),
ages AS (
  SELECT project_id, coalesce(ended <= '2026-12-31T00:00:00Z', false) AS closed,
         greatest(epoch_us(CASE WHEN ended <= '2026-12-31T00:00:00Z' THEN ended ELSE '2026-12-31T00:00:00Z' END) - epoch_us(opened), 0) AS age
  FROM i WHERE opened <= '2026-12-31T00:00:00Z'
),
steps AS (
  SELECT a.project_id, a.age, a.ended, (SELECT count(*) FROM ages b WHERE b.project_id = a.project_id AND b.age >= a.age) AS at_risk
  FROM (SELECT project_id, age, count(*) AS ended FROM ages WHERE closed GROUP BY project_id, age) a
),
curve AS (
  SELECT s.project_id, s.age / 86400000000.0 AS days,
         (SELECT product(1 - t.ended / t.at_risk) FROM steps t WHERE t.project_id = s.project_id AND t.age <= s.age) AS share
  FROM steps s
)
SELECT a.project_id, count(*) AS issues, count(*) FILTER (closed) AS closed,
       (SELECT min(days) FROM curve c WHERE c.project_id = a.project_id AND share <= 0.75 + 1e-9) AS p25_days,
       (SELECT min(days) FROM curve c WHERE c.project_id = a.project_id AND share <= 0.5 + 1e-9) AS p50_days,
       (SELECT min(days) FROM curve c WHERE c.project_id = a.project_id AND share <= 0.25 + 1e-9) AS p75_days
FROM ages a GROUP BY a.project_id
"""
