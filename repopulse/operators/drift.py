"""What else happened in a project while its merge requests were open.

A merge request can be open for years, and a large project has very many commits,
so requests are not joined with every commit of their time.

Commits and changed lines are differences of running sums at both ends of that time.

An author counts once, at the first of their commits in that time: the one whose
previous commit in the project is older than the request. Time is cut into blocks of
about an hour, eight of which make a larger block, and so on. The time of a merge
request then is a few whole blocks of each size, at most seven at either end, and
parts of the two smallest blocks at its ends, whose commits are compared one by one.
In a whole block, only an author's first commit can count, so a block holds no others.

Requests have many more blocks than Spark expects from the size of their table, so
the joins are merge joins: a broadcast could fill the memory of the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import INSTANT, micros_of
from repopulse.sources.snapshot import read_table

#: Sizes of blocks, as powers of two in microseconds: from 72 minutes on, each 8 times the one before.
SIZES = tuple(range(32, 57, 3))
#: The end of what is still open, a multiple of every size (in the year 4253).
NEVER = 1 << SIZES[-1]
#: Older than any date and in an earlier block of every size.
LONG_AGO = -2 * NEVER
SUMS = ("commits", "additions", "deletions")
REQUEST = ["project_id", "iid"]


def _smallest_block(at: str) -> Column:
    return F.shiftright(at, SIZES[0])


def _range(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` to before ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<long>"))


def _whole_blocks(start: Column, end: Column) -> Column:
    """The largest blocks (size, block) that fill the time from ``start`` to ``end`` but for its edges."""
    found = []
    for size in SIZES:
        first, last = -F.shiftright(-start, size), F.shiftright(end, size)
        blocks = _range(first, last)
        if size != SIZES[-1]:
            outer_first, outer_last = -F.shiftright(-start, size + 3), F.shiftright(end, size + 3)
            ends = F.concat(_range(first, outer_first * 8), _range(outer_last * 8, last))
            blocks = F.when(outer_first < outer_last, ends).otherwise(blocks)
        found.append(F.arrays_zip(F.array_repeat(F.lit(size), F.size(blocks)).alias("size"), blocks.alias("block")))
    return F.concat(*found)


def _sums(open_times: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits and changed lines per request: those before its end without those before its start.

    Sums run inside the smallest blocks and then from block to block, so no task sorts all commits of a project.
    """
    at_start, at_end = (F.struct(F.col(name).alias("at"), F.lit(sign).alias("sign")) for name, sign in (("start", -1), ("end", 1)))
    ends = open_times.select(*REQUEST, F.inline(F.array(at_start, at_end))).withColumn("block", _smallest_block("at"))
    moments = commits.groupBy("project_id", "block", "at").agg(
        F.count("*").alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )
    timeline = moments.unionByName(ends, allowMissingColumns=True)

    in_block = Window.partitionBy("project_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("project_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    near = timeline.select(*REQUEST, "block", "sign", *[F.sum(name).over(in_block).alias(name) for name in SUMS])
    blocks = timeline.groupBy("project_id", "block").agg(*[F.sum(name).alias(name) for name in SUMS])
    far = blocks.select("project_id", "block", *[F.sum(name).over(earlier_blocks).alias(f"far_{name}") for name in SUMS])

    before = {name: F.coalesce(name, F.lit(0)) + F.coalesce(f"far_{name}", F.lit(0)) for name in SUMS}
    return near.where("sign is not null").hint("merge").join(far, ["project_id", "block"]).groupBy(*REQUEST).agg(
        *[F.sum(F.col("sign") * value).alias(name) for name, value in before.items()]
    )


def _authors(open_times: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct authors per request.

    Previous commits are looked for inside the smallest blocks and then from block to block, so no task sorts
    all commits of an author.
    """
    in_block = Window.partitionBy("project_id", "author_name", "block")
    earlier_block = Window.partitionBy("project_id", "author_name").orderBy("block")
    moments = commits.where("author_name is not null").select("project_id", "author_name", "at", "block").distinct()
    moments = moments.select("*", F.lag("at").over(in_block.orderBy("at")).alias("previous"), F.max("at").over(in_block).alias("last"))
    first = moments.where("previous is null").withColumn("previous", F.lag("last", 1, LONG_AGO).over(earlier_block))
    moments = moments.where("previous is not null").unionByName(first)

    # A request that is stored more than once has several times, so its authors are told apart by name.
    repeated = F.count("*").over(Window.partitionBy(*REQUEST)) > 1
    open_times = open_times.withColumn("repeated", repeated)
    found, counts = [*REQUEST, "repeated", "author_name"], F.expr("repeated or previous < start")

    sizes = [F.struct(F.lit(size).alias("size"), F.shiftright("at", size).alias("block")) for size in SIZES]
    entered = first.select("project_id", "author_name", "previous", F.inline(F.array(*sizes)))
    entered = entered.where("shiftright(previous, size) < block")
    whole = open_times.select(*REQUEST, "repeated", "start", F.inline(_whole_blocks(F.col("start"), F.col("end"))))
    inside = whole.hint("merge").join(entered, ["project_id", "size", "block"]).where(counts).select(*found)

    cut = lambda at: F.when(F.pmod(at, F.lit(1 << SIZES[0])) != 0, _smallest_block(at))
    edges = F.array_compact(F.array_distinct(F.array(cut("start"), cut("end"))))
    partly = open_times.select("*", F.explode(edges).alias("block"))
    at_edges = partly.hint("merge").join(moments, ["project_id", "block"])
    at_edges = at_edges.where("at >= start and at < end").where(counts).select(*found)

    return inside.unionByName(at_edges).groupBy(*REQUEST).agg(
        (F.count_if(~F.col("repeated")) + F.count_distinct(F.when(F.col("repeated"), F.col("author_name")))).alias("authors")
    )


def merge_request_drift(merge_requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits, distinct authors and changed lines in a project while each merge request was open.

    A request is open from its creation to before it was merged or else closed.
    Dates that are no date-times with an offset count as missing; requests that
    were never created give no row, commits without a date never count.
    """
    created, ended = micros_of("created_at"), F.coalesce(micros_of("merged_at"), micros_of("closed_at"), F.lit(NEVER))
    requests = merge_requests.select("project_id", "iid", created.alias("start"), ended.alias("end")).where("start is not null")
    open_times = requests.where("start < end")
    timed = commits.select("project_id", "author_name", "additions", "deletions", micros_of("committed_date").alias("at"))
    timed = timed.withColumn("block", _smallest_block("at")).where("block is not null")

    found = requests.select(*REQUEST)
    for part in (_sums(open_times, timed), _authors(open_times, timed)):
        found = found.join(part.hint("merge"), REQUEST, "left")
    columns = ["commits", "authors", "additions", "deletions"]
    return found.select(*REQUEST, *[F.coalesce(name, F.lit(0)).alias(name) for name in columns])


def run_merge_request_drift(spark: SparkSession, root: str) -> DataFrame:
    return merge_request_drift(read_table(spark, root, "merge_requests"), read_table(spark, root, "commits"))


# Reference SQL (DuckDB): each request with every commit of its time.
MERGE_REQUEST_DRIFT_SQL = rf"""
WITH c AS (
  SELECT *, CAST(committed_date AS TIMESTAMPTZ) AS at FROM repo_commits WHERE regexp_matches(committed_date, '{INSTANT}')
),
m AS (
  SELECT project_id, iid, CAST(created_at AS TIMESTAMPTZ) AS opened, coalesce(
    CASE WHEN regexp_matches(merged_at, '{INSTANT}') THEN CAST(merged_at AS TIMESTAMPTZ) END,
    CASE WHEN regexp_matches(closed_at, '{INSTANT}') THEN CAST(closed_at AS TIMESTAMPTZ) END, 'infinity') AS ended
  FROM repo_merge_requests WHERE regexp_matches(created_at, '{INSTANT}')
)
SELECT m.project_id, m.iid, count(c.sha) AS commits, count(DISTINCT c.author_name) AS authors,
       CAST(coalesce(sum(c.additions), 0) AS BIGINT) AS additions, CAST(coalesce(sum(c.deletions), 0) AS BIGINT) AS deletions
FROM m LEFT JOIN c ON c.project_id = m.project_id AND c.at >= m.opened AND c.at < m.ended
GROUP BY m.project_id, m.iid
"""
