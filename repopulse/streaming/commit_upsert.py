"""Apply fetched commit pages to the stored commits table as responses arrive.

The table lives in buckets of projects under a work folder. A fetch reads list
after list, so a batch of responses concerns few projects: the batch rewrites
their buckets and leaves the others alone. What a batch costs depends on the
responses and on the size of those buckets, not on how many batches came before.
After every batch the table is current; readers see a batch as a whole.

Beside its commits, a bucket keeps the latest good response of each page fetched
for its projects. A bucket's new rows are the stored commits as they were when
the stream began, upserted with the records of those pages. So a later response
to a page replaces all the records of the earlier one, the order in which
responses arrive does not matter, and a batch that is replayed after a restart
gives the same rows again. Failed responses are ignored until a later attempt
succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators.normalize import normalize_commits
from repopulse.operators.upsert import upsert
from repopulse.session import fresh_dir
from repopulse.sources.pages import is_ok, records_so_far, used_responses
from repopulse.sources.snapshot import API_PAGES_FILE, read_table
from repopulse.streaming.common import BucketedTable, run_until_caught_up, stream_files, table_pattern

#: Buckets of the table. Choose as many as make a bucket a few hundred MB.
BUCKETS = 32
PAGE_COLUMNS = [f.name for f in schemas.API_PAGES.fields]
#: The version that holds the stored commits as they were when the stream began.
START = -1


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("project_id"), F.lit(buckets)).cast("int").alias("bucket")


def _apply_batch(batch: DataFrame, batch_id: int, table: BucketedTable, buckets: int) -> None:
    commits = batch.where((F.col("resource") == "commits") & is_ok("status"))
    fresh = commits.select(*PAGE_COLUMNS, _bucket(buckets))
    changed = [row.bucket for row in fresh.select("bucket").distinct().collect()]
    if not changed:
        return
    places = table.places(before=batch_id)
    earlier = table.read("responses", schemas.API_PAGES, places, changed)
    log = used_responses(earlier.unionByName(fresh)).select(*PAGE_COLUMNS)
    start = table.read("commits", schemas.COMMITS, dict.fromkeys(changed, START)).drop("bucket")
    now = upsert(start, normalize_commits(log, records_so_far), "commits")
    tables = {"responses": log.select("*", _bucket(buckets)), "commits": now.select("*", _bucket(buckets))}
    table.write(batch_id, tables, changed)


def start_commit_upsert(
    spark: SparkSession, landing: str, work: str, stored: DataFrame, glob: str = "*.parquet", trigger_once: bool = True,
    buckets: int = BUCKETS,
):
    """Start applying commit responses from ``landing`` to a copy of ``stored`` under ``work``.

    A restart with the same ``work`` goes on with the table there.
    """
    table = BucketedTable(spark, f"{work}/table")
    if not table.places():
        nothing = spark.createDataFrame([], schemas.API_PAGES)
        tables = {"responses": nothing.select("*", _bucket(buckets)), "commits": stored.select("*", _bucket(buckets))}
        table.write(START, tables, list(range(buckets)), keep=True)
    buckets = len(table.places())
    stream = stream_files(spark, landing, schemas.API_PAGES, glob)
    writer = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, table, buckets))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_commit_table(spark: SparkSession, work: str) -> DataFrame:
    """The commits table under ``work`` as of the last batch."""
    table = BucketedTable(spark, f"{work}/table")
    return table.read("commits", schemas.COMMITS, table.places()).drop("bucket")


def run_stream_commit_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the saved responses of ``root`` into its stored commits; return the final table."""
    work, stored = fresh_dir(spark, "stream-commit-upsert"), read_table(spark, root, "commits")
    run_until_caught_up(start_commit_upsert(spark, table_pattern(root, API_PAGES_FILE), work, stored, glob="*"))
    return current_commit_table(spark, work)
