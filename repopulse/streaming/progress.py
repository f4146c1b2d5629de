"""Monitor fetch runs while responses arrive.

Per fetch and resource: responses (every logged copy), errors (non-2xx),
records (array elements of 2xx bodies, copies counted) and the latest
``fetched_at``. The aggregate state holds one row per fetch and resource, so
it stays small however many responses arrive; the result does not depend on
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from repopulse import schemas
from repopulse.session import fresh_dir
from repopulse.sources.pages import is_ok
from repopulse.sources.snapshot import API_PAGES_FILE
from repopulse.streaming.common import read_latest, run_until_caught_up, stream_files, table_pattern, write_version

PROGRESS_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("resource", StringType()),
        StructField("responses", LongType()),
        StructField("errors", LongType()),
        StructField("records", LongType()),
        StructField("last_fetched_at", TimestampType()),
    ]
)


def fetch_progress(responses: DataFrame) -> DataFrame:
    """The progress aggregate over a (streaming or static) frame of responses."""
    ok = F.coalesce(is_ok("status"), F.lit(False))
    return responses.groupBy("fetch_id", "resource").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok).alias("errors"),
        F.coalesce(F.sum(F.when(ok, F.json_array_length("body"))), F.lit(0)).cast("bigint").alias("records"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def start_fetch_progress(
    spark: SparkSession, landing: str, out: str, checkpoint: str, glob: str = "*.parquet", trigger_once: bool = True
):
    """Start the monitor: responses landing in ``landing`` -> versions under ``out``."""
    stream = stream_files(spark, landing, schemas.API_PAGES, glob)
    writer = (
        fetch_progress(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, out, batch_id))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_stream_fetch_progress(spark: SparkSession, root: str) -> DataFrame:
    """Run the monitor over the saved responses of ``root`` until caught up."""
    work = fresh_dir(spark, "stream-fetch-progress")
    table = table_pattern(root, API_PAGES_FILE)
    q = start_fetch_progress(spark, table, f"{work}/out", f"{work}/checkpoint", glob="*")
    run_until_caught_up(q)
    return read_latest(spark, f"{work}/out", PROGRESS_SCHEMA)


# Reference SQL (DuckDB): the monitor's final state over all saved responses.
STREAM_FETCH_PROGRESS_SQL = """
SELECT fetch_id, resource, count(*) AS responses,
       count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 299, false)) AS errors,
       CAST(coalesce(sum(CASE WHEN status BETWEEN 200 AND 299 THEN json_array_length(body) END), 0) AS BIGINT) AS records,
       max(fetched_at) AS last_fetched_at
FROM api_pages GROUP BY fetch_id, resource
"""
