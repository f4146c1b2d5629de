"""Keep commits-per-day counts current while commits arrive.

A day is the first ten characters of the date text in its own offset. The
state is one count per day, so old commits arriving late simply update their
own day: nothing is dropped and no watermark is needed, and the final result
equals the batch count over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from repopulse import schemas
from repopulse.functions.columns import day_of
from repopulse.session import fresh_dir
from repopulse.sources.snapshot import TABLE_FILES
from repopulse.streaming.common import read_latest, run_until_caught_up, stream_files, table_pattern, write_version

DAILY_SCHEMA = StructType([StructField("day", StringType()), StructField("commits", LongType())])


def daily_counts(commits: DataFrame) -> DataFrame:
    return commits.groupBy(day_of("committed_date").alias("day")).agg(F.count(F.lit(1)).alias("commits"))


def start_commits_per_day(
    spark: SparkSession, landing: str, out: str, checkpoint: str, glob: str = "*.parquet", trigger_once: bool = True
):
    stream = stream_files(spark, landing, schemas.COMMITS, glob)
    writer = (
        daily_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_version(df, out, batch_id))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_stream_commits_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily counts over the stored commits of ``root`` until caught up."""
    work = fresh_dir(spark, "stream-commits-per-day")
    table = table_pattern(root, TABLE_FILES["commits"])
    q = start_commits_per_day(spark, table, f"{work}/out", f"{work}/checkpoint", glob="*")
    run_until_caught_up(q)
    return read_latest(spark, f"{work}/out", DAILY_SCHEMA)
