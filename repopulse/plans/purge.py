"""Removing stored rows that the service no longer returns.

The nightly upsert keeps every stored row, so deleted records would stay for
ever. A fetched list that is complete (every page from the first to its first
empty one holds records) names all that is left of a project; stored rows of
that project without a record in it are gone. Incomplete lists and lists never
fetched remove nothing. The tables without the gone rows go to a new folder,
with the gone rows in full beside them, which appears once it is complete; the
current tables are only read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.session import fresh_dir, staged
from repopulse.sources.pages import is_ok, list_ends, used_responses
from repopulse.sources.snapshot import new_snapshot, read_api_pages, read_table, write_table

GONE_DIR = "_gone"


def complete_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The complete project lists (resource, project_id, end), and their pages (resource, project_id, page, body).

    The used responses are picked once and written to the shared work folder, so lists are judged without reading
    bodies again. The lists are written too: Spark then knows their size and broadcasts them if they are few.
    """
    used = used_responses(pages.where(F.col("resource").isin(*schemas.PROJECT_RESOURCES) & F.col("project_id").isNotNull()))
    good = is_ok() & F.json_array_length("body").isNotNull()
    used = staged(used.select("resource", "project_id", "page", "body", "empty", good.alias("good")), "used-pages")
    needed = used.join(list_ends(used), ["resource", "project_id"]).where("page between 1 and end_page")
    complete = needed.groupBy("resource", "project_id").agg(F.count_if("good").alias("good"), F.max("end_page").alias("end"))
    complete = staged(complete.where("good = end").select("resource", "project_id", "end"), "complete-lists")
    listed = used.join(complete, ["resource", "project_id"]).where("page between 1 and end")
    return complete, listed.select("resource", "project_id", "page", "body")


def gone_rows(stored: DataFrame, complete: DataFrame, listed: DataFrame, table: str) -> DataFrame:
    """The rows of ``stored`` whose project has a list in ``complete`` without a record of them in its pages ``listed``."""
    own, key = listed.where(F.col("resource") == table), schemas.KEYS[table][1]
    record = F.from_json("body", f"array<struct<{schemas.RECORD_ID_FIELD[table]}: string>>")
    sent = own.select("project_id", F.explode(record[schemas.RECORD_ID_FIELD[table]]).alias("_sent"))
    sent = sent.select("project_id", F.col("_sent").cast(stored.schema[key].dataType).alias(key))
    projects = complete.where(F.col("resource") == table).select("project_id")
    return stored.join(projects, "project_id", "left_semi").join(sent, ["project_id", key], "left_anti")


def purge_deleted_records(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the four tables without gone rows to ``out``; return table_name, project_id and record_id of those."""
    complete, listed = complete_pages(read_api_pages(spark, root))
    with new_snapshot(spark, out) as unfinished:
        for table in schemas.PROJECT_RESOURCES:
            stored, keys = read_table(spark, root, table), list(schemas.KEYS[table])
            path = os.path.join(unfinished, GONE_DIR, table)
            gone_rows(stored, complete, listed, table).select(*stored.columns).write.parquet(path)
            gone = spark.read.schema(stored.schema).parquet(path)
            write_table(stored.join(gone.select(*keys), keys, "left_anti"), unfinished, table)
    found = None
    for table in schemas.PROJECT_RESOURCES:
        gone = spark.read.schema(schemas.TABLES[table]).parquet(os.path.join(out, GONE_DIR, table))
        record = F.col(schemas.KEYS[table][1]).cast("string").alias("record_id")
        part = gone.select(F.lit(table).alias("table_name"), "project_id", record)
        found = part if found is None else found.unionByName(part)
    return found


def run_purge_deleted_records(spark: SparkSession, root: str) -> DataFrame:
    return purge_deleted_records(spark, root, fresh_dir(spark, "purged"))
