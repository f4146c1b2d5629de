"""The filtered export: commits and merge requests as JSON, with a manifest.

The export writes JSON Lines with null fields kept, one folder per dataset,
newest first, plus a one-row manifest beside them: export time, the filters
that were supplied, and the totals. Nothing passes through the Spark driver:
each dataset is a distributed write of a globally sorted DataFrame, and the
totals are one aggregate over what was written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions import filters as flt
from repopulse.operators.selection import filter_commits, filter_merge_requests
from repopulse.session import fresh_dir
from repopulse.sources.snapshot import read_snapshot, read_table

MANIFEST_SCHEMA = (
    "exported_at STRING, filter_project_id BIGINT, filter_username STRING, "
    "filter_from STRING, filter_to STRING, total_commits BIGINT, total_merge_requests BIGINT"
)

EXPORT_COMMITS_SQL = """
SELECT * FROM repo_commits ORDER BY committed_date DESC NULLS LAST, project_id, sha
"""
EXPORT_MERGE_REQUESTS_SQL = """
SELECT * FROM repo_merge_requests ORDER BY created_at DESC NULLS LAST, project_id, iid
"""


def export_commits(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered commits with every stored column, newest first."""
    return filter_commits(commits, f).orderBy(
        F.desc_nulls_last("committed_date"), "project_id", "sha"
    )


def export_merge_requests(mrs: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Filtered merge requests with every stored column, newest first."""
    return filter_merge_requests(mrs, f).orderBy(
        F.desc_nulls_last("created_at"), "project_id", "iid"
    )


def iso_utc(moment: dt.datetime) -> str:
    """ISO-8601 UTC text with milliseconds, as in ``2027-01-01T00:00:00.000Z``."""
    moment = moment.astimezone(dt.timezone.utc)
    return moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}Z"


def _write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def export_bundle(
    spark: SparkSession,
    commits: DataFrame,
    merge_requests: DataFrame,
    out: str,
    f: flt.ActivityFilter | None = None,
    exported_at: dt.datetime | None = None,
) -> DataFrame:
    """Write ``out/commits``, ``out/merge_requests`` and ``out/manifest``; return the manifest.

    Issues are not exported. Read back with the stored schemas, the files give
    the same rows and types.
    """
    f = f or flt.NO_FILTER
    stamp = iso_utc(exported_at or dt.datetime.now(dt.timezone.utc))
    _write_json(export_commits(commits, f), os.path.join(out, "commits"))
    _write_json(export_merge_requests(merge_requests, f), os.path.join(out, "merge_requests"))
    written_c = spark.read.schema(schemas.COMMITS).json(os.path.join(out, "commits"))
    written_m = spark.read.schema(schemas.MERGE_REQUESTS).json(os.path.join(out, "merge_requests"))
    totals = (
        written_c.select(F.lit(1).alias("c"), F.lit(0).alias("m"))
        .unionByName(written_m.select(F.lit(0).alias("c"), F.lit(1).alias("m")))
        .agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_commits"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("total_merge_requests"),
        )
    )
    manifest = totals.select(
        F.lit(stamp).alias("exported_at"),
        F.lit(f.project_id).cast("bigint").alias("filter_project_id"),
        F.lit(f.username).cast("string").alias("filter_username"),
        F.lit(f.date_from).cast("string").alias("filter_from"),
        F.lit(f.date_to).cast("string").alias("filter_to"),
        "total_commits",
        "total_merge_requests",
    )
    _write_json(manifest.coalesce(1), os.path.join(out, "manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(out, "manifest"))


def read_export(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The three datasets of an export folder, with their schemas."""
    return {
        "commits": spark.read.schema(schemas.COMMITS).json(os.path.join(out, "commits")),
        "merge_requests": spark.read.schema(schemas.MERGE_REQUESTS).json(os.path.join(out, "merge_requests")),
        "manifest": spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(out, "manifest")),
    }


# -- jobs over a stored snapshot ------------------------------------------------

def run_export_commits(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return export_commits(read_table(spark, root, "commits"), f)


def run_export_merge_requests(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return export_merge_requests(read_table(spark, root, "merge_requests"), f)


def run_export_bundle(
    spark: SparkSession, root: str, f: flt.ActivityFilter | None = None, out: str | None = None
) -> DataFrame:
    snap = read_snapshot(spark, root)
    target = out or fresh_dir(spark, "export")
    return export_bundle(spark, snap.commits, snap.merge_requests, target, f)
