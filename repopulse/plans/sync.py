"""The nightly sync: saved pages + stored snapshot -> a new snapshot folder.

Steps:

1. Validate the saved pages and stage the used responses (latest per page, up
   to each list's first empty page) in the shared work folder. A broken list
   or a final non-2xx page fails this step, before anything is written to the
   new snapshot.
2. Normalise the five resources from the staged pages and upsert each into
   its stored table; write the five tables to ``out``.
3. Write the quarantined responses and the per-project fetch counts beside
   the new snapshot (``_quarantine``, ``_fetch_counts``).
4. Report the row count of every new table, read back from what was written.

``out`` must be a new folder. Tables are written to an unfinished folder beside
it, which gets its name once all are complete and is removed if any step fails.
The snapshot being read is never written, so a failed run leaves it untouched, and running again on the same inputs into
another folder gives identical tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repopulse import schemas
from repopulse.operators.normalize import normalize
from repopulse.operators.quality import table_row_counts_of
from repopulse.operators.upsert import upsert
from repopulse.session import fresh_dir, staged
from repopulse.sources import pages as pg
from repopulse.sources.snapshot import new_snapshot, read_api_pages, read_table, write_table

QUARANTINE_DIR = "_quarantine"
FETCH_COUNTS_DIR = "_fetch_counts"


def stage_pages(pages: DataFrame) -> DataFrame:
    """Validate pages and write the used responses to the shared work folder, apart for each resource."""
    used = pg.decoded_pages(pages, keep=lambda df: staged(df, "sync-responses"))
    return staged(used.select(*[f.name for f in schemas.API_PAGES.fields]), "sync-pages", by="resource")


def nightly_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build a new snapshot in ``out`` from the snapshot and saved pages in ``root``."""
    if os.path.normpath(out) == os.path.normpath(root):
        raise ValueError("the new snapshot must not replace the one being read")
    raw = read_api_pages(spark, root)
    with new_snapshot(spark, out) as unfinished:
        pages = stage_pages(raw)
        for table in schemas.TABLE_ORDER:
            new = upsert(read_table(spark, root, table), normalize(pages, table, pg.parse_records), table)
            write_table(new, unfinished, table)
        pg.quarantine_bad_responses(raw).write.parquet(os.path.join(unfinished, QUARANTINE_DIR))
        pg.fetch_counts(pages).write.parquet(os.path.join(unfinished, FETCH_COUNTS_DIR))
    return table_row_counts_of({t: read_table(spark, out, t) for t in schemas.TABLE_ORDER})


def run_nightly_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return nightly_sync(spark, root, out or fresh_dir(spark, "snapshot"))


def run_decode_api_pages(spark: SparkSession, root: str) -> DataFrame:
    return pg.decode_api_pages(read_api_pages(spark, root))


def run_quarantine_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Write the unused responses of ``root`` to the shared work folder and return them."""
    out = os.path.join(fresh_dir(spark, "quarantine"), QUARANTINE_DIR)
    found = pg.quarantine_bad_responses(read_api_pages(spark, root))
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def run_fetch_resume_point(spark: SparkSession, root: str) -> DataFrame:
    return pg.fetch_resume_point(read_api_pages(spark, root))


def run_sync_fetch_counts(spark: SparkSession, root: str) -> DataFrame:
    return pg.sync_fetch_counts(read_api_pages(spark, root))


def run_plan_project_requests(spark: SparkSession, root: str) -> DataFrame:
    return pg.plan_project_requests(read_api_pages(spark, root))


def _nightly_sync_sql() -> str:
    from repopulse.operators import upsert as u

    parts = [
        f"SELECT '{t}' AS table_name, count(*) AS n FROM ({getattr(u, 'UPSERT_' + t.upper() + '_SQL')})"
        for t in schemas.TABLE_ORDER
    ]
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): row counts of the five upserted tables.
NIGHTLY_SYNC_SQL = _nightly_sync_sql()
