"""Keyed upsert of fetched records into stored tables, and what it changes.

Per key, the fetched record with the greatest ``(page, pos)`` replaces the
stored row entirely, nulls included; stored keys without a record stay; new
keys are added; an empty fetch changes nothing; applying the same records
twice gives the same table.

The winning records are written first, so Spark knows their size when it plans
the merge. A small fetch, the usual case, is then broadcast by key and the stored
table is read and written without a shuffle; only a fetch with more keys than
``spark.sql.autoBroadcastJoinThreshold`` allows shuffles both sides. Stored keys
are unique, as ``snapshot_validation`` checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators.normalize import normalize
from repopulse.session import fresh_dir, staged
from repopulse.sources.snapshot import read_api_pages, read_table, write_table


def _values(table: str) -> list[str]:
    return [f.name for f in schemas.TABLES[table].fields]


def upsert(current: DataFrame, records: DataFrame, table: str) -> DataFrame:
    """The new table: the latest fetched record per key replaces the stored row."""
    keys, cols = list(schemas.KEYS[table]), _values(table)
    fetched = stored_winners(records, table)
    kept = current.join(fetched.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(fetched.select(*cols))


def winning_records(records: DataFrame, table: str) -> DataFrame:
    """The fetched record that wins per key (greatest page, then pos)."""
    keys = list(schemas.KEYS[table])
    others = [c for c in _values(table) if c not in keys]
    latest = records.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct("page", "pos")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def stored_winners(records: DataFrame, table: str) -> DataFrame:
    """The winning records, written once to the shared work folder and read back."""
    return staged(winning_records(records, table).select(*_values(table)), f"fetched-{table}")


def snapshot_changes_of(current: DataFrame, records: DataFrame, table: str) -> DataFrame:
    """One row: keys inserted, updated, unchanged and kept by tonight's upsert."""
    keys = list(schemas.KEYS[table])
    others = F.struct(*[c for c in _values(table) if c not in keys])
    fetched = stored_winners(records, table).select(*keys, others.alias("_fetched"))
    found = current.select(*keys, others.alias("_stored")).join(fetched, keys, "left")
    met, same = F.col("_fetched").isNotNull(), F.col("_stored").eqNullSafe(F.col("_fetched"))
    parts = {"inserted": F.lit(False), "updated": met & ~same, "unchanged": met & same, "kept": ~met}
    counts = found.select(*[part.alias(name) for name, part in parts.items()]).unionByName(
        fetched.join(current.select(*keys), keys, "left_anti").select(F.lit(True).alias("inserted")), allowMissingColumns=True
    )
    return counts.agg(*[F.count_if(name).alias(name) for name in parts]).select(F.lit(table).alias("table_name"), *parts)


def state_changes_of(current: DataFrame, records: DataFrame, table: str) -> DataFrame:
    """Counts of keys whose stored state differs from the winning fetched state."""
    keys = list(schemas.KEYS[table])
    fetched = stored_winners(records, table).select(*keys, F.col("state").alias("to_state"))
    pairs = current.select(*keys, F.col("state").alias("from_state")).join(fetched, keys)
    moved = pairs.where(~F.col("from_state").eqNullSafe(F.col("to_state")))
    return moved.groupBy("from_state", "to_state").agg(F.count("*").alias("n")).select(
        F.lit(table).alias("table_name"), "from_state", "to_state", "n"
    )


# -- jobs over a stored snapshot and its saved pages ----------------------------

def upsert_table(spark: SparkSession, root: str, table: str, out: str | None = None) -> DataFrame:
    """Merge tonight's fetched records into one stored table and write the new table.

    The new table goes to a new folder (``out`` or a fresh one under the
    shared work folder); the table being read is never written.
    """
    current = read_table(spark, root, table)
    new = upsert(current, normalize(read_api_pages(spark, root), table), table)
    target = out or fresh_dir(spark, f"upsert-{table}")
    return write_table(new, target, table)


def run_upsert_projects(spark: SparkSession, root: str) -> DataFrame:
    return upsert_table(spark, root, "projects")


def run_upsert_members(spark: SparkSession, root: str) -> DataFrame:
    return upsert_table(spark, root, "members")


def run_upsert_commits(spark: SparkSession, root: str) -> DataFrame:
    return upsert_table(spark, root, "commits")


def run_upsert_merge_requests(spark: SparkSession, root: str) -> DataFrame:
    return upsert_table(spark, root, "merge_requests")


def run_upsert_issues(spark: SparkSession, root: str) -> DataFrame:
    return upsert_table(spark, root, "issues")


def run_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per table: keys inserted, updated, unchanged and kept by tonight's sync."""
    pages = read_api_pages(spark, root)
    out = None
    for table in schemas.TABLE_ORDER:
        part = snapshot_changes_of(read_table(spark, root, table), normalize(pages, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def run_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """How tonight's sync moves merge requests and issues between states."""
    pages = read_api_pages(spark, root)
    parts = [
        state_changes_of(read_table(spark, root, t), normalize(pages, t), t)
        for t in ("merge_requests", "issues")
    ]
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the upserts: stored rows whose key was not fetched,
# plus the fetched record with the greatest (page, pos) per key.
def _upsert_sql(table: str, normalized_sql: str) -> str:
    keys = ", ".join(schemas.KEYS[table])
    cols = ", ".join(_values(table))
    match = " AND ".join(f"w.{k} = s.{k}" for k in schemas.KEYS[table])
    return f"""
WITH n AS ({normalized_sql}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY page DESC, pos DESC) AS rn
      FROM n) WHERE rn = 1)
SELECT DISTINCT {cols} FROM repo_{table} s WHERE NOT EXISTS (SELECT 1 FROM w WHERE {match})
UNION ALL SELECT {cols} FROM w
"""


def _changes_sql(table: str, normalized_sql: str) -> str:
    keys = list(schemas.KEYS[table])
    others = [c for c in _values(table) if c not in keys]
    on = " AND ".join(f"w.{k} = s.{k}" for k in keys)
    same = " AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in others)
    return f"""
(WITH n AS ({normalized_sql}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY page DESC, pos DESC) AS rn
      FROM n) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM repo_{table})
SELECT '{table}' AS table_name,
  (SELECT count(*) FROM w WHERE NOT EXISTS (SELECT 1 FROM s WHERE {on})) AS inserted,
  (SELECT count(*) FROM w JOIN s ON {on} WHERE NOT ({same})) AS updated,
  (SELECT count(*) FROM w JOIN s ON {on} WHERE {same}) AS unchanged,
  (SELECT count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM w WHERE {on})) AS kept)
"""


def _state_sql(table: str, normalized_sql: str) -> str:
    return f"""
(WITH n AS ({normalized_sql}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id, iid ORDER BY page DESC, pos DESC) AS rn
      FROM n) WHERE rn = 1),
s AS (SELECT DISTINCT project_id, iid, state FROM repo_{table})
SELECT '{table}' AS table_name, s.state AS from_state, w.state AS to_state, count(*) AS n
FROM w JOIN s ON w.project_id = s.project_id AND w.iid = s.iid
WHERE w.state IS DISTINCT FROM s.state GROUP BY s.state, w.state)
"""


def _normalized(table: str) -> str:
    from repopulse.operators import normalize as nz

    return getattr(nz, f"NORMALIZE_{table.upper()}_SQL")


UPSERT_PROJECTS_SQL = _upsert_sql("projects", _normalized("projects"))
UPSERT_MEMBERS_SQL = _upsert_sql("members", _normalized("members"))
UPSERT_COMMITS_SQL = _upsert_sql("commits", _normalized("commits"))
UPSERT_MERGE_REQUESTS_SQL = _upsert_sql("merge_requests", _normalized("merge_requests"))
UPSERT_ISSUES_SQL = _upsert_sql("issues", _normalized("issues"))
SNAPSHOT_CHANGES_SQL = "\nUNION ALL\n".join(
    _changes_sql(t, _normalized(t)) for t in schemas.TABLE_ORDER
)
STATE_CHANGES_SQL = "\nUNION ALL\n".join(
    _state_sql(t, _normalized(t)) for t in ("merge_requests", "issues")
)
