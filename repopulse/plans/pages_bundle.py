"""Project and member pages for a set of keys, written as one bundle.

Each page section is a DataFrame keyed by ``project_id`` or ``member_key`` and
is written to its own folder under ``out``; the job returns one row per
section with its row count, read back from what was written. The member
scope is resolved once and stored in the bundle (``_scope``,
``_identities``), so every section reuses it instead of resolving the keys
again, and the stored copy cuts the plan's lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import members as mb
from repopulse.operators import projects as pr
from repopulse.operators.selection import project_lookup
from repopulse.session import fresh_dir
from repopulse.sources.snapshot import Snapshot, read_snapshot


def _write_sections(spark: SparkSession, sections: dict[str, DataFrame], out: str) -> DataFrame:
    counts = None
    for name, df in sections.items():
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def project_report(spark: SparkSession, snap: Snapshot, out: str, ids=None) -> DataFrame:
    """Write every section of the project page for ``ids`` (None: all projects)."""
    sections = {
        "details": project_lookup(snap.projects, ids),
        "summary": pr.project_summary(snap, ids),
        "members": pr.project_members(snap, ids),
        "author_stats": pr.project_author_stats(snap, ids),
        "merge_request_states": pr.project_merge_request_states(snap, ids),
        "issue_states": pr.project_issue_states(snap, ids),
        "commit_log": pr.project_commit_log(snap, ids),
        "merge_requests": pr.project_merge_requests(snap, ids),
        "issues": pr.project_issues(snap, ids),
    }
    return _write_sections(spark, sections, out)


def member_report(spark: SparkSession, snap: Snapshot, out: str, keys=None) -> DataFrame:
    """Write every section of the member page for ``keys`` (None: every username)."""
    resolved = mb.resolve_scope(snap.members, keys)
    resolved.scope.write.mode("errorifexists").parquet(os.path.join(out, "_scope"))
    resolved.identities.write.mode("errorifexists").parquet(os.path.join(out, "_identities"))
    ms = mb.MemberScope(
        identities=spark.read.parquet(os.path.join(out, "_identities")),
        scope=spark.read.parquet(os.path.join(out, "_scope")),
    )
    sections = {
        "summary": mb.member_summary(snap, ms),
        "projects": mb.member_projects(snap, ms),
        "contributions": mb.member_project_contributions(snap, ms),
        "project_stats": mb.member_project_stats(snap, ms),
        "commit_log": mb.member_commit_log(snap, ms),
        "merge_requests": mb.member_merge_requests(snap, ms),
        "issues": mb.member_issues(snap, ms),
    }
    return _write_sections(spark, sections, out)


def run_project_report(spark: SparkSession, root: str, ids=None, out: str | None = None) -> DataFrame:
    return project_report(spark, read_snapshot(spark, root), out or fresh_dir(spark, "project-report"), ids)


def run_member_report(spark: SparkSession, root: str, keys=None, out: str | None = None) -> DataFrame:
    return member_report(spark, read_snapshot(spark, root), out or fresh_dir(spark, "member-report"), keys)
