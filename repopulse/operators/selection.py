"""Row selections: the dashboard filters and project lookups.

Each function keeps the stored rows unchanged; the predicates reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import filters as flt
from repopulse.functions.columns import is_commit_type
from repopulse.sources.snapshot import read_table

# Reference SQL over the stored tables with no parameters set: the selections
# return the stored rows unchanged.
FILTER_COMMITS_SQL = "SELECT * FROM repo_commits"
FILTER_MERGE_REQUESTS_SQL = "SELECT * FROM repo_merge_requests"
FILTER_ISSUES_SQL = "SELECT * FROM repo_issues"
FILTER_PROJECTS_SQL = "SELECT * FROM repo_projects"
PROJECT_LOOKUP_SQL = "SELECT * FROM repo_projects"
FEAT_COMMITS_SQL = (
    "SELECT * FROM repo_commits "
    "WHERE regexp_matches(message, '^feat(\\([^\\n]+\\))?:', 'i')"
)


def filter_commits(commits: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Commits by optional project, exact author display name and day range."""
    return commits.where(flt.commit_predicate(f))


def filter_merge_requests(mrs: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Merge requests by optional project, author username and creation-day range."""
    return mrs.where(flt.merge_request_predicate(f))


def filter_issues(issues: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Issues by optional project, author username (never assignee) and creation days."""
    return issues.where(flt.issue_predicate(f))


def filter_projects(projects: DataFrame, f: flt.ActivityFilter | None = None) -> DataFrame:
    """Projects by the optional project id; other parameters do not apply."""
    return projects.where(flt.project_predicate(f))


def filter_commit_type(
    commits: DataFrame, kind: str, f: flt.ActivityFilter | None = None
) -> DataFrame:
    """Filtered commits whose message starts with the conventional type ``kind``."""
    return commits.where(flt.commit_predicate(f) & is_commit_type(kind))


def restrict_to_ids(df: DataFrame, ids: Iterable[int] | DataFrame | None) -> DataFrame:
    """Keep rows whose ``project_id`` is requested; ``None`` keeps every row.

    ``ids`` may be a small Python collection (an IN list the scan can prune on)
    or a DataFrame with a ``project_id`` column, which is joined as a semi join
    so that repeated ids never multiply rows and no id list reaches the Spark driver.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select("project_id"), "project_id", "left_semi")
    values = sorted({int(i) for i in ids})
    return df.where(F.col("project_id").isin(values))


def project_lookup(projects: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Stored projects for the requested ids, each once; unknown ids give no row."""
    return restrict_to_ids(projects, ids)


# -- jobs over a stored snapshot ------------------------------------------------

def run_filter_commits(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return filter_commits(read_table(spark, root, "commits"), f)


def run_filter_merge_requests(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return filter_merge_requests(read_table(spark, root, "merge_requests"), f)


def run_filter_issues(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return filter_issues(read_table(spark, root, "issues"), f)


def run_filter_projects(spark: SparkSession, root: str, f: flt.ActivityFilter | None = None) -> DataFrame:
    return filter_projects(read_table(spark, root, "projects"), f)


def run_filter_commit_type(
    spark: SparkSession, root: str, kind: str = "feat", f: flt.ActivityFilter | None = None
) -> DataFrame:
    return filter_commit_type(read_table(spark, root, "commits"), kind, f)


def run_project_lookup(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return project_lookup(read_table(spark, root, "projects"), ids)
