"""Fixed schemas of the stored snapshot tables and of the raw API records.

Dates are ISO-8601 text in each row's own UTC offset and are never parsed on
storage: the reports take a day as the first ten characters of that text and
compare date ranges as text, which a timestamp cast would change.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


S, L = StringType(), LongType()


def _fields(*pairs) -> StructType:
    """A struct of nullable fields from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


PERSON = _fields(("username", S), ("name", S))

PROJECTS = _fields(
    ("project_id", L), ("name", S), ("path_with_namespace", S), ("description", S),
    ("created_at", S), ("default_branch", S), ("web_url", S),
)
MEMBERS = _fields(
    ("project_id", L), ("user_id", L), ("username", S), ("name", S), ("access_level", L),
)
COMMITS = _fields(
    ("project_id", L), ("sha", S), ("short_id", S), ("author_name", S), ("author_email", S),
    ("committed_date", S), ("message", S), ("additions", L), ("deletions", L), ("total", L),
)
MERGE_REQUESTS = _fields(
    ("project_id", L), ("iid", L), ("title", S), ("author_username", S), ("author_name", S),
    ("state", S), ("created_at", S), ("merged_at", S), ("closed_at", S),
    ("source_branch", S), ("target_branch", S), ("merge_commit_sha", S),
)
ISSUES = _fields(
    ("project_id", L), ("iid", L), ("title", S), ("author_username", S), ("author_name", S),
    ("assignees", ArrayType(PERSON)), ("state", S), ("labels", ArrayType(S)),
    ("created_at", S), ("closed_at", S),
)

# Stored tables by logical name, with their keys.
TABLES: dict[str, StructType] = {
    "projects": PROJECTS,
    "members": MEMBERS,
    "commits": COMMITS,
    "merge_requests": MERGE_REQUESTS,
    "issues": ISSUES,
}
KEYS: dict[str, tuple[str, ...]] = {
    "projects": ("project_id",),
    "members": ("project_id", "user_id"),
    "commits": ("project_id", "sha"),
    "merge_requests": ("project_id", "iid"),
    "issues": ("project_id", "iid"),
}
TABLE_ORDER = ("projects", "members", "commits", "merge_requests", "issues")

# One saved HTTP response of a nightly fetch.
API_PAGES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("resource", StringType()),
        StructField("project_id", LongType()),
        StructField("page", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Raw records as the service sends them; only the fields the sync reads.
# Identifiers are read as text so the record id keeps the exact form it was
# sent in (decimal for numbers, hexadecimal for commit SHAs).
RAW_RECORDS: dict[str, StructType] = {
    "projects": _fields(
        ("id", S), ("name", S), ("path_with_namespace", S), ("description", S),
        ("created_at", S), ("default_branch", S), ("web_url", S),
    ),
    "members": _fields(("id", S), ("username", S), ("name", S), ("access_level", L)),
    "commits": _fields(
        ("id", S), ("short_id", S), ("author_name", S), ("author_email", S),
        ("committed_date", S), ("message", S),
        ("stats", _fields(("additions", L), ("deletions", L), ("total", L))),
    ),
    "merge_requests": _fields(
        ("iid", S), ("title", S), ("author", PERSON), ("state", S), ("created_at", S),
        ("merged_at", S), ("closed_at", S), ("source_branch", S), ("target_branch", S),
        ("merge_commit_sha", S),
    ),
    "issues": _fields(
        ("iid", S), ("title", S), ("author", PERSON), ("assignees", ArrayType(PERSON)),
        ("state", S), ("labels", ArrayType(S)), ("created_at", S), ("closed_at", S),
    ),
}

# The field that identifies a record within its list.
RECORD_ID_FIELD = {
    "projects": "id",
    "members": "id",
    "commits": "id",
    "merge_requests": "iid",
    "issues": "iid",
}

RESOURCES = ("projects", "members", "commits", "merge_requests", "issues")
PROJECT_RESOURCES = ("members", "commits", "merge_requests", "issues")
