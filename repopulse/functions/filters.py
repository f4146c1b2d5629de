"""The dashboard's four optional parameters and the predicates they build.

``project_id``, ``username``, ``date_from`` and ``date_to`` are each optional;
absent or empty means no constraint and the rest are ANDed. ``username``
matches the free-text ``author_name`` on commits but ``author_username`` on
merge requests and issues, exactly as the dashboard does. Date ranges compare
the stored ISO text: ``>= from`` and ``<= to || 'T23:59:59Z'``, so both days
are wholly included in each row's own offset (``.`` ``+`` and ``-`` sort
before ``Z``). A null value fails any condition on its column.

The predicates are plain column comparisons on stored columns, so Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_DAY = "T23:59:59Z"
_INT = re.compile(r"^[+-]?\d+$")


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def _parse_id(value) -> int | None:
    if _blank(value):
        return None
    if isinstance(value, bool):
        raise ValueError(f"project_id must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if not _INT.match(text):
        raise ValueError(f"project_id must be an integer, got {value!r}")
    return int(text)


def _parse_day(value, name: str) -> str | None:
    if _blank(value):
        return None
    text = str(value)
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        raise ValueError(f"{name} must be a YYYY-MM-DD day, got {value!r}")
    _dt.date.fromisoformat(text)
    return text


@dataclass(frozen=True)
class ActivityFilter:
    """Validated dashboard parameters; ``None`` means no constraint."""

    project_id: int | None = None
    username: str | None = None
    date_from: str | None = None
    date_to: str | None = None

    @classmethod
    def of(cls, project_id=None, username=None, date_from=None, date_to=None) -> "ActivityFilter":
        """Build from raw parameter values; empty strings mean absent.

        A malformed project id or day raises ``ValueError`` instead of matching
        nothing. ``"0"`` is a real project id.
        """
        return cls(
            project_id=_parse_id(project_id),
            username=None if _blank(username) else str(username),
            date_from=_parse_day(date_from, "from"),
            date_to=_parse_day(date_to, "to"),
        )

    @property
    def upper_bound(self) -> str | None:
        return None if self.date_to is None else self.date_to + END_OF_DAY


NO_FILTER = ActivityFilter()


def _and(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def activity_predicate(f: ActivityFilter | None, person_col: str, date_col: str) -> Column:
    """ANDed equality on project and person, text range on the date column."""
    f = f or NO_FILTER
    conds: list[Column] = []
    if f.project_id is not None:
        conds.append(F.col("project_id") == F.lit(f.project_id).cast("bigint"))
    if f.username is not None:
        conds.append(F.col(person_col) == F.lit(f.username))
    if f.date_from is not None:
        conds.append(F.col(date_col) >= F.lit(f.date_from))
    if f.upper_bound is not None:
        conds.append(F.col(date_col) <= F.lit(f.upper_bound))
    return _and(conds)


def commit_predicate(f: ActivityFilter | None) -> Column:
    return activity_predicate(f, "author_name", "committed_date")


def merge_request_predicate(f: ActivityFilter | None) -> Column:
    return activity_predicate(f, "author_username", "created_at")


def issue_predicate(f: ActivityFilter | None) -> Column:
    return activity_predicate(f, "author_username", "created_at")


def project_predicate(f: ActivityFilter | None) -> Column:
    """Only the project id applies to projects; the other parameters are ignored."""
    f = f or NO_FILTER
    if f.project_id is None:
        return F.lit(True)
    return F.col("project_id") == F.lit(f.project_id).cast("bigint")
