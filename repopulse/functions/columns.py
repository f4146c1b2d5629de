"""Column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional-commit types counted by the dashboard, in display order.
COMMIT_TYPES = ("feat", "fix", "docs", "chore")

# Placeholders shown for missing values in listings.
MISSING_DAY = ""
MISSING_VALUE = "-"

PREVIEW_LENGTH = 80

#: A date-time with an offset; text of another form is no instant.
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)$"


def commit_type_pattern(kind: str) -> str:
    """Java regex for a message of the given type.

    The type must start the message, in any letter case, optionally followed by
    a non-empty scope in parentheses on the same line, then a colon:
    ``FIX(api): x`` and ``feat(a) b (c): x`` match; ``feat!: x``, ``feat(): x``,
    `` feat: x``, ``feature: x`` and a prefix on a later line do not.
    """
    if kind not in COMMIT_TYPES:
        raise ValueError(f"commit type must be one of {COMMIT_TYPES}, got {kind!r}")
    return rf"(?i)^{kind}(\([^\n]+\))?:"


def is_commit_type(kind: str, message: str | Column = "message") -> Column:
    """True when the message has the conventional prefix; false for null."""
    col = F.col(message) if isinstance(message, str) else message
    return F.coalesce(col.rlike(commit_type_pattern(kind)), F.lit(False))


def day_of(col: str) -> Column:
    """The calendar day of an ISO date text in its own offset (first 10 chars)."""
    return F.substring(F.col(col), 1, 10)


def micros_of(col: str) -> Column:
    """The instant of an ISO date-time text in microseconds since 1970; null for other text."""
    return F.when(F.col(col).rlike(INSTANT), F.unix_micros(F.try_to_timestamp(F.col(col))))


def day_or(col: str, placeholder: str) -> Column:
    return F.coalesce(day_of(col), F.lit(placeholder))


def preview(col: str = "message", length: int = PREVIEW_LENGTH) -> Column:
    """The first ``length`` code points of a text, line breaks kept; null stays null."""
    return F.substring(F.col(col), 1, length)


def id_text(col: str = "project_id") -> Column:
    """A numeric id as decimal text (cast first: ANSI coalesce would not)."""
    return F.col(col).cast("string")
