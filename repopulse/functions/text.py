"""Text folding for identity matching, and the terms of a text for searching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.str.strip().str.lower().str.normalize("NFC")


@pandas_udf(StringType())
def _composed(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def terms(col: str) -> Column:
    """The terms of a text: its longest runs of letters, marks and digits, in lower case and composed (NFC)."""
    return F.regexp_extract_all(F.lower(_composed(F.col(col))), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def fold(col: str | Column) -> Column:
    """Trim blanks, lower-case and NFC-normalise a text; empty results become null.

    Spark has no Unicode normalisation built in, so this runs as an
    Arrow-batched pandas UDF; callers apply it after de-duplicating the raw
    values so it sees each distinct text once per partition.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(_fold(c), F.lit(""))
