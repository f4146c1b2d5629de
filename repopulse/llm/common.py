"""Reading the text tables, and expressions on texts and ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: The ASCII white space that separates words, as a character class and as characters.
BLANKS = " \t\n\x0b\x0c\r"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``df`` has a column of that name already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_BLANK + "+")), F.lit(0)).cast("long")


def id_key(doc_id: Column) -> Column:
    """A 64-bit id for comparing and joining, with null as the smallest id."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))
