"""Line dedup over batches of documents with levelled sorted runs of line hashes.

A run is a table of line hashes, each with the document that owns the line,
bucketed and sorted by hash. A new batch is reduced to one row per hash, loses
the hashes that a stored run holds (a merge anti join that moves no run), and
becomes a run itself. Runs of the same level are merged into one of the next
level, so a hash is rewritten a logarithmic number of times.

Batches come in order of ``doc_id``: the first document with a line owns it.
At the end each document meets its own lines again, by document and not by
line, so a line that a third of all documents share lands in no single task.

Defined results: a null text is one empty line; a null id counts as the
smallest; rows with one id are one document and share their lines; an input
column named ``n_lines`` or ``n_dropped`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from repopulse.llm.common import BLANKS, free_name, id_key, read_documents
from repopulse.llm.sorted_runs import SortedRuns, in_batches
from repopulse.session import staged

LEAST_CHARS = 10
BATCHES = 4
RUN_COLUMNS = "line binary, owner long"


def line_keys(text: str) -> list[bytes | None]:
    """A 128-bit hash per line of ``text``, blanks stripped and A-Z lowered; None for short lines."""
    keys = []
    for line in text.split("\n"):
        line = line.strip(BLANKS)
        keys.append(xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_CHARS else None)
    return keys


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """(line, owner) for every line of ``docs`` (owner, text) that is long enough."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = [], []
            for owner, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = {key for key in line_keys(text or "") if key}
                owners += [owner] * len(found)
                lines += found
            columns = [pa.array(lines, pa.binary()), pa.array(owners, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["line", "owner"])

    return docs.mapInArrow(hashes, RUN_COLUMNS)


def line_owners(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(line, owner): the smallest id among the documents that hold each line."""
    owned = docs.select(id_key(F.col("doc_id")).alias("owner"), "text")
    lines = staged(_hashed_lines(owned), "line-hashes")
    runs = SortedRuns(docs.sparkSession, "line", RUN_COLUMNS)
    for batch in in_batches(lines, "owner", batches):
        runs.add(batch.groupBy("line").agg(F.min("owner").alias("owner")))
    return runs.rows()


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that a document of smaller id holds.

    Adds ``n_lines``, the lines before, and ``n_dropped``.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")])
    key, own = free_name(docs, "_key"), free_name(docs, "_own")
    owned = line_owners(docs, batches).groupBy(F.col("owner").alias(key)).agg(F.collect_list("line").alias(own))
    joined = docs.withColumn(key, id_key(F.col("doc_id"))).join(owned, key, "left").drop(key)
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    schema = StructType([*docs.schema.fields, *counts])
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, lines in zip(batch.column("text").to_pylist(), batch.column(own).to_pylist(), strict=True):
                text, mine = text or "", set(lines or ())
                kept = [key is None or key in mine for key in line_keys(text)]
                texts.append("\n".join(line for line, keep in zip(text.split("\n"), kept, strict=True) if keep))
                n_lines.append(len(kept))
                n_dropped.append(len(kept) - sum(kept))
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != own]
            columns[text_at] = pa.array(texts, pa.string())
            columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.select(*docs.columns, own).mapInArrow(keep, schema)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its line counts and a digest of the lines left."""
    kept = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
