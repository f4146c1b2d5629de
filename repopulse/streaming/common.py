"""Shared pieces of the streaming jobs: file sources and versioned sinks.

Streams read Parquet files as they land in a folder. Each micro-batch writes
its result to its own version folder ``v=<batch id>``; Spark's checkpoint
records which batches committed, so a restarted stream replays at most the
last batch, which rewrites the same version folder from the same input. The
current result is the highest version that finished writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


def stream_files(
    spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet", max_files: int = 1_000
) -> DataFrame:
    """A stream over the Parquet files landing in ``folder`` (matching ``glob``)."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def table_pattern(root: str, file: str) -> str:
    """A pattern for exactly the table ``file`` of ``root``, stored as one file or as a folder of part files."""
    return f"{root.rstrip('/')}/{file[:-1]}[{file[-1]}]"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def version_path(out: str, version: int) -> str:
    return f"{out.rstrip('/')}/v={version}"


def committed_versions(spark: SparkSession, out: str) -> list[int]:
    """Versions under ``out`` whose write finished (they hold a _SUCCESS marker)."""
    fs, root = _fs(spark, out)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def write_version(df: DataFrame, out: str, version: int) -> None:
    """Write one batch's result to its own version folder (replays rewrite it)."""
    df.write.mode("overwrite").parquet(version_path(out, version))


def read_latest(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    versions = committed_versions(spark, out)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(out, versions[-1]))


class BucketedTable:
    """Tables in buckets, of which a batch rewrites only those that it changes.

    ``write`` puts a batch's buckets in a folder of their own and then a list that
    names the folder of every bucket's current rows. Readers follow the newest
    complete list, so they see a batch as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._lists = f"{self.folder}/_current"
        self._written: list[int] = []

    def places(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket, as of the last batch or the last one ``before`` a batch."""
        versions = [v for v in committed_versions(self.spark, self._lists) if before is None or v < before]
        if not versions:
            return {}
        return {r.bucket: r.version for r in self.spark.read.parquet(version_path(self._lists, versions[-1])).collect()}

    def read(self, table: str, schema: StructType, places: dict[int, int], buckets: list[int] | None = None) -> DataFrame:
        """The current rows of ``table``, or those of some ``buckets``, with the column ``bucket``."""
        with_bucket = StructType([*schema.fields, StructField("bucket", IntegerType())])
        rows = self.spark.createDataFrame([], with_bucket)
        for version in sorted(set(places.values())):
            here = [b for b, v in places.items() if v == version and (buckets is None or b in buckets)]
            if here:
                found = self.spark.read.schema(with_bucket).parquet(f"{version_path(self.folder, version)}/{table}")
                rows = rows.unionByName(found.where(F.col("bucket").isin(here)))
        return rows

    def write(self, version: int, tables: dict[str, DataFrame], buckets: list[int], keep: bool = False) -> None:
        """Replace ``buckets`` of the ``tables`` (with the column ``bucket``) by their new rows.

        The version is deleted some time after it has been replaced, unless ``keep`` is set.
        """
        before = self.places(before=version)
        for name, rows in tables.items():
            path = f"{version_path(self.folder, version)}/{name}"
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        now = before | dict.fromkeys(buckets, version)
        listed = self.spark.createDataFrame(list(now.items()), "bucket int, version int")
        write_version(listed.coalesce(1), self._lists, version)
        self._forget_unused({version, *before.values(), *now.values()})
        if not keep:
            self._written.append(version)

    def _forget_unused(self, used: set[int]) -> None:
        """Delete versions that this object wrote and that neither the last list nor the one before it names."""
        for old in [v for v in self._written if v not in used]:
            fs, path = _fs(self.spark, version_path(self.folder, old))
            fs.delete(path, True)
            self._written.remove(old)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
