"""Reading and writing the stored snapshot.

A snapshot is one folder holding five Parquet tables, ``repo_projects.parquet``,
``repo_members.parquet``, ``repo_commits.parquet``, ``repo_merge_requests.parquet``
and ``repo_issues.parquet``; the saved API responses of a nightly fetch sit
beside them as ``api_pages.parquet``. Every report starts by reading a table
with its declared schema, so a drifted column fails the job instead of being
silently cast or inferred.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from repopulse import schemas

TABLE_FILES = {name: f"repo_{name}.parquet" for name in schemas.TABLE_ORDER}
API_PAGES_FILE = "api_pages.parquet"


class SchemaDriftError(ValueError):
    """A stored table does not carry the declared columns and types."""


def _plain(dt: DataType) -> DataType:
    """The type with every nullability flag cleared, for comparison."""
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _plain(f.dataType), True) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(_plain(dt.elementType), True)
    if isinstance(dt, MapType):
        return MapType(_plain(dt.keyType), _plain(dt.valueType), True)
    return dt


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise SchemaDriftError unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _plain(have[field.name]) != _plain(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"{what}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet table with exactly the declared columns and types.

    The stored schemas come from the Parquet footers of all part files (no data
    is scanned and nothing is inferred); they are checked before the table is
    read with the declared schema, so downstream plans see fixed types and can
    prune columns.
    """
    found = spark.read.parquet(path)
    check_schema(found.schema, declared, path)
    files = found.inputFiles()
    if len(files) > 1:
        for example in _differing_files(spark, files):
            check_schema(spark.read.parquet(example).schema, declared, example)
    return spark.read.schema(declared).parquet(path)


def _differing_files(spark: SparkSession, files: list[str]) -> list[str]:
    """One of ``files`` for each schema among them.

    Tasks read the footers in parallel. A file on a storage that Arrow can't
    open stands for itself, so Spark's reader judges it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = []
            for uri in batch.column("file").to_pylist():
                try:
                    storage, path = FileSystem.from_uri(uri)
                    kinds.append(pq.read_schema(path, filesystem=storage).remove_metadata().to_string())
                except (OSError, pa.ArrowException):
                    kinds.append(uri)
            yield batch.append_column("kind", pa.array(kinds, pa.string()))

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    kinds = listed.mapInArrow(read, "file string, kind string").groupBy("kind").agg(F.min("file").alias("file"))
    return [unquote(row.file) for row in kinds.collect()]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, TABLE_FILES[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the snapshot under ``root`` (projects, members, ...)."""
    return read_parquet_checked(spark, table_path(root, name), schemas.TABLES[name])


def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """The saved responses of the nightly fetch stored under ``root``."""
    return read_parquet_checked(spark, os.path.join(root, API_PAGES_FILE), schemas.API_PAGES)


@dataclass(frozen=True)
class Snapshot:
    """The five stored tables as lazy DataFrames."""

    projects: DataFrame
    members: DataFrame
    commits: DataFrame
    merge_requests: DataFrame
    issues: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class StoredSnapshot:
    """The tables of a snapshot folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_FILES:
            raise AttributeError(name)
        opened = read_table(self._spark, self._root, name)
        setattr(self, name, opened)
        return opened

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_snapshot(spark: SparkSession, root: str) -> StoredSnapshot:
    return StoredSnapshot(spark, root)


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table of a new snapshot folder with its stored schema; return what was written."""
    declared, path = schemas.TABLES[name], table_path(root, name)
    df.select([f.name for f in declared.fields]).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(declared).parquet(path)


@contextmanager
def new_snapshot(spark: SparkSession, out: str) -> Iterator[str]:
    """An unfinished folder beside ``out`` for the tables of a new snapshot.

    It gets the name ``out`` once the block has ended, so no reader sees half a
    snapshot, and is removed if the block fails.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, made = files.Path(out), files.Path(f"{out.rstrip('/')}.unfinished-{uuid.uuid4().hex}")
    storage = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if storage.exists(target):
        raise FileExistsError(f"{out} already exists; a new snapshot needs a new folder")
    try:
        yield made.toString()
        if not storage.rename(made, target):
            raise OSError(f"{made} could not be renamed to {out}")
    except Exception:
        storage.delete(made, True)
        raise


# Reference SQL (DuckDB): the stored commits, unchanged.
READ_COMMITS_SQL = "SELECT * FROM repo_commits"


def read_snapshot_table(spark: SparkSession, root: str, name: str = "commits") -> DataFrame:
    """Every stored row of one table, checked against its declared schema."""
    return read_table(spark, root, name)
