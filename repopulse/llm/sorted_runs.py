"""A growing set of keys kept as levelled sorted runs.

A run is a table bucketed and sorted by key. A batch is merged against the runs
without moving them, and becomes a run itself; runs of one level are merged
into one of the next, so a key is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import fresh_dir

FAN_IN = 2


def in_batches(rows: DataFrame, column: str, count: int) -> Iterator[DataFrame]:
    """``rows`` in ``count`` ranges of ``column`` of about equal size, in ascending order."""
    shares = [k / count for k in range(1, count)]
    ends = (rows.agg(F.percentile_approx(column, shares).alias("ends")).first().ends or []) if shares else []
    for low, high in zip([None, *ends], [*ends, None], strict=True):
        batch = rows
        if low is not None:
            batch = batch.where(F.col(column) > low)
        if high is not None:
            batch = batch.where(F.col(column) <= high)
        yield batch


class SortedRuns:
    """The stored runs, by level; each is a bucketed table under the shared work folder."""

    def __init__(self, spark: SparkSession, key: str, columns: str):
        self.spark, self.key, self.columns = spark, key, columns
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._paths: dict[str, str] = {}

    def _write(self, rows: DataFrame) -> str:
        name, path = f"sorted_run_{uuid.uuid4().hex}", fresh_dir(self.spark, "sorted-run")
        placed = rows.repartition(self.buckets, self.key).write.bucketBy(self.buckets, self.key).sortBy(self.key)
        placed.option("path", path).saveAsTable(name)
        self._paths[name] = path
        return name

    def _drop(self, names: list[str]) -> None:
        """Drop runs that this object wrote, with their files."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            self.spark.sql(f"DROP TABLE {name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Store the rows of ``batch``, one per key, whose key no run holds yet."""
        self.merge()
        new = batch
        for run in self.tables():
            new = new.join(run, self.key, "left_anti")
        self.append(new)

    def append(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as a run, whether or not other runs hold their keys; return the stored rows.

        They can be read until the next call of ``merge``.
        """
        if not self.levels:
            self.levels.append([])
        name = self._write(rows)
        self.levels[0].append(name)
        return self.spark.table(name)

    def merge(self) -> None:
        """Merge the runs of every level that has too many into one of the next level."""
        for level, names in enumerate(self.levels):
            if len(names) > FAN_IN:
                rows = self.spark.table(names[0])
                for other in names[1:]:
                    rows = rows.unionAll(self.spark.table(other))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(rows))
                self.levels[level] = []
                self._drop(names)

    def drop_all(self) -> None:
        """Delete every run; nothing read from them may still be needed."""
        self._drop([name for level in self.levels for name in level])
        self.levels = []

    def rows(self) -> DataFrame:
        """Every stored row."""
        rows = self.spark.createDataFrame([], self.columns)
        for run in self.tables():
            rows = rows.unionAll(run)
        return rows
