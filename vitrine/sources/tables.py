"""Parquet tables of totals: idempotent writes by day, merged batches, and day expiry.

Tables are folders of Parquet files partitioned by ``display_date``.  Writes
use dynamic partition overwrite, so rerunning a day replaces exactly that day
and never double counts.  Totals that grow by batches keep every batch's increments
in a folder of its own and are summed when read, so merging never rewrites what
is there, and batches may come in any order and more than once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "display_date"


def write_days(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by day, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_cols or [DAY]))
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass
class DayTable:
    """A day-partitioned table folder that this process created, and may therefore prune."""

    spark: SparkSession
    path: str
    schema: str
    created: bool = field(default=False)

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: str) -> "DayTable":
        if _exists(spark, path):
            raise FileExistsError(path)
        return cls(spark, path, schema, created=True)

    def write(self, df: DataFrame) -> None:
        write_days(df, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def expire(self, keep_days: int) -> list[str]:
        """Delete the day partitions older than ``keep_days`` before the latest day.

        Days with ``display_date <= last - keep_days`` go.  Only a table made by
        this process is pruned; the partition folders are listed, not guessed.
        """
        if not self.created:
            raise PermissionError("only a table created by this job may be pruned")
        last = self.read().agg(F.max(DAY)).first()[0]
        if last is None:
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        removed = []
        cutoff = last - dt.timedelta(days=keep_days)
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith(f"{DAY}="):
                continue
            value = name.split("=", 1)[1]
            if value == "__HIVE_DEFAULT_PARTITION__":
                continue
            if dt.date.fromisoformat(value) <= cutoff:
                fs.delete(status.getPath(), True)
                removed.append(value)
        return sorted(removed)


def _merged_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of the increments of each merged batch; an attempt that never finished is not listed."""
    if not _exists(spark, path):
        return {}
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(root)):
        batch_id = int(name.split("-")[1])
        if batch_id not in found and _exists(spark, f"{path}/{name}/_SUCCESS"):
            found[batch_id] = f"{path}/{name}"
    return found


def merge_batch(spark: SparkSession, path: str, increments: DataFrame, batch_id: int) -> bool:
    """Add one batch of per-key increments to a totals table; returns False if the batch is in it already.

    The increments go to a new folder that counts once Spark has marked it as
    complete, so a crash at any point loses nothing and the batch can be sent again.
    """
    if batch_id in _merged_batches(spark, path):
        return False
    increments.write.parquet(f"{path}/batch-{batch_id}-{uuid.uuid4().hex}")
    return True


def merged_totals(spark: SparkSession, path: str, schema: str, count_cols: tuple[str, ...] = ("impression_count", "click_count")) -> DataFrame:
    """Totals over all merged batches; the columns of `schema` that are not counts are the keys."""
    folders = list(_merged_batches(spark, path).values())
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    keys = [c for c in rows.columns if c not in count_cols]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in count_cols])
