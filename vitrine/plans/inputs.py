"""Loading the record tables of a data folder into the shared intermediate tables.

Every query function takes ``(spark, data_dir)``, where ``data_dir`` holds the
record tables as ``<name>.parquet``.  The intermediate tables built here are
the same ones the streaming jobs write as stages.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.flatten import counted_events
from vitrine.operators.order import arrival_rows, clocked_rows
from vitrine.params import DEFAULT, Params
from vitrine.sources.decode import decode_both, decode_events, decode_partitioned
from vitrine.sources.records import ARCHIVE, CLICKS, IMPRESSIONS, PARTITIONED, STAGES, read_table


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and work tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables and checkpoints of one job run.

    It lies in the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
    never on one machine's local disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables and checkpoints")
    return f"{base.rstrip('/')}/vitrine-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several later steps read.

    A reliable checkpoint into the cluster's checkpoint folder: the payloads
    are decoded once, later plans start from the written rows (plans of the
    block-split scans would otherwise repeat their inputs), and a lost
    executor costs a re-read, not a recomputation.  Without a checkpoint
    folder, a memory-and-disk cache is used instead.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, name: str, *partition_cols: str) -> DataFrame:
    """Write a result as a table of the run's work folder, partitioned as given, and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def impression_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMPRESSIONS)


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLICKS)


def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGES)


def event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def impressions(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return decode_events(impression_records(spark, data_dir), "impression", **kw)


def clicks(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return decode_events(click_records(spark, data_dir), "click", **kw)


def partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events of event topics that have several partitions each."""
    return decode_partitioned(read_table(spark, data_dir, PARTITIONED))


def events(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Decoded events of both topics."""
    return decode_both(impression_records(spark, data_dir), click_records(spark, data_dir), **kw)


def counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with at least one countable item, decoded once."""
    return materialize(counted_events(events(spark, data_dir)))


def clocked(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Valid flattened rows with the arrival key, without the global rank (payloads decoded once)."""
    return clocked_rows(events(spark, data_dir), params, reuse=materialize)


def ranked(spark: SparkSession, data_dir: str, params: Params = DEFAULT, keep: list[str] | None = None) -> DataFrame:
    """Valid flattened rows of both topics with ``topic_time`` and ``arrival_rank``, materialized.

    Payloads are decoded once: the compact counted events and clocked rows are
    checkpointed before the scans that read them twice.
    """
    decoded = events(spark, data_dir, keep_display_ms="display_ms" in (keep or []))
    return materialize(arrival_rows(decoded, params, keep=keep, reuse=materialize))
