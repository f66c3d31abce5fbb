"""Raw record tables: the two event topics, the four derived topics and the archive.

A raw record table has one row per record read from a topic:
``kafka_offset, record_ts, record_key, payload``.  Batch jobs read them as
Parquet; streaming jobs read the same folders with ``readStream`` and an
explicit schema.  A Kafka topic gives the same shape through
:func:`from_kafka` (the Kafka connector must be on the classpath).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PARTITIONED_RECORD_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.LongType())] + RECORD_SCHEMA.fields
)

STAGE_RECORD_SCHEMA = T.StructType([T.StructField("topic", T.StringType())] + RECORD_SCHEMA.fields)

# A published record: `position` orders the records of a key and, with the payload, tells a copy from another record.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

ITEM_TYPE = T.StructType(
    [T.StructField("seller_id", T.LongType()), T.StructField("product_id", T.LongType())]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("display_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
    ]
)

IMPRESSIONS = "impression_records"
CLICKS = "click_records"
STAGES = "stage_records"
ARCHIVE = "event_archive"
PARTITIONED = "partitioned_records"

_SCHEMAS = {
    IMPRESSIONS: RECORD_SCHEMA,
    CLICKS: RECORD_SCHEMA,
    STAGES: STAGE_RECORD_SCHEMA,
    ARCHIVE: ARCHIVE_SCHEMA,
    PARTITIONED: PARTITIONED_RECORD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the record tables as a stream that ends with the table.

    The stream source takes folders and patterns only, so the path of a table in one file is written as a pattern.
    """
    return spark.readStream.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name)[:-1] + "[t]")


def spread(df: DataFrame) -> DataFrame:
    """Redistribute rows over as many partitions as the session setting ``vitrine.input.partitions`` says.

    For topic dumps in one large Parquet row group, which a single task would
    read and decode.  Without the setting rows stay where they are read.
    """
    n = df.sparkSession.conf.get("vitrine.input.partitions", None)
    return df.repartition(int(n)) if n else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the record tables with its declared schema (no inference)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(typed)


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of record files as a stream with the declared schema."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def from_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Turn rows of Spark's Kafka source, batch or stream, into a raw record table.

    Offsets are only ordered within a partition, and the counter's topics have
    one partition each: a record of another partition stops the job with an error.
    """
    elsewhere = F.raise_error(F.concat(F.lit("expected a topic with one partition, found partition "), F.col("partition").cast("string")))
    return kafka_rows.select(
        F.when(F.col("partition") == 0, F.col("offset")).otherwise(elsewhere).alias("kafka_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def from_kafka_partitions(kafka_rows: DataFrame) -> DataFrame:
    """Turn rows of Spark's Kafka source into records of topics with several partitions."""
    return kafka_rows.select(
        "topic",
        F.col("partition").cast("long").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )
