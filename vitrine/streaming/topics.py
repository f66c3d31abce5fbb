"""The derived topics as streams of keyed records: publishing the stages, counting from the flattened topic, alert lines.

A published record keeps the time of its row as ``record_ts`` and has a
``position``: the arrival rank of a flattened row, or the window start of a
snapshot in epoch milliseconds.  A job that stops between publishing and its
checkpoint publishes the same records again.  A topic folder replaces them; on a
Kafka topic they stay as copies with equal position and payload, which
:func:`without_copies` leaves out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators.flatten import item_problem
from vitrine.params import DEFAULT, STAGE_TOPICS, Params
from vitrine.sources.decode import decode_stage_records, stage_records_with_status
from vitrine.sources.encode import encode_channel_totals, encode_product_totals, encode_seller_totals
from vitrine.sources.records import PUBLISHED_SCHEMA
from vitrine.streaming.jobs import run
from vitrine.streaming.topology import SnapshotTopology, write_batch

ENCODERS = {
    "flattened": encode_channel_totals, "channel": encode_channel_totals, "product": encode_product_totals, "seller": encode_seller_totals,
}
TOPICS = {stage: topic for topic, stage in STAGE_TOPICS.items()}
POSITION_HEADER, TIME_HEADER = "position", "record-time"


def stage_record_rows(stage: str, rows: DataFrame) -> DataFrame:
    """Rows of a stage as records of its topic, with the columns of ``PUBLISHED_SCHEMA``.

    The snapshots of one key come from one task, in window order.  Flattened rows are in no order: a key may hold most of them.
    """
    position = F.col("arrival_rank") if stage == "flattened" else C.ts_to_ms("window_start")
    records = ENCODERS[stage](rows, position.alias("position"), "record_ts").select(
        F.lit(TOPICS[stage]).alias("topic"), "position", "record_ts", F.col("key").alias("record_key"), F.col("value").alias("payload")
    )
    return records if stage == "flattened" else records.repartition("record_key").sortWithinPartitions("record_key", "position")


def topic_folder(path: str) -> Callable[[str, DataFrame, int], None]:
    """A sink that keeps the topics as folders of record files; a batch that runs again replaces its own files."""

    def publish(stage: str, rows: DataFrame, batch_id: int) -> None:
        write_batch(stage_record_rows(stage, rows), path, batch_id, ("topic",))

    return publish


def kafka_topics(bootstrap_servers: str) -> Callable[[str, DataFrame, int], None]:
    """A sink that publishes to Kafka (needs the connector), with position and record time as headers."""

    def header(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))

    def publish(stage: str, rows: DataFrame, batch_id: int) -> None:
        stage_record_rows(stage, rows).select(
            "topic", F.col("record_key").alias("key"), F.col("payload").alias("value"),
            F.array(header(POSITION_HEADER, F.col("position")), header(TIME_HEADER, C.ts_to_ms("record_ts"))).alias("headers"),
        ).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true").save()

    return publish


def from_published_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (with ``includeHeaders``) as published records, copies included."""

    def header(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string").try_cast("long")

    return kafka_rows.select(
        "topic", header(POSITION_HEADER).alias("position"), F.timestamp_millis(header(TIME_HEADER)).alias("record_ts"),
        F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("payload"),
    )


def without_copies(published: DataFrame) -> DataFrame:
    """Each published record once.  Equal ids of different keys are no copies: their payloads differ."""
    return published.dropDuplicates(["topic", "position", "payload"])


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """The records of all topics that :func:`topic_folder` has published."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path).select(*PUBLISHED_SCHEMA.names)


def decoded_published(published: DataFrame) -> DataFrame:
    """Published records with typed fields, one row each."""
    return decode_stage_records(published.withColumnRenamed("position", "kafka_offset")).withColumnRenamed("kafka_offset", "position")


def snapshots_from_topic_job(
    spark: SparkSession, records: DataFrame, out: str, checkpoint: str, grains: tuple[str, ...] = ("channel", "product", "seller"),
    params: Params = DEFAULT, sink: Callable[[str, DataFrame, int], None] | None = None,
) -> SnapshotTopology:
    """Snapshots of all ``grains`` from a stream of flattened-topic records, in offset order whatever their time.

    A record adds its own counts, also if both are 0.  Records that do not decode or lack a day, seller or product go to
    the quarantine and do not move the clock.  Records of other topics are passed over.
    """
    topo = SnapshotTopology(spark, out, f"{checkpoint}/state", grains=grains, params=params, write_flattened=False,
                            impression_partitions=1, click_partitions=0, sink=sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = stage_records_with_status(batch)
        problem = F.coalesce("status", item_problem(F.col("display_date"), F.struct("seller_id", "product_id")))
        typed = typed.select("*", problem.alias("reason"), F.lit(0).alias("item_pos")).persist()
        bad = typed.where("reason is not null").select(F.lit("flattened").alias("kind"), "kafka_offset", "item_pos", "reason", "payload")
        write_batch(bad, f"{out}/quarantine", batch_id, ("kind",))
        # One log: the rows count as those of a single topic partition.
        topo.process(typed.where("reason is null").withColumn("kind", F.lit("impression")), batch_id)
        typed.unpersist()

    run(records.where(F.col("topic") == TOPICS["flattened"]), handle, f"{checkpoint}/stream")
    topo.publish()
    return topo


def deliver_alerts_job(records: DataFrame, log: str, checkpoint: str, threshold: int = DEFAULT.threshold) -> None:
    """Append a line to a text log for each seller-topic record over the threshold: its offset, a space, the message.

    Spark's file sink lists the files of a finished batch in the log folder, so a
    reader that goes through Spark sees each line once after a restart.  Others
    can tell repeated lines by their offset.
    """
    sellers = decode_stage_records(records.where(F.col("topic") == TOPICS["seller"]))
    message = C.alert_message("display_date", "seller_id", "impression_count", "click_count")
    lines = sellers.where(F.col("impression_count") > threshold).select(F.concat_ws(" ", "kafka_offset", message).alias("value"))
    lines.writeStream.format("text").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(log).awaitTermination()


def read_alert_log(spark: SparkSession, log: str) -> DataFrame:
    """The lines of an alert log as (kafka_offset, message)."""
    cut = F.split("value", " ", 2)
    return spark.read.schema("value string").text(log).select(cut[0].cast("long").alias("kafka_offset"), cut[1].alias("message"))
