"""Structured Streaming jobs of the counting dataflow.

Every job reads its topics as folders of record files or as streams of records
(Kafka through :func:`vitrine.sources.records.from_kafka`), runs
``foreachBatch`` with writes keyed by micro-batch id, and keeps its progress in
a checkpoint folder, so it can stop at any point and resume without losing or
double counting a record.  ``run`` drives a job to the end of the available
input (``availableNow``); a long-running deployment would use a processing-time
trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import columns as C
from vitrine.operators.flatten import FLAT_COLUMNS, checked_events, flatten, problems_of
from vitrine.operators.totals import CHANNEL_KEY
from vitrine.params import DEFAULT, Params
from vitrine.sources.decode import EVENT_COLUMNS, decode_events, kind_of_topic
from vitrine.sources.records import PARTITIONED, RECORD_SCHEMA, read_table_stream
from vitrine.streaming.state import VersionedState
from vitrine.streaming.topology import FLAT_SCHEMA, SnapshotTopology, write_batch

KINDS = ("impression", "click")
Sink = Callable[[str, DataFrame, int], None]


def topic_stream(spark: SparkSession, source: str | DataFrame, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records of one topic as a stream, tagged with its kind.

    ``source`` is a folder of record files, or a stream of records such as
    ``from_kafka(spark.readStream.format("kafka")...load())``.
    """
    if isinstance(source, DataFrame):
        return source.select(*RECORD_SCHEMA.names, F.lit(kind).alias("kind"))
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumn("kind", F.lit(kind))


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"):
    """Run ``handler`` on every micro-batch until the available input is processed."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _events(batch: DataFrame, kind: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The events of a micro-batch of raw records, decoded once; valid rows and the quarantine both read them.

    The records are dealt over all tasks, which few large files would not keep busy.  Ranges of offsets stay together, so
    that a task writes few of the day partitions.
    """
    return checked_events(batch.repartitionByRange("kafka_offset"), F.col("kind") if kind is None else kind, keep).persist()


def _valid(events: DataFrame) -> DataFrame:
    return events.where("status is null")


def flatten_topic_job(
    spark: SparkSession, topic: str | DataFrame, kind: str, out: str, checkpoint: str, max_files_per_trigger: int | None = 1,
    on_invalid: str = "quarantine",
) -> None:
    """Read one event topic, quarantine what cannot be counted, append the flattened stage.

    The stage is partitioned by display_date and kind (and batch id, which
    makes a replayed micro-batch replace its own files).

    With ``on_invalid="fail"`` the first record that cannot be counted stops
    the job with an error naming its offset and reason.  Earlier records are
    written, and only the stopping one goes to the quarantine; a restart stops
    at the same record.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = _events(batch)
        bad, rows, stop = problems_of(events), flatten(_valid(events)).select("kind", *FLAT_COLUMNS), None
        if on_invalid == "fail":
            bad = bad.orderBy("kafka_offset", "item_pos").limit(1)
            stop = bad.first()
            if stop:
                rows = rows.where(F.col("kafka_offset") < stop["kafka_offset"])
        write_batch(bad, f"{out}/quarantine", batch_id, ("kind",))
        write_batch(rows, f"{out}/flattened", batch_id, ("display_date", "kind"))
        events.unpersist()
        if stop:
            raise ValueError(f"{kind} record at offset {stop['kafka_offset']} cannot be counted: {stop['reason']}")

    run(topic_stream(spark, topic, kind, max_files_per_trigger), handle, checkpoint)


def archive_job(
    spark: SparkSession, impression_path: str, click_path: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Decode both topics and append typed events to a day-partitioned archive.

    Null days land in their own partition; undecodable records go to the quarantine.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = _events(batch)
        write_batch(_valid(events).select(*EVENT_COLUMNS), f"{out}/archive", batch_id, ("display_date", "kind"))
        bad = problems_of(events).where(F.col("item_pos").isNull())
        write_batch(bad, f"{out}/quarantine", batch_id, ("kind",))
        events.unpersist()

    stream = topic_stream(spark, impression_path, "impression", max_files_per_trigger).unionByName(
        topic_stream(spark, click_path, "click", max_files_per_trigger)
    )
    run(stream, handle, checkpoint)


def live_channel_totals_job(
    spark: SparkSession, impression_path: str, click_path: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Keep channel totals live: a stateful streaming sum in update mode, with no watermark.

    Each micro-batch appends the new totals of the keys it changed to a
    changelog keyed by batch id; the latest row per key is the current total.
    Totals never expire on their own; drop old days from the changelog instead.
    """
    stream = topic_stream(spark, impression_path, "impression", max_files_per_trigger).unionByName(
        topic_stream(spark, click_path, "click", max_files_per_trigger)
    )
    rows = None
    for kind in KINDS:
        part = flatten(decode_events(stream.where(F.col("kind") == kind).drop("kind"), kind))
        rows = part if rows is None else rows.unionByName(part)
    totals = rows.groupBy(*CHANNEL_KEY).agg(
        F.sum("impression_count").alias("impression_count"), F.sum("click_count").alias("click_count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/changelog", batch_id)

    run(totals, handle, checkpoint, output_mode="update")


def latest_totals(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current totals from a changelog: the row of the latest batch per key."""
    log = spark.read.parquet(changelog_path)
    last = F.max_by(F.struct("impression_count", "click_count"), F.col("batch_id"))
    return log.groupBy(*CHANNEL_KEY).agg(last.alias("l")).select(
        *CHANNEL_KEY, F.col("l.impression_count").alias("impression_count"), F.col("l.click_count").alias("click_count")
    )


def topology_job(
    spark: SparkSession, impression_path: str, click_path: str, out: str, checkpoint: str,
    grains: tuple[str, ...] = ("channel", "product", "seller"), params: Params = DEFAULT,
    max_files_per_trigger: int | None = 1, alert_grains: tuple[str, ...] = ("seller",), sink: Sink | None = None,
) -> SnapshotTopology:
    """The whole dataflow as one streaming job: both topics in; quarantine, flattened
    stage, channel, product and seller snapshot stages, alerts and late counts out.

    With ``sink``, the stages are also published as keyed records (see :mod:`vitrine.streaming.topics`)."""
    topo = SnapshotTopology(spark, out, f"{checkpoint}/state", grains=grains, params=params, alert_grains=alert_grains, sink=sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if topo.has_processed(batch_id):
            return
        events = _events(batch)
        write_batch(problems_of(events), f"{out}/quarantine", batch_id, ("kind",))
        topo.process(flatten(_valid(events)).select("kind", *FLAT_COLUMNS), batch_id)
        events.unpersist()

    stream = topic_stream(spark, impression_path, "impression", max_files_per_trigger).unionByName(
        topic_stream(spark, click_path, "click", max_files_per_trigger)
    )
    run(stream, handle, f"{checkpoint}/stream")
    topo.publish()
    return topo


def partitioned_topology_job(
    spark: SparkSession, source: str | DataFrame, impression_partitions: int, click_partitions: int, out: str, checkpoint: str,
    params: Params = DEFAULT, max_files_per_trigger: int | None = 1,
) -> SnapshotTopology:
    """:func:`topology_job` over event topics that have several partitions each.

    ``source`` is a folder of record files with ``topic`` and
    ``kafka_partition``, or a stream of such records.  Each partition's records
    arrive in offset order; how partitions interleave does not matter.  A row
    waits until every partition's clock has reached it.
    """
    topo = SnapshotTopology(spark, out, f"{checkpoint}/state", params=params,
                            impression_partitions=impression_partitions, click_partitions=click_partitions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if topo.has_processed(batch_id):
            return
        events = _events(batch.where(kind_of_topic().isNotNull()), kind_of_topic(), ["kafka_partition"])
        write_batch(problems_of(events, ["kafka_partition"]), f"{out}/quarantine", batch_id, ("kind",))
        topo.process(flatten(_valid(events), keep=["kafka_partition"]), batch_id)
        events.unpersist()

    stream = source if isinstance(source, DataFrame) else read_table_stream(spark, source, PARTITIONED, max_files_per_trigger)
    run(stream, handle, f"{checkpoint}/stream")
    topo.publish()
    return topo


def snapshots_from_stage_job(
    spark: SparkSession, flattened_path: str, out: str, checkpoint: str,
    grains: tuple[str, ...], params: Params = DEFAULT, max_files_per_trigger: int | None = None,
) -> SnapshotTopology:
    """Read the flattened stage as a stream and publish snapshot stages for ``grains``.

    Each topic's rows must reach the job in offset order, so a micro-batch
    takes whole upstream batches: leave ``max_files_per_trigger`` unset unless
    every upstream batch writes a single file.  An upstream batch that is
    written again after it was read here is not counted again.
    """
    topo = SnapshotTopology(spark, out, f"{checkpoint}/state", grains=grains, params=params, write_flattened=False)
    schema = T.StructType(
        [f for f in FLAT_SCHEMA.fields if f.name not in ("display_date", "kind")]
        + [T.StructField("display_date", T.DateType()), T.StructField("kind", T.StringType()),
           T.StructField("batch_id", T.LongType())]
    )
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(flattened_path)

    taken = VersionedState(spark, f"{checkpoint}/taken")

    def handle(batch: DataFrame, batch_id: int) -> None:
        topo.process(taken.first_deliveries(batch, batch_id, ["display_date", "kind"]).drop("batch_id"), batch_id)

    run(stream, handle, f"{checkpoint}/stream")
    topo.publish()
    return topo


SELLER_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("display_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def seller_alert_job(
    spark: SparkSession, seller_stage_path: str, out: str, checkpoint: str, threshold: int = DEFAULT.threshold,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read the seller snapshot stage as a stream and append an alert per snapshot over the threshold.

    All files present make one micro-batch unless ``max_files_per_trigger`` is
    set, which needs upstream partitions of one file each.
    """
    reader = spark.readStream.schema(SELLER_STAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    taken = VersionedState(spark, f"{checkpoint}/taken")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage = taken.first_deliveries(batch, batch_id, ["display_date"])
        alerts = stage.where(F.col("impression_count") > F.lit(threshold)).select(
            "display_date", "seller_id", "window_start", "window_end", "impression_count", "click_count",
            C.alert_message("display_date", "seller_id", "impression_count", "click_count").alias("message"),
        )
        write_batch(alerts, f"{out}/alerts", batch_id)

    run(reader.parquet(seller_stage_path), handle, checkpoint)


def stage_read_back_job(spark: SparkSession, table_path: str, schema: T.StructType, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1) -> None:
    """Read a day-partitioned stage table back as a stream with its declared schema, copying it out."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run(reader.parquet(table_path), handle, checkpoint)
