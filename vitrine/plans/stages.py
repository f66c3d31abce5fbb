"""Queries over the derived topics: encoding, replay, latest values and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import columns as C
from vitrine.params import DEFAULT, Params
from vitrine.operators import snapshots as SN
from vitrine.operators.flatten import FLAT_COLUMNS, flatten
from vitrine.operators.totals import CHANNEL_KEY, PRODUCT_KEY, SELLER_KEY, product_counts
from vitrine.plans import counting
from vitrine.plans import inputs as I
from vitrine.sources.decode import decode_stage_records
from vitrine.sources.encode import encode_channel_totals, encode_events, write_records
from vitrine.streaming.jobs import stage_read_back_job
from vitrine.streaming.topology import write_batch

LATEST_COLUMNS = ["stage", "display_date", "seller_id", "product_id", "channel", "impression_count", "click_count"]


def encode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel totals as keyed JSON records for the aggregation topic."""
    return encode_channel_totals(counting.channel_totals(spark, data_dir))


def replay_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Re-publish decoded events of both topics as JSON records with null keys.

    The records are written to a JSON folder (one sub-folder per topic) and
    returned as read back from it.
    """
    records = encode_events(I.events(spark, data_dir))
    out_path = out_path or I.work_path(spark, "replay")
    write_records(records, out_path, "json")
    back = spark.read.schema("source_offset BIGINT, key STRING, value STRING, topic STRING").json(out_path)
    return back.select("topic", "source_offset", "key", "value")


def _decoded_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_stage_records(I.stage_records(spark, data_dir))


def latest_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published record per derived topic and aggregation key."""
    st = _decoded_stage(spark, data_dir)
    last = F.max_by(F.struct("kafka_offset", *LATEST_COLUMNS), F.col("kafka_offset"))
    return st.groupBy("topic", "record_key").agg(last.alias("l")).select(
        "topic", "record_key", "l.kafka_offset", *[F.col(f"l.{c}").alias(c) for c in LATEST_COLUMNS]
    )


def latest_per_window(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The latest record per derived topic, key and tumbling window of record time."""
    st = _decoded_stage(spark, data_dir)
    ws = C.window_start("record_ts", params.window_ms)
    last = F.max_by(F.struct("kafka_offset", "impression_count", "click_count"), F.col("kafka_offset"))
    return st.groupBy("topic", "record_key", ws.alias("window_start")).agg(last.alias("l")).select(
        "topic", "record_key", "window_start", C.window_end("window_start", params.window_ms).alias("window_end"),
        "l.kafka_offset", "l.impression_count", "l.click_count",
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product counts from the raw events against the latest published product totals."""
    raw = product_counts(flatten(I.events(spark, data_dir))).select(
        "display_date", "product_id",
        F.col("impression_count").alias("raw_impressions"), F.col("click_count").alias("raw_clicks"),
    )
    st = _decoded_stage(spark, data_dir).where(F.col("stage") == "product")
    last = F.max_by(F.struct("impression_count", "click_count"), F.col("kafka_offset"))
    published = st.groupBy("display_date", "product_id").agg(last.alias("l")).select(
        "display_date", "product_id",
        F.col("l.impression_count").alias("published_impressions"), F.col("l.click_count").alias("published_clicks"),
    )
    joined = raw.join(published, ["display_date", "product_id"], "full_outer")
    matches = F.coalesce(
        (F.col("raw_impressions") == F.col("published_impressions")) & (F.col("raw_clicks") == F.col("published_clicks")),
        F.lit(False),
    )
    return joined.select("display_date", "product_id", "raw_impressions", "raw_clicks",
                         "published_impressions", "published_clicks", matches.alias("matches"))


def _stage_schema(df: DataFrame):
    """Declared read schema of a day-partitioned stage table: data columns, then the day."""
    fields = [f for f in df.schema.fields if f.name != "display_date"]
    return T.StructType(fields + [T.StructField("display_date", T.DateType()), T.StructField("batch_id", T.LongType())])


def stage_roundtrip(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Write the flattened stage and the three snapshot stages, then read each back as a stream.

    Each stage table is written in two commits (the earlier half of its days,
    then the rest) with a streaming read-back in between, so the reader stops
    and resumes from its checkpoint.  Returns rows and counter sums read back
    per stage; they equal those of the written results.
    """
    root = I.work_path(spark, "stage-roundtrip")
    rows = I.ranked(spark, data_dir, params)
    clock = SN.final_clock(rows)
    snap = ["window_start", "window_end", "impression_count", "click_count"]
    first = SN.first_values(rows, PRODUCT_KEY, ["seller_id"])
    results = {
        "flattened": rows.select("kind", *FLAT_COLUMNS, "arrival_rank"),
        "channel": SN.snapshots(rows, CHANNEL_KEY, params, clock_at_end=clock).select(*CHANNEL_KEY, *snap),
        "product": SN.snapshots(rows, PRODUCT_KEY, params, clock_at_end=clock)
        .join(first, PRODUCT_KEY)
        .select(*PRODUCT_KEY, "seller_id", *snap),
        "seller": SN.snapshots(rows, SELLER_KEY, params, clock_at_end=clock).select(*SELLER_KEY, *snap),
    }
    out = None
    for stage, df in results.items():
        df = I.materialize(df)
        days = sorted(r[0] for r in df.select("display_date").distinct().collect())
        split = days[len(days) // 2] if days else None
        table, copy, ckpt = f"{root}/{stage}", f"{root}/{stage}-read", f"{root}/{stage}-checkpoint"
        schema = _stage_schema(df)
        for part, cond in enumerate([F.col("display_date") < F.lit(split), F.col("display_date") >= F.lit(split)]):
            write_batch(df.where(cond) if split is not None else df, table, part)
            stage_read_back_job(spark, table, schema, copy, ckpt)
            if split is None:
                break
        back = spark.read.parquet(copy).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("impression_count"), F.lit(0)).cast("long").alias("impressions"),
            F.coalesce(F.sum("click_count"), F.lit(0)).cast("long").alias("clicks"),
        ).select(F.lit(stage).alias("stage"), "rows", "impressions", "clicks")
        out = back if out is None else out.unionByName(back)
    return out
