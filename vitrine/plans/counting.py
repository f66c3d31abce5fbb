"""Batch queries of the counting path: decode, flatten, order, totals and alerts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  The companion DuckDB SQL in :mod:`vitrine.plans.counting_sql`
states the same results over the same tables and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators import flatten as FL
from vitrine.operators import totals as TT
from vitrine.operators.order import TOPIC_PARTITION, arrival_rows
from vitrine.params import DEFAULT, Params
from vitrine.plans import inputs as I
from vitrine.sources.decode import EVENT_COLUMNS, decode_stage_records as _decode_stage_records


def decode_impression_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impression events; undecodable payloads give no row."""
    return I.impressions(spark, data_dir).select(*EVENT_COLUMNS)


def decode_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click events; undecodable payloads give no row."""
    return I.clicks(spark, data_dir).select(*EVENT_COLUMNS)


def decode_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter records of the four derived topics as one typed table."""
    return _decode_stage_records(I.stage_records(spark, data_dir))


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad payloads and uncountable counted items of both topics, with a reason, written as the quarantine table."""
    bad = FL.invalid_records(I.impression_records(spark, data_dir), "impression").unionByName(
        FL.invalid_records(I.click_records(spark, data_dir), "click")
    )
    return I.stored(bad, "quarantine", "kind")


def flatten_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One counted row per displayed item of each impression."""
    return FL.flatten_impressions(I.impressions(spark, data_dir))


def flatten_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One counted row per click, for its first item."""
    return FL.flatten_clicks(I.clicks(spark, data_dir))


def flattened_events(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Union of flattened impressions and clicks with their arrival rank, written as the flattened stage."""
    rows = I.ranked(spark, data_dir, params).select("kind", *FL.FLAT_COLUMNS, "arrival_rank")
    return I.stored(rows, "flattened", "display_date", "kind")


def partitioned_flattened_events(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Flattened rows of topics with several partitions in one arrival order, written as the flattened stage.

    Offsets only order the records of one partition, so each partition has a clock
    of its own and the partitions are merged by clock.
    """
    rows = I.materialize(arrival_rows(I.partitioned_events(spark, data_dir), params, reuse=I.materialize, log=TOPIC_PARTITION))
    return I.stored(rows.select("kind", "kafka_partition", *FL.FLAT_COLUMNS, "arrival_rank"), "flattened", "display_date", "kind")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.flatten(I.events(spark, data_dir))


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day totals per (day, seller, product, channel)."""
    return TT.channel_totals(_flat(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Day totals per product, with the first seller seen that day."""
    return TT.product_totals(I.counted(spark, data_dir), params, I.materialize)


def seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day totals per seller, each row credited to its own seller."""
    return TT.seller_totals(_flat(spark, data_dir))


def seller_totals_first_seen(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Seller totals with each product's day credited to its first-seen seller."""
    return TT.seller_totals_first_seen(product_totals(spark, data_dir, params))


def seller_alerts(spark: SparkSession, data_dir: str, threshold: int = DEFAULT.threshold) -> DataFrame:
    """Seller days with more than ``threshold`` impressions."""
    return TT.seller_alerts(seller_totals(spark, data_dir), threshold)


def grain_totals_one_pass(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Channel, product and seller totals from one scan, tagged by grain."""
    return TT.grain_totals(I.counted(spark, data_dir), params, I.materialize)


def aggregation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """String aggregation ids of each channel key at the three grains."""
    keys = channel_totals(spark, data_dir).select(*TT.CHANNEL_KEY)
    return keys.select(
        *TT.CHANNEL_KEY,
        C.channel_agg_id("display_date", "seller_id", "product_id", "channel").alias("channel_agg_id"),
        C.product_agg_id("display_date", "product_id").alias("product_agg_id"),
        C.seller_agg_id("display_date", "seller_id").alias("seller_agg_id"),
    )


def business_day(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Business day of each event from its event time, and whether the sent day agrees."""
    ev = I.events(spark, data_dir).where(F.col("event_ts").isNotNull())
    bd = C.business_day("event_ts", params.time_zone)
    return ev.select(
        "kind",
        "kafka_offset",
        "event_ts",
        bd.alias("business_day"),
        C.date_to_ms(bd).alias("business_day_ms"),
        F.coalesce(F.col("display_date") == bd, F.lit(False)).alias("sent_day_matches"),
    )


def alert_messages(spark: SparkSession, data_dir: str, threshold: int = DEFAULT.threshold) -> DataFrame:
    """Log message of each seller alert."""
    return seller_alerts(spark, data_dir, threshold).select(
        "display_date",
        "seller_id",
        C.alert_message("display_date", "seller_id", "impression_count", "click_count").alias("message"),
    )
