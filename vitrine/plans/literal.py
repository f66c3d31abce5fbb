"""Batch queries of the literal counting rules (last-item attribution, string keys, cascaded snapshots), and their drift from exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators import literal as L
from vitrine.operators.flatten import counted_events, explode_counted
from vitrine.operators.order import arrival_rows
from vitrine.params import DEFAULT, Params
from vitrine.plans import counting
from vitrine.plans import inputs as I

SNAPSHOT_COLUMNS = ["window_start", "window_end", "impression_count", "click_count"]


def literal_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows keyed by their own item but carrying the event's last item's ids."""
    ev = L.with_last_item(I.impressions(spark, data_dir, keep_display_ms=True))
    rows = explode_counted(counted_events(ev, keep=["display_ms", "last_item"]), extra=["display_ms", "last_item"])
    return L.carried_ids(rows).select(
        "kafka_offset",
        "item_pos",
        "display_ms",
        "channel",
        "key_seller_id",
        "key_product_id",
        F.col("carried_seller_id").alias("seller_id"),
        F.col("carried_product_id").alias("product_id"),
        "impression_count",
        "click_count",
    )


def literal_ranked(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Ranked flattened rows of both topics with carried ids and string aggregation ids."""
    ev = L.with_last_item(I.events(spark, data_dir, keep_display_ms=True))
    rows = arrival_rows(ev, params, keep=["display_ms", "last_item"], reuse=I.materialize)
    return I.materialize(L.with_agg_id(L.carried_ids(rows)))


def literal_channel_totals(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Channel totals keyed by undelimited string id; colliding keys merge."""
    return L.channel_totals_by_id(literal_ranked(spark, data_dir, params))


def _channel_snaps(spark, data_dir, params):
    return I.materialize(L.channel_stage(literal_ranked(spark, data_dir, params), params))


def _product_snaps(spark, data_dir, params):
    return I.materialize(L.product_stage(_channel_snaps(spark, data_dir, params), params))


def literal_product_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Product snapshots summing every channel snapshot again, on the product stage's clock."""
    return _product_snaps(spark, data_dir, params).select("display_ms", "product_id", "seller_id", *SNAPSHOT_COLUMNS)


def literal_seller_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Seller snapshots summing every literal product snapshot again, on the seller stage's clock."""
    snaps = L.seller_stage(_product_snaps(spark, data_dir, params), params)
    return snaps.select("display_ms", "seller_id", *SNAPSHOT_COLUMNS)


def literal_alerts(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The alert log of the literal rules: literal seller snapshots above the threshold."""
    snaps = literal_seller_snapshots(spark, data_dir, params).where(F.col("impression_count") > F.lit(params.threshold))
    day = C.ms_to_date("display_ms")
    return snaps.select(
        "display_ms", "seller_id", *SNAPSHOT_COLUMNS, day.alias("display_date"),
        C.alert_message(day, "seller_id", "impression_count", "click_count").alias("message"),
    )


def literal_exact_seller_diff(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per seller day, the last literal seller snapshot against the exact totals."""
    snaps = literal_seller_snapshots(spark, data_dir, params)
    last = snaps.groupBy("display_ms", "seller_id").agg(
        F.max_by(F.struct("impression_count", "click_count"), F.col("window_start")).alias("l")
    )
    literal = last.groupBy(C.ms_to_date("display_ms").alias("display_date"), "seller_id").agg(
        F.sum("l.impression_count").alias("literal_impressions"), F.sum("l.click_count").alias("literal_clicks")
    )
    exact = counting.seller_totals(spark, data_dir).select(
        "display_date", "seller_id",
        F.col("impression_count").alias("exact_impressions"), F.col("click_count").alias("exact_clicks"),
    )
    zero = F.lit(0).cast("long")
    return exact.join(literal, ["display_date", "seller_id"], "full_outer").select(
        "display_date",
        "seller_id",
        F.coalesce("exact_impressions", zero).alias("exact_impressions"),
        F.coalesce("exact_clicks", zero).alias("exact_clicks"),
        F.coalesce("literal_impressions", zero).alias("literal_impressions"),
        F.coalesce("literal_clicks", zero).alias("literal_clicks"),
        (F.coalesce("literal_impressions", zero) - F.coalesce("exact_impressions", zero)).alias("impression_gap"),
    )
