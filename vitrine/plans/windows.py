"""Batch queries of the windowed path: changelogs, window counts, snapshots and late rows.

All of them start from the ranked flattened rows of both topics (arrival rank
and stream clock), which are materialized once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators import snapshots as SN
from vitrine.operators.flatten import flatten
from vitrine.operators.totals import CHANNEL_KEY, PRODUCT_KEY, SELLER_KEY
from vitrine.params import DEFAULT, Params
from vitrine.plans import inputs as I

SNAPSHOT_COLUMNS = ["window_start", "window_end", "impression_count", "click_count"]


def running_totals(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Changelog of channel totals: each counted row with its key's total after it."""
    rows = I.ranked(spark, data_dir, params)
    return SN.running_totals(rows, CHANNEL_KEY, params).select(
        "kind", "kafka_offset", "item_pos", *CHANNEL_KEY, "running_impressions", "running_clicks"
    )


def window_deltas(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Counts per channel key within each tumbling window of record time (late rows included)."""
    rows = flatten(I.events(spark, data_dir))
    ws = C.window_start("record_ts", params.window_ms)
    return (
        rows.groupBy(*CHANNEL_KEY, ws.alias("window_start"))
        .agg(F.sum("impression_count").alias("impression_count"), F.sum("click_count").alias("click_count"))
        .select(*CHANNEL_KEY, "window_start", C.window_end("window_start", params.window_ms).alias("window_end"),
                "impression_count", "click_count")
    )


def late_updates(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Counted rows too late to be published in a channel snapshot, with their clocks."""
    rows = I.ranked(spark, data_dir, params)
    return SN.late_rows(rows, CHANNEL_KEY, params).select(
        "kind", "kafka_offset", "item_pos", "record_ts", "update_ts", "stream_time"
    )


def late_event_counts(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Counted rows and late rows per business day and kind."""
    rows = I.ranked(spark, data_dir, params)
    scanned = SN.with_lateness(SN.running_totals(rows, CHANNEL_KEY, params), params)
    return scanned.groupBy("display_date", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("late")).alias("late_rows")
    )


def _snapshots(spark, data_dir, keys, params, include_open=False) -> DataFrame:
    rows = I.ranked(spark, data_dir, params)
    return SN.snapshots(rows, keys, params, include_open=include_open), rows


def channel_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Running day totals per channel key, published once per closed window."""
    snaps, _ = _snapshots(spark, data_dir, CHANNEL_KEY, params)
    return snaps.select(*CHANNEL_KEY, *SNAPSHOT_COLUMNS)


def product_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Running day totals per product, with the first seller seen, once per closed window."""
    snaps, rows = _snapshots(spark, data_dir, PRODUCT_KEY, params)
    first = SN.first_values(rows, PRODUCT_KEY, ["seller_id"])
    return snaps.join(first, PRODUCT_KEY).select(*PRODUCT_KEY, "seller_id", *SNAPSHOT_COLUMNS)


def seller_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Running day totals per seller, published once per closed window."""
    snaps, _ = _snapshots(spark, data_dir, SELLER_KEY, params)
    return snaps.select(*SELLER_KEY, *SNAPSHOT_COLUMNS)


def seller_snapshots_with_tail(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Seller snapshots plus the windows still open when the input ends, flagged ``open``."""
    snaps, _ = _snapshots(spark, data_dir, SELLER_KEY, params, include_open=True)
    return snaps.select(*SELLER_KEY, *SNAPSHOT_COLUMNS, "open")


def seller_snapshots_hourly(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Seller snapshots on one-hour windows."""
    return seller_snapshots(spark, data_dir, params.with_(window_ms=3_600_000))


def seller_channel_snapshots(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Snapshots at a user-chosen grain: business day, seller and channel."""
    keys = ["display_date", "seller_id", "channel"]
    snaps, _ = _snapshots(spark, data_dir, keys, params)
    return snaps.select(*keys, *SNAPSHOT_COLUMNS)


def alerts_from_snapshots(snaps: DataFrame, threshold: int) -> DataFrame:
    return snaps.where(F.col("impression_count") > F.lit(threshold)).select(
        *SELLER_KEY,
        *SNAPSHOT_COLUMNS,
        C.alert_message("display_date", "seller_id", "impression_count", "click_count").alias("message"),
    )


def snapshot_alerts(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """An alert for every closed seller snapshot above the threshold, as the counter logs them."""
    return alerts_from_snapshots(seller_snapshots(spark, data_dir, params), params.threshold)


def first_alert_window(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per seller day, the earliest window whose snapshot alerted, and the number of alerts."""
    alerts = snapshot_alerts(spark, data_dir, params)
    first = F.min_by(F.struct("window_start", "window_end", "impression_count", "click_count"), F.col("window_start"))
    return alerts.groupBy(*SELLER_KEY).agg(first.alias("f"), F.count(F.lit(1)).alias("alerts")).select(
        *SELLER_KEY, "f.window_start", "f.window_end", "f.impression_count", "f.click_count", "alerts"
    )


def seller_daily_report(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """One row per seller day: totals, distinct products and channels, CTR and first alert."""
    rows = I.ranked(spark, data_dir, params)
    totals = rows.groupBy(*SELLER_KEY).agg(
        F.sum("impression_count").alias("impression_count"),
        F.sum("click_count").alias("click_count"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("channel").alias("channels"),
    )
    snaps = SN.snapshots(rows, SELLER_KEY, params)
    alerts = snaps.where(F.col("impression_count") > F.lit(params.threshold))
    first = alerts.groupBy(*SELLER_KEY).agg(F.min_by("window_end", "window_start").alias("first_alert_end"))
    return totals.join(first, SELLER_KEY, "left").select(
        *SELLER_KEY,
        "impression_count",
        "click_count",
        "products",
        "channels",
        C.ratio("click_count", "impression_count").alias("ctr"),
        "first_alert_end",
    )


def late_row_lag(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """How far behind the stream clock late rows arrive, per business day and kind.

    lag_ms is stream_time - record_ts of each late row at the channel grain;
    the approximate percentiles help choose a grace period.
    """
    rows = I.ranked(spark, data_dir, params)
    late = SN.late_rows(rows, CHANNEL_KEY, params)
    lag = C.ts_to_ms("stream_time") - C.ts_to_ms("record_ts")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10_000)
    return late.groupBy("display_date", "kind").agg(
        F.count(F.lit(1)).alias("late_rows"), q.alias("q"), F.max(lag).alias("max_lag_ms")
    ).select(
        "display_date", "kind", "late_rows",
        F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p90_lag_ms"), F.col("q")[2].alias("p99_lag_ms"),
        "max_lag_ms",
    )


def snapshot_volume(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Snapshots published per grain and hour of window end, to size the snapshot stages and alert log.

    Counts the closed-window snapshots of the channel, product and seller
    grains and the seller snapshots that raise an alert.
    """
    rows = I.ranked(spark, data_dir, params)
    clock = SN.final_clock(rows)
    out = None
    for grain, keys in (("channel", CHANNEL_KEY), ("product", PRODUCT_KEY), ("seller", SELLER_KEY)):
        snaps = SN.snapshots(rows, keys, params, clock_at_end=clock)
        hour = F.timestamp_millis(C.ts_to_ms("window_end") - F.pmod(C.ts_to_ms("window_end"), F.lit(3_600_000)))
        alerting = F.lit(grain == "seller") & (F.col("impression_count") > F.lit(params.threshold))
        part = snaps.groupBy(hour.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("snapshots"), F.count_if(alerting).alias("alerts")
        ).select(F.lit(grain).alias("grain"), "hour_start", "snapshots", "alerts")
        out = part if out is None else out.unionByName(part)
    return out
