"""Data-quality audits: redeliveries, exactly-once totals, id collisions and odd fields.

The counters count every delivery and trust the sent fields; these jobs show
where that changes the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators.flatten import flatten
from vitrine.operators.totals import CHANNEL_KEY, channel_totals as _channel_totals
from vitrine.params import DEFAULT, Params
from vitrine.plans import counting
from vitrine.plans import inputs as I
from vitrine.sources.fields import field_inventory


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids decoded more than once on a topic, with their offsets and payload equality."""
    ev = I.events(spark, data_dir, keep_payload=True).where(F.col("event_id").isNotNull())
    return (
        ev.groupBy("kind", "event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            (F.min("payload") == F.max("payload")).alias("same_payload"),
        )
        .where(F.col("copies") >= 2)
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Decoded events keeping, per (kind, event_id), only the smallest offset; null ids all stay.

    The first offset per id is a partial aggregate; the semi join is keyed by
    (kind, event_id, offset), so an id redelivered many times does not skew it.
    It is a merge join, as there is about one first offset per event: Spark takes
    rows decoded from JSON for much smaller than they are, and would broadcast them.
    """
    firsts = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("kind", "event_id")
        .agg(F.min("kafka_offset").alias("kafka_offset"))
    )
    with_id = events.where(F.col("event_id").isNotNull()).join(firsts.hint("merge"), ["kind", "event_id", "kafka_offset"], "left_semi")
    return with_id.unionByName(events.where(F.col("event_id").isNull()))


def dedup_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel totals counting each delivered event once (first delivery wins)."""
    return _channel_totals(flatten(first_deliveries(I.events(spark, data_dir))))


def aggregation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel keys whose undelimited aggregation id is shared with another key."""
    agg_id = C.channel_agg_id("display_date", "seller_id", "product_id", "channel")
    totals = counting.channel_totals(spark, data_dir).withColumn("channel_agg_id", agg_id)
    # Few keys can share an id, as they differ only in where its digits are cut.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("channel_agg_id"))
    return totals.withColumn("keys_sharing", sharing).where(F.col("keys_sharing") >= 2).select(
        "channel_agg_id", *CHANNEL_KEY, "keys_sharing", "impression_count", "click_count"
    )


def shared_product_sellers(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Day-products shown by several sellers, with the first-seen seller's share."""
    rows = I.clocked(spark, data_dir, params)
    per_seller = rows.groupBy("display_date", "product_id", "seller_id").agg(
        F.sum("impression_count").alias("imp"), F.min(F.struct("topic_time", "kind_order", "kafka_offset", "item_pos")).alias("first")
    )
    per_product = per_seller.groupBy("display_date", "product_id").agg(
        F.array_sort(F.collect_list("seller_id")).alias("sellers"),
        F.min_by(F.struct("seller_id", "imp"), F.col("first")).alias("f"),
        F.sum("imp").alias("total_impressions"),
    )
    return per_product.where(F.size("sellers") >= 2).select(
        "display_date", "product_id", "sellers", F.col("f.seller_id").alias("first_seller"),
        F.col("f.imp").alias("first_seller_impressions"), "total_impressions",
    )


def display_date_anomalies(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Events whose sent business day is missing, not a midnight, or not the Istanbul day of their time."""
    ev = I.events(spark, data_dir, keep_display_ms=True)
    bd = F.when(F.col("event_ts").isNotNull(), C.business_day("event_ts", params.time_zone))
    reason = (
        F.when(F.col("display_ms").isNull(), F.lit("missing"))
        .when(F.pmod(F.col("display_ms"), F.lit(C.DAY_MS)) != 0, F.lit("not_midnight"))
        .when(F.col("event_ts").isNotNull() & (F.col("display_date") != bd), F.lit("wrong_day"))
    )
    return ev.select("kind", "kafka_offset", reason.alias("reason"), "display_date", bd.alias("business_day")).where(
        F.col("reason").isNotNull()
    )


def lone_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel keys with clicks but no impression that day."""
    return counting.channel_totals(spark, data_dir).where(
        (F.col("impression_count") == 0) & (F.col("click_count") > 0)
    ).select(*CHANNEL_KEY, "click_count")


def event_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that producers send, declared or not, with its JSON types: unknown fields are dropped silently."""
    impressions = I.impression_records(spark, data_dir).withColumn("kind", F.lit("impression"))
    return field_inventory(impressions.unionByName(I.click_records(spark, data_dir).withColumn("kind", F.lit("click"))))
