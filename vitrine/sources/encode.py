"""Encode typed tables as keyed JSON records for the derived and event topics.

The JSON shapes are those of the counter's wire records: epoch-millisecond
dates, camel-case fields, and ``aggregationId`` next to the counters.  Null
fields are written as JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.params import CLICK_TOPIC, IMPRESSION_TOPIC

JSON_OPTS = {"ignoreNullFields": "false"}


def to_json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTS)


def encode_channel_totals(totals: DataFrame, *keep: str | Column) -> DataFrame:
    """Channel totals as (key, value) records, with the columns ``keep``; the key is the channel aggregation id."""
    agg_id = C.channel_agg_id("display_date", "seller_id", "product_id", "channel")
    return totals.select(
        agg_id.alias("key"),
        to_json(
            C.date_to_ms("display_date").alias("displayDate"),
            F.col("seller_id").alias("sellerId"),
            F.col("product_id").alias("productId"),
            F.col("channel").alias("channel"),
            F.col("impression_count").alias("impressionCount"),
            F.col("click_count").alias("clickCount"),
            agg_id.alias("aggregationId"),
        ).alias("value"),
        *keep,
    )


def encode_product_totals(totals: DataFrame, *keep: str | Column) -> DataFrame:
    agg_id = C.product_agg_id("display_date", "product_id")
    return totals.select(
        agg_id.alias("key"),
        to_json(
            C.date_to_ms("display_date").alias("displayDate"),
            F.col("seller_id").alias("sellerId"),
            F.col("product_id").alias("productId"),
            F.col("impression_count").alias("impressionCount"),
            F.col("click_count").alias("clickCount"),
            agg_id.alias("aggregationId"),
        ).alias("value"),
        *keep,
    )


def encode_seller_totals(totals: DataFrame, *keep: str | Column) -> DataFrame:
    agg_id = C.seller_agg_id("display_date", "seller_id")
    return totals.select(
        agg_id.alias("key"),
        to_json(
            C.date_to_ms("display_date").alias("displayDate"),
            F.col("seller_id").alias("sellerId"),
            F.col("impression_count").alias("impressionCount"),
            F.col("click_count").alias("clickCount"),
            agg_id.alias("aggregationId"),
        ).alias("value"),
        *keep,
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Decoded events as event-topic records with null keys (for publishing or replay)."""
    data = F.transform(
        F.col("items"),
        lambda x: F.when(
            x.isNotNull(), F.struct(x["seller_id"].alias("sellerId"), x["product_id"].alias("productId"))
        ),
    )
    topic = F.when(F.col("kind") == "impression", F.lit(IMPRESSION_TOPIC)).otherwise(F.lit(CLICK_TOPIC))
    return events.select(
        topic.alias("topic"),
        F.col("kafka_offset").alias("source_offset"),
        F.lit(None).cast("string").alias("key"),
        to_json(
            F.col("event_id").alias("eventId"),
            C.date_to_ms("display_date").alias("displayDate"),
            F.col("channel").alias("channel"),
            data.alias("data"),
            C.ts_to_ms("event_ts").alias("timestamp"),
        ).alias("value"),
    )


def write_records(records: DataFrame, path: str, fmt: str = "json") -> None:
    """Append keyed records to a folder (``json`` or ``parquet``), one sub-folder per topic."""
    writer = records.write.mode("append")
    if "topic" in records.columns:
        writer = writer.partitionBy("topic")
    writer.format(fmt).save(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish keyed records with Spark's Kafka sink (needs the Kafka connector)."""
    out = records.select(*[c for c in ("topic", "key", "value") if c in records.columns])
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
