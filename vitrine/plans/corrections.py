"""Queries that check and repair numbers already published: regressions, corrections, restatements, clean history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators.order import block_of
from vitrine.operators.scan import running
from vitrine.operators.totals import CHANNEL_KEY, SELLER_KEY
from vitrine.params import DEFAULT, STAGE_TOPICS, STANDARD_CHANNELS, Params
from vitrine.plans import inputs as I
from vitrine.sources.decode import decode_stage_records
from vitrine.sources.encode import encode_channel_totals, encode_product_totals, encode_seller_totals, write_records

ENCODERS = {"channel": encode_channel_totals, "product": encode_product_totals, "seller": encode_seller_totals}


def published_total_regressions(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Published running totals below an earlier one of their key, a sign of lost state or replayed output."""
    totals = decode_stage_records(I.stage_records(spark, data_dir)).where("stage != 'flattened'").select(
        "topic", "kafka_offset", "stage", "record_key", "impression_count", "click_count"
    )
    earlier = running(
        I.materialize(totals),
        by=["topic", "record_key"],
        order=["kafka_offset"],
        block=block_of(F.col("kafka_offset"), params.offset_block_width),
        maxes={"highest_impressions": "impression_count", "highest_clicks": "click_count"},
        inclusive=False,
    )
    return earlier.where("impression_count < highest_impressions or click_count < highest_clicks")


def correct_published_totals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Published totals that differ from a recount of the flattened topic, or are missing.

    The corrected totals are also written to ``out_path`` as keyed JSON records,
    one sub-folder per topic, ready to be published.
    """
    records = I.materialize(decode_stage_records(I.stage_records(spark, data_dir)).drop("aggregation_id", "record_ts", "record_key"))
    counts = [F.sum(c).alias(c) for c in ("impression_count", "click_count")]
    channels = (
        records.where("stage = 'flattened' and display_date is not null and seller_id is not null and product_id is not null")
        .groupBy(*CHANNEL_KEY)
        .agg(*counts, F.min("kafka_offset").alias("first_offset"))
    )
    # Each grain rolls up from the channel keys.  `seller` is the seller in the key, which a product has not.
    none = F.lit(None)
    shown = F.min_by("seller_id", "first_offset").alias("shown_seller")
    recounted = (
        channels.select(F.lit("channel").alias("stage"), "display_date", F.col("seller_id").alias("seller"), "product_id", "channel",
                        none.cast("long").alias("shown_seller"), "impression_count", "click_count")
        .unionByName(channels.groupBy("display_date", "product_id").agg(shown, *counts)
                     .withColumns({"stage": F.lit("product"), "seller": none.cast("long"), "channel": none.cast("string")}))
        .unionByName(channels.groupBy(*SELLER_KEY).agg(*counts).withColumnRenamed("seller_id", "seller")
                     .withColumns({"stage": F.lit("seller"), "product_id": none.cast("long"), "channel": none.cast("string"),
                                   "shown_seller": none.cast("long")}))
    )
    key = ["stage", "display_date", "seller", "product_id", "channel"]
    published = (
        records.where("stage != 'flattened'")
        .select("stage", "display_date", "kafka_offset", "impression_count", "click_count", "seller_id",
                F.expr("if(stage = 'product', null, seller_id)").alias("seller"),
                F.expr("if(stage = 'seller', null, product_id)").alias("product_id"),
                F.expr("if(stage = 'channel', channel, null)").alias("channel"))
        .where("display_date is not null and (seller is not null or stage = 'product') and (product_id is not null or stage = 'seller')")
        .groupBy(*key)
        .agg(*[F.max_by(c, "kafka_offset").alias(n) for c, n in
               (("impression_count", "published_impressions"), ("click_count", "published_clicks"), ("seller_id", "published_seller"))])
    )
    # One row of each side at most has a key; grouping compares null channels as equal, where a join would not.
    sides = recounted.unionByName(published, allowMissingColumns=True).groupBy(*key).agg(
        *[F.max(c).alias(c) for c in ("shown_seller", "published_seller", "published_impressions", "published_clicks")],
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("impression_count", "click_count")],
    )
    wrong = I.materialize(
        sides.where("not (published_impressions <=> impression_count and published_clicks <=> click_count)").select(
            "stage", "display_date",
            F.expr("if(stage = 'product', coalesce(shown_seller, published_seller), seller)").alias("seller_id"),
            "product_id", "channel", "published_impressions", "published_clicks", "impression_count", "click_count",
        )
    )
    out_path = out_path or I.work_path(spark, "corrections")
    for topic, stage in STAGE_TOPICS.items():
        if stage in ENCODERS:
            write_records(ENCODERS[stage](wrong.where(F.col("stage") == stage)).withColumn("topic", F.lit(topic)), out_path)
    return wrong


def seller_day_restatements(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Sellers whose day totals changed after the business day had closed, with totals at close and now."""
    rows = I.clocked(spark, data_dir, params)
    # A row's topic_time is the stream clock when it arrives.
    closing = F.to_utc_timestamp(F.timestamp_millis(C.date_to_ms(F.date_add("display_date", 1))), params.time_zone)
    in_time = F.col("topic_time") < closing
    return (
        rows.groupBy(*SELLER_KEY)
        .agg(
            *[F.sum(F.when(in_time, F.col(c)).otherwise(0)).alias(n)
              for c, n in (("impression_count", "closing_impressions"), ("click_count", "closing_clicks"))],
            F.sum("impression_count").alias("final_impressions"), F.sum("click_count").alias("final_clicks"),
            F.count_if(~in_time).alias("late"),
        )
        .where("late > 0").drop("late")
    )


def unified_channel(channel: str):
    """A standard channel's name if the text is one but for outer white space, case and the dot on an I."""
    # U+0307 is a dot as a character of its own, U+0130 a dotted capital and U+0131 a dotless small I.
    bare = F.regexp_replace(channel, r"(?U)^\s+|\s+$|(?<=[Ii\u0130\u0131])\u0307", "")
    name = F.upper(F.translate(bare, "\u0130\u0131", "II"))
    return F.when(name.isin(*STANDARD_CHANNELS), name).otherwise(F.col(channel))


def clean_event_history(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Archive and live events as one table stored by business day: each event once, day and channel repaired.

    Of events with the same kind and id the archived one stays, then the one
    with the smallest offset; events without an id all stay.
    """
    fields = ["event_id", "event_ts", "record_ts", "display_date", "channel", "items"]
    archived = I.event_archive(spark, data_dir).dropDuplicates(["ingest_seq"]).select(
        F.lit("archive").alias("source"), "kind", F.col("ingest_seq").alias("source_seq"), *fields
    )
    live = I.events(spark, data_dir).select(F.lit("live").alias("source"), "kind", F.col("kafka_offset").alias("source_seq"), *fields)
    events = I.materialize(archived.unionByName(live))
    # Only ids and places are grouped; 'archive' sorts before 'live'.
    first = events.where("event_id is not null").groupBy("kind", "event_id").agg(F.min(F.struct("source", "source_seq")).alias("at"))
    kept = events.join(first.select("kind", "at.source", "at.source_seq"), ["kind", "source", "source_seq"], "left_semi")
    clean = kept.unionByName(events.where("event_id is null")).select(
        "source", "kind", "source_seq", "event_id", "event_ts", "record_ts",
        F.coalesce(C.business_day("event_ts", params.time_zone), "display_date").alias("business_day"),
        unified_channel("channel").alias("channel"), "items",
    )
    return I.stored(clean, "clean-events", "business_day")
