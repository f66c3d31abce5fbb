"""Backfill and table-maintenance jobs over day-partitioned totals tables.

* archive backfill: totals for past days from the typed event archive;
* backfill plus live: archive and live topics as one seller totals table;
* expiry: drop days older than a retention period;
* upsert: merge batches of new records into a persistent channel totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.flatten import flatten
from vitrine.operators.totals import CHANNEL_KEY, PRODUCT_KEY, SELLER_KEY, counts, seller_totals
from vitrine.plans import counting
from vitrine.plans import inputs as I
from vitrine.sources.decode import decode_both
from vitrine.sources.tables import DayTable, merge_batch, merged_totals, write_days


CHANNEL_TOTALS_SCHEMA = (
    "display_date date, seller_id long, product_id long, channel string, impression_count long, click_count long"
)
SELLER_TOTALS_SCHEMA = "display_date date, seller_id long, impression_count long, click_count long"


def stored_events(archive: DataFrame) -> DataFrame:
    """One row per stored event: rows sharing an ``ingest_seq`` are copies of one write."""
    return archive.dropDuplicates(["ingest_seq"])


def archive_rows(archive: DataFrame) -> DataFrame:
    """Valid flattened rows of the archive, ordered by (ingest_seq, item_pos)."""
    return flatten(stored_events(archive), seq="ingest_seq")


def archive_totals(archive: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Channel, product (first seller in load order) and seller totals of the archive.

    The archive is read once, into channel totals; the other two are rolled up from these.
    """
    first = F.min(F.struct("ingest_seq", "item_pos")).alias("_first")
    channel = I.materialize(archive_rows(archive).groupBy(*CHANNEL_KEY).agg(first, *counts()))
    product = channel.groupBy(*PRODUCT_KEY).agg(F.min_by("seller_id", "_first").alias("seller_id"), *counts())
    return channel.drop("_first"), product, seller_totals(channel)


def backfill_tables(spark: SparkSession, archive: DataFrame, out_path: str) -> dict[str, str]:
    """Write the three archive totals as day-partitioned tables under ``out_path``.

    A rerun replaces exactly the days it recomputes.
    """
    channel, product, seller = archive_totals(archive)
    paths = {g: f"{out_path.rstrip('/')}/{g}_totals" for g in ("channel", "product", "seller")}
    write_days(channel, paths["channel"])
    write_days(product, paths["product"])
    write_days(seller, paths["seller"])
    return paths


def archive_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Backfill channel, product and seller totals from the event archive; returns the channel table."""
    out_path = out_path or I.work_path(spark, "backfill")
    paths = backfill_tables(spark, I.event_archive(spark, data_dir), out_path)
    return spark.read.schema(CHANNEL_TOTALS_SCHEMA).parquet(paths["channel"]).select(*CHANNEL_KEY, "impression_count", "click_count")


def combined_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller totals over the archive and the live topics, summed where a key is on both sides."""
    archived = seller_totals(archive_rows(I.event_archive(spark, data_dir)))
    live = counting.seller_totals(spark, data_dir)
    return archived.unionByName(live).groupBy(*SELLER_KEY).agg(*counts())


def backfill_and_live_totals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Seller totals of archive and live topics, written as one day-partitioned table."""
    out_path = out_path or I.work_path(spark, "seller-totals")
    write_days(combined_seller_totals(spark, data_dir), out_path)
    return spark.read.schema(SELLER_TOTALS_SCHEMA).parquet(out_path).select(*SELLER_KEY, "impression_count", "click_count")


def expire_old_days(spark: SparkSession, data_dir: str, keep_days: int = 7) -> DataFrame:
    """Build the combined seller totals table, then drop days older than ``keep_days``.

    Returns one row per remaining day with its sellers and summed counts.
    """
    table = DayTable.create(spark, I.work_path(spark, "seller-totals"), SELLER_TOTALS_SCHEMA)
    table.write(combined_seller_totals(spark, data_dir))
    table.expire(keep_days)
    return table.read().groupBy("display_date").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("impression_count").alias("impressions"),
        F.sum("click_count").alias("clicks"),
    )


def offset_batches(records: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Split an offset range into ``n_batches`` half-open ranges (one aggregate row to the driver)."""
    lo, hi = records.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    if lo is None:
        return []
    step = max(1, -(-(hi - lo + 1) // n_batches))
    return [(lo + i * step, lo + (i + 1) * step) for i in range(n_batches) if lo + i * step <= hi]


def merge_channel_totals(
    spark: SparkSession, data_dir: str, n_batches: int = 4, replay: int | None = 2, out_path: str | None = None
) -> DataFrame:
    """Upsert batches of new records (offset ranges of both topics) into a channel totals table.

    Each batch's valid flattened rows are summed per channel key and merged:
    counts add to existing keys, new keys are inserted.  Batch ``replay`` is
    applied a second time to show that a replayed batch id changes nothing.
    """
    out_path = out_path or I.work_path(spark, "channel-totals")
    imp, clk = I.impression_records(spark, data_dir), I.click_records(spark, data_dir)
    ranges = offset_batches(imp.unionByName(clk), n_batches)
    order = list(range(len(ranges)))
    if replay is not None and replay < len(ranges):
        order.append(replay)
    for batch_id in order:
        lo, hi = ranges[batch_id]
        in_range = (F.col("kafka_offset") >= lo) & (F.col("kafka_offset") < hi)
        events = decode_both(imp.where(in_range), clk.where(in_range))
        increments = flatten(events).groupBy(*CHANNEL_KEY).agg(*counts())
        merge_batch(spark, out_path, increments, batch_id)
    return merged_totals(spark, out_path, CHANNEL_TOTALS_SCHEMA)
