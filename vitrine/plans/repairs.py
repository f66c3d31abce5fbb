"""Repair of quarantined items: those that only lack a business day count after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators.flatten import invalid_records, item_problem
from vitrine.operators.totals import CHANNEL_KEY, counts
from vitrine.params import DEFAULT, Params
from vitrine.plans import counting
from vitrine.plans import inputs as I
from vitrine.sources.tables import merge_batch

VALUES = ["event_ts", "display_date", "seller_id", "product_id", "channel"]


def with_derived_day(quarantined: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarantined items with the business day of their event time where none was sent, and the ``remaining_reason``."""
    day = F.coalesce("display_date", C.business_day("event_ts", params.time_zone))
    problem = item_problem(day, F.struct("seller_id", "product_id"))
    remaining = F.when(F.col("reason") == "missing_display_date", problem).otherwise(F.col("reason"))
    return quarantined.select(
        "kind", "kafka_offset", "item_pos", "reason", remaining.alias("remaining_reason"), day.alias("display_date"),
        "seller_id", "product_id", "channel", "payload",
    )


def repair(items: DataFrame, totals_path: str, quarantine_path: str, batch_id: int) -> None:
    """Add repaired items to the stored channel totals and keep the others in quarantine.

    ``batch_id`` names the quarantined input: a second run with it adds nothing and leaves the same quarantine.  The totals
    come first, so after a stop between the two a new run completes the work.
    """
    is_shown = (F.col("kind") == "impression").cast("long")
    repaired = items.where("remaining_reason is null").withColumns({"impression_count": is_shown, "click_count": 1 - is_shown})
    merge_batch(items.sparkSession, totals_path, repaired.groupBy(*CHANNEL_KEY).agg(*counts()), batch_id)
    left = items.where("remaining_reason is not null").select("kind", "kafka_offset", "item_pos", F.col("remaining_reason").alias("reason"), "payload")
    left.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")


def repair_quarantined_items(spark: SparkSession, data_dir: str, out_path: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Repair what the event time allows, on top of the channel totals stored under ``out_path``; returns every quarantined row."""
    out_path = out_path or I.work_path(spark, "repairs")
    bad = invalid_records(I.impression_records(spark, data_dir), "impression", values=VALUES).unionByName(
        invalid_records(I.click_records(spark, data_dir), "click", values=VALUES)
    )
    items = I.materialize(with_derived_day(bad, params))
    merge_batch(spark, f"{out_path}/totals", counting.channel_totals(spark, data_dir), 0)
    repair(items, f"{out_path}/totals", f"{out_path}/quarantine", 1)
    return items.drop("payload")
