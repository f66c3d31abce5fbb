"""Day totals in Spark's keyed state, and the windows that each micro-batch sets and closes.

The input has one row for each key and stretch of stream time (see
:func:`vitrine.operators.snapshots.segment_sums`), plus a clock row per batch,
whose ``grain`` is null.  :func:`day_totals` is a streaming sum without a
watermark, so late rows still reach the totals.  It gives the totals of the keys
that a batch changed; :func:`window_values` walks back from there to the total
after each stretch.

Only windows that are still open pass from one batch to the next.  They hold all
that matters of a key's past: a latest record time outside of them lies in a
closed window, so that it can neither publish nor make a late row current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.params import Params

NEVER = -(2**62)
KEY_COLUMNS = ["display_date", "seller_id", "product_id", "channel"]
KEY = ["grain", *KEY_COLUMNS]
_KEY = "grain string, display_date date, seller_id long, product_id long, channel string"
STEPS = (
    f"{_KEY}, arrival_rank long, alone boolean, clock_ms long, record_ms long, impression_count long, click_count long, "
    "old_impressions long, old_clicks long, first_seller long, batch_id long"
)
OPEN_WINDOWS = f"{_KEY}, window_ms long, impressions long, clicks long, update_ms long, first_seller long"


def day_totals(steps: DataFrame) -> DataFrame:
    """Totals per key over all batches; the row without a grain has the latest clock and batch."""
    return steps.groupBy(*KEY).agg(
        F.sum("impression_count").alias("total_impressions"), F.sum("click_count").alias("total_clicks"),
        F.min_by("first_seller", "arrival_rank").alias("first_seller"),
        F.max("clock_ms").alias("clock_ms"), F.max("batch_id").alias("batch_id"),
    )


def window_values(steps: DataFrame, totals: DataFrame, open_windows: DataFrame, params: Params) -> DataFrame:
    """The steps of a batch with the last value of each window that was open, and the counts of late rows.

    ``totals`` are those after the batch.  ``window_ms`` is null on rows that do not set a window's last value.
    """
    past = totals.select(*KEY, F.lit(-2).alias("arrival_rank"), "total_impressions", "total_clicks", F.col("first_seller").alias("seller"))
    held = open_windows.select(
        *KEY, F.lit(-1).alias("arrival_rank"), F.col("update_ms").alias("record_ms"), F.col("first_seller").alias("seller"),
        F.col("impressions").alias("held_impressions"), F.col("clicks").alias("held_clicks"),
    )
    rows = steps.drop("first_seller", "batch_id").unionByName(past, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    # A key has one row per stretch, so its rows fit one ordered window.
    order = Window.partitionBy(*KEY).orderBy("arrival_rank", "record_ms")
    whole, upto, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.unboundedFollowing, Window.currentRow, -1))

    def total(count: str, known: str):
        earlier = F.max(known).over(whole) - F.sum(count).over(whole)
        return earlier + F.sum(count).over(upto)

    rows = rows.select(
        *KEY, "arrival_rank", "record_ms", "alone", "clock_ms", "impression_count", "click_count", "old_impressions", "old_clicks",
        F.coalesce("held_impressions", total("impression_count", "total_impressions")).alias("impressions"),
        F.coalesce("held_clicks", total("click_count", "total_clicks")).alias("clicks"),
        F.max("record_ms").over(upto).alias("update_ms"),
        F.coalesce(F.max("record_ms").over(before), F.lit(NEVER)).alias("before_ms"),
        F.max("seller").over(whole).alias("first_seller"),
    )
    size = F.lit(params.window_ms)
    window = F.col("update_ms") - F.pmod("update_ms", size)
    is_open = (F.col("arrival_rank") == -1) | (F.col("alone").isNotNull() & (window + size + F.lit(params.grace_ms) > F.col("clock_ms")))
    rows = rows.withColumn("set_ms", F.when(is_open, window))
    following = F.expr(f"lead(set_ms) IGNORE NULLS OVER (PARTITION BY {', '.join(KEY)} ORDER BY arrival_rank, record_ms)")
    # Old rows ahead of their key's first current one were late, unless the key was current already.
    was_current = F.col("before_ms") >= F.col("clock_ms") - F.pmod("clock_ms", size)

    def late(count: str, old: str):
        return F.when(F.col("alone") & F.col("set_ms").isNull(), F.col(count)).when(F.col(old).isNotNull() & ~was_current, F.col(old)).otherwise(0)

    return rows.withColumn("next_ms", following).select(
        *KEY, F.when(F.col("next_ms").isNull() | (F.col("next_ms") != F.col("set_ms")), F.col("set_ms")).alias("window_ms"),
        "impressions", "clicks", "update_ms", "first_seller", "impression_count", "click_count",
        late("impression_count", "old_impressions").alias("late_impressions"), late("click_count", "old_clicks").alias("late_clicks"),
    )
