"""Literal-behaviour operators: the numbers a counter built on three shortcuts publishes.

They let a user reproduce or audit output produced under these rules:

* **last-item attribution** - each flattened impression row is keyed by its own
  item but carries the event's last item's ids;
* **string keys** - totals are keyed by the undelimited aggregation id, so
  colliding ids merge and the first row's dimensions win;
* **cascade over snapshots** - each coarser grain adds up every published
  snapshot of the finer grain as if it were an increment, and closes windows
  on its own clock (the largest record time of its inputs).

The cascade needs no per-record loop.  A stage's input snapshots are ordered by
the position of the row that closed their window; that position grows with the
window end, so the order is simply (window_end, aggregation id).  Every input
of window W carries a record time inside W and all earlier inputs lie before W,
so a stage's clock never makes an input late, and each (key, W) value is the
running sum over the key's input windows up to W.  A stage publishes window W
once its clock - the largest input record time - reaches W's end plus grace.
Each stage is therefore a group-by, a per-key running sum over windows (a
bounded number of rows per key: one per active window) and a scalar clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators import snapshots as SN
from vitrine.operators.keys import join_on_keys
from vitrine.params import DEFAULT, Params


def with_last_item(events: DataFrame) -> DataFrame:
    """Add ``last_item``, the event's last item (null for a null or empty list)."""
    return events.withColumn("last_item", F.try_element_at("items", F.lit(-1)))


def carried_ids(rows: DataFrame) -> DataFrame:
    """Flattened rows with key ids renamed and the carried ids of the literal flattening.

    Impressions carry the event's last item; clicks carry their own ids.
    """
    is_imp = F.col("kind") == "impression"
    return rows.select(
        "*",
        F.col("seller_id").alias("key_seller_id"),
        F.col("product_id").alias("key_product_id"),
        F.when(is_imp, F.col("last_item.seller_id")).otherwise(F.col("seller_id")).alias("carried_seller_id"),
        F.when(is_imp, F.col("last_item.product_id")).otherwise(F.col("product_id")).alias("carried_product_id"),
    )


def literal_agg_id(display_ms, key_seller_id, key_product_id, channel):
    return F.concat(
        C.col_(display_ms).cast("string"),
        C.col_(key_seller_id).cast("string"),
        C.col_(key_product_id).cast("string"),
        C.channel_text(channel),
    )


def with_agg_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("aggregation_id", literal_agg_id("display_ms", "key_seller_id", "key_product_id", "channel"))


DIMS = ["display_ms", "carried_seller_id", "carried_product_id", "channel"]


def channel_totals_by_id(ranked: DataFrame) -> DataFrame:
    """Totals per aggregation id; dimensions are those of the id's first row in arrival order."""
    first = F.min_by(F.struct(*DIMS), F.col("arrival_rank"))
    return ranked.groupBy("aggregation_id").agg(
        first.alias("f"),
        F.sum("impression_count").alias("impression_count"),
        F.sum("click_count").alias("click_count"),
    ).select(
        "aggregation_id",
        F.col("f.display_ms").alias("display_ms"),
        F.col("f.carried_seller_id").alias("seller_id"),
        F.col("f.carried_product_id").alias("product_id"),
        F.col("f.channel").alias("channel"),
        "impression_count",
        "click_count",
    )


def channel_stage(ranked: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Closed channel snapshots keyed by aggregation id, with the id's first-row dimensions."""
    snaps = SN.snapshots(ranked, ["aggregation_id"], params)
    dims = SN.first_values(ranked, ["aggregation_id"], DIMS)
    return snaps.join(dims, "aggregation_id").select(
        "aggregation_id",
        "display_ms",
        F.col("carried_seller_id").alias("seller_id"),
        F.col("carried_product_id").alias("product_id"),
        "channel",
        "window_start",
        "window_end",
        "impression_count",
        "click_count",
        "update_ts",
    )


def cascade(inputs: DataFrame, keys: list[str], first_cols: list[str], params: Params = DEFAULT) -> DataFrame:
    """One coarser stage over the published snapshots of the previous stage.

    ``inputs`` has keys, ``first_cols``, window_start, window_end, counts,
    update_ts and aggregation_id (the tie order within a window).  Returns
    the stage's published snapshots with its own aggregation id column left
    to the caller.
    """
    clock_at_end = inputs.agg(F.max(C.ts_to_ms("update_ts"))).first()[0]
    per_window = inputs.groupBy(*keys, "window_start").agg(
        F.sum("impression_count").alias("inc_imp"),
        F.sum("click_count").alias("inc_clk"),
        F.max("update_ts").alias("update_ts"),
    )
    over_windows = Window.partitionBy(*keys).orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    values = per_window.select(
        *keys,
        "window_start",
        F.timestamp_millis(C.ts_to_ms("window_start") + F.lit(params.window_ms)).alias("window_end"),
        F.sum("inc_imp").over(over_windows).alias("impression_count"),
        F.sum("inc_clk").over(over_windows).alias("click_count"),
        "update_ts",
    )
    if clock_at_end is None:
        return values.where(F.lit(False))
    published = values.where(C.ts_to_ms("window_end") + F.lit(params.grace_ms) <= F.lit(int(clock_at_end)))
    if first_cols:
        first = F.min_by(F.struct(*first_cols), F.struct("window_start", "aggregation_id"))
        firsts = inputs.groupBy(*keys).agg(first.alias("f")).select(*keys, *[F.col(f"f.{c}").alias(c) for c in first_cols])
        published = join_on_keys(published, firsts, keys)
    return published


def product_stage(channel_snaps: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Literal product snapshots: key (display_ms, carried product), first input's seller."""
    out = cascade(channel_snaps, ["display_ms", "product_id"], ["seller_id"], params)
    return out.withColumn("aggregation_id", F.concat(F.col("display_ms").cast("string"), F.col("product_id").cast("string")))


def seller_stage(product_snaps: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Literal seller snapshots: key (display_ms, the product snapshot's seller)."""
    out = cascade(product_snaps, ["display_ms", "seller_id"], [], params)
    return out.withColumn("aggregation_id", F.concat(F.col("display_ms").cast("string"), F.col("seller_id").cast("string")))
