"""The seller that a key saw first, without putting all rows in order.

A topic's clock never falls, so the first row of a key is its first impression or its first click, by offset.  These two
candidates come from the same partial aggregate as the totals.  Their clocks are compared only where they name different
sellers: the largest record times of short blocks of offsets bound a clock from both sides, which settles all but the
keys whose candidates are close in time.  Only the blocks of these are read row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.order import Reuse, _as_is, block_of
from vitrine.operators.scan import running
from vitrine.params import DEFAULT, Params

CANDIDATES = {"impression": "first_shown", "click": "first_clicked"}


def first_candidates() -> list[Column]:
    """Aggregates of flattened rows: the key's first impression and first click."""
    place = F.struct("kafka_offset", "item_pos", "record_ts", "seller_id")
    return [F.min(F.when(F.col("kind") == kind, place)).alias(name) for kind, name in CANDIDATES.items()]


def with_first_seller(keyed: DataFrame, counted: DataFrame, params: Params = DEFAULT, reuse: Reuse = _as_is) -> DataFrame:
    """``keyed`` with ``first_seller`` in place of its candidates; null where it has none.

    ``counted`` holds the counted events (:func:`vitrine.operators.flatten.counted_events`), which make up the clocks.
    ``reuse`` is applied to tables that are read several times.
    """
    keyed = reuse(keyed)
    shown, clicked = F.col("first_shown.seller_id"), F.col("first_clicked.seller_id")
    differ = F.coalesce(shown != clicked, F.lit(False))
    settled = keyed.where(~differ).withColumn("first_seller", F.coalesce(shown, clicked))

    events = counted.select("kind", "kafka_offset", "record_ts", block_of(F.col("kafka_offset"), params.clock_block_offsets).alias("block"))
    blocks = running(
        events.groupBy("kind", "block").agg(F.max("record_ts").alias("most")),
        by=["kind"], order=["block"], block=block_of(F.col("block"), params.rank_block_rows), maxes={"before": "most"}, inclusive=False,
    )
    blocks = reuse(blocks.select("kind", "block", "before", F.greatest("before", "most").alias("after")))
    close = keyed.where(differ)
    for kind, name in CANDIDATES.items():
        bounds = blocks.where(F.col("kind") == kind).select(
            F.col("block").alias(f"{name}_block"), F.col("before").alias(f"{name}_low"), F.col("after").alias(f"{name}_high")
        )
        close = close.withColumn(f"{name}_block", block_of(F.col(f"{name}.kafka_offset"), params.clock_block_offsets)).join(bounds, f"{name}_block")
        close = close.withColumn(f"{name}_low", F.greatest(f"{name}_low", f"{name}.record_ts"))
    # At equal times impressions come first.
    click_first = F.when(F.col("first_clicked_high") < F.col("first_shown_low"), True).when(
        F.col("first_shown_high") <= F.col("first_clicked_low"), False
    )
    close = reuse(close.withColumn("click_first", click_first))
    open_ = close.where("click_first is null").drop("click_first")

    needed = [open_.select(F.lit(kind).alias("kind"), F.col(f"{name}_block").alias("block")) for kind, name in CANDIDATES.items()]
    upto = Window.partitionBy("kind", "block").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clocks = (
        events.join(needed[0].unionByName(needed[1]).distinct(), ["kind", "block"], "left_semi")
        .join(blocks, ["kind", "block"])
        .select("kind", "kafka_offset", F.greatest("before", F.max("record_ts").over(upto)).alias("clock"))
    )
    for kind, name in CANDIDATES.items():
        at = clocks.where(F.col("kind") == kind).select(F.col("kafka_offset").alias(f"{name}_offset"), F.col("clock").alias(f"{name}_clock"))
        open_ = open_.withColumn(f"{name}_offset", F.col(f"{name}.kafka_offset")).join(at, f"{name}_offset")
    open_ = open_.withColumn("click_first", F.col("first_clicked_clock") < F.col("first_shown_clock"))

    out = settled
    for rows in (close.where("click_first is not null"), open_):
        out = out.unionByName(rows.select(*keyed.columns, F.when(F.col("click_first"), clicked).otherwise(shown).alias("first_seller")))
    return out.drop(*CANDIDATES.values())
