"""Reports that compare: sellers with their own last week, products with those shown beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import top_k
from vitrine.plans import corrections
from vitrine.plans import inputs as I
from vitrine.plans.backfill import backfill_and_live_totals

EARLIER_DAYS = 7
LEAST_SHIFT = 10
COMPANIONS = 5


def traffic_shifts(totals: DataFrame, earlier_days: int = EARLIER_DAYS, least_shift: int = LEAST_SHIFT) -> DataFrame:
    """Each seller's impressions on a day against its share of the days before, from seller totals.

    A day is judged if it and all ``earlier_days`` before it have impressions.  A seller is expected to keep its share of
    these days' impressions; over twice or under half of that, by more than ``least_shift``, is a surge or a drop.
    """
    shown = totals.where("impression_count > 0")

    def with_earlier(rows: DataFrame, *keys: str) -> DataFrame:
        """Every count goes to its own day and, as history, to the days after it; sums then need no ordered window."""
        return (
            rows.select(*keys, "display_date", "impression_count", F.explode(F.sequence(F.lit(0), F.lit(earlier_days))).alias("ahead"))
            .groupBy(F.date_add("display_date", F.col("ahead")).alias("display_date"), *keys)
            .agg(
                F.sum(F.when(F.col("ahead") == 0, F.col("impression_count")).otherwise(0)).alias("now"),
                F.sum(F.when(F.col("ahead") > 0, F.col("impression_count")).otherwise(0)).alias("before"),
                F.count(F.lit(1)).alias("days"),
            )
        )

    per_day = with_earlier(shown.groupBy("display_date").agg(F.sum("impression_count").alias("impression_count")))
    judged = per_day.where(F.col("days") == earlier_days + 1).select("display_date", F.col("now").alias("all_now"), F.col("before").alias("all_before"))
    # Both sides of a limit are multiplied by `all_before`, so they are whole numbers and compare exactly.
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    count, expected = whole("now") * whole("all_before"), whole("all_now") * whole("before")
    margin = whole("all_before") * least_shift
    shift = F.when((count > expected * 2) & (count - expected > margin), "surge").when(
        (count * 2 < expected) & (expected - count > margin), "drop"
    )
    return with_earlier(shown, "seller_id").join(judged, "display_date").select(
        "display_date", "seller_id", F.col("now").alias("impression_count"),
        (expected.cast("double") / F.col("all_before")).alias("expected_impressions"), F.coalesce(shift, F.lit("none")).alias("shift"),
    )


def companions(events: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """The ``k`` products most closely tied to each product, from events with ``items``.

    Closeness is the share of events with both products among those with either.  Only the products of one event are
    paired, each pair once, and pairs are summed before the shuffle.
    """
    products = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda x: x["product_id"]), lambda p: p.isNotNull())))
    shown = events.select(products.alias("products")).where(F.size("products") > 0)
    # Equal product lists are common; each is paired once.
    lists = I.materialize(shown.groupBy("products").agg(F.count(F.lit(1)).alias("events")))
    alone = lists.select(F.explode("products").alias("product_id"), "events").groupBy("product_id").agg(F.sum("events").alias("shown"))
    firsts = lists.select("events", "products", F.posexplode("products").alias("at", "a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = firsts.select("a", F.explode(later).alias("b"), "events").groupBy("a", "b").agg(F.sum("events").alias("events_together"))
    scored = pairs.join(alone.toDF("a", "shown_a"), "a").join(alone.toDF("b", "shown_b"), "b").withColumn(
        "score", F.col("events_together") / (F.col("shown_a") + F.col("shown_b") - F.col("events_together"))
    )
    both_ways = F.inline(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba")]))
    order = [F.desc("score"), F.desc("events_together"), F.asc("companion_id")]
    ranked = top_k(scored.select(both_ways, "events_together", "score"), ["product_id"], order, k)
    return ranked.select("product_id", "companion_id", "rank", "events_together", "score")


def seller_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose impressions doubled or halved against their own last seven days."""
    return traffic_shifts(I.materialize(backfill_and_live_totals(spark, data_dir)))


def products_shown_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most closely tied to each product by being displayed in the same impressions."""
    return companions(corrections.clean_event_history(spark, data_dir).where("kind = 'impression'"))
