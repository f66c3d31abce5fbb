"""Monitoring and reporting queries over the counted rows and decoded events.

Click-through rates, top-k lists, hourly traffic, distributions and the
approximate (sketch-based) estimates meant for very large days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import columns as C
from vitrine.operators.flatten import flatten
from vitrine.operators.ranking import top_k
from vitrine.operators.totals import CHANNEL_KEY, SELLER_KEY, counts, product_counts
from vitrine.params import STANDARD_CHANNELS
from vitrine.plans import counting
from vitrine.plans import inputs as I


def product_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per impression per business day and product."""
    return product_counts(flatten(I.events(spark, data_dir))).withColumn("ctr", C.ratio("click_count", "impression_count"))


def channel_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per business day and channel text."""
    rows = flatten(I.events(spark, data_dir))
    return rows.groupBy("display_date", "channel").agg(*counts()).withColumn(
        "ctr", C.ratio("click_count", "impression_count")
    )


def top_products_per_seller(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most-shown products of each seller day; ties go to the smaller product id.

    Ranking runs on the (day, seller, product) totals, of which each task keeps
    the first ``k`` per seller before the shuffle.
    """
    rows = flatten(I.events(spark, data_dir))
    per_product = rows.groupBy(*SELLER_KEY, "product_id").agg(*counts())
    order = [F.col("impression_count").desc(), F.col("product_id").asc()]
    return top_k(per_product, SELLER_KEY, order, k).select(
        *SELLER_KEY, "rank", "product_id", "impression_count", "click_count"
    )


def top_sellers_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most impressions per business day; ties go to the smaller seller id."""
    sellers = counting.seller_totals(spark, data_dir)
    order = [F.col("impression_count").desc(), F.col("seller_id").asc()]
    return top_k(sellers, ["display_date"], order, k).select(
        "display_date", "rank", "seller_id", "impression_count", "click_count"
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks per hour of record time and channel."""
    rows = flatten(I.events(spark, data_dir))
    hour = F.timestamp_millis(C.ts_to_ms("record_ts") - F.pmod(C.ts_to_ms("record_ts"), F.lit(3_600_000)))
    return rows.groupBy(hour.alias("hour_start"), "channel").agg(*counts())


def items_per_event_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of decoded events per item-list length (null when the list is null), by kind."""
    ev = I.events(spark, data_dir)
    n = F.when(F.col("items").isNotNull(), F.size("items"))
    return ev.groupBy("kind", n.alias("n_items")).agg(F.count(F.lit(1)).alias("events"))


def channel_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel text as sent, with its record count and whether it is a standard value."""
    ev = I.events(spark, data_dir)
    return ev.groupBy("kind", "channel").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "standard", F.coalesce(F.col("channel").isin(*STANDARD_CHANNELS), F.lit(False))
    )


def producer_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from event time to record time per business day and kind, in ms."""
    ev = I.events(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("display_date").isNotNull())
    lag = C.ts_to_ms("record_ts") - C.ts_to_ms("event_ts")
    return ev.groupBy("display_date", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.avg(lag).alias("avg_lag_ms"),
    )


def approx_distinct_products_per_seller(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per seller day from mergeable HLL sketches.

    Small sets stay in the sketch's exact list mode, so small counts are exact.
    """
    rows = flatten(I.events(spark, data_dir))
    return rows.groupBy(*SELLER_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("est_products"),
        F.sum("impression_count").alias("impression_count"),
    )


def approx_distinct_events_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Exact record count and estimated distinct event ids per business day and kind."""
    ev = I.events(spark, data_dir).where(F.col("event_id").isNotNull())
    return ev.groupBy("display_date", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", lg_config_k)).alias("est_events"),
    )


def approx_hot_products(spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products taking at least ``share`` of a business day's impressions, from one frequent-items sketch per day.

    A sketch keeps at most ``tracked`` products (rounded up to 12,288), however many the day has, and merges across
    tasks.  An estimate is never below the exact count and exceeds it by less
    than 0.03 % of the day's impressions, so no product at the share is missed.
    """
    rows = flatten(I.impressions(spark, data_dir))
    hot = F.expr(f"approx_top_k(product_id, {int(1.25 / share)}, {tracked})")
    per_day = rows.groupBy("display_date").agg(hot.alias("hot"), F.sum("impression_count").alias("day_impressions"))
    return (
        per_day.select("display_date", "day_impressions", F.inline("hot").alias("product_id", "est_impressions"))
        .where(F.col("est_impressions") >= F.lit(share) * F.col("day_impressions"))
        .select("display_date", "product_id", "est_impressions", "day_impressions")
    )


def approx_seller_impression_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of seller day impressions, per business day."""
    sellers = counting.seller_totals(spark, data_dir)
    q = F.percentile_approx("impression_count", [0.5, 0.9, 0.99], accuracy)
    return sellers.groupBy("display_date").agg(F.count(F.lit(1)).alias("sellers"), q.alias("q")).select(
        "display_date", "sellers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(10, 100, 1000, 10000)) -> DataFrame:
    """Number of sellers above each candidate threshold per business day."""
    sellers = counting.seller_totals(spark, data_dir)
    aggs = [F.count_if(F.col("impression_count") > F.lit(t)).alias(f"t{t}") for t in thresholds]
    per_day = sellers.groupBy("display_date").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(t).cast("long").alias("threshold"), F.col(f"t{t}").alias("sellers")) for t in thresholds])
    return per_day.select("display_date", F.inline(pairs))


def ignored_click_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click items after the first, which are never counted, per sent business day."""
    ev = I.clicks(spark, data_dir)
    rest = F.when(F.size("items") > 1, F.slice("items", 2, F.size("items") - 1)).otherwise(F.array())
    rest = F.coalesce(rest, F.array())
    null_ids = F.size(F.filter(rest, lambda x: x["seller_id"].isNull() | x["product_id"].isNull()))
    return ev.groupBy("display_date").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.coalesce(F.size("items") >= 2, F.lit(False))).alias("multi_item_clicks"),
        F.sum(F.size(rest)).cast("long").alias("ignored_items"),
        F.sum(null_ids).cast("long").alias("ignored_with_null_ids"),
    )


def key_skew_report(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The largest keys of each grain per business day and the share of the day's rows they hold.

    Sizes the skew handling of the running scans: a key holding a large share
    of a day's rows is what the block split of :mod:`vitrine.operators.scan`
    protects against.  Rows are valid flattened rows; ties go to the smaller
    ids, then to the smaller channel.  ``key`` joins the key's parts with ``|``
    and has no third part for a null channel.  Payloads are decoded once, into
    row counts per channel key.
    """
    per_channel = flatten(I.events(spark, data_dir)).groupBy(*CHANNEL_KEY).agg(F.count(F.lit(1)).alias("rows"))
    per_channel = I.materialize(per_channel)
    day_rows = per_channel.groupBy("display_date").agg(F.sum("rows").alias("day_rows"))
    out = None
    for grain, key in {"channel": CHANNEL_KEY[1:], "product": ["product_id"], "seller": ["seller_id"]}.items():
        per_key = per_channel.groupBy("display_date", *key).agg(F.sum("rows").alias("rows"))
        ranked = top_k(per_key, ["display_date"], [F.col("rows").desc(), *[F.col(c).asc_nulls_first() for c in key]], top)
        part = ranked.select(F.lit(grain).alias("grain"), "display_date", "rank", F.concat_ws("|", *key).alias("key"), "rows")
        out = part if out is None else out.unionByName(part)
    return out.join(day_rows, "display_date").withColumn(
        "share", F.col("rows").cast("double") / F.col("day_rows").cast("double")
    )
