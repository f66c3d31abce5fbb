"""Day totals of impressions and clicks at the channel, product and seller grains.

Totals are plain ``groupBy().agg(sum)``: Spark aggregates partially on the map
side before the shuffle, so a hot seller or product costs one partial row per
task, not one row per impression.  Keys are typed columns; a null channel is a
key of its own and channel texts are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.first_seen import CANDIDATES, first_candidates, with_first_seller
from vitrine.operators.flatten import explode_counted
from vitrine.operators.order import Reuse, _as_is
from vitrine.params import DEFAULT, Params

CHANNEL_KEY = ["display_date", "seller_id", "product_id", "channel"]
PRODUCT_KEY = ["display_date", "product_id"]
SELLER_KEY = ["display_date", "seller_id"]


def counts() -> list:
    """Sums of both counters, named as the counters."""
    return [F.sum("impression_count").alias("impression_count"), F.sum("click_count").alias("click_count")]


def channel_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CHANNEL_KEY).agg(*counts())


def seller_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SELLER_KEY).agg(*counts())


def product_totals(counted: DataFrame, params: Params = DEFAULT, reuse: Reuse = _as_is) -> DataFrame:
    """Product totals over all channels and sellers, with the first seller seen that day.

    ``counted`` holds the counted events (see :mod:`vitrine.operators.first_seen`).
    """
    keyed = explode_counted(counted).groupBy(*PRODUCT_KEY).agg(*first_candidates(), *counts())
    return with_first_seller(keyed, counted, params, reuse).select(
        "display_date", "product_id", F.col("first_seller").alias("seller_id"), "impression_count", "click_count"
    )


def product_counts(rows: DataFrame) -> DataFrame:
    """Product totals without a seller, which need no arrival order."""
    return rows.groupBy(*PRODUCT_KEY).agg(*counts())


def seller_totals_first_seen(products: DataFrame) -> DataFrame:
    """Seller totals crediting each product's whole day to its first-seen seller."""
    return products.groupBy(*SELLER_KEY).agg(*counts())


def seller_alerts(sellers: DataFrame, threshold: int = 10) -> DataFrame:
    """Seller days with strictly more than ``threshold`` impressions."""
    return sellers.where(F.col("impression_count") > F.lit(threshold))


def grain_totals(counted: DataFrame, params: Params = DEFAULT, reuse: Reuse = _as_is) -> DataFrame:
    """Channel, product and seller totals of the counted events from one scan, tagged by grain.

    Rows are summed per channel key first, and only these sums are rolled up
    with GROUPING SETS; ``grouping_id`` tells the grains apart, because a null
    channel is a real key and cannot mark the coarser grains.
    """
    per_channel = explode_counted(counted).groupBy(*CHANNEL_KEY).agg(*first_candidates(), *counts())
    g = per_channel.groupingSets([CHANNEL_KEY, PRODUCT_KEY, SELLER_KEY], *CHANNEL_KEY).agg(
        F.grouping_id().alias("_gid"), *[F.min(c).alias(c) for c in CANDIDATES.values()], *counts()
    )
    # grouping_id bits follow CHANNEL_KEY order: a set bit means "not grouped".
    is_product = F.col("_gid") == 0b0101
    g = with_first_seller(g.withColumns({c: F.when(is_product, F.col(c)) for c in CANDIDATES.values()}), counted, params, reuse)
    grain = F.when(F.col("_gid") == 0, F.lit("channel")).when(is_product, F.lit("product")).otherwise(F.lit("seller"))
    return g.select(
        grain.alias("grain"),
        "display_date",
        F.coalesce("seller_id", "first_seller").alias("seller_id"),
        "product_id",
        "channel",
        "impression_count",
        "click_count",
    )
