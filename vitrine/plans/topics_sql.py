"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.topics`."""

from __future__ import annotations

from vitrine.plans.audit_sql import STAGE_DECODE_SQL
from vitrine.plans.sql_base import RANKED_CTES, snapshot_ctes, with_ctes

CHANNEL = ["display_date", "seller_id", "product_id", "channel"]
PRODUCT, SELLER = ["display_date", "product_id"], ["display_date", "seller_id"]
_GRAINS = snapshot_ctes(CHANNEL, name="channels") + snapshot_ctes(PRODUCT, name="products") + snapshot_ctes(SELLER, name="sellers")
_DAY = "CAST(epoch_ms(display_date::TIMESTAMP) AS VARCHAR)"
_CHANNEL_ID = f"{_DAY} || seller_id || product_id || coalesce(channel, 'null')"
_FIRSTS = "firsts AS (SELECT display_date, product_id, arg_min(seller_id, arrival_rank) AS seller_id FROM timed GROUP BY ALL)"

PUBLISHED_RECORDS_SQL = with_ctes(
    RANKED_CTES + _GRAINS + [_FIRSTS],
    f"""SELECT 'flattened-event-topic' AS topic, {_CHANNEL_ID} AS record_key, record_ts, display_date, seller_id, product_id, channel,
  impression_count, click_count FROM timed
UNION ALL
SELECT 'aggregation-topic', {_CHANNEL_ID}, update_ts, display_date, seller_id, product_id, channel, impression_count, click_count
FROM channels WHERE NOT open
UNION ALL
SELECT 'product-aggregation-topic', {_DAY} || product_id, update_ts, display_date, seller_id, product_id, NULL, impression_count, click_count
FROM products JOIN firsts USING (display_date, product_id) WHERE NOT open
UNION ALL
SELECT 'seller-aggregation-topic', {_DAY} || seller_id, update_ts, display_date, seller_id, NULL, NULL, impression_count, click_count
FROM sellers WHERE NOT open""",
)

_SNAP = "window_start, window_end, impression_count, click_count"
RECOUNTED_SNAPSHOTS_SQL = with_ctes(
    [f"""timed AS (
  SELECT *, kafka_offset AS arrival_rank,
    max(record_ts) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM ({STAGE_DECODE_SQL})
  WHERE stage = 'flattened' AND display_date IS NOT NULL AND seller_id IS NOT NULL AND product_id IS NOT NULL
)"""] + _GRAINS + [_FIRSTS],
    f"""SELECT 'channel' AS grain, display_date, seller_id, product_id, channel, {_SNAP} FROM channels WHERE NOT open
UNION ALL
SELECT 'product', display_date, seller_id, product_id, NULL, {_SNAP} FROM products JOIN firsts USING (display_date, product_id) WHERE NOT open
UNION ALL
SELECT 'seller', display_date, seller_id, NULL, NULL, {_SNAP} FROM sellers WHERE NOT open""",
)

ALERT_LINES_SQL = f"""SELECT kafka_offset, 'SellerAggregationDto(displayDate=' || coalesce(strftime(display_date, '%Y-%m-%d'), 'null')
  || ', sellerId=' || coalesce(seller_id::VARCHAR, 'null') || ', impressionCount=' || impression_count
  || ', clickCount=' || click_count || ')' AS message
FROM ({STAGE_DECODE_SQL}) WHERE stage = 'seller' AND impression_count > 10"""
