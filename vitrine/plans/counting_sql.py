"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.counting`."""

from __future__ import annotations

from vitrine.plans.sql_base import EVENT_CTES, FLAT_CTES, PARTITIONED_RANKED_CTES, RANKED_CTES, with_ctes

_EVENT_COLS = "kafka_offset, kind, record_ts, event_id, event_ts, display_date, channel, items"

DECODED_IMPRESSIONS_SQL = with_ctes(EVENT_CTES, f"SELECT {_EVENT_COLS} FROM events WHERE kind = 'impression'")
DECODED_CLICKS_SQL = with_ctes(EVENT_CTES, f"SELECT {_EVENT_COLS} FROM events WHERE kind = 'click'")
DECODED_EVENTS_SQL = with_ctes(EVENT_CTES, f"SELECT {_EVENT_COLS} FROM events")

QUARANTINE_SQL = with_ctes(
    EVENT_CTES
    + [
        """bad_items AS (
  SELECT e.kind, e.kafka_offset, CAST(t.i AS INTEGER) AS item_pos,
    CASE WHEN e.display_date IS NULL THEN 'missing_display_date'
         WHEN e.items[t.i + 1].seller_id IS NULL THEN 'missing_seller_id'
         WHEN e.items[t.i + 1].product_id IS NULL THEN 'missing_product_id' END AS reason,
    e.payload
  FROM events e, UNNEST(range(0, CASE WHEN e.items IS NULL THEN 0 WHEN e.kind = 'click' THEN least(len(e.items), 1) ELSE len(e.items) END)) AS t(i)
)"""
    ],
    """SELECT kind, kafka_offset, CAST(NULL AS INTEGER) AS item_pos, status AS reason, payload FROM parsed
WHERE status IS NOT NULL
UNION ALL
SELECT * FROM bad_items WHERE reason IS NOT NULL""",
)

_FLAT_COLS = (
    "kafka_offset, item_pos, record_ts, display_date, seller_id, product_id, channel, impression_count, click_count"
)
FLAT_IMPRESSIONS_SQL = with_ctes(FLAT_CTES, f"SELECT {_FLAT_COLS} FROM flat WHERE kind = 'impression'")
FLAT_CLICKS_SQL = with_ctes(FLAT_CTES, f"SELECT {_FLAT_COLS} FROM flat WHERE kind = 'click'")
ARRIVAL_ORDER_SQL = with_ctes(RANKED_CTES, f"SELECT kind, {_FLAT_COLS}, arrival_rank FROM ranked")

PARTITIONED_ORDER_SQL = with_ctes(
    PARTITIONED_RANKED_CTES,
    f"""SELECT kind, kafka_offset.log AS kafka_partition, {_FLAT_COLS.replace("kafka_offset", "kafka_offset.pos AS kafka_offset")},
  arrival_rank FROM ranked""",
)

CHANNEL_TOTALS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id, product_id, channel,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY display_date, seller_id, product_id, channel""",
)

_PRODUCT_TOTALS_BODY = """SELECT display_date, product_id, arg_min(seller_id, arrival_rank) AS seller_id,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM ranked GROUP BY display_date, product_id"""
PRODUCT_TOTALS_SQL = with_ctes(RANKED_CTES, _PRODUCT_TOTALS_BODY)

SELLER_TOTALS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY display_date, seller_id""",
)

FIRST_SEEN_SELLER_TOTALS_SQL = with_ctes(
    RANKED_CTES + [f"products AS ({_PRODUCT_TOTALS_BODY})"],
    """SELECT display_date, seller_id,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM products GROUP BY display_date, seller_id""",
)

SELLER_ALERTS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY display_date, seller_id HAVING sum(impression_count) > 10""",
)

GRAIN_TOTALS_SQL = with_ctes(
    RANKED_CTES,
    """SELECT 'channel' AS grain, display_date, seller_id, product_id, channel,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM ranked GROUP BY display_date, seller_id, product_id, channel
UNION ALL
SELECT 'product', display_date, arg_min(seller_id, arrival_rank), product_id, NULL,
  CAST(sum(impression_count) AS BIGINT), CAST(sum(click_count) AS BIGINT)
FROM ranked GROUP BY display_date, product_id
UNION ALL
SELECT 'seller', display_date, seller_id, NULL, NULL,
  CAST(sum(impression_count) AS BIGINT), CAST(sum(click_count) AS BIGINT)
FROM ranked GROUP BY display_date, seller_id""",
)

AGGREGATION_IDS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT DISTINCT display_date, seller_id, product_id, channel,
  CAST(epoch_ms(display_date::TIMESTAMP) AS VARCHAR) || seller_id::VARCHAR || product_id::VARCHAR
    || coalesce(channel, 'null') AS channel_agg_id,
  CAST(epoch_ms(display_date::TIMESTAMP) AS VARCHAR) || product_id::VARCHAR AS product_agg_id,
  CAST(epoch_ms(display_date::TIMESTAMP) AS VARCHAR) || seller_id::VARCHAR AS seller_agg_id
FROM flat""",
)

BUSINESS_DAY_SQL = with_ctes(
    EVENT_CTES,
    """SELECT kind, kafka_offset, event_ts,
  CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE) AS business_day,
  epoch_ms(CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE)::TIMESTAMP) AS business_day_ms,
  coalesce(display_date = CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE), false)
    AS sent_day_matches
FROM events WHERE event_ts IS NOT NULL""",
)

ALERT_MESSAGES_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id,
  'SellerAggregationDto(displayDate=' || strftime(display_date, '%Y-%m-%d') || ', sellerId=' || seller_id::VARCHAR
    || ', impressionCount=' || sum(impression_count)::BIGINT::VARCHAR
    || ', clickCount=' || sum(click_count)::BIGINT::VARCHAR || ')' AS message
FROM flat GROUP BY display_date, seller_id HAVING sum(impression_count) > 10""",
)

LITERAL_FLATTEN_SQL = with_ctes(
    FLAT_CTES,
    """SELECT kafka_offset, item_pos, display_ms, channel, seller_id AS key_seller_id, product_id AS key_product_id,
  items[len(items)].seller_id AS seller_id, items[len(items)].product_id AS product_id, impression_count, click_count
FROM flat WHERE kind = 'impression'""",
)

LITERAL_CHANNEL_TOTALS_SQL = with_ctes(
    RANKED_CTES
    + [
        """literal_rows AS (
  SELECT *, CAST(display_ms AS VARCHAR) || seller_id::VARCHAR || product_id::VARCHAR || coalesce(channel, 'null')
              AS aggregation_id,
    CASE WHEN kind = 'impression' THEN items[len(items)].seller_id ELSE seller_id END AS carried_seller_id,
    CASE WHEN kind = 'impression' THEN items[len(items)].product_id ELSE product_id END AS carried_product_id
  FROM ranked
)"""
    ],
    """SELECT aggregation_id, f.d AS display_ms, f.s AS seller_id, f.p AS product_id, f.c AS channel,
  impression_count, click_count
FROM (SELECT aggregation_id,
        arg_min({'d': display_ms, 's': carried_seller_id, 'p': carried_product_id, 'c': channel}, arrival_rank) AS f,
        CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
      FROM literal_rows GROUP BY aggregation_id)""",
)

FAIL_FAST_SQL = f"""WITH bad AS (
  SELECT kind, kafka_offset, item_pos, reason FROM ({QUARANTINE_SQL})
  QUALIFY row_number() OVER (PARTITION BY kind ORDER BY kafka_offset, item_pos) = 1
), counted AS (SELECT kind, kafka_offset FROM ({ARRIVAL_ORDER_SQL}))
SELECT k.kind, b.kafka_offset IS NULL AS completed, b.kafka_offset, b.item_pos, b.reason,
  count(c.kafka_offset) FILTER (b.kafka_offset IS NULL OR c.kafka_offset < b.kafka_offset) AS rows_written
FROM (VALUES ('impression'), ('click')) k(kind) LEFT JOIN bad b ON b.kind = k.kind LEFT JOIN counted c ON c.kind = k.kind
GROUP BY ALL"""
