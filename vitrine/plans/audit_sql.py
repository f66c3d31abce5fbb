"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.audit` and :mod:`vitrine.plans.stages`."""

from __future__ import annotations

from vitrine.plans.sql_base import EVENT_CTES, FLAT_CTE, FLAT_CTES, RANKED_CTES, with_ctes

DUPLICATES_SQL = with_ctes(
    EVENT_CTES,
    """SELECT kind, event_id, count(*) AS copies, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  count(DISTINCT payload) = 1 AS same_payload
FROM events WHERE event_id IS NOT NULL GROUP BY kind, event_id HAVING count(*) >= 2""",
)

# The flattening rules applied to first deliveries only.
_DEDUP_CTES = [c.replace("FROM events e,", "FROM first_events e,") for c in [FLAT_CTE]]
DEDUP_TOTALS_SQL = with_ctes(
    EVENT_CTES
    + [
        """first_events AS (
  SELECT * FROM events
  WHERE event_id IS NULL
     OR kafka_offset = (SELECT min(e2.kafka_offset) FROM events e2 WHERE e2.kind = events.kind
                        AND e2.event_id = events.event_id)
)"""
    ]
    + _DEDUP_CTES,
    """SELECT display_date, seller_id, product_id, channel,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY display_date, seller_id, product_id, channel""",
)

_IDS = """ids AS (
  SELECT display_date, seller_id, product_id, channel,
    CAST(epoch_ms(display_date::TIMESTAMP) AS VARCHAR) || seller_id::VARCHAR || product_id::VARCHAR
      || coalesce(channel, 'null') AS channel_agg_id,
    CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM flat GROUP BY display_date, seller_id, product_id, channel
)"""

ID_COLLISIONS_SQL = with_ctes(
    FLAT_CTES + [_IDS],
    """SELECT channel_agg_id, display_date, seller_id, product_id, channel,
  count(*) OVER (PARTITION BY channel_agg_id) AS keys_sharing, impression_count, click_count
FROM ids QUALIFY count(*) OVER (PARTITION BY channel_agg_id) >= 2""",
)

SHARED_PRODUCTS_SQL = with_ctes(
    RANKED_CTES,
    """SELECT display_date, product_id, list_sort(list(DISTINCT seller_id)) AS sellers,
  arg_min(seller_id, arrival_rank) AS first_seller,
  CAST(sum(impression_count) FILTER (WHERE seller_id = first_seller_of_product) AS BIGINT) AS first_seller_impressions,
  CAST(sum(impression_count) AS BIGINT) AS total_impressions
FROM (SELECT *, first_value(seller_id) OVER (PARTITION BY display_date, product_id ORDER BY arrival_rank)
        AS first_seller_of_product FROM ranked)
GROUP BY display_date, product_id HAVING count(DISTINCT seller_id) >= 2""",
)

DATE_ANOMALIES_SQL = with_ctes(
    EVENT_CTES,
    """SELECT * FROM (
  SELECT kind, kafka_offset,
    CASE WHEN display_ms IS NULL THEN 'missing'
         WHEN display_ms % 86400000 <> 0 THEN 'not_midnight'
         WHEN event_ts IS NOT NULL
              AND display_date <> CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE)
           THEN 'wrong_day' END AS reason,
    display_date,
    CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE) AS business_day
  FROM events) WHERE reason IS NOT NULL""",
)

LONE_CLICKS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id, product_id, channel, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY ALL HAVING sum(impression_count) = 0 AND sum(click_count) > 0""",
)

STAGE_CTES = [
    """stage_decoded AS (
  SELECT topic, kafka_offset,
    CASE topic WHEN 'flattened-event-topic' THEN 'flattened' WHEN 'aggregation-topic' THEN 'channel'
               WHEN 'product-aggregation-topic' THEN 'product' WHEN 'seller-aggregation-topic' THEN 'seller' END
      AS stage,
    timezone('UTC', record_ts) AS record_ts, record_key,
    CASE WHEN regexp_full_match(payload::JSON->>'$.displayDate', '-?[0-9]+')
         THEN CAST(epoch_ms(TRY_CAST(payload::JSON->>'$.displayDate' AS BIGINT)) AS DATE) END AS display_date,
    CASE WHEN regexp_full_match(payload::JSON->>'$.sellerId', '-?[0-9]+')
         THEN TRY_CAST(payload::JSON->>'$.sellerId' AS BIGINT) END AS seller_id,
    CASE WHEN regexp_full_match(payload::JSON->>'$.productId', '-?[0-9]+')
         THEN TRY_CAST(payload::JSON->>'$.productId' AS BIGINT) END AS product_id,
    payload::JSON->>'$.channel' AS channel,
    coalesce(CASE WHEN regexp_full_match(payload::JSON->>'$.impressionCount', '-?[0-9]+')
                  THEN TRY_CAST(payload::JSON->>'$.impressionCount' AS BIGINT) END, 0) AS impression_count,
    coalesce(CASE WHEN regexp_full_match(payload::JSON->>'$.clickCount', '-?[0-9]+')
                  THEN TRY_CAST(payload::JSON->>'$.clickCount' AS BIGINT) END, 0) AS click_count,
    payload::JSON->>'$.aggregationId' AS aggregation_id
  FROM (SELECT * FROM stage_records
        WHERE coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'OBJECT')
)"""
]

STAGE_DECODE_SQL = with_ctes(STAGE_CTES, "SELECT * FROM stage_decoded")

LATEST_PUBLISHED_SQL = with_ctes(
    STAGE_CTES,
    """SELECT topic, record_key, kafka_offset, l.stage, l.display_date, l.seller_id, l.product_id, l.channel,
  l.impression_count, l.click_count
FROM (SELECT topic, record_key, max(kafka_offset) AS kafka_offset,
        arg_max({'stage': stage, 'display_date': display_date, 'seller_id': seller_id, 'product_id': product_id,
                 'channel': channel, 'impression_count': impression_count, 'click_count': click_count},
                kafka_offset) AS l
      FROM stage_decoded GROUP BY topic, record_key)""",
)

LATEST_PER_WINDOW_SQL = with_ctes(
    STAGE_CTES,
    """SELECT topic, record_key,
  epoch_ms(epoch_ms(record_ts) - epoch_ms(record_ts) % 10000) AS window_start,
  epoch_ms(epoch_ms(record_ts) - epoch_ms(record_ts) % 10000 + 10000) AS window_end,
  max(kafka_offset) AS kafka_offset, arg_max(impression_count, kafka_offset) AS impression_count,
  arg_max(click_count, kafka_offset) AS click_count
FROM stage_decoded GROUP BY ALL""",
)

CONTROL_TOTALS_SQL = with_ctes(
    RANKED_CTES
    + STAGE_CTES
    + [
        """raw_side AS (SELECT display_date, product_id, CAST(sum(impression_count) AS BIGINT) AS raw_impressions,
  CAST(sum(click_count) AS BIGINT) AS raw_clicks FROM ranked GROUP BY ALL)""",
        """pub_side AS (SELECT display_date, product_id, arg_max(impression_count, kafka_offset) AS published_impressions,
  arg_max(click_count, kafka_offset) AS published_clicks FROM stage_decoded WHERE stage = 'product' GROUP BY ALL)""",
    ],
    """SELECT coalesce(r.display_date, p.display_date) AS display_date, coalesce(r.product_id, p.product_id) AS product_id,
  raw_impressions, raw_clicks, published_impressions, published_clicks,
  coalesce(raw_impressions = published_impressions AND raw_clicks = published_clicks, false) AS matches
FROM raw_side r FULL OUTER JOIN pub_side p
  ON r.display_date = p.display_date AND r.product_id = p.product_id""",
)
