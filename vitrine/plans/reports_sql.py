"""DuckDB reference SQL for the exact queries of :mod:`vitrine.plans.reports`.

The approximate queries have no exact result; their tests compare them with
the exact counts under the stated tolerances.
"""

from __future__ import annotations

from vitrine.plans.sql_base import EVENT_CTES, FLAT_CTES, RANKED_CTES, with_ctes

PRODUCT_CTR_SQL = with_ctes(
    RANKED_CTES,
    """SELECT display_date, product_id, CAST(sum(impression_count) AS BIGINT) AS impression_count,
  CAST(sum(click_count) AS BIGINT) AS click_count,
  CASE WHEN sum(impression_count) = 0 THEN NULL ELSE sum(click_count)::DOUBLE / sum(impression_count) END AS ctr
FROM ranked GROUP BY display_date, product_id""",
)

CHANNEL_CTR_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, channel, CAST(sum(impression_count) AS BIGINT) AS impression_count,
  CAST(sum(click_count) AS BIGINT) AS click_count,
  CASE WHEN sum(impression_count) = 0 THEN NULL ELSE sum(click_count)::DOUBLE / sum(impression_count) END AS ctr
FROM flat GROUP BY display_date, channel""",
)

TOP_PRODUCTS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT * FROM (
  SELECT display_date, seller_id,
    CAST(row_number() OVER (PARTITION BY display_date, seller_id ORDER BY sum(impression_count) DESC, product_id)
         AS INTEGER) AS rank,
    product_id, CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM flat GROUP BY display_date, seller_id, product_id) WHERE rank <= 5""",
)

TOP_SELLERS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT * FROM (
  SELECT display_date,
    CAST(row_number() OVER (PARTITION BY display_date ORDER BY sum(impression_count) DESC, seller_id) AS INTEGER) AS rank,
    seller_id, CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM flat GROUP BY display_date, seller_id) WHERE rank <= 10""",
)

HOURLY_TRAFFIC_SQL = with_ctes(
    FLAT_CTES,
    """SELECT date_trunc('hour', record_ts) AS hour_start, channel,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY ALL""",
)

ITEMS_HISTOGRAM_SQL = with_ctes(
    EVENT_CTES, "SELECT kind, CAST(len(items) AS INTEGER) AS n_items, count(*) AS events FROM events GROUP BY ALL"
)

CHANNEL_VARIANTS_SQL = with_ctes(
    EVENT_CTES,
    """SELECT kind, channel, count(*) AS records, coalesce(channel IN ('WEB', 'IOS', 'ANDROID'), false) AS standard
FROM events GROUP BY kind, channel""",
)

PRODUCER_LAG_SQL = with_ctes(
    EVENT_CTES,
    """SELECT display_date, kind, count(*) AS records,
  min(epoch_ms(record_ts) - epoch_ms(event_ts)) AS min_lag_ms, max(epoch_ms(record_ts) - epoch_ms(event_ts)) AS max_lag_ms,
  avg(epoch_ms(record_ts) - epoch_ms(event_ts)) AS avg_lag_ms
FROM events WHERE event_ts IS NOT NULL AND display_date IS NOT NULL GROUP BY display_date, kind""",
)

THRESHOLD_SWEEP_SQL = with_ctes(
    FLAT_CTES
    + ["""sellers AS (SELECT display_date, seller_id, sum(impression_count) AS imp FROM flat GROUP BY ALL)""",
       """days AS (SELECT DISTINCT display_date FROM sellers)""",
       """thresholds AS (SELECT unnest([10, 100, 1000, 10000])::BIGINT AS threshold)"""],
    """SELECT d.display_date, t.threshold,
  (SELECT count(*) FROM sellers s WHERE s.display_date = d.display_date AND s.imp > t.threshold) AS sellers
FROM days d, thresholds t""",
)

IGNORED_CLICK_ITEMS_SQL = with_ctes(
    EVENT_CTES,
    """SELECT display_date, count(*) AS clicks, count(*) FILTER (WHERE len(items) >= 2) AS multi_item_clicks,
  CAST(coalesce(sum(CASE WHEN len(items) > 1 THEN len(items) - 1 ELSE 0 END), 0) AS BIGINT) AS ignored_items,
  CAST(coalesce(sum(CASE WHEN len(items) > 1 THEN
    len(list_filter(items[2:], lambda x: x IS NULL OR x.seller_id IS NULL OR x.product_id IS NULL)) ELSE 0 END), 0)
    AS BIGINT) AS ignored_with_null_ids
FROM events WHERE kind = 'click' GROUP BY display_date""",
)

# Exact day counts of distinct products per seller and of distinct event ids:
# the tests check the sketch estimates against these.
EXACT_DISTINCT_PRODUCTS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id, count(DISTINCT product_id) AS est_products,
  CAST(sum(impression_count) AS BIGINT) AS impression_count FROM flat GROUP BY ALL""",
)
EXACT_DISTINCT_EVENTS_SQL = with_ctes(
    EVENT_CTES,
    """SELECT display_date, kind, count(*) AS records, count(DISTINCT event_id) AS est_events
FROM events WHERE event_id IS NOT NULL GROUP BY ALL""",
)
EXACT_PRODUCT_SHARES_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, product_id, c, sum(c) OVER (PARTITION BY display_date) AS n
FROM (SELECT display_date, product_id, sum(impression_count) AS c FROM flat WHERE kind = 'impression'
      GROUP BY display_date, product_id)""",
)

KEY_SKEW_SQL = with_ctes(
    FLAT_CTES
    + [
        """keyed AS (
  SELECT display_date, 'channel' AS grain, seller_id, product_id, channel FROM flat
  UNION ALL SELECT display_date, 'product', NULL, product_id, NULL FROM flat
  UNION ALL SELECT display_date, 'seller', seller_id, NULL, NULL FROM flat
)""",
        """per_key AS (SELECT grain, display_date, seller_id, product_id, channel, count(*) AS rows FROM keyed GROUP BY ALL)""",
        """day_rows AS (SELECT display_date, count(*) AS day_rows FROM flat GROUP BY ALL)""",
    ],
    """SELECT * FROM (
  SELECT grain, p.display_date,
    CAST(row_number() OVER (PARTITION BY grain, p.display_date
                            ORDER BY rows DESC, seller_id, product_id, channel NULLS FIRST) AS INTEGER) AS rank,
    concat_ws('|', seller_id::VARCHAR, product_id::VARCHAR, channel) AS key, rows, day_rows, rows::DOUBLE / day_rows AS share
  FROM per_key p JOIN day_rows d USING (display_date)) WHERE rank <= 5""",
)
