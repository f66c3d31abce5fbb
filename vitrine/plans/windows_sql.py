"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.windows`."""

from __future__ import annotations

from vitrine.plans.sql_base import FLAT_CTES, PARTITIONED_RANKED_CTES, RANKED_CTES, snapshot_ctes, with_ctes

CHANNEL = ["display_date", "seller_id", "product_id", "channel"]
PRODUCT = ["display_date", "product_id"]
SELLER = ["display_date", "seller_id"]
_SNAP = "window_start, window_end, impression_count, click_count"

CHANGELOG_SQL = with_ctes(
    RANKED_CTES,
    """SELECT kind, kafka_offset, item_pos, display_date, seller_id, product_id, channel,
  CAST(sum(impression_count) OVER w AS BIGINT) AS running_impressions,
  CAST(sum(click_count) OVER w AS BIGINT) AS running_clicks
FROM ranked
WINDOW w AS (PARTITION BY display_date, seller_id, product_id, channel ORDER BY arrival_rank
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)

WINDOW_COUNTS_SQL = with_ctes(
    FLAT_CTES,
    """SELECT display_date, seller_id, product_id, channel,
  epoch_ms(epoch_ms(record_ts) - epoch_ms(record_ts) % 10000) AS window_start,
  epoch_ms(epoch_ms(record_ts) - epoch_ms(record_ts) % 10000 + 10000) AS window_end,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM flat GROUP BY ALL""",
)

_LATE_CTE = """late AS (
  SELECT *, epoch_ms(update_ts) - epoch_ms(update_ts) % 10000 + 10010 <= epoch_ms(stream_time) AS is_late
  FROM (SELECT *, max(record_ts) OVER (PARTITION BY display_date, seller_id, product_id, channel ORDER BY arrival_rank
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS update_ts
        FROM timed)
)"""

LATE_ROWS_SQL = with_ctes(
    RANKED_CTES + [_LATE_CTE],
    "SELECT kind, kafka_offset, item_pos, record_ts, update_ts, stream_time FROM late WHERE is_late",
)

LATE_COUNTS_SQL = with_ctes(
    RANKED_CTES + [_LATE_CTE],
    """SELECT display_date, kind, count(*) AS rows, count(*) FILTER (WHERE is_late) AS late_rows
FROM late GROUP BY display_date, kind""",
)

CHANNEL_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(CHANNEL), f"SELECT {', '.join(CHANNEL)}, {_SNAP} FROM snap WHERE NOT open"
)

PRODUCT_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES
    + snapshot_ctes(PRODUCT)
    + ["firsts AS (SELECT display_date, product_id, arg_min(seller_id, arrival_rank) AS seller_id FROM ranked GROUP BY ALL)"],
    f"""SELECT s.display_date, s.product_id, f.seller_id, {_SNAP}
FROM snap s JOIN firsts f USING (display_date, product_id) WHERE NOT open""",
)

SELLER_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(SELLER), f"SELECT display_date, seller_id, {_SNAP} FROM snap WHERE NOT open"
)

SELLER_SNAPSHOTS_WITH_TAIL_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(SELLER), f"SELECT display_date, seller_id, {_SNAP}, open FROM snap"
)

HOURLY_SELLER_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(SELLER, window_ms=3_600_000),
    f"SELECT display_date, seller_id, {_SNAP} FROM snap WHERE NOT open",
)

SELLER_CHANNEL_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(["display_date", "seller_id", "channel"]),
    f"SELECT display_date, seller_id, channel, {_SNAP} FROM snap WHERE NOT open",
)

_ALERTS_BODY = f"""SELECT display_date, seller_id, {_SNAP},
  'SellerAggregationDto(displayDate=' || strftime(display_date, '%Y-%m-%d') || ', sellerId=' || seller_id::VARCHAR
    || ', impressionCount=' || impression_count::VARCHAR || ', clickCount=' || click_count::VARCHAR || ')' AS message
FROM snap WHERE NOT open AND impression_count > 10"""

SNAPSHOT_ALERTS_SQL = with_ctes(RANKED_CTES + snapshot_ctes(SELLER), _ALERTS_BODY)

FIRST_ALERT_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(SELLER) + [f"alerts AS ({_ALERTS_BODY})"],
    """SELECT display_date, seller_id, min(window_start) AS window_start, arg_min(window_end, window_start) AS window_end,
  arg_min(impression_count, window_start) AS impression_count, arg_min(click_count, window_start) AS click_count,
  count(*) AS alerts
FROM alerts GROUP BY display_date, seller_id""",
)

SELLER_DAY_REPORT_SQL = with_ctes(
    RANKED_CTES + snapshot_ctes(SELLER) + [f"alerts AS ({_ALERTS_BODY})"],
    """SELECT r.display_date, r.seller_id, CAST(sum(impression_count) AS BIGINT) AS impression_count,
  CAST(sum(click_count) AS BIGINT) AS click_count, count(DISTINCT product_id) AS products,
  count(DISTINCT channel) AS channels,
  CASE WHEN sum(impression_count) = 0 THEN NULL ELSE sum(click_count)::DOUBLE / sum(impression_count) END AS ctr,
  (SELECT min(a.window_end) FROM alerts a WHERE a.display_date = r.display_date AND a.seller_id = r.seller_id)
    AS first_alert_end
FROM ranked r GROUP BY r.display_date, r.seller_id""",
)

STAGE_ROUNDTRIP_SQL = with_ctes(
    RANKED_CTES
    + snapshot_ctes(CHANNEL, name="ch")
    + snapshot_ctes(PRODUCT, name="pr")
    + snapshot_ctes(SELLER, name="se"),
    """SELECT 'flattened' AS stage, count(*) AS rows, CAST(sum(impression_count) AS BIGINT) AS impressions,
  CAST(sum(click_count) AS BIGINT) AS clicks FROM ranked
UNION ALL SELECT 'channel', count(*), CAST(sum(impression_count) AS BIGINT), CAST(sum(click_count) AS BIGINT)
  FROM ch WHERE NOT open
UNION ALL SELECT 'product', count(*), CAST(sum(impression_count) AS BIGINT), CAST(sum(click_count) AS BIGINT)
  FROM pr WHERE NOT open
UNION ALL SELECT 'seller', count(*), CAST(sum(impression_count) AS BIGINT), CAST(sum(click_count) AS BIGINT)
  FROM se WHERE NOT open""",
)

SNAPSHOT_VOLUME_SQL = with_ctes(
    RANKED_CTES
    + snapshot_ctes(CHANNEL, name="ch")
    + snapshot_ctes(PRODUCT, name="pr")
    + snapshot_ctes(SELLER, name="se"),
    """SELECT grain, date_trunc('hour', window_end) AS hour_start, count(*) AS snapshots,
  count(*) FILTER (WHERE grain = 'seller' AND impression_count > 10) AS alerts
FROM (SELECT 'channel' AS grain, window_end, impression_count FROM ch WHERE NOT open
      UNION ALL SELECT 'product', window_end, impression_count FROM pr WHERE NOT open
      UNION ALL SELECT 'seller', window_end, impression_count FROM se WHERE NOT open)
GROUP BY ALL""",
)

PRODUCT_ALERTS_SQL = f"""SELECT *,
  'ProductAggregationDto(displayDate=' || strftime(display_date, '%Y-%m-%d') || ', sellerId=' || seller_id::VARCHAR
    || ', productId=' || product_id::VARCHAR || ', impressionCount=' || impression_count::VARCHAR
    || ', clickCount=' || click_count::VARCHAR || ')' AS message
FROM ({PRODUCT_SNAPSHOTS_SQL}) WHERE impression_count > 10"""

PARTITIONED_SNAPSHOTS_SQL = with_ctes(
    PARTITIONED_RANKED_CTES
    + snapshot_ctes(CHANNEL, name="channels")
    + snapshot_ctes(PRODUCT, name="products")
    + snapshot_ctes(SELLER, name="sellers")
    + ["firsts AS (SELECT display_date, product_id, arg_min(seller_id, arrival_rank) AS seller_id FROM ranked GROUP BY ALL)"],
    f"""SELECT 'channel' AS grain, display_date, seller_id, product_id, channel, {_SNAP}, false AS alert FROM channels WHERE NOT open
UNION ALL
SELECT 'product', display_date, seller_id, product_id, NULL, {_SNAP}, false
FROM products JOIN firsts USING (display_date, product_id) WHERE NOT open
UNION ALL
SELECT 'seller', display_date, seller_id, NULL, NULL, {_SNAP}, impression_count > 10 FROM sellers WHERE NOT open""",
)
