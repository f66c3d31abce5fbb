"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.backfill`."""

from __future__ import annotations

from vitrine.plans.sql_base import FLAT_CTES, with_ctes
from vitrine.plans.counting_sql import CHANNEL_TOTALS_SQL

ARCHIVE_CTES = [
    """stored AS (
  SELECT ingest_seq, any_value(kind) AS kind, any_value(display_date) AS display_date,
         any_value(channel) AS channel, any_value(items) AS items
  FROM event_archive GROUP BY ingest_seq
)""",
    """archive_flat AS (
  SELECT s.display_date, s.items[t.i + 1].seller_id AS seller_id, s.items[t.i + 1].product_id AS product_id,
    s.channel, CASE WHEN s.kind = 'impression' THEN 1 ELSE 0 END AS impression_count,
    CASE WHEN s.kind = 'click' THEN 1 ELSE 0 END AS click_count
  FROM stored s, UNNEST(range(0, CASE WHEN s.items IS NULL THEN 0 WHEN s.kind = 'click' THEN least(len(s.items), 1)
                                      ELSE len(s.items) END)) AS t(i)
  WHERE s.display_date IS NOT NULL AND s.items[t.i + 1].seller_id IS NOT NULL AND s.items[t.i + 1].product_id IS NOT NULL
)""",
]

ARCHIVE_CHANNEL_TOTALS_SQL = with_ctes(
    ARCHIVE_CTES,
    """SELECT display_date, seller_id, product_id, channel,
  CAST(sum(impression_count) AS BIGINT) AS impression_count, CAST(sum(click_count) AS BIGINT) AS click_count
FROM archive_flat GROUP BY ALL""",
)

_COMBINED = """combined AS (
  SELECT display_date, seller_id, CAST(sum(impression_count) AS BIGINT) AS impression_count,
    CAST(sum(click_count) AS BIGINT) AS click_count
  FROM (SELECT display_date, seller_id, impression_count, click_count FROM archive_flat
        UNION ALL SELECT display_date, seller_id, impression_count, click_count FROM flat)
  GROUP BY ALL
)"""

COMBINED_SELLER_TOTALS_SQL = with_ctes(ARCHIVE_CTES + FLAT_CTES + [_COMBINED], "SELECT * FROM combined")

RETAINED_DAYS_SQL = with_ctes(
    ARCHIVE_CTES + FLAT_CTES + [_COMBINED],
    """SELECT display_date, count(*) AS sellers, CAST(sum(impression_count) AS BIGINT) AS impressions,
  CAST(sum(click_count) AS BIGINT) AS clicks
FROM combined WHERE display_date > (SELECT max(display_date) FROM combined) - INTERVAL 7 DAY
GROUP BY display_date""",
)

MERGED_CHANNEL_TOTALS_SQL = CHANNEL_TOTALS_SQL
