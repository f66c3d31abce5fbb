"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.trends`."""

from __future__ import annotations

from vitrine.plans.backfill_sql import COMBINED_SELLER_TOTALS_SQL
from vitrine.plans.corrections_sql import CLEAN_HISTORY_SQL

TRAFFIC_SHIFTS_SQL = f"""WITH totals AS MATERIALIZED (SELECT * FROM ({COMBINED_SELLER_TOTALS_SQL}) WHERE impression_count > 0),
days AS (SELECT display_date AS day, sum(impression_count) AS n FROM totals GROUP BY ALL),
judged AS (
  SELECT d.day, any_value(d.n) AS n, sum(e.n) AS earlier FROM days d JOIN days e ON e.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY d.day HAVING count(*) = 7
), sellers AS (
  SELECT j.day, j.n, j.earlier, t.seller_id,
    coalesce(sum(impression_count) FILTER (display_date = j.day), 0)::HUGEINT AS now,
    coalesce(sum(impression_count) FILTER (display_date < j.day), 0)::HUGEINT AS before
  FROM judged j JOIN totals t ON t.display_date BETWEEN j.day - 7 AND j.day GROUP BY ALL
)
SELECT day AS display_date, seller_id, now::BIGINT AS impression_count, (n * before)::DOUBLE / earlier AS expected_impressions,
  CASE WHEN now * earlier > 2 * n * before AND (now - 10) * earlier > n * before THEN 'surge'
       WHEN 2 * now * earlier < n * before AND (now + 10) * earlier < n * before THEN 'drop' ELSE 'none' END AS shift
FROM sellers"""

COMPANIONS_SQL = f"""WITH history AS MATERIALIZED (SELECT row_number() OVER () AS event, items FROM ({CLEAN_HISTORY_SQL}) WHERE kind = 'impression'),
shown AS MATERIALIZED (SELECT DISTINCT event, item.product_id AS product_id FROM (SELECT event, unnest(items) AS item FROM history)
          WHERE item.product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM shown GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS events_together
          FROM shown a JOIN shown b ON a.event = b.event AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (SELECT p.*, events_together / (a.n + b.n - events_together) AS score
           FROM pairs p JOIN alone a ON a.product_id = p.product_id JOIN alone b ON b.product_id = p.companion_id)
SELECT product_id, companion_id, row_number() OVER w AS rank, events_together, score FROM scored
WINDOW w AS (PARTITION BY product_id ORDER BY score DESC, events_together DESC, companion_id) QUALIFY rank <= 5"""
