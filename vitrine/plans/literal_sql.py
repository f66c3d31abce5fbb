"""DuckDB reference SQL for the literal cascade of :mod:`vitrine.plans.literal`.

The channel stage applies the snapshot rule to rows keyed by string id.  Each
coarser stage reads the finer stage's published snapshots in (window end, id)
order; every input of a window carries an update time inside that window, so
a stage's value for (key, window) is the running sum of its inputs over
windows, published once the stage's clock - the largest input update time -
passes the window end plus grace.
"""

from __future__ import annotations

from vitrine.plans.sql_base import RANKED_CTES, snapshot_ctes, with_ctes

_LITERAL_ROWS = """literal_rows AS (
  SELECT *, CAST(display_ms AS VARCHAR) || seller_id::VARCHAR || product_id::VARCHAR || coalesce(channel, 'null')
              AS aggregation_id,
    CASE WHEN kind = 'impression' THEN items[len(items)].seller_id ELSE seller_id END AS carried_seller_id,
    CASE WHEN kind = 'impression' THEN items[len(items)].product_id ELSE product_id END AS carried_product_id
  FROM timed
)"""

_STAGES = [
    _LITERAL_ROWS,
    *snapshot_ctes(["aggregation_id"], source="literal_rows", name="ch"),
    """dims AS (
  SELECT aggregation_id,
    arg_min({'d': display_ms, 's': carried_seller_id, 'p': carried_product_id}, arrival_rank) AS f
  FROM literal_rows GROUP BY aggregation_id
)""",
    """s1 AS (
  SELECT c.aggregation_id, d.f.d AS display_ms, d.f.s AS seller_id, d.f.p AS product_id, c.window_start,
    c.impression_count, c.click_count, c.update_ts
  FROM ch c JOIN dims d USING (aggregation_id) WHERE NOT c.open
)""",
    """p_in AS (
  SELECT display_ms, product_id, window_start, sum(impression_count) AS inc_imp, sum(click_count) AS inc_clk,
    max(update_ts) AS update_ts
  FROM s1 GROUP BY display_ms, product_id, window_start
)""",
    """p_first AS (
  SELECT display_ms, product_id, arg_min({'s': seller_id}, (window_start, aggregation_id)).s AS seller_id
  FROM s1 GROUP BY display_ms, product_id
)""",
    """p_pub AS (
  SELECT v.display_ms, v.product_id, f.seller_id, v.window_start, v.window_start + INTERVAL 10 SECOND AS window_end,
    CAST(v.imp AS BIGINT) AS impression_count, CAST(v.clk AS BIGINT) AS click_count, v.update_ts
  FROM (SELECT *, sum(inc_imp) OVER w AS imp, sum(inc_clk) OVER w AS clk FROM p_in
        WINDOW w AS (PARTITION BY display_ms, product_id ORDER BY window_start
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) v
  JOIN p_first f ON v.display_ms IS NOT DISTINCT FROM f.display_ms AND v.product_id IS NOT DISTINCT FROM f.product_id
  WHERE epoch_ms(v.window_start) + 10010 <= (SELECT max(epoch_ms(update_ts)) FROM s1)
)""",
    """s_in AS (
  SELECT display_ms, seller_id, window_start, sum(impression_count) AS inc_imp, sum(click_count) AS inc_clk,
    max(update_ts) AS update_ts
  FROM p_pub GROUP BY display_ms, seller_id, window_start
)""",
    """s_pub AS (
  SELECT display_ms, seller_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
    CAST(imp AS BIGINT) AS impression_count, CAST(clk AS BIGINT) AS click_count
  FROM (SELECT *, sum(inc_imp) OVER w AS imp, sum(inc_clk) OVER w AS clk FROM s_in
        WINDOW w AS (PARTITION BY display_ms, seller_id ORDER BY window_start
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WHERE epoch_ms(window_start) + 10010 <= (SELECT max(epoch_ms(update_ts)) FROM p_pub)
)""",
]

LITERAL_PRODUCT_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + _STAGES,
    "SELECT display_ms, product_id, seller_id, window_start, window_end, impression_count, click_count FROM p_pub",
)

LITERAL_SELLER_SNAPSHOTS_SQL = with_ctes(
    RANKED_CTES + _STAGES,
    "SELECT display_ms, seller_id, window_start, window_end, impression_count, click_count FROM s_pub",
)

LITERAL_ALERTS_SQL = with_ctes(
    RANKED_CTES + _STAGES,
    """SELECT display_ms, seller_id, window_start, window_end, impression_count, click_count,
  CAST(epoch_ms(display_ms) AS DATE) AS display_date,
  'SellerAggregationDto(displayDate=' || strftime(CAST(epoch_ms(display_ms) AS DATE), '%Y-%m-%d') || ', sellerId='
    || seller_id::VARCHAR || ', impressionCount=' || impression_count::VARCHAR || ', clickCount='
    || click_count::VARCHAR || ')' AS message
FROM s_pub WHERE impression_count > 10""",
)

LITERAL_SELLER_DRIFT_SQL = with_ctes(
    RANKED_CTES
    + _STAGES
    + [
        """lit AS (
  SELECT CAST(epoch_ms(display_ms) AS DATE) AS display_date, seller_id,
    sum(l.i) AS literal_impressions, sum(l.c) AS literal_clicks
  FROM (SELECT display_ms, seller_id, arg_max({'i': impression_count, 'c': click_count}, window_start) AS l
        FROM s_pub GROUP BY display_ms, seller_id)
  GROUP BY ALL
)""",
        """ex AS (
  SELECT display_date, seller_id, sum(impression_count) AS exact_impressions, sum(click_count) AS exact_clicks
  FROM ranked GROUP BY ALL
)""",
    ],
    """SELECT coalesce(ex.display_date, lit.display_date) AS display_date, coalesce(ex.seller_id, lit.seller_id) AS seller_id,
  CAST(coalesce(exact_impressions, 0) AS BIGINT) AS exact_impressions, CAST(coalesce(exact_clicks, 0) AS BIGINT) AS exact_clicks,
  CAST(coalesce(literal_impressions, 0) AS BIGINT) AS literal_impressions,
  CAST(coalesce(literal_clicks, 0) AS BIGINT) AS literal_clicks,
  CAST(coalesce(literal_impressions, 0) - coalesce(exact_impressions, 0) AS BIGINT) AS impression_gap
FROM ex FULL OUTER JOIN lit ON ex.display_date = lit.display_date AND ex.seller_id = lit.seller_id""",
)
