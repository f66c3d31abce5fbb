"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.corrections`."""

from __future__ import annotations

from vitrine.plans.audit_sql import STAGE_DECODE_SQL
from vitrine.plans.sql_base import EVENT_CTES, RANKED_CTES, with_ctes

REGRESSIONS_SQL = f"""WITH totals AS (
  SELECT *, max(impression_count) OVER w AS highest_impressions, max(click_count) OVER w AS highest_clicks
  FROM ({STAGE_DECODE_SQL}) WHERE stage <> 'flattened'
  WINDOW w AS (PARTITION BY topic, record_key ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, kafka_offset, stage, record_key, impression_count, click_count, highest_impressions, highest_clicks
FROM totals WHERE impression_count < highest_impressions OR click_count < highest_clicks"""


def _corrections(stage: str, key: list[str]) -> str:
    """Corrections of one stage: a full join of recounted and latest published totals on the stage's key."""
    keys = ", ".join(key)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in key if k != "channel")
    same = " AND ".join(f"r.{k} IS NOT DISTINCT FROM p.{k}" for k in key)

    def column(name: str, kind: str) -> str:
        if name in key or (stage == "product" and name == "seller_id"):
            return f"coalesce(r.{name}, p.{name}) AS {name}"
        return f"CAST(NULL AS {kind}) AS {name}"

    seller = "" if "seller_id" in key else ", arg_min(seller_id, kafka_offset) AS seller_id"
    published_seller = "" if "seller_id" in key else ", arg_max_null(seller_id, kafka_offset) AS seller_id"
    return f"""SELECT '{stage}' AS stage, coalesce(r.display_date, p.display_date) AS display_date,
  {column('seller_id', 'BIGINT')}, {column('product_id', 'BIGINT')}, {column('channel', 'VARCHAR')},
  p.i AS published_impressions, p.c AS published_clicks,
  CAST(coalesce(r.i, 0) AS BIGINT) AS impression_count, CAST(coalesce(r.c, 0) AS BIGINT) AS click_count
FROM (SELECT {keys}{seller}, sum(impression_count) AS i, sum(click_count) AS c FROM records
      WHERE stage = 'flattened' AND display_date IS NOT NULL AND seller_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY {keys}) r
FULL JOIN (SELECT {keys}{published_seller}, arg_max(impression_count, kafka_offset) AS i, arg_max(click_count, kafka_offset) AS c
      FROM records WHERE stage = '{stage}' AND {complete} GROUP BY {keys}) p ON {same}
WHERE coalesce(r.i, 0) IS DISTINCT FROM p.i OR coalesce(r.c, 0) IS DISTINCT FROM p.c"""


CORRECTIONS_SQL = f"WITH records AS ({STAGE_DECODE_SQL})\n" + "\nUNION ALL\n".join(
    [
        _corrections("channel", ["display_date", "seller_id", "product_id", "channel"]),
        _corrections("product", ["display_date", "product_id"]),
        _corrections("seller", ["display_date", "seller_id"]),
    ]
)

RESTATEMENTS_SQL = with_ctes(
    RANKED_CTES
    + ["""closing AS (
  SELECT *, stream_time < timezone('UTC', timezone('Europe/Istanbul', (display_date + 1)::TIMESTAMP)) AS in_time FROM timed
)"""],
    """SELECT display_date, seller_id,
  CAST(coalesce(sum(impression_count) FILTER (in_time), 0) AS BIGINT) AS closing_impressions,
  CAST(coalesce(sum(click_count) FILTER (in_time), 0) AS BIGINT) AS closing_clicks,
  CAST(sum(impression_count) AS BIGINT) AS final_impressions, CAST(sum(click_count) AS BIGINT) AS final_clicks
FROM closing GROUP BY ALL HAVING NOT bool_and(in_time)""",
)

CLEAN_HISTORY_SQL = with_ctes(
    EVENT_CTES
    + ["""both_sources AS (
  SELECT 'archive' AS source, kind, ingest_seq AS source_seq, event_id, timezone('UTC', event_ts) AS event_ts,
    timezone('UTC', record_ts) AS record_ts, display_date, channel, items
  FROM (SELECT * FROM event_archive QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1)
  UNION ALL
  SELECT 'live', kind, kafka_offset, event_id, event_ts, record_ts, display_date, channel, items FROM events
), named AS (
  SELECT *, upper(replace(translate(regexp_replace(channel, '^[\\s\\x{A0}]+|[\\s\\x{A0}]+$', '', 'g'), chr(304) || chr(305), 'II'), chr(775), '')) AS name
  FROM both_sources
  QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY kind, event_id ORDER BY source, source_seq) = 1
)"""],
    """SELECT source, kind, source_seq, event_id, event_ts, record_ts,
  coalesce(CAST(timezone('Europe/Istanbul', timezone('UTC', event_ts)) AS DATE), display_date) AS business_day,
  CASE WHEN name IN ('WEB', 'IOS', 'ANDROID') THEN name ELSE channel END AS channel, items
FROM named""",
)
