"""DuckDB reference SQL for the queries of :mod:`vitrine.plans.repairs`."""

from __future__ import annotations

from vitrine.plans.counting_sql import QUARANTINE_SQL
from vitrine.plans.sql_base import EVENT_CTES, with_ctes

REPAIRED_ITEMS_SQL = with_ctes(
    EVENT_CTES + [f"""found AS (
  SELECT q.kind, q.kafka_offset, q.item_pos, q.reason, e.channel,
    coalesce(e.display_date, CAST(timezone('Europe/Istanbul', timezone('UTC', e.event_ts)) AS DATE)) AS display_date,
    e.items[q.item_pos + 1].seller_id AS seller_id, e.items[q.item_pos + 1].product_id AS product_id
  FROM ({QUARANTINE_SQL}) q LEFT JOIN events e ON e.kind = q.kind AND e.kafka_offset = q.kafka_offset
)"""],
    """SELECT *, CASE WHEN reason <> 'missing_display_date' OR display_date IS NULL THEN reason
  WHEN seller_id IS NULL THEN 'missing_seller_id' WHEN product_id IS NULL THEN 'missing_product_id' END AS remaining_reason
FROM found""",
)
