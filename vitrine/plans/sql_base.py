"""Shared DuckDB SQL fragments that restate the decoding and ordering rules.

The reference SQL of each query is written for DuckDB over the record tables
registered as views under their table names.  It is an independent statement
of the expected result (row-at-a-time window functions, no skew handling) that
the tests compare the Spark jobs with.  Fragments are WITH-clause bodies and
are joined by :func:`with_ctes`.
"""

from __future__ import annotations

ID = r"'-?[0-9]+'"

RAW_CTE = """raw AS (
  SELECT 'impression' AS kind, kafka_offset, timezone('UTC', record_ts) AS record_ts, record_key, payload
  FROM impression_records
  UNION ALL
  SELECT 'click' AS kind, kafka_offset, timezone('UTC', record_ts) AS record_ts, record_key, payload
  FROM click_records
)"""

PARSED_CTE = """parsed AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed_json'
         WHEN json_type(payload::JSON) <> 'OBJECT' THEN 'malformed_json' END AS status
  FROM raw
)"""

DECODED_CTE = f"""decoded AS (
  SELECT kind, kafka_offset, record_ts, record_key, payload,
    payload::JSON->>'$.eventId' AS event_id,
    CASE WHEN regexp_full_match(payload::JSON->>'$.timestamp', {ID})
         THEN epoch_ms(TRY_CAST(payload::JSON->>'$.timestamp' AS BIGINT)) END AS event_ts,
    CASE WHEN regexp_full_match(payload::JSON->>'$.displayDate', {ID})
           THEN TRY_CAST(payload::JSON->>'$.displayDate' AS BIGINT)
         WHEN regexp_full_match(payload::JSON->>'$.displayDate', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN epoch_ms(TRY_CAST(payload::JSON->>'$.displayDate' AS DATE)::TIMESTAMP) END AS display_ms,
    payload::JSON->>'$.channel' AS channel,
    CASE WHEN json_type(payload::JSON->'$.data') = 'ARRAY' THEN
      list_transform(from_json(payload::JSON->'$.data', '["JSON"]'), lambda x:
        CASE WHEN x IS NULL THEN NULL ELSE {{
          'seller_id': CASE WHEN regexp_full_match(x->>'$.sellerId', {ID}) THEN TRY_CAST(x->>'$.sellerId' AS BIGINT) END,
          'product_id': CASE WHEN regexp_full_match(x->>'$.productId', {ID}) THEN TRY_CAST(x->>'$.productId' AS BIGINT) END
        }} END)
    END AS items
  FROM parsed WHERE status IS NULL
), events AS (
  SELECT *, CAST(epoch_ms(display_ms) AS DATE) AS display_date FROM decoded
)"""

FLAT_CTE = """counted_items AS (
  SELECT e.*, t.i AS item_pos
  FROM events e, UNNEST(range(0, CASE WHEN e.items IS NULL THEN 0 WHEN e.kind = 'click' THEN least(len(e.items), 1) ELSE len(e.items) END)) AS t(i)
), flat AS (
  SELECT kind, kafka_offset, CAST(item_pos AS INTEGER) AS item_pos, record_ts, display_date, display_ms,
    items[item_pos + 1].seller_id AS seller_id, items[item_pos + 1].product_id AS product_id, channel,
    CAST(CASE WHEN kind = 'impression' THEN 1 ELSE 0 END AS BIGINT) AS impression_count,
    CAST(CASE WHEN kind = 'click' THEN 1 ELSE 0 END AS BIGINT) AS click_count,
    event_id, items
  FROM counted_items
  WHERE display_date IS NOT NULL AND items[item_pos + 1].seller_id IS NOT NULL
    AND items[item_pos + 1].product_id IS NOT NULL
)"""


def ranked_cte(log: str = "kind") -> str:
    """Rows in arrival order; ``log`` lists the columns that tell the ordered logs apart."""
    return f"""clocked AS (
  SELECT *, max(record_ts) OVER (PARTITION BY {log} ORDER BY kafka_offset, item_pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS topic_time
  FROM flat
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY topic_time, CASE WHEN kind = 'impression' THEN 0 ELSE 1 END,
                                        kafka_offset, item_pos) AS arrival_rank
  FROM clocked
), timed AS (
  SELECT *, max(record_ts) OVER (ORDER BY arrival_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS stream_time
  FROM ranked
)"""


EVENT_CTES = [RAW_CTE, PARSED_CTE, DECODED_CTE]
FLAT_CTES = EVENT_CTES + [FLAT_CTE]
RANKED_CTES = FLAT_CTES + [ranked_cte()]

# Topics with several partitions: a row's place in its topic is the pair of partition and offset.
PARTITIONED_RAW_CTE = """raw AS (
  SELECT CASE topic WHEN 'impression-topic' THEN 'impression' ELSE 'click' END AS kind,
    {'log': kafka_partition, 'pos': kafka_offset} AS kafka_offset,
    timezone('UTC', record_ts) AS record_ts, record_key, payload
  FROM partitioned_records WHERE topic IN ('impression-topic', 'click-topic')
)"""
PARTITIONED_RANKED_CTES = [PARTITIONED_RAW_CTE, *FLAT_CTES[1:], ranked_cte("kind, kafka_offset.log")]


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def snapshot_ctes(keys: list[str], window_ms: int = 10_000, grace_ms: int = 10, source: str = "timed",
                  name: str = "snap") -> list[str]:
    """CTEs ending in ``<name>``: one row per published (key, window), plus an ``open`` flag."""
    k = ", ".join(keys)
    return [
        f"""{name}_scan AS (
  SELECT *, sum(impression_count) OVER w AS run_imp, sum(click_count) OVER w AS run_clk,
            max(record_ts) OVER w AS update_ts
  FROM {source}
  WINDOW w AS (PARTITION BY {k} ORDER BY arrival_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), {name}_cand AS (
  SELECT *, epoch_ms(update_ts) - (epoch_ms(update_ts) % {window_ms}) AS ws_ms FROM {name}_scan
), {name}_pub AS (
  SELECT {k}, ws_ms, arg_max(run_imp, arrival_rank) AS impression_count,
         arg_max(run_clk, arrival_rank) AS click_count, max(arrival_rank) AS last_rank,
         arg_max(update_ts, arrival_rank) AS update_ts
  FROM {name}_cand WHERE ws_ms + {window_ms + grace_ms} > epoch_ms(stream_time)
  GROUP BY ALL
), {name} AS (
  SELECT {k}, epoch_ms(ws_ms) AS window_start, epoch_ms(ws_ms + {window_ms}) AS window_end,
         CAST(impression_count AS BIGINT) AS impression_count, CAST(click_count AS BIGINT) AS click_count,
         last_rank, update_ts,
         ws_ms + {window_ms + grace_ms} > (SELECT max(epoch_ms(stream_time)) FROM {source}) AS open
  FROM {name}_pub
)"""
    ]
