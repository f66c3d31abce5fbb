"""Build small topic tables for tests.

Payloads here are made up for the tests: they mimic the event producer's JSON
shape with hand-picked sellers, products and times.
"""

from __future__ import annotations

import datetime as dt
import json
import os

DAY = 1704067200000  # 2024-01-01T00:00:00Z in epoch ms


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def event(items, channel="WEB", display=DAY, event_id=None, timestamp=None, **extra) -> str:
    body = {
        "eventId": event_id,
        "displayDate": display,
        "channel": channel,
        "data": None if items is None else [{"sellerId": s, "productId": p} for s, p in items],
        "timestamp": timestamp,
    }
    body.update(extra)
    return json.dumps(body)


def write_topics(spark, folder: str, impressions=(), clicks=()) -> str:
    """Write impression_records and click_records tables; rows are (offset, record ms, payload)."""
    from vitrine.sources.records import RECORD_SCHEMA

    os.makedirs(folder, exist_ok=True)
    for name, rows in (("impression_records", impressions), ("click_records", clicks)):
        data = [(int(o), ts(t), None, p) for o, t, p in rows]
        spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
