"""Joins with tables of about one row per event: none of them may pass through the driver as a broadcast."""

import datetime as dt

from vitrine.operators.order import arrival_rows
from vitrine.plans import audit, inputs

AT = dt.datetime(2026, 6, 1, 9)
SCHEMA = "kafka_offset long, record_ts timestamp, record_key string, payload string"


def _folder(spark, scratch):
    """Made-up topics: event e1 is delivered twice, and (7, 41) and (74, 1) have the same undelimited id."""
    event = '{"eventId":"%s","displayDate":1780272000000,"channel":"WEB","data":[{"sellerId":%d,"productId":%d}],"timestamp":1780300000000}'
    shown = [event % row for row in (("e1", 7, 41), ("e1", 7, 41), ("e2", 74, 1), ("e3", 5, 5))]
    for name, payloads in (("impression_records", shown), ("click_records", shown[:1])):
        rows = [(n, AT, None, payload) for n, payload in enumerate(payloads)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_deliveries_are_not_broadcast(spark, scratch):
    out = audit.dedup_channel_totals(spark, _folder(spark, scratch))
    assert "Broadcast" not in _plan(out)
    assert sorted((r.seller_id, r.product_id, r.impression_count, r.click_count) for r in out.collect()) == [(5, 5, 1, 0), (7, 41, 1, 1), (74, 1, 1, 0)]
    assert "Broadcast" not in _plan(out)


def test_shared_ids_are_not_broadcast(spark, scratch):
    out = audit.aggregation_id_collisions(spark, _folder(spark, scratch))
    assert "Broadcast" not in _plan(out)
    assert sorted((r.seller_id, r.product_id, r.keys_sharing, r.impression_count) for r in out.collect()) == [(7, 41, 2, 2), (74, 1, 2, 1)]
    assert "Broadcast" not in _plan(out)


def test_clock_runs_are_not_broadcast(spark, scratch):
    out = arrival_rows(inputs.events(spark, _folder(spark, scratch)))
    assert "Broadcast" not in _plan(out)
    assert sorted(r.arrival_rank for r in out.collect()) == [1, 2, 3, 4, 5]
    assert "Broadcast" not in _plan(out)
