"""Traffic shifts, companions, the field inventory and quarantine repair against SQL and small made-up rows."""

import datetime as dt
import json

import pytest

from compare import assert_same_rows, canon, duck, sorted_rows
from topics import DAY, event, ts, write_topics
from vitrine.plans import audit, counting, repairs, repairs_sql, trends, trends_sql
from vitrine.plans.backfill import CHANNEL_TOTALS_SCHEMA
from vitrine.sources.fields import field_inventory, fields_of
from vitrine.sources.tables import merged_totals

CASES = [
    (trends.seller_traffic_shifts, trends_sql.TRAFFIC_SHIFTS_SQL),
    (trends.products_shown_together, trends_sql.COMPANIONS_SQL),
    (repairs.repair_quarantined_items, repairs_sql.REPAIRED_ITEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_shifts_need_a_full_week_and_pass_both_limits(spark):
    first = dt.date(2024, 3, 1)
    rows = [(first + dt.timedelta(days=d), s, 100) for d in range(7) for s in (1, 2, 3)]
    last = first + dt.timedelta(days=7)
    rows += [(last, 1, 201), (last, 2, 60), (last, 4, 39)]  # seller 3 shows nothing, seller 4 is new: 100 expected of each old one
    rows += [(last + dt.timedelta(days=9), 1, 500)]  # after a gap: not judged
    totals = spark.createDataFrame(rows, "display_date date, seller_id long, impression_count long")
    got = {r.seller_id: (r.display_date, r.impression_count, r.expected_impressions, r["shift"]) for r in trends.traffic_shifts(totals).collect()}
    assert got == {1: (last, 201, 100.0, "surge"), 2: (last, 60, 100.0, "none"), 3: (last, 0, 100.0, "drop"), 4: (last, 39, 0.0, "surge")}


def test_companions_are_counted_once_an_event(spark):
    items = [[1, 2], [1, 2, 2], [1, None], None, [], [3]]
    rows = [(None if i is None else [(9, p) for p in i],) for i in items]
    got = trends.companions(spark.createDataFrame(rows, "items array<struct<seller_id: long, product_id: long>>")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 1, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)]


def test_fields_at_any_depth(spark, sf001):
    deep = '{"a": {"b": [[1, "x"], {"": null}]}, "A ": true, "a.b": 2, "a": {"c": [[{"d": 1.5}]]}}'
    assert fields_of(deep) == {
        ("A ", "boolean"), ("a.b", "number"), ("a", "object"), ("a.c", "array"), ("a.c[]", "array"), ("a.c[][]", "object"), ("a.c[][].d", "number"),
    }
    for text in (None, "", "[1]", "7", '{"a": 1', '{"a": NaN}', '{} {}', "[" * 100_000):
        assert fields_of(text) == set()
    # Made-up records: one field with two types, and one that is declared.
    rows = [("click", 4, '{"eventId": "x", "n": 1}'), ("click", 2, '{"eventId": "y", "n": "1"}'), ("click", 9, "{"), ("click", 7, '{"n": 3}')]
    got = field_inventory(spark.createDataFrame(rows, "kind string, kafka_offset long, payload string").repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("click", "eventId", "string", True, 2, 2, 4), ("click", "n", "number", False, 2, 4, 7), ("click", "n", "string", False, 1, 2, 2),
    ]
    want = {}
    for kind in ("impression", "click"):
        for offset, payload in duck(sf001).sql(f"SELECT kafka_offset, payload FROM {kind}_records").fetchall():
            try:
                names = json.loads(payload or "").keys()
            except (ValueError, AttributeError):
                continue
            for name in names:
                want.setdefault((kind, name), []).append(offset)
    top = [r for r in audit.event_field_inventory(spark, sf001).collect() if "[" not in r.field and "." not in r.field]
    counts = {}
    for r in top:
        counts[r.kind, r.field] = counts.get((r.kind, r.field), 0) + r.records
    assert counts == {k: len(v) for k, v in want.items()}


def test_repaired_items_count_once(spark, scratch):
    at = DAY + 22 * 3_600_000  # 01:00 on the next day in Istanbul
    tables = write_topics(
        spark, f"{scratch}/tables",
        impressions=[(0, DAY, event([(1, 10), (None, 11)], display=None, timestamp=at)), (1, DAY, event([(1, 10)])), (2, DAY, event([(1, 10)], display=None)), (3, DAY, "{")],
        clicks=[(0, DAY, event([(1, 10)], display=None, timestamp=at))],
    )
    next_day = (ts(DAY) + dt.timedelta(days=1)).date()
    for _ in range(2):
        rows = repairs.repair_quarantined_items(spark, tables, f"{scratch}/out")
        assert sorted_rows([(r.kind, r.kafka_offset, r.item_pos, r.remaining_reason, r.display_date) for r in rows.collect()]) == sorted_rows([
            ("impression", 0, 0, None, next_day), ("impression", 0, 1, "missing_seller_id", next_day),
            ("impression", 2, 0, "missing_display_date", None), ("impression", 3, None, "malformed_json", None), ("click", 0, 0, None, next_day),
        ])
        totals = merged_totals(spark, f"{scratch}/out/totals", CHANNEL_TOTALS_SCHEMA).collect()
        was = [tuple(map(canon, r)) for r in counting.channel_totals(spark, tables).collect()]
        assert sorted_rows([tuple(map(canon, r)) for r in totals]) == sorted_rows(was + [tuple(map(canon, (next_day, 1, 10, "WEB", 1, 1)))])
        left = spark.read.parquet(f"{scratch}/out/quarantine")
        assert sorted(r.reason for r in left.collect()) == ["malformed_json", "missing_display_date", "missing_seller_id"]
