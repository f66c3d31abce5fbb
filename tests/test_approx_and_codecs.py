"""Approximate queries within their stated tolerances, and exact JSON round trips."""

import math

from compare import canon, duck, sorted_rows
from vitrine.plans import reports, reports_sql, stages
from vitrine.plans.counting import channel_totals, decode_click_records, decode_impression_records
from vitrine.sources.decode import decode_events, decode_stage_records


def exact_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def test_distinct_products_within_ten_percent(spark, sf01):
    exact = {(r["display_date"], r["seller_id"]): r["est_products"]
             for r in exact_rows(duck(sf01), reports_sql.EXACT_DISTINCT_PRODUCTS_SQL)}
    got = {(r.display_date, r.seller_id): r.est_products
           for r in reports.approx_distinct_products_per_seller(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


def test_distinct_events_within_five_percent(spark, sf01):
    exact = {(r["display_date"], r["kind"]): (r["records"], r["est_events"])
             for r in exact_rows(duck(sf01), reports_sql.EXACT_DISTINCT_EVENTS_SQL)}
    got = {(r.display_date, r.kind): (r.records, r.est_events)
           for r in reports.approx_distinct_events_per_day(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, (records, n) in exact.items():
        assert got[k][0] == records
        assert abs(got[k][1] - n) <= 0.05 * n


def test_hot_products_bounds(spark, sf01):
    shares = exact_rows(duck(sf01), reports_sql.EXACT_PRODUCT_SHARES_SQL)
    got = {(r.display_date, r.product_id): (r.est_impressions, r.day_impressions)
           for r in reports.approx_hot_products(spark, sf01).collect()}
    for r in shares:
        key, c, n = (r["display_date"], r["product_id"]), r["c"], r["n"]
        if c >= 0.01 * n:
            assert key in got
        if c < 0.008 * n:
            assert key not in got
        if key in got:
            assert abs(got[key][0] - c) <= 0.002 * n and got[key][1] == n


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    from vitrine.plans.counting import seller_totals

    per_day = {}
    for r in seller_totals(spark, sf01).collect():
        per_day.setdefault(r.display_date, []).append(r.impression_count)
    for r in reports.approx_seller_impression_quantiles(spark, sf01).collect():
        values = sorted(per_day[r.display_date])
        n = len(values)
        assert r.sellers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_encoded_totals_decode_to_the_same_rows(spark, sf001):
    totals = channel_totals(spark, sf001)
    enc = stages.encode_totals(spark, sf001)
    assert enc.count() == totals.count()
    back = decode_stage_records(
        enc.selectExpr("'aggregation-topic' AS topic", "0L AS kafka_offset", "CAST(NULL AS TIMESTAMP) AS record_ts",
                       "key AS record_key", "value AS payload")
    )
    assert back.where("aggregation_id <> record_key").count() == 0
    cols = ["display_date", "seller_id", "product_id", "channel", "impression_count", "click_count"]
    want = sorted_rows(tuple(canon(r[c]) for c in cols) for r in totals.collect())
    got = sorted_rows(tuple(canon(r[c]) for c in cols) for r in back.collect())
    assert got == want


def test_replayed_events_decode_to_the_same_events(spark, sf001):
    replay = stages.replay_events(spark, sf001)
    assert replay.where("key IS NOT NULL").count() == 0
    cols = ["kafka_offset", "event_id", "display_date", "channel", "items", "event_ts"]
    for kind, topic, decoded in (("impression", "impression-topic", decode_impression_records),
                                 ("click", "click-topic", decode_click_records)):
        sent = replay.where(f"topic = '{topic}'").selectExpr(
            "source_offset AS kafka_offset", "CAST(NULL AS TIMESTAMP) AS record_ts", "key AS record_key",
            "value AS payload")
        back = decode_events(sent, kind)
        want = sorted_rows(tuple(canon(r[c]) for c in cols) for r in decoded(spark, sf001).collect())
        got = sorted_rows(tuple(canon(r[c]) for c in cols) for r in back.collect())
        assert got == want


def test_late_row_lag_counts_every_late_row(spark, sf001):
    from vitrine.plans import windows

    late = windows.late_updates(spark, sf001)
    lags = {}
    for r in late.collect():
        lag = round((r.stream_time - r.record_ts).total_seconds() * 1000)
        lags.setdefault(r.kafka_offset is not None, []).append(lag)
    got = windows.late_row_lag(spark, sf001).collect()
    assert sum(r.late_rows for r in got) == late.count()
    if late.count():
        assert max(r.max_lag_ms for r in got) == max(lags[True])
        assert all(r.p50_lag_ms <= r.p90_lag_ms <= r.p99_lag_ms <= r.max_lag_ms for r in got)
