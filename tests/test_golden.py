"""Hand-derived cases of the counting rules, in exact and literal semantics."""

import datetime as dt

from topics import DAY, event, write_topics
from vitrine.plans import audit, counting, literal, windows

WEB = "WEB"


def ms(t):
    return round((t.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds() * 1000) - DAY


def day(d=0):
    return dt.date(2024, 1, 1) + dt.timedelta(days=d)


def test_item_attribution(spark, scratch):
    folder = write_topics(
        spark,
        scratch,
        impressions=[(0, DAY + 1000, event([(250, 2000), (251, 2001)])), (1, DAY + 2000, event([(250, 2000)]))],
        clicks=[(0, DAY + 3000, event([(250, 2000), (251, 2001)]))],
    )
    totals = {(r.seller_id, r.product_id): (r.impression_count, r.click_count)
              for r in counting.channel_totals(spark, folder).collect()}
    assert totals == {(250, 2000): (2, 1), (251, 2001): (1, 0)}
    lit = {r.aggregation_id: (r.seller_id, r.product_id, r.impression_count, r.click_count)
           for r in literal.literal_channel_totals(spark, folder).collect()}
    assert lit == {
        f"{DAY}2502000WEB": (251, 2001, 2, 1),
        f"{DAY}2512001WEB": (251, 2001, 1, 0),
    }


def test_cascade_and_alert(spark, scratch):
    folder = write_topics(spark, scratch, impressions=[(i, DAY + 1000 + 10_000 * i, event([(250, 2000)])) for i in range(7)])
    exact = sorted((ms(r.window_end), r.impression_count) for r in windows.seller_snapshots(spark, folder).collect())
    assert exact == [(10_000 * k, k) for k in range(1, 7)]
    channel = sorted((ms(r.window_end), r.impression_count) for r in windows.channel_snapshots(spark, folder).collect())
    assert channel == exact
    product = sorted((ms(r.window_end), r.impression_count)
                     for r in literal.literal_product_snapshots(spark, folder).collect())
    assert product == [(10_000, 1), (20_000, 3), (30_000, 6), (40_000, 10), (50_000, 15)]
    seller = sorted((ms(r.window_end), r.impression_count)
                    for r in literal.literal_seller_snapshots(spark, folder).collect())
    assert seller == [(10_000, 1), (20_000, 4), (30_000, 10), (40_000, 20)]
    alerts = literal.literal_alerts(spark, folder).collect()
    assert [(ms(a.window_end), a.impression_count) for a in alerts] == [(40_000, 20)]
    assert alerts[0].message == "SellerAggregationDto(displayDate=2024-01-01, sellerId=250, impressionCount=20, clickCount=0)"
    assert [r.impression_count for r in windows.snapshot_alerts(spark, folder).collect()] == []


def test_late_rows_count_but_do_not_publish(spark, scratch):
    keys = {"A": (1, 10), "B": (1, 11), "C": (1, 12), "Z": (1, 13)}
    rows = [("A", 1000), ("B", 10009), ("A", 9000), ("B", 10010), ("A", 9500), ("C", 9600), ("B", 2000),
            ("A", 12000), ("Z", 20010)]
    folder = write_topics(
        spark, scratch, impressions=[(i, DAY + t, event([keys[k]])) for i, (k, t) in enumerate(rows)]
    )
    names = {v[1]: k for k, v in keys.items()}
    snaps = sorted((names[r.product_id], ms(r.window_start), r.impression_count)
                   for r in windows.channel_snapshots(spark, folder).collect())
    assert snaps == [("A", 0, 2), ("A", 10_000, 4), ("B", 10_000, 3)]
    late = sorted(r.kafka_offset for r in windows.late_updates(spark, folder).collect())
    assert late == [4, 5]
    tail = sorted((names.get(r.seller_id, r.seller_id), ms(r.window_start), r.impression_count, r.open)
                  for r in windows.seller_snapshots_with_tail(spark, folder).collect())
    # One seller holds every key: its total grows with every row, late ones included.
    assert tail[-1] == (1, 20_000, 9, True)


def test_edge_cases(spark, scratch):
    imps = [
        (0, DAY + 1, event(None)),
        (1, DAY + 2, event([])),
        (2, DAY + 3, json_without_data()),
        (3, DAY + 4, event([(5, 6), (5, 6)])),
        (4, DAY + 5, event([(7, 8)])),
        (5, DAY + 6, event([(7, 8)])),
        (6, DAY + 7, event([(1, 23)])),
        (7, DAY + 8, event([(12, 3)])),
        (8, DAY + 9, event([(250, 2000)], channel=None)),
        (9, DAY + 10, event([(250, 2000)], channel="null")),
        (10, DAY + 11, event([(None, 9)])),
        (11, DAY + 12, event([(9, 9)], x=1)),
        (12, DAY + 13, "{oops"),
        (13, DAY + 14, None),
        (14, DAY + 15, event([(30, 31)], display=None)),
        (15, DAY + 16, event([(30, 32)], display="2024-01-01")),
        (16, DAY + 17, event([(30, 33)], display=str(DAY))),
    ]
    clicks = [(0, DAY + 20, event([(40, 41), (None, 42)]))]
    folder = write_topics(spark, scratch, impressions=imps, clicks=clicks)
    totals = {(r.seller_id, r.product_id, r.channel): (r.impression_count, r.click_count)
              for r in counting.channel_totals(spark, folder).collect()}
    assert totals[(5, 6, WEB)] == (2, 0)
    assert totals[(7, 8, WEB)] == (2, 0)
    assert totals[(1, 23, WEB)] == (1, 0) and totals[(12, 3, WEB)] == (1, 0)
    assert totals[(250, 2000, None)] == (1, 0) and totals[(250, 2000, "null")] == (1, 0)
    assert totals[(40, 41, WEB)] == (0, 1)
    assert totals[(9, 9, WEB)] == (1, 0)
    assert (30, 31, WEB) not in totals
    assert totals[(30, 32, WEB)] == (1, 0) and totals[(30, 33, WEB)] == (1, 0)
    bad = {(r.kind, r.kafka_offset, r.item_pos, r.reason) for r in counting.invalid_events(spark, folder).collect()}
    assert bad == {
        ("impression", 10, 0, "missing_seller_id"),
        ("impression", 12, None, "malformed_json"),
        ("impression", 13, None, "null_payload"),
        ("impression", 14, 0, "missing_display_date"),
    }
    collisions = {(r.seller_id, r.product_id, r.channel) for r in audit.aggregation_id_collisions(spark, folder).collect()}
    assert {(1, 23, WEB), (12, 3, WEB), (250, 2000, None), (250, 2000, "null")} <= collisions
    lone = {(r.seller_id, r.product_id) for r in audit.lone_clicks(spark, folder).collect()}
    assert lone == {(40, 41)}
    ignored = counting_ignored(spark, folder)
    assert ignored == (1, 1, 1, 1)


def json_without_data():
    return '{"eventId": null, "displayDate": %d, "channel": "WEB"}' % DAY


def counting_ignored(spark, folder):
    from vitrine.plans import reports

    r = reports.ignored_click_items(spark, folder).collect()[0]
    return r.clicks, r.multi_item_clicks, r.ignored_items, r.ignored_with_null_ids


def test_shared_product_and_first_seen(spark, scratch):
    folder = write_topics(
        spark, scratch, impressions=[(0, DAY + 1, event([(250, 2000)])), (1, DAY + 2, event([(251, 2000)]))]
    )
    products = [(r.product_id, r.seller_id, r.impression_count) for r in counting.product_totals(spark, folder).collect()]
    assert products == [(2000, 250, 2)]
    exact = sorted((r.seller_id, r.impression_count) for r in counting.seller_totals(spark, folder).collect())
    assert exact == [(250, 1), (251, 1)]
    first_seen = [(r.seller_id, r.impression_count) for r in counting.seller_totals_first_seen(spark, folder).collect()]
    assert first_seen == [(250, 2)]


def test_threshold_and_windows(spark, scratch):
    imps = [(i, DAY + 100 + i, event([(1, 100 + i)])) for i in range(11)]
    folder = write_topics(spark, scratch, impressions=imps, clicks=[(0, DAY + 9999, event([(1, 100)])),
                                                                    (1, DAY + 10000, event([(1, 100)]))])
    alerts = [(r.impression_count, r.click_count) for r in counting.seller_alerts(spark, folder).collect()]
    assert alerts == [(11, 2)]
    assert counting.seller_alerts(spark, folder, threshold=11).count() == 0
    deltas = sorted((ms(r.window_start), r.click_count)
                    for r in windows.window_deltas(spark, folder).collect() if r.click_count)
    assert deltas == [(0, 1), (10_000, 1)]


def test_business_day_edges(spark, scratch):
    def at(iso):
        t = dt.datetime.fromisoformat(iso)
        return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)

    times = ["2024-01-01T20:59:59.999", "2024-01-01T21:00:00", "2015-01-01T21:30:00", "2015-07-01T21:30:00"]
    imps = [(i, at(t), event([(1, 2)], timestamp=at(t))) for i, t in enumerate(times)]
    folder = write_topics(spark, scratch, impressions=imps)
    got = sorted((r.kafka_offset, r.business_day, r.business_day_ms) for r in counting.business_day(spark, folder).collect())
    assert [g[1] for g in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2015, 1, 1), dt.date(2015, 7, 2)]
    assert got[0][2] == DAY and got[1][2] == DAY + 86_400_000
