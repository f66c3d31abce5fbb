"""Snapshot operators against a record-at-a-time run of the rule on real rows."""

import pytest

from brute import arrival_order, as_stage_rows, snapshot_rule
from compare import duck
from vitrine.plans import literal, windows
from vitrine.plans.sql_base import FLAT_CTES, with_ctes

FLAT_SQL = with_ctes(
    FLAT_CTES,
    """SELECT kind, kafka_offset, item_pos, epoch_ms(record_ts) AS ts, display_date, display_ms, seller_id, product_id,
  channel, impression_count AS imp, click_count AS clk, items[len(items)] AS last_item FROM flat""",
)


def flat_rows(data_dir):
    con = duck(data_dir)
    rel = con.sql(FLAT_SQL)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def srt(rows):
    """Sort tuples that may hold nulls."""
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))


def ms(ts):
    import datetime as dt

    return round((ts.replace(tzinfo=None) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, arrival_order(flat_rows(data_dir))


def test_seller_snapshots_follow_the_rule(spark, case):
    data_dir, rows = case
    published, still_open = snapshot_rule(rows, lambda r: (r["display_date"], r["seller_id"]))
    want = srt((p["key"][0], p["key"][1], p["window_start"], p["imp"], p["clk"], False) for p in published)
    want_open = srt((p["key"][0], p["key"][1], p["window_start"], p["imp"], p["clk"], True) for p in still_open)
    got = srt(
        (r.display_date, r.seller_id, ms(r.window_start), r.impression_count, r.click_count, r.open)
        for r in windows.seller_snapshots_with_tail(spark, data_dir).collect()
    )
    assert got == srt(want + want_open)


def test_literal_cascade_follows_the_rule(spark, case):
    data_dir, rows = case

    def carried(r):
        if r["kind"] == "impression":
            last = r["last_item"] or {}
            return last.get("seller_id"), last.get("product_id")
        return r["seller_id"], r["product_id"]

    def agg_id(r):
        ch = "null" if r["channel"] is None else r["channel"]
        return f"{r['display_ms']}{r['seller_id']}{r['product_id']}{ch}"

    lit = [dict(r, agg=agg_id(r), carried=carried(r)) for r in rows]
    ch_pub, _ = snapshot_rule(lit, lambda r: r["agg"], tie_of=lambda k: k)
    product_in = as_stage_rows(
        ch_pub,
        lambda p: dict(display_ms=p["first"]["display_ms"], seller=p["first"]["carried"][0],
                       product=p["first"]["carried"][1]),
    )
    pr_pub, _ = snapshot_rule(
        product_in, lambda r: (r["display_ms"], r["product"]), tie_of=lambda k: f"{k[0]}{k[1]}"
    )
    seller_in = as_stage_rows(pr_pub, lambda p: dict(display_ms=p["key"][0], seller=p["first"]["seller"]))
    se_pub, _ = snapshot_rule(seller_in, lambda r: (r["display_ms"], r["seller"]), tie_of=lambda k: f"{k[0]}{k[1]}")

    want_products = srt(
        (p["key"][0], p["key"][1], p["first"]["seller"], p["window_start"], p["imp"], p["clk"]) for p in pr_pub
    )
    got_products = srt(
        (r.display_ms, r.product_id, r.seller_id, ms(r.window_start), r.impression_count, r.click_count)
        for r in literal.literal_product_snapshots(spark, data_dir).collect()
    )
    assert got_products == want_products
    want_sellers = srt((p["key"][0], p["key"][1], p["window_start"], p["imp"], p["clk"]) for p in se_pub)
    got_sellers = srt(
        (r.display_ms, r.seller_id, ms(r.window_start), r.impression_count, r.click_count)
        for r in literal.literal_seller_snapshots(spark, data_dir).collect()
    )
    assert got_sellers == want_sellers
