"""Streaming jobs equal the batch queries, one record per micro-batch and across a restart."""

import os
import time

import pytest

from compare import canon
from topics import DAY, event, ts, write_topics
from vitrine.params import DEFAULT
from vitrine.plans import counting, windows
from vitrine.sources import decode
from vitrine.sources.records import RECORD_SCHEMA
from vitrine.streaming import jobs
from vitrine.streaming.topology import FLAT_SCHEMA, LOG_SCHEMA, SnapshotTopology

# Made-up arrivals: a late-data case on one seller's products plus clicks.
IMPRESSIONS = [
    (0, 1000, [(1, 10)]), (1, 10009, [(1, 11)]), (2, 9000, [(1, 10)]), (3, 10010, [(1, 11)]),
    (4, 9500, [(1, 10)]), (5, 9600, [(1, 12)]), (6, 2000, [(1, 11)]), (7, 12000, [(1, 10), (2, 20)]),
    (8, 20010, [(1, 13)]), (9, 31000, [(2, 20)]), (10, 45000, [(1, 10)]),
]
CLICKS = [(0, 9990, [(1, 10)]), (1, 15000, [(2, 20), (3, 30)]), (2, 44000, [(1, 11)])]


def land(spark, folder, rows):
    """One file per record, written in offset order."""
    for offset, t, items in rows:
        spark.createDataFrame([(offset, ts(DAY + t), None, event(items))], RECORD_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
        time.sleep(0.02)


def rows_of(df, cols):
    return sorted(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_topology_equals_batch_across_restart(spark, scratch):
    tables = write_topics(
        spark,
        os.path.join(scratch, "tables"),
        impressions=[(o, DAY + t, event(i)) for o, t, i in IMPRESSIONS],
        clicks=[(o, DAY + t, event(i)) for o, t, i in CLICKS],
    )
    imp, clk = os.path.join(scratch, "imp"), os.path.join(scratch, "clk")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(spark, imp, IMPRESSIONS[:5])
    land(spark, clk, CLICKS[:1])
    jobs.topology_job(spark, imp, clk, out, ckpt)
    land(spark, imp, IMPRESSIONS[5:])
    land(spark, clk, CLICKS[1:])
    topo = jobs.topology_job(spark, imp, clk, out, ckpt)
    topo.finish()

    snap_cols = ["display_date", "seller_id", "window_start", "window_end", "impression_count", "click_count"]
    assert rows_of(topo.read_output("seller"), snap_cols) == rows_of(windows.seller_snapshots(spark, tables), snap_cols)
    ch_cols = ["display_date", "seller_id", "product_id", "channel", "window_start", "impression_count", "click_count"]
    assert rows_of(topo.read_output("channel"), ch_cols) == rows_of(windows.channel_snapshots(spark, tables), ch_cols)
    pr_cols = ["display_date", "product_id", "seller_id", "window_start", "impression_count", "click_count"]
    assert rows_of(topo.read_output("product"), pr_cols) == rows_of(windows.product_snapshots(spark, tables), pr_cols)
    flat_cols = ["kind", "kafka_offset", "item_pos", "arrival_rank"]
    assert rows_of(topo.read_output("flattened"), flat_cols) == rows_of(counting.flattened_events(spark, tables), flat_cols)
    late = topo.read_output("late_counts").groupBy("display_date", "kind").sum("rows", "late_rows")
    want = {(r.display_date, r.kind): (r.rows, r.late_rows) for r in windows.late_event_counts(spark, tables).collect()}
    assert {(r.display_date, r.kind): (r["sum(rows)"], r["sum(late_rows)"]) for r in late.collect()} == want


def test_live_totals_equal_batch_totals(spark, scratch):
    tables = write_topics(
        spark,
        os.path.join(scratch, "tables"),
        impressions=[(o, DAY + t, event(i)) for o, t, i in IMPRESSIONS],
        clicks=[(o, DAY + t, event(i)) for o, t, i in CLICKS],
    )
    imp, clk = os.path.join(scratch, "imp"), os.path.join(scratch, "clk")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(spark, imp, IMPRESSIONS[:6])
    land(spark, clk, CLICKS[:2])
    jobs.live_channel_totals_job(spark, imp, clk, out, ckpt)
    land(spark, imp, IMPRESSIONS[6:])
    land(spark, clk, CLICKS[2:])
    jobs.live_channel_totals_job(spark, imp, clk, out, ckpt)
    cols = ["display_date", "seller_id", "product_id", "channel", "impression_count", "click_count"]
    got = rows_of(jobs.latest_totals(spark, os.path.join(out, "changelog")), cols)
    assert got == rows_of(counting.channel_totals(spark, tables), cols)


def repeat_last_batch(checkpoint):
    """Remove the commit marker of a stream's last micro-batch, as if it had stopped just before writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def test_upstream_repeats_are_counted_once_and_ended_jobs_stay_ended(spark, scratch):
    tables = write_topics(spark, os.path.join(scratch, "tables"), impressions=[(o, DAY + t, event(i)) for o, t, i in IMPRESSIONS])
    imp, out, ckpt = (os.path.join(scratch, name) for name in ("imp", "out", "ckpt"))
    spark.read.parquet(os.path.join(tables, "impression_records.parquet")).write.parquet(imp)

    def flatten_and_publish():
        jobs.flatten_topic_job(spark, jobs.topic_stream(spark, imp, "impression").drop("kind"), "impression", out, f"{ckpt}/flat")
        return jobs.snapshots_from_stage_job(spark, f"{out}/flattened", f"{out}/stages", f"{ckpt}/snap", ("seller",))

    flatten_and_publish()
    repeat_last_batch(f"{ckpt}/flat")
    topo = flatten_and_publish()
    topo.finish()
    cols = ["display_date", "seller_id", "window_start", "window_end", "impression_count", "click_count"]
    assert rows_of(topo.read_output("seller"), cols) == rows_of(windows.seller_snapshots(spark, tables), cols)
    with pytest.raises(RuntimeError, match="finish"):
        topo.process(spark.createDataFrame([], FLAT_SCHEMA), 9)


def test_one_large_file_is_decoded_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the few rows of this test
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = [(o, ts(DAY + t), None, event(items)) for o, t, items in IMPRESSIONS]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/imp")
        jobs.flatten_topic_job(spark, f"{scratch}/imp", "impression", f"{scratch}/out", f"{scratch}/ckpt")
    finally:
        spark.conf.set(setting, before)
    flattened = spark.read.parquet(f"{scratch}/out/flattened")
    assert flattened.count() == sum(len(items) for _, _, items in IMPRESSIONS)
    assert len(flattened.inputFiles()) > 1


def test_a_finished_batch_that_runs_again_is_passed_over(spark, scratch):
    rows = [("impression", o, 0, ts(DAY + t), ts(DAY).date(), 1, 10, "WEB", 1, 0) for o, t, _ in IMPRESSIONS]
    given = []
    topo = SnapshotTopology(spark, f"{scratch}/out", f"{scratch}/state", ("seller",), sink=lambda stage, df, batch_id: given.append((stage, batch_id)))
    for _ in range(2):
        topo.process(spark.createDataFrame(rows, FLAT_SCHEMA), 0)
    assert given == [("flattened", 0)]


def test_idle_topic_does_not_hold_rows_back(spark, scratch):
    rows = [("impression", o, 0, ts(DAY + t), ts(DAY).date(), 1, 10, "WEB", 1, 0) for o, t, _ in IMPRESSIONS]
    topo = SnapshotTopology(spark, f"{scratch}/out", f"{scratch}/state", ("seller",), DEFAULT.with_(idle_ms=1_000))
    topo.process(spark.createDataFrame(rows, FLAT_SCHEMA), 0)
    topo.publish()
    assert topo.read_output("flattened").count() == len(rows) - 1
    assert topo.read_output("alerts").count() == 0


def test_rows_wait_for_every_partition_and_their_order_ignores_interleaving(spark, scratch):
    # Made-up rows: two impression partitions and one click partition, read in two different interleavings.
    def row(kind, partition, offset, t):
        return (kind, offset, 0, ts(DAY + t), ts(DAY).date(), 1, 10, "WEB", int(kind == "impression"), int(kind == "click"), partition)

    a = [row("impression", 0, 0, 5_000), row("impression", 0, 1, 30_000)]
    b = [row("impression", 1, 0, 4_000), row("impression", 1, 1, 5_000)]
    c = [row("click", 0, 0, 5_000), row("click", 0, 1, 40_000)]
    orders = []
    for name, batches in {"first": [a, b + c], "second": [c + b[:1], b[1:] + a]}.items():
        topo = SnapshotTopology(spark, f"{scratch}/{name}/out", f"{scratch}/{name}/state", ("seller",), impression_partitions=2)
        topo.process(spark.createDataFrame(batches[0], LOG_SCHEMA), 0)
        assert topo.read_output("flattened").count() == 0
        topo.process(spark.createDataFrame(batches[1], LOG_SCHEMA), 1)
        assert topo.read_output("flattened").count() == 3
        topo.finish()
        orders.append(rows_of(topo.read_output("flattened"), ["arrival_rank", "kind", "kafka_partition", "kafka_offset"]))
    assert orders[0] == orders[1] and len(orders[0]) == 6
    with pytest.raises(RuntimeError, match="not told of"):
        other = SnapshotTopology(spark, f"{scratch}/other/out", f"{scratch}/other/state", ("seller",))
        other.process(spark.createDataFrame(b, LOG_SCHEMA), 0)


def test_a_micro_batch_is_decoded_once_for_rows_and_quarantine(spark, scratch, monkeypatch):
    decoded = []
    parse = decode.with_object
    monkeypatch.setattr(decode, "with_object", lambda *a, **kw: decoded.append(a) or parse(*a, **kw))
    # Payloads made up for this test: one that counts, one that is cut off and one whose second item has no seller.
    records = [(0, ts(DAY), None, event([(1, 10)])), (1, ts(DAY), None, "{"), (2, ts(DAY), None, event([(1, 11), (None, 12)]))]
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.parquet(topic)
    jobs.flatten_topic_job(spark, topic, "impression", out, os.path.join(scratch, "ckpt"))
    assert len(decoded) == 1
    assert rows_of(spark.read.parquet(f"{out}/flattened"), ["kafka_offset", "product_id"]) == [(0, 10), (2, 11)]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.kafka_offset, r.reason, r.payload) for r in bad) == [(1, "malformed_json", "{"), (2, "missing_seller_id", records[2][3])]
