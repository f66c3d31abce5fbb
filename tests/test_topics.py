"""Publishing the stages, counting from the flattened topic and alert lines: results, restarts and copies."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from test_streaming import repeat_last_batch, rows_of
from topics import DAY, ts
from vitrine.plans import topics as queries
from vitrine.plans import topics_sql
from vitrine.sources.records import CLICKS, IMPRESSIONS, PUBLISHED_SCHEMA, STAGE_RECORD_SCHEMA, STAGES, read_table
from vitrine.streaming import jobs, topics

CASES = [
    (queries.publish_derived_topics, topics_sql.PUBLISHED_RECORDS_SQL),
    (queries.snapshots_from_flattened_topic, topics_sql.RECOUNTED_SNAPSHOTS_SQL),
    (queries.deliver_seller_alerts, topics_sql.ALERT_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def in_two_parts(spark, table, folder, then):
    """Hand over a table in two files, with a stop before the last micro-batch was marked as done."""
    middle = table.agg(F.expr("max(kafka_offset) div 2")).first()[0]
    for part in (F.col("kafka_offset") < middle, F.col("kafka_offset") >= middle):
        table.where(part).coalesce(1).write.mode("append").parquet(folder)
        then()


def test_a_stopped_job_publishes_every_record_once(spark, sf001, scratch):
    clicks = f"{scratch}/clicks"
    read_table(spark, sf001, CLICKS).coalesce(1).write.parquet(clicks)
    done = []

    def publish():
        if done:
            repeat_last_batch(f"{scratch}/checkpoint/stream")
            repeat_last_batch(f"{scratch}/checkpoint/state/keyed")
        sink = topics.topic_folder(f"{scratch}/topics")
        done.append(jobs.topology_job(spark, f"{scratch}/impressions", clicks, f"{scratch}/out", f"{scratch}/checkpoint", sink=sink))

    in_two_parts(spark, read_table(spark, sf001, IMPRESSIONS), f"{scratch}/impressions", publish)
    done[-1].finish()
    records = topics.read_topic_folder(spark, f"{scratch}/topics")
    got = topics.decoded_published(records).select(queries.publish_derived_topics(spark, sf001).columns)
    assert_same_rows(got, duck(sf001), topics_sql.PUBLISHED_RECORDS_SQL)
    assert topics.without_copies(records.unionByName(records.limit(50))).count() == records.count()


def test_a_stopped_alert_job_repeats_no_line(spark, sf001, scratch):
    def deliver():
        records = spark.readStream.schema(STAGE_RECORD_SCHEMA).parquet(f"{scratch}/stages")
        topics.deliver_alerts_job(records, f"{scratch}/log", f"{scratch}/checkpoint")
        repeat_last_batch(f"{scratch}/checkpoint")
        topics.deliver_alerts_job(records, f"{scratch}/log", f"{scratch}/checkpoint")

    in_two_parts(spark, read_table(spark, sf001, STAGES), f"{scratch}/stages", deliver)
    assert_same_rows(topics.read_alert_log(spark, f"{scratch}/log"), duck(sf001), topics_sql.ALERT_LINES_SQL)


def test_snapshots_from_records_in_several_batches(spark, scratch):
    # Made-up records: a late one, one without counts, one without a seller far ahead in time, and a broken one.
    def record(offset, t, **fields):
        body = '{"displayDate":%d,%s"productId":5,"channel":"WEB","impressionCount":%d}'
        seller = "" if fields.get("no_seller") else '"sellerId":1,'
        return ("flattened-event-topic", offset, ts(DAY + t), "k", fields.get("raw", body % (DAY, seller, fields.get("n", 1))))

    rows = [record(0, 1_000), record(1, 12_000, n=4), record(2, 900), record(3, 13_000, n=0), record(4, 90_000, no_seller=True),
            record(5, 15_000, raw="{"), record(6, 25_000)]
    want = None
    for name, sizes in {"one": [7], "many": [1, 1, 2, 3]}.items():
        root, start = os.path.join(scratch, name), 0
        for size in sizes:
            part = spark.createDataFrame(rows[start : start + size], STAGE_RECORD_SCHEMA)
            part.coalesce(1).write.mode("append").parquet(f"{root}/in")
            stream = spark.readStream.schema(STAGE_RECORD_SCHEMA).parquet(f"{root}/in")
            topo = topics.snapshots_from_topic_job(spark, stream, f"{root}/out", f"{root}/checkpoint", ("seller",))
            start += size
        got = rows_of(topo.read_output("seller"), ["window_start", "impression_count"])
        assert [n for _, n in got] == [1, 6]
        assert want in (None, got)
        want = got
        reasons = rows_of(topo.read_output("quarantine"), ["kafka_offset", "reason"])
        assert reasons == [(4, "missing_seller_id"), (5, "malformed_json")]


def test_kafka_rows_keep_position_and_time(spark):
    # Made-up Kafka rows in the shape of Spark's source with headers.
    headers = [("position", b"7"), ("record-time", str(DAY).encode())]
    rows = spark.createDataFrame(
        [("aggregation-topic", b"k", b"{}", headers), ("aggregation-topic", b"k", b"{}", None)],
        "topic string, key binary, value binary, headers array<struct<key: string, value: binary>>",
    )
    got = topics.from_published_kafka(rows)
    assert got.columns == PUBLISHED_SCHEMA.names
    assert [(r.position, r.record_ts) for r in got.collect()] == [(7, ts(DAY)), (None, None)]
