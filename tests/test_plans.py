"""Physical plans: no Python in the hot path, pushed-down filters and pruned scans."""

from vitrine.plans import backfill, counting, windows
from vitrine.sources.records import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for df in (counting.channel_totals(spark, sf001), windows.seller_snapshots(spark, sf001),
               counting.flattened_events(spark, sf001)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(counting.seller_totals(spark, sf001))
    assert "record_key" not in text


def test_offset_ranges_push_down(spark, sf001):
    from pyspark.sql import functions as F

    df = read_table(spark, sf001, "impression_records").where(F.col("kafka_offset") >= 100)
    assert "PushedFilters: [IsNotNull(kafka_offset), GreaterThanOrEqual(kafka_offset,100)]" in plan_text(df)


def test_hot_key_scan_is_split_into_blocks(spark, sf001):
    from vitrine.operators.order import block_of
    from vitrine.operators.scan import running
    from pyspark.sql import functions as F

    # Made-up rows: one key holds every row; blocks of 10 rows keep each window task small.
    rows = spark.range(0, 1000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
    out = running(rows, ["k"], ["seq"], block_of(F.col("seq"), 10), sums={"total": F.col("v")})
    got = {r.seq: r.total for r in out.collect()}
    assert got == {i: i + 1 for i in range(1000)}
    assert "_scan_block" in plan_text(out)


def test_archive_copies_count_once(spark, sf001):
    archive = read_table(spark, sf001, "event_archive")
    stored = backfill.stored_events(archive)
    assert stored.count() == archive.select("ingest_seq").distinct().count()


def test_frozen_clock_does_not_gather_rows_in_one_join_key(spark):
    from pyspark.sql import functions as F
    from vitrine.operators.order import with_arrival_rank
    from vitrine.params import Params

    # Made-up rows: one record far ahead has frozen the topic's clock, so all rows share its time.
    rows = spark.range(1, 1001).select(
        F.lit("impression").alias("kind"), F.lit(0).alias("kind_order"), F.col("id").alias("own_ordinal"),
        F.lit("2100-01-01").cast("timestamp").alias("topic_time"),
    )
    ranked = with_arrival_rank(rows, Params(rank_block_rows=10))
    assert {r.own_ordinal: r.arrival_rank for r in ranked.collect()} == {i: i for i in range(1, 1001)}
    joins = [line for line in plan_text(ranked).splitlines() if "Join" in line]
    assert joins and all("_piece" in line for line in joins)


def test_hot_products_come_from_one_scan_and_one_sketch_per_day(spark, sf001):
    from vitrine.plans import reports

    text = plan_text(reports.approx_hot_products(spark, sf001))
    assert text.count("FileScan") == 1 and "approx_top_k" in text and "Join" not in text


def test_empty_archive_gives_empty_totals(spark, sf001, tmp_path):
    read_table(spark, sf001, "event_archive").limit(0).write.parquet(str(tmp_path / "event_archive.parquet"))
    assert backfill.archive_backfill(spark, str(tmp_path)).count() == 0


def test_kafka_rows_keep_their_partition(spark):
    from vitrine.sources.records import PARTITIONED_RECORD_SCHEMA, from_kafka_partitions

    # A made-up row in the shape of Spark's Kafka source.
    rows = spark.sql("""SELECT CAST(NULL AS BINARY) AS key, CAST('{}' AS BINARY) AS value, 'click-topic' AS topic,
                        2 AS partition, 7L AS offset, TIMESTAMP '2026-06-01' AS timestamp, 0 AS timestampType""")
    records = from_kafka_partitions(rows)
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in PARTITIONED_RECORD_SCHEMA]
    assert records.select("kafka_partition", "kafka_offset", "payload").first() == (2, 7, "{}")
