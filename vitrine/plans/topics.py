"""Queries that run the jobs on the derived topics over the record tables, read as streams to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.totals import CHANNEL_KEY
from vitrine.params import DEFAULT, Params
from vitrine.plans import inputs as I
from vitrine.sources.records import CLICKS, IMPRESSIONS, STAGES, table_stream
from vitrine.streaming import jobs, topics

GRAINS = ("channel", "product", "seller")
COUNTERS = ["impression_count", "click_count"]


def publish_derived_topics(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Count both event topics as one stream and publish the flattened rows and all snapshots as keyed records.

    Returns the records read back from the topics.
    """
    root = I.work_path(spark, "published")
    streams = [table_stream(spark, data_dir, name) for name in (IMPRESSIONS, CLICKS)]
    sink = topics.topic_folder(f"{root}/topics")
    jobs.topology_job(spark, *streams, f"{root}/stages", f"{root}/checkpoint", params=params, sink=sink).finish()
    records = topics.decoded_published(topics.read_topic_folder(spark, f"{root}/topics"))
    return records.select("topic", "record_key", "record_ts", *CHANNEL_KEY, *COUNTERS)


def snapshots_from_flattened_topic(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Channel, product and seller snapshots counted from the flattened topic of an earlier run."""
    root = I.work_path(spark, "recounted")
    topo = topics.snapshots_from_topic_job(spark, table_stream(spark, data_dir, STAGES), f"{root}/out", f"{root}/checkpoint", params=params)
    out = None
    for grain in GRAINS:
        rows = topo.read_output(grain).withColumn("grain", F.lit(grain))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("grain", *CHANNEL_KEY, "window_start", "window_end", *COUNTERS)


def deliver_seller_alerts(spark: SparkSession, data_dir: str, threshold: int = DEFAULT.threshold) -> DataFrame:
    """Write a log line for every published seller total over the threshold; returns the log's lines."""
    root = I.work_path(spark, "alert-log")
    topics.deliver_alerts_job(table_stream(spark, data_dir, STAGES), f"{root}/log", f"{root}/checkpoint", threshold)
    return topics.read_alert_log(spark, f"{root}/log")
