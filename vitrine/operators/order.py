"""Arrival order of the counted rows of both topics, and the stream clock.

Each topic is one ordered log, read in offset order; a topic with several
partitions is one log per partition.  A log's clock (``topic_time``) is the
largest record time of its counted rows so far.  The logs are merged by that
clock, impressions first on ties, then by partition, offset and item position;
``arrival_rank`` numbers the merged order from 1.

Because rows are merged by their log's clock, every row before row r has a
clock no later than r's, so the stream clock of the whole dataflow at row r -
the largest record time seen so far - is exactly r's ``topic_time``.  The
snapshot operators rely on this: no global ordered window is needed.

Everything here is distributed:

* the clock and the ordinal of each log are running scans over offset blocks
  (:func:`vitrine.operators.scan.running`);
* rows of one log with the same clock value follow each other in the merged
  order, so only these runs are merged, not their rows: a running count over the
  table of runs, in time buckets, says how many rows come before each run;
* the result is joined back by run and ordinal block, so a run that holds most
  of a log (one record with a time far ahead freezes the clock) is many join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import ts_to_ms
from vitrine.operators.flatten import counted_events, explode_counted
from vitrine.operators.scan import running
from vitrine.params import DEFAULT, Params

ARRIVAL_KEY = ["topic_time", "kind_order", "kafka_offset", "item_pos"]

# Columns that tell the ordered logs apart: one log per topic, or one per partition of each topic.
TOPIC = ("kind",)
TOPIC_PARTITION = ("kind", "kafka_partition")

Reuse = Callable[[DataFrame], DataFrame]


def _as_is(df: DataFrame) -> DataFrame:
    return df


def block_of(c: Column, width: int) -> Column:
    """Floor division of a long column by ``width``."""
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def with_topic_clock(counted: DataFrame, params: Params = DEFAULT, log: Sequence[str] = TOPIC) -> DataFrame:
    """Add ``topic_time`` and ``items_upto`` (countable items so far) per log in offset order."""
    return running(
        counted.withColumn("_n_valid", F.size("valid_items").cast("long")),
        by=log,
        order=["kafka_offset"],
        block=block_of(F.col("kafka_offset"), params.offset_block_width),
        sums={"items_upto": F.col("_n_valid")},
        maxes={"topic_time": F.col("record_ts")},
    )


def clocked_rows(
    events: DataFrame, params: Params = DEFAULT, keep: list[str] | None = None, reuse: Reuse = _as_is, log: Sequence[str] = TOPIC
) -> DataFrame:
    """Valid flattened rows with ``topic_time``, ``kind_order`` and ``own_ordinal``.

    ``own_ordinal`` is the 1-based position of the row in its own log.  For logs
    of whole topics the columns of :data:`ARRIVAL_KEY` order the rows exactly as
    ``arrival_rank`` does, which is enough for first-seen and running operators.
    ``reuse`` is applied to the counted events, which the clock scan reads twice:
    pass a checkpoint so the JSON payloads are decoded only once.
    """
    keep = [*(keep or []), *(c for c in log if c != "kind")]
    clocked = with_topic_clock(reuse(counted_events(events, keep=keep)), params, log)
    rows = explode_counted(clocked, extra=["topic_time", "items_upto", "_n_valid", *keep])
    return rows.select(
        "*",
        F.when(F.col("kind") == "impression", F.lit(0)).otherwise(F.lit(1)).alias("kind_order"),
        (F.col("items_upto") - F.col("_n_valid") + F.col("valid_idx") + F.lit(1)).alias("own_ordinal"),
    ).drop("items_upto", "_n_valid", "valid_idx")


def with_arrival_rank(rows: DataFrame, params: Params = DEFAULT, log: Sequence[str] = TOPIC) -> DataFrame:
    """Add ``arrival_rank`` to clocked rows (see module docstring)."""
    runs = rows.groupBy(*log, "kind_order", "topic_time").agg(
        F.count(F.lit(1)).alias("_n"), F.min("own_ordinal").alias("_first"), F.max("own_ordinal").alias("_last")
    )
    placed = running(
        runs,
        by=[],
        order=["topic_time", "kind_order", *log],
        block=block_of(ts_to_ms("topic_time"), params.merge_bucket_ms),
        sums={"_upto": F.col("_n")},
    )
    piece = block_of(F.col("own_ordinal"), params.rank_block_rows)
    pieces = placed.select(
        *log,
        "topic_time",
        (F.col("_upto") - F.col("_last")).alias("_shift"),
        F.explode(F.sequence(block_of(F.col("_first"), params.rank_block_rows), block_of(F.col("_last"), params.rank_block_rows))).alias("_piece"),
    )
    # There is about one run per record, too many to broadcast.
    return (
        rows.withColumn("_piece", piece)
        .join(pieces.hint("merge"), [*log, "topic_time", "_piece"])
        .select(*rows.columns, (F.col("own_ordinal") + F.col("_shift")).alias("arrival_rank"))
    )


def arrival_rows(
    events: DataFrame, params: Params = DEFAULT, keep: list[str] | None = None, reuse: Reuse = _as_is, log: Sequence[str] = TOPIC
) -> DataFrame:
    """Valid flattened rows of both topics with clock and ``arrival_rank``.

    ``reuse`` is applied to the intermediate tables that are read twice.
    """
    return with_arrival_rank(reuse(clocked_rows(events, params, keep, reuse, log)), params, log)
