"""Closed-window snapshots of running day totals, keeping late rows in the totals.

The rule, for rows in arrival order, per key of the chosen grain:

1. add the row's counts to the key's total, unconditionally;
2. ``update_ts`` is the largest record time of the key so far, and the stream
   clock the largest record time of any row so far (the row's ``topic_time``,
   see :mod:`vitrine.operators.order`);
3. if the tumbling window holding ``update_ts`` ends more than ``grace`` after
   the clock, the total becomes that window's value; otherwise the row is late:
   it stays in the total but publishes nothing;
4. a window closes once the clock reaches its end plus ``grace``; each closed
   window that got a value publishes its last value.

A window only throttles output: a snapshot is the day's running total, not the
window's count.  In batch, rows are summed per key and stretch of stream time
before the shuffle (:func:`segment_sums`), so a hot key costs a row per task and
window; only these sums are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import ts_to_ms, window_start
from vitrine.operators.order import block_of
from vitrine.operators.scan import running
from vitrine.params import DEFAULT, Params


def running_totals(rows: DataFrame, keys: Sequence[str], params: Params = DEFAULT) -> DataFrame:
    """Each ranked row with its key's running totals and ``update_ts`` after adding it."""
    return running(
        rows,
        by=list(keys),
        order=["arrival_rank"],
        block=block_of(F.col("arrival_rank"), params.rank_block_rows),
        sums={"running_impressions": F.col("impression_count"), "running_clicks": F.col("click_count")},
        maxes={"update_ts": F.col("record_ts")},
    )


def with_lateness(scanned: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add the window of ``update_ts`` and ``late`` (published nothing) to scanned rows."""
    ws = window_start("update_ts", params.window_ms)
    return scanned.withColumn("window_start", ws).withColumn(
        "late", ts_to_ms("window_start") + F.lit(params.window_ms + params.grace_ms) <= ts_to_ms("topic_time")
    )


def final_clock(rows: DataFrame) -> int | None:
    """Stream clock at the end of a finite input, in epoch ms: the largest record time of counted rows.

    One aggregate row travels to the driver; it fixes which windows are closed.
    """
    return rows.agg(F.max(ts_to_ms("topic_time"))).first()[0]


def segment_sums(rows: DataFrame, keys: Sequence[str], params: Params = DEFAULT, more: Sequence[Column] = ()) -> DataFrame:
    """Ranked rows summed per key and stretch of stream time, before anything is put in order.

    While the clock moves within a window, past the grace of the window before, only this window is open: the key's
    total at the end of the stretch is the one that counts, so its rows are summed as they are.  Within a grace strip two
    windows are open, and rows stay apart.  `record_ts`, `topic_time` and `arrival_rank` are the largest of a stretch.
    """
    clock = ts_to_ms("topic_time")
    into_window = F.pmod(clock, F.lit(params.window_ms))
    alone = F.when(into_window < params.grace_ms, F.col("arrival_rank"))
    return rows.groupBy(*keys, (clock - into_window).alias("clock_window"), alone.alias("alone")).agg(
        *[F.sum(c).alias(c) for c in ("impression_count", "click_count")],
        *[F.max(c).alias(c) for c in ("record_ts", "topic_time", "arrival_rank")],
        *more,
    )


def snapshots(
    rows: DataFrame,
    keys: Sequence[str],
    params: Params = DEFAULT,
    include_open: bool = False,
    clock_at_end=None,
) -> DataFrame:
    """Snapshots per key and window from ranked rows.

    ``clock_at_end`` is the final stream clock in epoch ms (computed when omitted).

    Columns: keys, window_start, window_end, impression_count, click_count,
    update_ts, last_rank (arrival rank of the row that set the value), open.
    Open windows are returned only with ``include_open``.
    """
    keys = list(keys)
    if clock_at_end is None:
        clock_at_end = final_clock(rows)
    # A key has one row per stretch now, so its rows fit one ordered window.
    upto = Window.partitionBy(*keys).orderBy("arrival_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = segment_sums(rows, keys, params).withColumns({
        "running_impressions": F.sum("impression_count").over(upto),
        "running_clicks": F.sum("click_count").over(upto),
        "update_ts": F.max("record_ts").over(upto),
    })
    scanned = with_lateness(scanned, params)
    # Running values never decrease within a key, so each one's largest is the last row's.
    last = [F.max(c).alias(c) for c in ("running_impressions", "running_clicks", "update_ts")]
    values = scanned.where(~F.col("late")).groupBy(*keys, "window_start").agg(*last, F.max("arrival_rank").alias("last_rank"))
    end_ms = ts_to_ms("window_start") + F.lit(params.window_ms)
    if clock_at_end is None:
        is_open = F.lit(True)
    else:
        is_open = end_ms + F.lit(params.grace_ms) > F.lit(int(clock_at_end))
    out = values.select(
        *keys,
        "window_start",
        F.timestamp_millis(end_ms).alias("window_end"),
        F.col("running_impressions").alias("impression_count"),
        F.col("running_clicks").alias("click_count"),
        "update_ts",
        "last_rank",
        is_open.alias("open"),
    )
    if not include_open:
        out = out.where(~F.col("open"))
    return out


def late_rows(rows: DataFrame, keys: Sequence[str], params: Params = DEFAULT) -> DataFrame:
    """Ranked rows that were too late to publish, with ``update_ts`` and ``stream_time``."""
    scanned = with_lateness(running_totals(rows, keys, params), params)
    return scanned.where(F.col("late")).withColumnRenamed("topic_time", "stream_time")


def first_values(rows: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the values of ``cols`` on its first row in arrival order."""
    first = F.min_by(F.struct(*cols), F.col("arrival_rank"))
    return rows.groupBy(*keys).agg(first.alias("_f")).select(*keys, *[F.col(f"_f.{c}").alias(c) for c in cols])
