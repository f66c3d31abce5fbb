"""Streaming snapshots: closed-window running totals published from micro-batches.

Two streaming queries share the work.

The first, driven by :meth:`SnapshotTopology.process` for each micro-batch of flattened rows, settles their order:

1. new rows get the clock of their log (a topic partition), continuing each log's clock from the batch before;
2. rows whose place in the arrival order is settled are released: those that no log can precede any more, as its clock
   has reached or passed their time (:meth:`SnapshotTopology.finish` releases the rest when a finite input ends).  The
   result does not depend on batch sizes.  Waiting rows and clocks are a small table per batch;
3. released rows go to the flattened stage and, summed per key and stretch of stream time, to the second query.

The second, :meth:`SnapshotTopology.publish`, keeps day totals in Spark's keyed state (:mod:`vitrine.streaming.keyed`)
without a watermark, because the counter must keep late rows, and writes snapshots, alerts and late-row counts.  The
windows still open, those of the last seconds of stream time, are a small table per batch too.

All outputs are partitioned by ``display_date`` and ``batch_id`` and overwritten when a micro-batch runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import columns as C
from vitrine.operators import snapshots as SN
from vitrine.operators.order import TOPIC_PARTITION, block_of, with_arrival_rank
from vitrine.operators.scan import running
from vitrine.operators.totals import CHANNEL_KEY, PRODUCT_KEY, SELLER_KEY
from vitrine.params import DEFAULT, Params
from vitrine.streaming.keyed import KEY, KEY_COLUMNS, NEVER, OPEN_WINDOWS, STEPS, day_totals, window_values
from vitrine.streaming.state import VersionedState, path_exists

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("display_date", T.DateType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("click_count", T.LongType()),
    ]
)
LOG_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [T.StructField("kafka_partition", T.LongType())])
HELD_SCHEMA = T.StructType(
    LOG_SCHEMA.fields
    + [
        T.StructField("topic_time", T.TimestampType()),
        T.StructField("kind_order", T.IntegerType()),
        T.StructField("topic_ordinal", T.LongType()),
    ]
)
GRAINS = {"channel": CHANNEL_KEY, "product": PRODUCT_KEY, "seller": SELLER_KEY}
_KEY_TYPES = {f.name: f.dataType for f in FLAT_SCHEMA.fields}


# Alert table and log line of the grains that can raise alerts.
ALERTS = {
    "seller": ("alerts", lambda: C.alert_message("display_date", "seller_id", "impression_count", "click_count")),
    "product": ("product_alerts", lambda: C.product_alert_message("display_date", "seller_id", "product_id", "impression_count", "click_count")),
}

_SNAPSHOT = "window_start timestamp, window_end timestamp, impression_count long, click_count long"
# Read schemas of the output tables, so that a table without rows can be read too.
OUTPUT_SCHEMAS = {
    "flattened": "kind string, kafka_offset long, item_pos int, record_ts timestamp, display_date date, seller_id long, "
    "product_id long, channel string, impression_count long, click_count long, kafka_partition long, arrival_rank long",
    "channel": f"display_date date, seller_id long, product_id long, channel string, {_SNAPSHOT}",
    "product": f"display_date date, product_id long, seller_id long, {_SNAPSHOT}",
    "seller": f"display_date date, seller_id long, {_SNAPSHOT}",
    "alerts": f"display_date date, seller_id long, {_SNAPSHOT}, message string",
    "product_alerts": f"display_date date, product_id long, seller_id long, {_SNAPSHOT}, message string",
    "late_counts": "display_date date, kind string, rows long, late_rows long",
    "quarantine": "kind string, kafka_offset long, item_pos int, reason string, payload string, kafka_partition long",
}


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One output table of a streaming job, with its declared schema; empty before its first row."""
    if not path_exists(spark, f"{out}/{name}"):
        return spark.createDataFrame([], OUTPUT_SCHEMAS[name])
    return spark.read.schema(OUTPUT_SCHEMAS[name]).parquet(f"{out}/{name}")


def _key_columns(keys: list[str]) -> list[Column]:
    """All key columns; those outside the grain's key are null."""
    return [(F.col(k) if k in keys else F.lit(None).cast(_KEY_TYPES[k])).alias(k) for k in KEY_COLUMNS]


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=("display_date",)) -> None:
    """Write one micro-batch's rows; a replay of the same batch id replaces them."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )


@dataclass
class SnapshotTopology:
    """Incremental snapshots of flattened rows at the chosen grains, with stage outputs.

    ``out`` receives one table per output: ``flattened``, ``<grain>`` snapshot
    stages, ``alerts`` and ``late_counts``; ``state`` keeps the versions.
    ``sink(stage, rows, batch_id)`` is also given each batch's rows of a stage, with the time of their record as
    ``record_ts``; a batch that runs again comes with the same id and rows.
    """

    spark: SparkSession
    out: str
    state_path: str
    grains: tuple[str, ...] = ("channel", "product", "seller")
    params: Params = DEFAULT
    write_flattened: bool = True
    alert_grains: tuple[str, ...] = ("seller",)
    impression_partitions: int = 1
    click_partitions: int = 1
    sink: Callable[[str, DataFrame, int], None] | None = None
    _state: VersionedState = field(init=False)

    def __post_init__(self):
        self.out = self.out.rstrip("/")
        self._state = VersionedState(self.spark, self.state_path)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a table the batch reads more than once, so later plans start from its rows."""
        return df.checkpoint(eager=True)

    def output(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _logs(self) -> list[str]:
        """Names of the ordered logs, one per topic partition, in the order that settles equal clock values."""
        counts = {"impression": self.impression_partitions, "click": self.click_partitions}
        return [f"{kind}/{n}" for kind, count in counts.items() for n in range(count)]

    def last_version(self) -> int | None:
        versions = self._state.versions()
        return versions[-1] if versions else None

    def has_processed(self, batch_id: int) -> bool:
        """Whether a micro-batch that runs again had written all of its rows; it has the same records again."""
        return self._state.exists(f"{self.state_path}/v={batch_id}/_COMMITTED")

    # -- one micro-batch -------------------------------------------------
    def process(self, rows: DataFrame, batch_id: int, final: bool = False) -> None:
        """Process the valid flattened rows of one micro-batch (``final`` releases everything)."""
        p, st = self.params, self._state
        if not final and st.is_closed():
            raise RuntimeError("finish() has ended this job and published its open rows; start a new job for further input")
        if self.has_processed(batch_id):
            return
        v = st.latest_before(batch_id)
        meta = st.read_json(v, "meta") or {"clock_ms": None, "logs": {}}
        logs = {log: {"clock": None, "rows": 0, "released": 0, "offset": None} | meta["logs"].get(log, {}) for log in self._logs()}
        log_key = F.concat_ws("/", "kind", "kafka_partition")

        def stored(name: str) -> Column:
            """Each row's value of its log in the state: one map entry per partition."""
            return F.try_element_at(F.create_map(*[F.lit(x) for log, m in logs.items() for x in (log, m[name])]), log_key).cast("long")

        # One scan per log gives both the clock and the position in the log,
        # continuing from the stored state.
        if "kafka_partition" not in rows.columns:
            rows = rows.withColumn("kafka_partition", F.lit(0))
        new = self._keep(rows.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]))
        new = running(
            new,
            by=TOPIC_PARTITION,
            order=["kafka_offset", "item_pos"],
            block=block_of(F.col("kafka_offset"), p.offset_block_width),
            maxes={"_tt": F.col("record_ts")},
            sums={"_n": F.lit(1).cast("long")},
        )
        new = new.select(
            *LOG_SCHEMA.names,
            F.timestamp_millis(F.greatest(C.ts_to_ms("_tt"), stored("clock"))).alias("topic_time"),
            F.when(F.col("kind") == "impression", F.lit(0)).otherwise(F.lit(1)).alias("kind_order"),
            (F.col("_n") + stored("rows")).alias("topic_ordinal"),
        )
        held = self._keep(st.read(v, "held", HELD_SCHEMA).unionByName(new))
        is_new = F.col("topic_ordinal") > stored("rows")
        per_log = (
            held.groupBy(log_key.alias("log"))
            .agg(
                F.max(C.ts_to_ms("topic_time")).alias("clock"),
                F.max("topic_ordinal").alias("rows"),
                F.min(F.when(is_new, F.col("kafka_offset"))).alias("first_offset"),
                F.max("kafka_offset").alias("last_offset"),
            )
            .collect()
        )
        idle = set(logs)
        for r in per_log:
            if r["log"] not in logs:
                raise RuntimeError(f"records of {r['log']}, a partition that this job was not told of")
            m = logs[r["log"]]
            if r["first_offset"] is not None:
                idle.discard(r["log"])
                if m["offset"] is not None and r["first_offset"] <= m["offset"]:
                    raise RuntimeError(f"{r['log']} records arrived out of order: offset {r['first_offset']} after {m['offset']}")
            m.update(clock=_max(m["clock"], r["clock"]), offset=_max(m["offset"], r["last_offset"]), rows=max(m["rows"], r["rows"] or 0))
        if p.idle_ms is not None and len(idle) < len(logs):
            ahead = max(logs[log]["clock"] for log in set(logs) - idle)
            for log in idle:
                logs[log]["clock"] = _max(logs[log]["clock"], ahead - p.idle_ms)

        tt = C.ts_to_ms("topic_time")
        for log, bound in _settled_until([m["clock"] for m in logs.values()], list(logs)).items():
            logs[log]["settled"] = bound
        release = F.lit(True) if final else F.coalesce(tt <= stored("settled"), F.lit(False))
        released = held.where(release)
        still_held = held.where(~release)

        # Released rows of a log are its next ordinals, so their position among
        # the released rows is the log's ordinal minus what was released before.
        released = released.withColumn("own_ordinal", F.col("topic_ordinal") - stored("released"))
        ranked = with_arrival_rank(released, p, TOPIC_PARTITION).checkpoint(eager=True)
        released_before = sum(m["released"] for m in logs.values())
        clock_after = meta["clock_ms"]
        for r in ranked.groupBy(log_key.alias("log")).agg(F.count(F.lit(1)).alias("n"), F.max(tt).alias("clock")).collect():
            logs[r["log"]]["released"] += r["n"]
            clock_after = _max(clock_after, r["clock"])

        absolute = ranked.withColumn("arrival_rank", F.col("arrival_rank") + F.lit(released_before))
        if self.write_flattened:
            flattened = absolute.select(*LOG_SCHEMA.names, "arrival_rank")
            write_batch(flattened, self.output("flattened"), batch_id, ("display_date", "kind"))
            if self.sink:
                self.sink("flattened", flattened, batch_id)
        self._write_steps(absolute, batch_id, clock_after)

        st.write(batch_id, "held", still_held)
        st.write_json(batch_id, "meta", {"clock_ms": clock_after, "logs": logs})
        st.commit(batch_id)

    def _write_steps(self, ranked: DataFrame, batch_id: int, clock_after: int | None) -> None:
        """Hand the released rows to the keyed state: summed per grain, key and stretch of stream time.

        A batch that is run again leaves what it wrote before as it is.
        """
        path = f"{self.state_path}/steps/batch_id={batch_id}"
        if clock_after is None or self._state.exists(path):
            return
        keyed = None
        for grain in self.grains:
            part = ranked.select(
                F.lit(grain).alias("grain"), *_key_columns(GRAINS[grain]), "arrival_rank", "topic_time", "record_ts",
                "impression_count", "click_count", F.col("seller_id").alias("seller"),
            )
            keyed = part if keyed is None else keyed.unionByName(part)
        into_window = F.pmod(C.ts_to_ms("topic_time"), F.lit(self.params.window_ms))
        window = C.ts_to_ms("topic_time") - into_window
        is_old = C.ts_to_ms("record_ts") < window
        sums = SN.segment_sums(keyed, KEY, self.params, [F.min_by("seller", "arrival_rank").alias("first_seller")])
        steps = sums.select(
            *KEY, "arrival_rank", F.col("alone").isNotNull().alias("alone"), C.ts_to_ms("topic_time").alias("clock_ms"),
            F.coalesce(C.ts_to_ms("record_ts"), F.lit(NEVER)).alias("record_ms"), "impression_count", "click_count", "first_seller",
        )
        if "channel" in self.grains:
            # Late rows are counted one by one: those before their key's first row of the current window may be late.
            of_window = ranked.where(into_window >= self.params.grace_ms).select(
                F.struct(*CHANNEL_KEY).alias("key"), window.alias("clock_ms"), is_old.alias("is_old"), "arrival_rank", "impression_count", "click_count"
            )
            firsts = of_window.where("not is_old").groupBy("key", "clock_ms").agg(F.min("arrival_rank").alias("first_current"))
            # There is about one first row per key and window, too many to broadcast.
            early = of_window.where("is_old").join(firsts.hint("merge"), ["key", "clock_ms"], "left").where(
                "first_current is null or arrival_rank < first_current"
            )
            early = early.groupBy("key", "clock_ms").agg(
                F.max("arrival_rank").alias("arrival_rank"), F.sum("impression_count").alias("old_impressions"), F.sum("click_count").alias("old_clicks")
            )
            steps = steps.unionByName(early.select(
                F.lit("channel").alias("grain"), "key.*", "clock_ms", "arrival_rank", F.lit(0).cast("long").alias("impression_count"),
                F.lit(0).cast("long").alias("click_count"), "old_impressions", "old_clicks",
            ), allowMissingColumns=True)
        clock = self.spark.range(1).select(F.lit(clock_after).cast("long").alias("clock_ms"))
        self._state.write_once(steps.unionByName(clock, allowMissingColumns=True), path)

    def publish(self) -> None:
        """Take the steps written so far into the keyed state, and write the snapshots, alerts and late counts they lead to."""
        if not self._state.exists(f"{self.state_path}/steps"):
            return
        totals = day_totals(self.spark.readStream.schema(STEPS).parquet(f"{self.state_path}/steps"))
        store = "spark.sql.streaming.stateStore"
        settings = {
            f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            # A batch stores its changes, not all files of the state, and looks no key up merely to count keys.
            f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{store}.rocksdb.trackTotalNumberOfRows": "false",
        }
        before = {name: self.spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                self.spark.conf.set(name, value)
            query = (
                totals.writeStream.foreachBatch(self._write_changes).outputMode("update")
                .option("checkpointLocation", f"{self.state_path}/keyed").trigger(availableNow=True).start()
            )
        finally:
            for name, value in before.items():
                self.spark.conf.unset(name) if value is None else self.spark.conf.set(name, value)
        query.awaitTermination()

    def _write_changes(self, totals: DataFrame, batch_id: int) -> None:
        totals = totals.persist()
        at_end = totals.where("grain is null").collect()
        if not at_end:  # no steps since the last batch
            totals.unpersist()
            return
        clock_ms, last = at_end[0]["clock_ms"], at_end[0]["batch_id"]
        windows = VersionedState(self.spark, f"{self.state_path}/windows")
        v = windows.latest_before(batch_id)
        taken = (windows.read_json(v, "meta") or {"taken": -1})["taken"]
        steps = self.spark.read.schema(STEPS).parquet(f"{self.state_path}/steps").where(F.col("batch_id").between(taken + 1, last))
        known = windows.read(v, "open", OPEN_WINDOWS)
        values = window_values(steps.where("grain is not null"), totals.where("grain is not null"), known, self.params).persist()
        is_open = F.col("window_ms") + F.lit(self.params.window_ms + self.params.grace_ms) > F.lit(clock_ms)
        for grain in self.grains:
            out = values.where((F.col("grain") == grain) & ~is_open).select(
                *GRAINS[grain], *([F.col("first_seller").alias("seller_id")] if grain == "product" else []),
                F.timestamp_millis("window_ms").alias("window_start"),
                F.timestamp_millis(F.col("window_ms") + self.params.window_ms).alias("window_end"),
                F.col("impressions").alias("impression_count"), F.col("clicks").alias("click_count"), F.timestamp_millis("update_ms").alias("record_ts"),
            )
            if self.sink:
                self.sink(grain, out, batch_id)
            out = out.drop("record_ts")
            write_batch(out, self.output(grain), batch_id)
            if grain in self.alert_grains:
                table, message = ALERTS[grain]
                write_batch(out.where(F.col("impression_count") > F.lit(self.params.threshold)).withColumn("message", message()), self.output(table), batch_id)
        if "channel" in self.grains:
            counts = values.where("grain = 'channel'").groupBy("display_date").agg(
                *[F.sum(c).alias(c) for c in ("impression_count", "click_count", "late_impressions", "late_clicks")]
            )
            by_kind = F.inline(F.array(
                F.struct(F.lit("impression").alias("kind"), F.col("impression_count").alias("rows"), F.col("late_impressions").alias("late_rows")),
                F.struct(F.lit("click").alias("kind"), F.col("click_count").alias("rows"), F.col("late_clicks").alias("late_rows")),
            ))
            write_batch(counts.select("display_date", by_kind).where("rows > 0"), self.output("late_counts"), batch_id)
        windows.write(batch_id, "open", values.where(is_open).select(*known.columns))
        windows.write_json(batch_id, "meta", {"taken": last})
        windows.commit(batch_id)
        values.unpersist()
        totals.unpersist()

    def finish(self) -> int:
        """End of a finite input: release every held row as one more batch; returns its id.

        The job is closed before the flush, and further input is refused.  A
        long-running job never calls it and keeps the rows of the faster topic
        until the slower one catches up (or is taken as idle, ``Params.idle_ms``).
        """
        self._state.close()
        last = self.last_version()
        batch_id = 0 if last is None else last + 1
        self.process(self.spark.createDataFrame([], FLAT_SCHEMA), batch_id, final=True)
        self.publish()
        return batch_id

    def read_output(self, name: str) -> DataFrame:
        return read_output(self.spark, self.out, name)


def _settled_until(clocks: list[int | None], logs: list[str]) -> dict[str, int | None]:
    """For each log the largest time whose place is settled; None while another log has no clock.

    The next row of another log is no earlier than that log's clock, and at equal times the earlier log goes first.
    """
    far = 2**62
    known = [-far if c is None else c for c in clocks]
    bounds = {}
    for i, log in enumerate(logs):
        bound = min([c - 1 for c in known[:i]] + known[i + 1 :], default=far)
        bounds[log] = None if bound <= -far else bound
    return bounds


def _max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)
