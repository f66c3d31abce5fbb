"""Mixing sources to target weights by capped water-filling, with DataFrame functions only.

A mix as large as the corpus is shared out among the sources by weight.  No
document is repeated more than `max_epochs` times, so a source's target stops at
that many times its size and its excess goes to the others by weight, until no
target is above its cap.  Each source then takes all its documents a whole
number of times and a seeded sample of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tables import free_name, numbered, saved

WORDS = r"[^\x20\x09-\x0D]+"
# The highest bits of a document's draw name its slot in the seeded order: 4,096 slots a source.
SLOT_SHIFT = 52


def source_targets(sources: DataFrame, weights: list[int], max_epochs: int) -> DataFrame:
    """Add `target` to `sources(source, source_size)`; weights repeat over the sources in code point order, null last."""
    order = numbered(sources.withColumn("_none", F.col("source").isNull()), "_none", "source")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("row_no") % len(weights) + 1).cast("int"))
    table = saved(order.select("source", "source_size", weight.alias("weight")))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:  # one unit of weight gets `level` words; it only rises, so clamped sources stay clamped
        full = F.col("weight") * level > cap
        n, used, left = table.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if n == clamped or not left:
            break
        clamped, level = n, (total - used) / left
    return table.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def mix(
    docs: DataFrame, weights: list[int], max_epochs: int, seed: int, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, size, source_size, target, times) for every row: how often the mix repeats it.

    Size is the number of words (null text: 0).  Sampling goes through a source's
    documents in the order of a seeded hash of doc_id, so reruns agree, and
    passes over each that no longer fits.  The smallest document left may then
    overshoot if that brings the source closer to its target.  Rows repeated in
    the input are drawn alike.  An empty table gives no rows.  `keep` names columns
    of `docs` that the result carries on.
    """
    key = F.xxhash64("source", F.col("source").isNull())
    draw = F.xxhash64("doc_id", "size", F.lit(seed))
    sized = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            *keep,
        )
        .select(*keep, "doc_id", "source", "size", key.alias("key"), draw.alias("draw"), F.shiftright(draw, SLOT_SHIFT).alias("slot"))
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    # Whole repetitions first; what remains of the target is the gap that sampled documents fill.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(
        targets.withColumn("whole", F.least(whole, F.lit(max_epochs)).cast("long"))
        .select("source_size", "target", "whole", (F.col("target") - F.col("whole") * F.col("source_size")).alias("gap"), key.alias("key"))
    )
    # A large source spreads over its slots.  Repeated rows have one draw; `weight` is their size together.
    alike = Window.partitionBy("key", "slot", "draw")
    rows = saved(
        sized.drop("source").join(targets, "key").repartition("key", "slot").withColumn("weight", F.sum("size").over(alike))
    )
    limits = _sample_limits(rows.where("size > 0").select("key", "slot", "draw", "size", "weight"), targets.select("key", "gap"))
    most = F.array_max(F.filter("limits", lambda x: x["start"] <= F.col("draw")))["most"]
    rows = saved(rows.join(limits, "key").withColumn("drawn", (F.col("size") > 0) & (F.col("weight") <= most)).drop("limits"))
    left = F.first("gap") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))
    left = rows.groupBy("key").agg(left.alias("left"))
    # Nothing fits any more: the smallest document may overshoot if that brings the mix closer.
    spare = rows.where("not drawn and size > 0").select("key", "weight", "draw").join(left, "key")
    last = spare.where("weight > left and weight < 2 * left").groupBy("key").agg(F.min(F.struct("weight", "draw"))["draw"].alias("last"))
    once_more = F.col("drawn") | ((F.col("size") > 0) & F.col("draw").eqNullSafe(F.col("last")))
    return rows.join(last, "key", "left").select(
        *keep, "doc_id", "size", "source_size", "target", (F.col("whole") + once_more.cast("long")).alias("times")
    )


def _sample_limits(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """(key, limits): from the draw `start` on, a source takes the documents of at most `most` words.

    Each turn takes what fits up to the first document that would overshoot, and
    goes on behind it with what is left, until a source has no such document.
    The room left shrinks by a constant factor a turn on average.
    """
    limit = lambda start, most: F.struct(start.cast("long").alias("start"), most.cast("double").alias("most"))
    state = saved(gaps.select("key", F.array(limit(F.lit(-(2**63)), F.col("gap"))).alias("limits"), F.lit(True).alias("more")))
    while not state.where("more").isEmpty():
        now = state.where("more").select("key", F.element_at("limits", -1).alias("now")).select("key", "now.*")
        # Slot totals find the slot where a source overshoots; only that slot's rows are put in order.
        slots = rows.join(now, "key").where("draw >= start and weight <= most").groupBy("key", "slot", "start", "most").agg(F.sum("size").alias("sum"))
        slots = slots.withColumn("reach", F.sum("sum").over(Window.partitionBy("key").orderBy("slot"))).where("reach > most")
        first = slots.groupBy("key", "start", "most").agg(F.min("slot").alias("slot"), F.min(F.col("reach") - F.col("sum")).alias("before"))
        inside = rows.join(first, ["key", "slot"]).where("draw >= start and weight <= most")
        reach = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
        over = F.col("reach") > F.col("most")
        passed = inside.withColumn("reach", reach).groupBy("key", "most").agg(
            F.min(F.when(over, F.col("draw"))).alias("start"),
            F.coalesce(F.max(F.when(~over, F.col("reach"))), F.first("before")).alias("taken"),
        )
        passed = passed.select("key", limit(F.col("start"), F.col("most") - F.col("taken")).alias("next"))
        state = saved(
            state.join(passed, "key", "left").select(
                "key",
                F.when(F.col("next").isNull(), F.col("limits")).otherwise(F.array_append("limits", F.col("next"))).alias("limits"),
                F.col("next").isNotNull().alias("more"),
            )
        )
    return state.select("key", "limits")


def mixed_documents(docs: DataFrame, weights: list[int], max_epochs: int, seed: int) -> DataFrame:
    """The mix itself: every row of `docs` as often as the mix takes it, with its columns as they are.

    Rows are told apart by a number of their own, so a missing or repeated doc_id changes no other row's share.
    """
    row, times, copy = (free_name(docs, name) for name in ("mixed_row", "mixed_times", "mixed_copy"))
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    taken = mix(rows, weights, max_epochs, seed, keep=(row,)).where("times > 0").select(row, F.col("times").alias(times))
    return rows.join(taken, row).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(row, times, copy)
