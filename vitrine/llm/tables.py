"""Helpers that several corpus operators share: saved tables, global row numbers, connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.plans.inputs import checkpoint_dir

# Smallest unit of work handed to one grouped Python call.
ROWS_PER_BUCKET = 4_000


def saved(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder, so that a lost executor costs a re-read only."""
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or the first form of it with underscores in front that no column of `df` has (whatever its case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, *keys: str, total: str | None = None) -> DataFrame:
    """Add `row_no`, the row's place (from 0) when all rows are sorted by `keys`.

    Rows are dealt by ranges of the keys, so no task holds more than its share
    however many rows tie; only one count per task is summed over the whole
    table.  With `total`, a column of whole numbers, `total_before` holds its
    sum over all earlier rows.
    """
    value = F.col(total).cast("long") if total else F.lit(0).cast("long")
    placed = saved(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_task", F.shiftright("_at", 33))
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select(
        "_task",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    out = placed.join(tasks, "_task").withColumn("row_no", F.col("_rows_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
    if total:
        within = Window.partitionBy("_task").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("total_before", F.col("_sum_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
    return out.drop("_at", "_task", "_rows_before", "_sum_before")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links(a, b)`; nodes reachable from each other share a root.

    Each round merges every node into the node of lowest random rank within two
    steps and keeps the links between merged nodes, so chains and stars both
    shrink by a constant factor or more; all steps are joins and aggregates.
    """
    links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        around = links.selectExpr("inline(array(struct(a as u, b as v), struct(b as u, a as v), struct(a as u, a as v), struct(b as u, b as v)))")
        near = around.groupBy("u").agg(F.min_by("v", rank("v")).alias("best"))
        merged = saved(around.join(near, "u").groupBy(F.col("v").alias("node")).agg(F.min_by("best", rank("best")).alias("root")))
        left, right = merged.toDF("a", "ra"), merged.toDF("b", "rb")
        links = saved(
            links.join(left, "a").join(right, "b").where("ra != rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        )
        if groups is None:
            groups = merged
        else:
            step = merged.toDF("root", "_next")
            groups = groups.join(step, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    if groups is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return groups


def buckets(rows: int, each: int = ROWS_PER_BUCKET) -> int:
    """How many buckets give each about `each` rows."""
    return max(1, -(-rows // each))
