"""A hash tree over the rows of a dataset, and the proof of every row against its root.

Each row is a leaf: the digest of its fields.  The leaves of a group (here a
language) are paired in order, the digests of the pairs are paired again, and so
on up to one digest, the group's subroot; a last digest without a partner is
hashed alone.  Subroots are paired the same way up to the root.

The tree is stored as node rows linked to their parents.  One row stands for up
to eight levels: it holds the digests that its node meets on the way to its
parent row.  A recursive query climbs along these links from every block of
leaves and collects the digests it meets.  They complete the proof of each leaf
of the block and are folded into the leaf's digest, which must give the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import numbered, saved
from vitrine.plans.inputs import work_path

LEVELS = 8  # tree levels between a node row and its parent row
# A node row is stored once for each run of so many leaves below it, so that no link leads to more leaves.
RUN = 4_096
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

NODES = (
    "level int, tree long, idx long, run long, top boolean, digest binary, "
    "met binary, partners int, before int, rise int, parent_tree long, parent_idx long"
)

# `met` holds the digests that a node meets on its way to the parent row, one after the other; bit k of `partners`
# says whether there is one at level k, and bit k of `before` whether it stands on the left.
FOLD = """aggregate(if(n.rise = 0, array(), sequence(0, n.rise - 1)), {start}, (h, k) ->
    unhex(sha2(if((shiftright(n.partners, k) & 1) = 0, lower(hex(h)),
        if((shiftright(n.before, k) & 1) = 1,
           lower(hex(concat(substring(n.met, 1 + 32 * bit_count(n.partners & (shiftleft(1, k) - 1)), 32), h))),
           lower(hex(concat(h, substring(n.met, 1 + 32 * bit_count(n.partners & (shiftleft(1, k) - 1)), 32)))))), 256)))"""

STEP = "struct(n.met, n.partners, n.before, n.rise)"
CLIMB = f"""
with recursive climb (tree, idx, run, level, next_tree, next_idx, subroot, proof, steps) as (
  select n.tree, n.idx, n.run, n.level, n.parent_tree, n.parent_idx, if(n.top, n.digest, null), n.met, array({STEP})
  from {{nodes}} n where n.level = 1
  union all
  select c.tree, c.idx, c.run, n.level, n.parent_tree, n.parent_idx, if(n.top, coalesce(c.subroot, n.digest), null),
         concat(c.proof, n.met), concat(c.steps, array({STEP}))
  from climb c join {{nodes}} n on n.level > 1 and n.level = c.level + 1 and n.run = c.run and n.tree = c.next_tree and n.idx = c.next_idx
)
select tree, idx, run, subroot, proof, steps from climb where level = {{last}}
"""

# Claims and leaves are as many as the table's rows, too many to broadcast.
PROVE = f"""
select f.key, f.leaf, p.subroot, concat(f.met, p.proof) as proof,
       aggregate(p.steps, f.folded, (g, n) -> {FOLD.replace("{start}", "g")}) as folded
from (
  select /*+ merge(c) */ c.key, c.leaf, n.met, n.run, n.parent_tree, n.parent_idx, {FOLD.replace("{start}", "c.claimed")} as folded
  from {{claims}} c join {{nodes}} n on n.level = 0 and n.tree + n.idx = c.row_no
) f join {{paths}} p on p.run = f.run and p.tree = f.parent_tree and p.idx = f.parent_idx
"""


def field(value: Column) -> Column:
    """A value as unambiguous text: `-` if null, else its UTF-8 length, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def as_text(value: Column) -> Column:
    """Lowercase hex text of bytes; digests are hashed in this form."""
    return F.lower(F.hex(value))


@dataclass
class HashTree:
    """A stored tree: its node rows, the level of its root's row, and the root (null for no rows)."""

    path: str
    last_level: int
    root: bytes | None

    def nodes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(NODES).parquet(self.path)


def leaves_in_order(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Rows with `row_no`: by group (null first, then by UTF-8 bytes), then by `order`, nulls first."""
    return numbered(rows, group, *order)


def _with_trees(leaves: DataFrame, group: str) -> DataFrame:
    """Each leaf's tree (its group's first row number), place in it, and the tree's size."""
    trees = leaves.groupBy(group).agg(F.min("row_no").alias("tree"), F.count(F.lit(1)).alias("size"))
    pieces = trees.select(
        F.col(group).alias("_tree_of"), "tree", "size",
        F.explode(F.expr(f"sequence(tree div {RUN}, (tree + size - 1) div {RUN})")).alias("_piece"),
    )
    match = F.col(group).eqNullSafe(F.col("_tree_of")) & (F.expr(f"row_no div {RUN}") == F.col("_piece"))
    return leaves.select(group, "row_no", "leaf").join(pieces, match).select(
        "tree", (F.col("row_no") - F.col("tree")).alias("idx"), F.col("leaf").alias("digest"),
        F.col("row_no").alias("low"), F.col("row_no").alias("high"),
        F.col("tree").alias("into"), (F.col("row_no") - F.col("tree")).alias("place"), "size",
    )


def _joined(nodes: DataFrame) -> DataFrame:
    """Blocks of up to 2^LEVELS neighbours, with the digests of all levels inside the block.

    A tree that fits in one block ends in a single digest; blocks of larger trees rise by LEVELS levels.
    """
    block = nodes.groupBy("into", F.shiftright("place", LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "tree", "idx", "low", "high"))).alias("members"),
        F.max("size").alias("size"),
    )
    rise = f"case when size = 1 then 0 when size > {1 << LEVELS} then {LEVELS} else length(bin(size - 1)) end"
    return block.withColumn("rise", F.expr(rise)).withColumn(
        "levels",
        F.expr("""aggregate(if(rise = 0, array(), sequence(1, rise)), array(transform(members, m -> m.digest)),
            (levels, k) -> concat(levels, array(transform(sequence(0, size(element_at(levels, -1)) - 1, 2),
                i -> unhex(sha2(lower(hex(concat(element_at(levels, -1)[i], coalesce(get(element_at(levels, -1), i + 1), x'')))), 256))))))"""),
    )


def build(leaves: DataFrame, group: str, path: str) -> HashTree:
    """Store the tree over `leaves(group, row_no, leaf)`, numbered by :func:`leaves_in_order`, under `path`."""
    spark = leaves.sparkSession
    nodes = saved(_with_trees(leaves, group))
    level, top = 0, False
    steps = "if(rise = 0, array(), sequence(0, rise - 1))"
    while True:
        blocks = saved(_joined(nodes))
        rows = blocks.select("into", "block", "rise", "levels", F.posexplode("members").alias("at", "m")).select(
            F.lit(level).alias("level"), "m.tree", "m.idx", F.lit(top).alias("top"), "m.digest",
            F.expr(f"aggregate({steps}, x'', (met, k) -> concat(met, coalesce(get(levels[k], shiftright(at, k) ^ 1), x'')))").alias("met"),
            F.expr(f"aggregate({steps}, 0, (bits, k) -> bits + if(get(levels[k], shiftright(at, k) ^ 1) is null, 0, shiftleft(1, k)))").alias("partners"),
            F.col("at").alias("before"), "rise", F.col("into").alias("parent_tree"), F.col("block").alias("parent_idx"), "m.low", "m.high",
        )
        runs = F.explode(F.expr(f"sequence(low div {RUN}, high div {RUN})")) if level else F.expr(f"low div {RUN}")
        rows.withColumn("run", runs).drop("low", "high").write.mode("append").parquet(path)
        nodes = blocks.select(
            F.col("into").alias("tree"), F.col("block").alias("idx"), F.expr("element_at(levels, -1)[0]").alias("digest"),
            F.expr("array_min(members.low)").alias("low"), F.expr("array_max(members.high)").alias("high"),
            "into", F.col("block").alias("place"), F.expr(f"(size + {(1 << LEVELS) - 1}) div {1 << LEVELS}").alias("size"),
        )
        largest = nodes.agg(F.max("size")).first()[0]
        if largest is None:
            return HashTree(path, level, None)
        if largest == 1:
            if top:
                return HashTree(path, level, nodes.first()["digest"])
            # Every group has its subroot: these are the leaves of the last tree.
            roots = numbered(nodes.select("tree", "idx", "digest", "low", "high"), "tree")
            nodes = roots.select("tree", "idx", "digest", "low", "high", F.lit(-1).cast("long").alias("into"),
                                 F.col("row_no").alias("place"), F.lit(roots.count()).cast("long").alias("size"))
            top = True
        level += 1


def block_paths(spark: SparkSession, tree: HashTree) -> DataFrame:
    """(tree, idx, run, subroot, proof, steps): what the way from each block of leaves up to the root meets."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has a row for every block of leaves and level
    try:
        return saved(spark.sql(CLIMB.replace("{last}", str(tree.last_level)), nodes=tree.nodes(spark)))
    finally:
        spark.conf.set(ROW_LIMIT, before)


def climb(tree: HashTree, claims: DataFrame, path: str) -> DataFrame:
    """(key, leaf, subroot, proof, folded) for `claims(row_no, key, leaf, claimed)`, stored under `path`.

    `proof` holds all digests met on the way up, `folded` is the root that follows from the digest `claimed` and the proof.
    """
    spark = claims.sparkSession
    found = spark.sql(PROVE, claims=claims, nodes=tree.nodes(spark), paths=block_paths(spark, tree))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def verified_rows(docs: DataFrame, leaf: Column, claimed: Column, group: str, key: str) -> DataFrame:
    """Every row with its leaf, subroot, root and proof, and the root that its claimed leaf leads to.

    `leaf` digests a row as it was stored and `claimed` as it is found now (null: unchanged).  Rows of a group ascend by
    `key`, ties by leaf; a null group is a group of its own and null keys come first.  Repeated rows are leaves of their
    own, and an empty table gives no rows.  Digests are bytes; other columns of `docs` do not matter.
    """
    folder = work_path(docs.sparkSession, "hash-tree")
    rows = docs.select(F.col(group).alias("_group"), F.col(key).alias("key"), leaf.alias("leaf"), claimed.alias("claimed"))
    leaves = leaves_in_order(rows, "_group", "key", "leaf")
    tree = build(leaves, "_group", f"{folder}/nodes")
    up = climb(tree, leaves.select("row_no", "key", "leaf", F.coalesce("claimed", "leaf").alias("claimed")), f"{folder}/proofs")
    root = F.lit(tree.root).cast("binary")
    return up.select(
        F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof", F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
