"""The hash tree against a plain recursive build, with null, repeated and changed rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm import hash_tree


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def text_of(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(leaves, at):
    """Root of a list of digests, and the digests that leaf `at` meets: (is it on the left, digest)."""
    met = []
    while len(leaves) > 1:
        partner = at ^ 1
        if partner < len(leaves):
            met.append((partner < at, leaves[partner]))
        else:
            met.append(None)
        leaves = [sha(*leaves[k : k + 2]) for k in range(0, len(leaves), 2)]
        at //= 2
    return leaves[0], met


def fold(digest, met):
    for m in met:
        digest = sha(digest) if m is None else sha(m[1], digest) if m[0] else sha(digest, m[1])
    return digest


def expected(rows):
    """(key, leaf, subroot, root, proof, folded root) of rows (key, group, value, claimed value)."""
    groups = {}
    for key, group, value, claimed in rows:
        leaf = sha(text_of(key), text_of(value))
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, sha(text_of(key), text_of(claimed)), key))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort()
    subroots = [climb([r[2] for r in groups[g]], 0)[0] for g in order]
    out = []
    for n, g in enumerate(order):
        root, above = climb(subroots, n)
        for at, (_, _, leaf, claimed, key) in enumerate(groups[g]):
            met = climb([r[2] for r in groups[g]], at)[1] + above
            out.append((key, leaf, subroots[n], root, "".join(m[1] for m in met if m), fold(claimed, met)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 2, "é": 3, "z": 5, "B": 1}, {"en": 700, None: 257, "de": 256}], ids=str)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(5)
    rows = []
    for group, size in sizes.items():
        rows += [(rng.choice([k * 3, k * 3, None]) if k % 50 == 7 else k * 3, group, rng.choice(["x", "", None, "y" * 99]), None) for k in range(size)]
    rows = [(k, g, v, v if n % 3 else "changed") for n, (k, g, v, _) in enumerate(rows)]
    rows += rows[:1] * 2
    docs = spark.createDataFrame(rows, "id long, grp string, value string, claimed string").repartition(3)
    leaf = lambda c: hash_tree.digest(hash_tree.field(F.col("id")), hash_tree.field(F.col(c)))
    found = hash_tree.verified_rows(docs, leaf("value"), leaf("claimed"), "grp", "id")
    found = found.withColumns({c: hash_tree.as_text(F.col(c)) for c in ("leaf", "subroot", "root", "proof", "folded_root")}).collect()
    want = sorted(expected(rows), key=str)
    # Rows that tie in every hashed field are one leaf twice; what was claimed for either may stand first.
    assert sorted((tuple(r)[:5] for r in found), key=str) == [w[:5] for w in want]
    if len(rows) > 500:
        assert sum(r.verified for r in found) == sum(w[5] == w[3] for w in want)
    else:
        assert sorted((tuple(r)[:6] for r in found), key=str) == want
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "id long, grp string, value string")
    assert hash_tree.verified_rows(docs, F.lit(b"a"), F.lit(b"a"), "grp", "id").count() == 0


def test_the_climb_has_a_row_for_every_block_of_leaves(spark, tmp_path):
    rows = spark.range(2_000).select(F.lit("en").alias("group"), F.col("id").alias("row_no"), hash_tree.digest(F.col("id").cast("string")).alias("leaf"))
    tree = hash_tree.build(rows, "group", f"{tmp_path}/nodes")
    paths = hash_tree.block_paths(spark, tree)
    assert paths.count() == 8
    assert {r.subroot for r in paths.collect()} == {tree.nodes(spark).where("top").first().digest}
