"""Near-duplicate embeddings by cross-polytope hashing with verified pairs.

Each vector is turned by pseudo-random rotations (three rounds of random signs
and a fast Hadamard transform) and hashed to the nearest vertex of the
cross-polytope: the largest coordinate and its sign.  Several such hashes form a
bucket key, and every vector also probes the buckets of its runner-up vertices.
All pairs in a bucket are compared by cosine in double precision; a pair that
meets in several buckets counts in the first of them only.

Vectors are compared within their label.  Equal vectors are compared once and
counted as often as they occur.  Large buckets are split into tiles that return
link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import buckets, connected_groups, saved

TABLES = 8
HASHES = 2  # cross-polytope hashes that form a key
PROBES = 3  # buckets per table: the nearest, and the nearest runner-ups
TILE = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    h = 1
    while h < width:
        x = x.reshape(n, width // (2 * h), 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        h *= 2
    return x / np.sqrt(width)


def bucket_keys(units: np.ndarray, seed: int = 8) -> np.ndarray:
    """Rows of TABLES * PROBES distinct bucket keys of unit vectors, in a fixed order of tables and probes."""
    n, width = units.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :width] = units
    random = np.random.default_rng(seed)
    keys = np.zeros((n, TABLES, PROBES), np.int64)
    at = np.arange(n)
    for table in range(TABLES):
        best, second, gaps = [], [], []
        for _ in range(HASHES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            large = np.abs(turned[at[:, None], order])
            order = np.where((large[:, 0] >= large[:, 1])[:, None], order, order[:, ::-1])
            vertex = order * 2 + (turned[at[:, None], order] < 0)
            best.append(vertex[:, 0])
            second.append(vertex[:, 1])
            gaps.append(np.abs(large[:, 0] - large[:, 1]))
        # Probe the runner-up of one hash at a time, the one with the smallest gap first.
        turns = np.argsort(np.array(gaps), axis=0, kind="stable")
        for probe in range(PROBES):
            key = np.full(n, table, np.int64)
            for k in range(HASHES):
                other = (turns[probe - 1] == k) if probe else np.zeros(n, bool)
                key = key * (2 * size) + np.where(other, second[k], best[k])
            keys[:, table, probe] = key
    return keys.reshape(n, TABLES * PROBES)


def _tile_links(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within the tiles of one bucket: counts per vector and a spanning set of links."""
    unit = rows["unit"].to_numpy()
    keys = np.stack(rows["keys"].to_numpy())
    vec, times = rows["vec"].to_numpy(), rows["times"].to_numpy()
    key, part, tile = rows["key"].to_numpy(), rows["part"].to_numpy(), rows["tile"].to_numpy()
    across = rows["across"].to_numpy()
    counts = np.zeros(len(rows), np.int64)
    order = np.argsort(tile, kind="stable")
    cuts = np.flatnonzero(np.diff(tile[order])) + 1
    found = []
    for members in np.split(order, cuts):
        if len(members) < 2:
            continue
        units = np.stack(unit[members]).astype(np.float64)  # a bucket's vectors have one length
        i, j = np.nonzero(np.triu(units @ units.T >= min_cosine - 1e-12, 1))
        exact = np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine
        i, j = members[i[exact]], members[j[exact]]
        fits = (vec[i] != vec[j]) & (~across[i] | (part[i] != part[j]))
        i, j = i[fits], j[fits]
        if not len(i):
            continue
        # The pair counts here only if this is the first bucket in which the two meet.
        for k in range(0, len(i), 4_096):
            a, b = i[k : k + 4_096], j[k : k + 4_096]
            meets = (keys[a][:, :, None] == keys[b][:, None, :]).any(axis=2)
            here = keys[a, meets.argmax(axis=1)] == key[a]
            a, b = a[here], b[here]
            np.add.at(counts, a, times[b])
            np.add.at(counts, b, times[a])
        # Every vector links to the smallest place it can reach in the tile: one link each spans all.
        root = np.arange(len(rows))
        while True:
            before = root[members].copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
            if (root[members] == before).all():
                break
        moved = members[root[members] != members]
        found.append(np.stack([vec[moved], vec[root[moved]]], axis=1))
    linked = counts > 0
    spans = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pd.DataFrame(
        {
            "a": np.concatenate([vec[linked], spans[:, 0]]),
            "b": np.concatenate([np.zeros(int(linked.sum()), np.int64), spans[:, 1]]),
            "links": np.concatenate([counts[linked], np.zeros(len(spans), np.int64)]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors`.

    `n_links` counts the other vectors with the same label and a cosine of at
    least `min_cosine`; `component_id` is the smallest vec_id reachable over such
    links.  Vectors that are null, empty or zero, that hold null or non-finite
    components, or that have no label link with nothing.  Vectors of different
    length do not link.  Repeated rows are vectors of their own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).alias("label"))
    sound = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    rows = saved(rows.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")))
    same = F.xxhash64("label", "embedding")
    classes = saved(
        rows.where("sound").groupBy(same.alias("vec"))
        .agg(F.count(F.lit(1)).alias("times"), F.min("vec_id").alias("first_id"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                raw = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                raw /= np.abs(raw).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                units = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                label = pd.util.hash_array(part["label"].astype(str).to_numpy()).view(np.int64)[:, None]
                keys = (bucket_keys(units) * 0x9E3779B97F4A7C1 + raw.shape[1]) ^ label
                yield pd.DataFrame({"vec": part["vec"].to_numpy(), "times": part["times"].to_numpy(), "unit": list(units), "keys": list(keys)})

    keyed = saved(
        classes.select("vec", "times", "label", "embedding").mapInPandas(hashed, "vec long, times long, unit array<double>, keys array<long>")
    )
    places = keyed.select("vec", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = places.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").withColumn("parts", F.ceil(F.col("size") / TILE))
    tiles = (
        places.join(sizes, "key")
        .withColumn("part", F.pmod(F.xxhash64("vec", F.lit(7)), "parts"))
        .select("vec", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("vec", "key", "part", (F.col("part") != F.col("other")).alias("across"), F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
        .withColumn("tile", F.xxhash64("key", "lo", "hi"))
        .drop("lo", "hi")
    )
    tiles = saved(tiles)
    n = buckets(tiles.count(), 2_000)
    met = saved(
        tiles.join(keyed, "vec").groupBy(F.pmod("tile", F.lit(n)).alias("bucket"))
        .applyInPandas(lambda part: _tile_links(part, min_cosine), "a long, b long, links long")
    )
    groups = connected_groups(met.where("links = 0").select("a", "b")).withColumnRenamed("node", "vec")
    members = groups.join(classes.select("vec", "first_id"), "vec")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    found = (
        classes.select("vec", "times", "first_id")
        .join(met.where("links > 0").groupBy(F.col("a").alias("vec")).agg(F.sum("links").alias("links")), "vec", "left")
        .join(groups.join(smallest, "root").select("vec", "group_id"), "vec", "left")
        .select("vec", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("group_id", "first_id").alias("component_id"))
    )
    keyed_rows = rows.select("vec_id", F.when(F.col("sound"), same).alias("vec"))
    return keyed_rows.join(found, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
