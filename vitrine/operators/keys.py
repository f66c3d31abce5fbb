"""Joins on grouping keys where a null is a key of its own, as in ``groupBy``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality; the key columns appear once.

    Both sides are aliased, so tables derived from the same input join without
    ambiguity.
    """
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")
    cond = reduce(lambda a, b: a & b, [F.col(f"_lhs.{k}").eqNullSafe(F.col(f"_rhs.{k}")) for k in keys])
    joined = lhs.join(rhs, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*[F.col(f"_lhs.{c}").alias(c) for c in left.columns])
    others = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_lhs.{c}").alias(c) for c in left.columns], *[F.col(f"_rhs.{c}").alias(c) for c in others])
