"""Running (prefix) sums and maxima per key, split so a hot key never sits in one task.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task;
with one seller in a third of all rows that task holds a third of the data.
:func:`running` instead cuts each key's rows into blocks of a monotone block
column (for example ``arrival_rank div 2^20``), and

1. aggregates each (key, block) - a small table, partial-aggregated map side;
2. takes the prefix over blocks per key on that small table ("carry");
3. appends one carry row in front of each (key, block) and runs the window
   partitioned by (key, block), so no task holds more than one block.

Sums and maxima are associative, so the carry row composes exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_scan_block"
_TAG = "_scan_is_row"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    sums: Mapping[str, Column | str] | None = None,
    maxes: Mapping[str, Column | str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums and maxima per ``by`` in ``order``, up to each row or (not ``inclusive``) before it.

    ``block`` must be non-decreasing in ``order`` within each ``by`` group;
    ``order`` must be a total order within each group.  ``by`` columns may
    hold nulls: a null is its own group, as in ``groupBy``.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    by = list(by)
    vals = {f"_v_s_{n}": _col(c) for n, c in sums.items()}
    vals.update({f"_v_m_{n}": _col(c) for n, c in maxes.items()})
    rows = df.withColumn(_BLK, block).select("*", *[c.alias(n) for n, c in vals.items()], F.lit(True).alias(_TAG))

    block_aggs = [F.sum(f"_v_s_{n}").alias(f"_v_s_{n}") for n in sums] + [
        F.max(f"_v_m_{n}").alias(f"_v_m_{n}") for n in maxes
    ]
    per_block = rows.groupBy(*by, _BLK).agg(*block_aggs)
    before = Window.partitionBy(*by).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *by,
        _BLK,
        *[F.sum(f"_v_s_{n}").over(before).alias(f"_v_s_{n}") for n in sums],
        *[F.max(f"_v_m_{n}").over(before).alias(f"_v_m_{n}") for n in maxes],
        F.lit(False).alias(_TAG),
    )

    both = rows.unionByName(carry, allowMissingColumns=True)
    upto = (
        Window.partitionBy(*by, _BLK)
        .orderBy(F.col(_TAG).asc(), *[F.col(o).asc() for o in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    out = both.select(
        "*",
        *[F.sum(f"_v_s_{n}").over(upto).alias(n) for n in sums],
        *[F.max(f"_v_m_{n}").over(upto).alias(n) for n in maxes],
    ).where(F.col(_TAG))
    return out.drop(_BLK, _TAG, *vals.keys())
