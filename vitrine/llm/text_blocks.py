"""Corpus-wide values for the items of many texts, without a row for every item of every text.

Texts are read in blocks of some megabytes.  A block lists its different items
once, and each of its texts refers to them by their place in that list.  So only
the lists are joined with the corpus-wide values, not the texts' own items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_BYTES = 8 << 20
ROWS_AT_ONCE = 64


class Places(dict):
    """Numbers items from 0 in the order in which they are first asked for."""

    def __missing__(self, item) -> int:
        self[item] = place = len(self)
        return place


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[int, pa.Table]]:
    """A task's rows as numbered blocks: a block ends once its texts fill BLOCK_BYTES, and no text is cut."""
    number = TaskContext.get().partitionId() << 32
    rows, size = [], 0
    for batch in batches:
        for k in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(k, ROWS_AT_ONCE)
            rows.append(part)
            size += part.column(text).get_total_buffer_size() * len(part) // max(1, len(batch))
            if size >= BLOCK_BYTES:
                yield number, pa.Table.from_batches(rows)
                number, rows, size = number + 1, [], 0
    if rows:
        yield number, pa.Table.from_batches(rows)


def packed(places: np.ndarray) -> bytes:
    """A text's places as sorted differences and repeat counts, which compress well."""
    found, times = np.unique(places, return_counts=True)
    return np.diff(found, prepend=0).astype("<i4").tobytes() + times.astype("<i4").tobytes()


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(places, times) of :func:`packed`."""
    steps, times = np.frombuffer(data, "<i4").reshape(2, -1)
    return np.cumsum(steps), times


def by_block(texts: DataFrame, values: DataFrame, judge: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `judge` to the texts of each block and the values of the block's items; the tables must be read apart."""
    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(judge, schema)
