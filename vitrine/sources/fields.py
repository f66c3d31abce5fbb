"""Inventory of the fields that records really carry, declared or not."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECLARED = ("eventId", "displayDate", "channel", "timestamp", "data", "data[]", "data[].sellerId", "data[].productId")
_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_FOUND = "kind string, field string, json_type string, records long, first_offset long, last_offset long"


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


def fields_of(payload: str | None) -> set[tuple[str, str]]:
    """(path, JSON type) of every value in a payload, at any depth; nothing unless it is one JSON object."""
    try:
        top = json.loads(payload or "", parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [(None, top)] if isinstance(top, dict) else []
    while left:
        path, value = left.pop()
        start = "" if path is None else f"{path}."
        inside = ((start + k, x) for k, x in value.items()) if isinstance(value, dict) else ((f"{path}[]", x) for x in value)
        for at, x in inside:
            found.add((at, _TYPES[type(x)]))
            if isinstance(x, (dict, list)):
                left.append((at, x))
    return found


def field_inventory(records: DataFrame) -> DataFrame:
    """One row per kind, field and JSON type, with the number of records and their first and last offset.

    ``records`` needs ``kind``, ``kafka_offset`` and ``payload``.  Built-in functions follow a JSON value to a fixed depth
    only, so Python reads the payloads; each task sends its own sums on, not a row per value.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for kind, offset, payload in zip(*(c.to_pylist() for c in batch.columns)):
                for at in fields_of(payload):
                    n = sums.setdefault((kind, *at), [0, offset, offset])
                    n[:] = n[0] + 1, min(n[1], offset), max(n[2], offset)
            rows = [(k, f.encode("utf-8", "replace").decode(), t, *n) for (k, f, t), n in sums.items()]
            names = [field.split()[0] for field in _FOUND.split(", ")]
            types = [pa.string()] * 3 + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    found = records.select("kind", "kafka_offset", "payload").mapInArrow(count, _FOUND)
    return found.groupBy("kind", "field", "json_type").agg(
        F.col("field").isin(*DECLARED).alias("declared"), F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
    )
