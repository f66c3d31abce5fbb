"""Flatten decoded events into counted rows, and split out what cannot be counted.

An impression counts once for every item it displays (a repeated item counts
twice); a click counts only for its first item, and later click items are
never inspected.  A counted item needs a business day, a seller and a product;
items missing one of them are reported by :func:`invalid_records` and left out
of every total, so one bad producer cannot stop the counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.decode import evaluated_once, payload_status, typed_event_columns, with_parsed_events


FLAT_COLUMNS = [
    "kafka_offset",
    "item_pos",
    "record_ts",
    "display_date",
    "seller_id",
    "product_id",
    "channel",
    "impression_count",
    "click_count",
]


def counted_items(kind: Column | None = None) -> Column:
    """The items an event counts for, each tagged with its zero-based position.

    All items of an impression; the first item of a click.
    """
    kind = F.col("kind") if kind is None else kind
    tagged = F.transform(
        F.col("items"),
        lambda x, i: F.struct(i.alias("item_pos"), x["seller_id"].alias("seller_id"), x["product_id"].alias("product_id")),
    )
    return F.when(kind == "click", F.slice(tagged, 1, 1)).otherwise(tagged)


def item_problem(display_date: Column, item: Column) -> Column:
    """First reason an item cannot be counted, or null."""
    return (
        F.when(display_date.isNull(), F.lit("missing_display_date"))
        .when(item["seller_id"].isNull(), F.lit("missing_seller_id"))
        .when(item["product_id"].isNull(), F.lit("missing_product_id"))
    )


def counted_events(events: DataFrame, keep: list[str] | None = None, seq: str = "kafka_offset") -> DataFrame:
    """One row per event with at least one countable item; ``valid_items`` lists them.

    Event-level form of the flattened rows: the arrival clock is computed on
    it before the items are exploded.  ``seq`` names the arrival-order column.
    """
    keep = keep or []
    valid = F.filter(counted_items(), lambda it: item_problem(F.col("display_date"), it).isNull())
    out = evaluated_once(
        events.select("kind", seq, "record_ts", "display_date", "channel", "items", *keep), valid.alias("valid_items")
    ).drop("items")
    return out.where(F.size("valid_items") > 0)


def explode_counted(counted: DataFrame, extra: list[str] | None = None, seq: str = "kafka_offset") -> DataFrame:
    """Counted events to one row per countable item, with its counts."""
    extra = extra or []
    is_imp = F.col("kind") == "impression"
    return counted.select(
        "kind",
        seq,
        "record_ts",
        "display_date",
        "channel",
        *extra,
        F.posexplode("valid_items").alias("valid_idx", "it"),
    ).select(
        "kind",
        seq,
        F.col("it.item_pos").alias("item_pos"),
        "record_ts",
        "display_date",
        F.col("it.seller_id").alias("seller_id"),
        F.col("it.product_id").alias("product_id"),
        "channel",
        F.when(is_imp, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("impression_count"),
        F.when(is_imp, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("click_count"),
        *extra,
        "valid_idx",
    )


def flatten(events: DataFrame, seq: str = "kafka_offset", keep: list[str] | None = None) -> DataFrame:
    """Valid flattened rows of decoded events of either kind (no arrival order)."""
    return explode_counted(counted_events(events, keep, seq), keep, seq).drop("valid_idx")


def flatten_impressions(impressions: DataFrame) -> DataFrame:
    return flatten(impressions).select(*FLAT_COLUMNS)


def flatten_clicks(clicks: DataFrame) -> DataFrame:
    return flatten(clicks).select(*FLAT_COLUMNS)


def checked_events(records: DataFrame, kind: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events of all records, with their payload; ``status`` says why a record is no event (see :func:`payload_status`).

    Valid rows and problems can both be taken from it, so a job that stores it decodes its payloads once.
    """
    parsed = with_parsed_events(records, kind, keep)
    status = payload_status(F.col("payload"), F.col("_j"))
    return parsed.select("kind", "kafka_offset", "record_ts", "payload", *keep, status.alias("status"), *typed_event_columns(F.col("_j")))


def invalid_records(records: DataFrame, kind: str | Column, keep: Sequence[str] = (), values: Sequence[str] = ()) -> DataFrame:
    """Quarantine rows of one topic: bad payloads, and counted items that cannot be counted.

    Columns: kind, kafka_offset, item_pos (null for a bad payload), reason, payload, and those of ``keep``.
    ``values`` adds decoded values: ``seller_id``, ``product_id`` and fields of the event.
    """
    return problems_of(checked_events(records, kind, keep), keep, values)


def problems_of(events: DataFrame, keep: Sequence[str] = (), values: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`invalid_records`, from :func:`checked_events`."""
    bad_items = F.filter(
        F.transform(counted_items(), lambda it: F.struct(
            it["item_pos"].alias("item_pos"), item_problem(F.col("display_date"), it).alias("reason"),
            it["seller_id"].alias("seller_id"), it["product_id"].alias("product_id"),
        )),
        lambda p: p["reason"].isNotNull(),
    )
    no_id = F.lit(None).cast("long")
    bad_payload = F.array(F.struct(
        F.lit(None).cast("int").alias("item_pos"), F.col("status").alias("reason"), no_id.alias("seller_id"), no_id.alias("product_id")
    ))
    problems = F.when(F.col("status").isNotNull(), bad_payload).otherwise(bad_items)
    of_event = [c for c in values if c not in ("seller_id", "product_id")]
    return events.select("kind", "kafka_offset", "payload", *keep, *of_event, F.inline(problems)).select(
        "kind", "kafka_offset", "item_pos", "reason", "payload", *keep, *values
    )
