"""Decode JSON payloads of raw records into typed rows.

Payloads are read with ``from_json``, numbers, dates and lists as variants, which
are then converted with built-in expressions, so dirty producers never fail the job:

* a payload that is null, truncated or not exactly one JSON object gives no event row
  (:func:`payload_status` tells why);
* unknown fields are ignored, field names match exactly;
* ``displayDate`` may be epoch milliseconds as a number or digit string, or a
  ``yyyy-MM-dd`` text; ids may be numbers or digit strings; anything else, and
  anything out of range, is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.columns import ms_to_date, ms_to_timestamp, variant_to_long
from vitrine.params import CLICK_TOPIC, IMPRESSION_TOPIC, STAGE_TOPICS

# Numbers, dates and lists are read as variants, which tell a text from a number or a list.
_TEXT, _ANY = T.StringType(), T.VariantType()
EVENT_WIRE = T.StructType(
    [T.StructField(n, t) for n, t in {"eventId": _TEXT, "displayDate": _ANY, "channel": _TEXT, "data": _ANY, "timestamp": _ANY}.items()]
)
COUNTER_WIRE = T.StructType(
    [T.StructField(n, _ANY) for n in ("displayDate", "sellerId", "productId", "impressionCount", "clickCount")]
    + [T.StructField(n, _TEXT) for n in ("channel", "aggregationId")]
)
ITEM = "struct<sellerId variant, productId variant>"

_JSON_OPTS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

EVENT_COLUMNS = ["kafka_offset", "kind", "record_ts", "event_id", "event_ts", "display_date", "channel", "items"]


def with_object(df: DataFrame, wire: T.StructType, name: str = "_j") -> DataFrame:
    """Add the payload's fields as a struct, null unless the payload is exactly one JSON object.

    The payload is parsed as the first of two list elements, the second being
    null: text behind the object, a second object or a stray bracket then gives
    a malformed list or another number of elements.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit(",null]")), T.ArrayType(wire), _JSON_OPTS)
    out = evaluated_once(df, listed.alias("_listed"))
    alone = (F.size("_listed") == 2) & F.get("_listed", F.lit(1)).isNull()
    return out.withColumn(name, F.when(alone, F.get("_listed", F.lit(0)))).drop("_listed")


def is_object(parsed: Column) -> Column:
    """True when the payload parsed as one JSON object."""
    return parsed.isNotNull()


def payload_status(payload: Column, parsed: Column) -> Column:
    """'null_payload', 'malformed_json' or null for a decodable payload."""
    return F.when(payload.isNull(), F.lit("null_payload")).when(~is_object(parsed), F.lit("malformed_json"))


def display_ms(sent: Column) -> Column:
    """displayDate as sent, in epoch milliseconds; an ISO date means its UTC midnight."""
    text = F.to_json(sent)
    iso = F.when(text.rlike(r'^"[0-9]{4}-[0-9]{2}-[0-9]{2}"\z'), F.try_to_date(F.btrim(text, F.lit('"')), "yyyy-MM-dd"))
    return F.coalesce(variant_to_long(sent), F.unix_date(iso).cast("long") * F.lit(86_400_000))


def display_date(sent: Column) -> Column:
    """UTC calendar date of displayDate."""
    return ms_to_date(display_ms(sent))


def decode_items(data: Column) -> Column:
    """The ``data`` list as ARRAY<STRUCT<seller_id, product_id>>, in order.

    Null when ``data`` is null, absent or not a list; empty when empty.  An
    element that is not an object has null ids and leaves the others as they are.
    """

    def ids(item: Column) -> Column:
        return F.struct(variant_to_long(item["sellerId"]).alias("seller_id"), variant_to_long(item["productId"]).alias("product_id"))

    return F.transform(
        F.try_variant_get(data, "$", "array<variant>"),
        lambda x: F.when(x.isNotNull() & ~F.is_variant_null(x), ids(F.try_variant_get(x, "$", ITEM))),
    )


def evaluated_once(df: DataFrame, *exprs: Column) -> DataFrame:
    """Add named expressions computed once per row.

    Filters on a projected column are pushed below the projection with the
    column's expression substituted, so an expensive expression such as
    ``from_json`` would run again in every filter that reads it.  Columns
    produced by a generator are not substituted, so emitting the expressions
    through a one-element ``inline`` computes them exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))


def with_parsed_events(records: DataFrame, kind: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Raw records plus ``kind`` and the parsed wire struct ``_j`` (kept for quarantine)."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return with_object(records.select("kafka_offset", *keep, kind.alias("kind"), "record_ts", "record_key", "payload"), EVENT_WIRE)


def typed_event_columns(j: Column) -> list[Column]:
    return [
        j["eventId"].alias("event_id"),
        ms_to_timestamp(variant_to_long(j["timestamp"])).alias("event_ts"),
        display_date(j["displayDate"]).alias("display_date"),
        j["channel"].alias("channel"),
        decode_items(j["data"]).alias("items"),
    ]


def decode_events(records: DataFrame, kind: str, keep_payload: bool = False, keep_display_ms: bool = False) -> DataFrame:
    """Typed events of one topic: one row per record whose payload is a JSON object."""
    parsed = with_parsed_events(records, kind)
    j = F.col("_j")
    extra = []
    if keep_payload:
        extra.append(F.col("payload"))
    if keep_display_ms:
        extra.append(display_ms(j["displayDate"]).alias("display_ms"))
    return parsed.where(is_object(j)).select(
        "kafka_offset", "kind", "record_ts", *typed_event_columns(j), *extra
    )


def kind_of_topic() -> Column:
    """The kind of event that ``topic`` carries; null for other topics."""
    return F.when(F.col("topic") == IMPRESSION_TOPIC, F.lit("impression")).when(F.col("topic") == CLICK_TOPIC, F.lit("click"))


def decode_partitioned(records: DataFrame) -> DataFrame:
    """Typed events of both event topics, with ``kafka_partition``; records of other topics give nothing."""
    events = records.where(F.col("topic").isin(IMPRESSION_TOPIC, CLICK_TOPIC))
    j = F.col("_j")
    return with_parsed_events(events, kind_of_topic(), ["kafka_partition"]).where(is_object(j)).select(
        "kafka_partition", "kafka_offset", "kind", "record_ts", *typed_event_columns(j)
    )


def decode_both(impressions: DataFrame, clicks: DataFrame, **kw) -> DataFrame:
    return decode_events(impressions, "impression", **kw).unionByName(decode_events(clicks, "click", **kw))


def decode_stage_records(stage_records: DataFrame) -> DataFrame:
    """Typed counter records of the four derived topics, tagged by stage.

    Counters that are absent or null mean 0; fields a shape lacks are null.
    """
    return stage_records_with_status(stage_records).where("status is null").drop("status", "payload")


def stage_records_with_status(stage_records: DataFrame) -> DataFrame:
    """:func:`decode_stage_records` with every record: ``status`` says why one has no fields (see :func:`payload_status`)."""
    stage_of_topic = F.create_map(*[F.lit(x) for kv in STAGE_TOPICS.items() for x in kv])
    out = with_object(
        stage_records.select(
            "topic",
            "kafka_offset",
            F.try_element_at(stage_of_topic, F.col("topic")).alias("stage"),
            "record_ts",
            "record_key",
            "payload",
        ),
        COUNTER_WIRE,
    )
    j = F.col("_j")
    return out.select(
        "topic",
        "kafka_offset",
        "stage",
        "record_ts",
        "record_key",
        ms_to_date(variant_to_long(j["displayDate"])).alias("display_date"),
        variant_to_long(j["sellerId"]).alias("seller_id"),
        variant_to_long(j["productId"]).alias("product_id"),
        j["channel"].alias("channel"),
        F.coalesce(variant_to_long(j["impressionCount"]), F.lit(0).cast("long")).alias("impression_count"),
        F.coalesce(variant_to_long(j["clickCount"]), F.lit(0).cast("long")).alias("click_count"),
        j["aggregationId"].alias("aggregation_id"),
        payload_status(F.col("payload"), j).alias("status"),
        "payload",
    )
