"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: dates are derived
from epoch milliseconds with integer arithmetic, and the business day uses an
explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Epoch milliseconds of years 1 to 9999, which dates and timestamps can hold everywhere.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value (floor division); null outside years 1 to 9999."""
    ms = in_calendar(ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def in_calendar(ms) -> Column:
    """Epoch milliseconds as given, null outside years 1 to 9999."""
    ms = col_(ms)
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def ms_to_timestamp(ms) -> Column:
    """The instant of an epoch-millisecond value; null outside years 1 to 9999."""
    return F.timestamp_millis(in_calendar(ms))


def date_to_ms(d) -> Column:
    """Epoch milliseconds of a date's UTC midnight."""
    return F.unix_date(col_(d)).cast("long") * F.lit(DAY_MS)


def ts_to_ms(ts) -> Column:
    return F.unix_millis(col_(ts))


def business_day(ts, time_zone: str = "Europe/Istanbul") -> Column:
    """Calendar day of an instant in the given zone, with its historical offsets.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    time; the day is then taken with integer arithmetic, so the result does
    not depend on the session time zone.
    """
    return ms_to_date(ts_to_ms(F.from_utc_timestamp(col_(ts), time_zone)))


def window_start(ts, window_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``window_ms`` holding ``ts``."""
    ms = ts_to_ms(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(window_ms)))


def window_end(start, window_ms: int) -> Column:
    return F.timestamp_millis(ts_to_ms(start) + F.lit(window_ms))


def variant_to_long(value) -> Column:
    """A whole JSON number or a text of digits as a long; anything else, or beyond a long, is null."""
    text = F.to_json(col_(value))  # texts keep their quotes
    digits = F.when(text.rlike(r'^("-?[0-9]+"|-?[0-9]+)\z'), F.btrim(text, F.lit('"')).try_cast("long"))
    number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("decimal(38,10)"))
    return F.coalesce(digits, F.when(number == F.floor(number), number.try_cast("long")))


def channel_text(channel) -> Column:
    """Channel as it appears in an aggregation id: a null channel is the text 'null'."""
    return F.coalesce(col_(channel), F.lit("null"))


def channel_agg_id(display_date, seller_id, product_id, channel) -> Column:
    """Undelimited id of the (day, seller, product, channel) grain."""
    return F.concat(
        date_to_ms(display_date).cast("string"),
        col_(seller_id).cast("string"),
        col_(product_id).cast("string"),
        channel_text(channel),
    )


def product_agg_id(display_date, product_id) -> Column:
    return F.concat(date_to_ms(display_date).cast("string"), col_(product_id).cast("string"))


def seller_agg_id(display_date, seller_id) -> Column:
    return F.concat(date_to_ms(display_date).cast("string"), col_(seller_id).cast("string"))


def alert_message(display_date, seller_id, impression_count, click_count) -> Column:
    """Log line of a seller alert, in the seller counter record's text form."""
    return F.format_string(
        "SellerAggregationDto(displayDate=%s, sellerId=%d, impressionCount=%d, clickCount=%d)",
        col_(display_date).cast("string"),
        col_(seller_id),
        col_(impression_count),
        col_(click_count),
    )


def product_alert_message(display_date, seller_id, product_id, impression_count, click_count) -> Column:
    """Log line of a product alert, in the product counter record's text form."""
    return F.format_string(
        "ProductAggregationDto(displayDate=%s, sellerId=%d, productId=%d, impressionCount=%d, clickCount=%d)",
        col_(display_date).cast("string"),
        col_(seller_id),
        col_(product_id),
        col_(impression_count),
        col_(click_count),
    )


def ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    den = col_(den)
    return F.when(den != 0, col_(num).cast("double") / den.cast("double"))
