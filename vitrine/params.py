"""Tunable constants of the counting pipeline.

The defaults: one snapshot per 10-second tumbling window, 10 ms of grace for
late updates, an alert above 10 impressions, and business days in Istanbul.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Params:
    window_ms: int = 10_000
    grace_ms: int = 10
    threshold: int = 10
    time_zone: str = "Europe/Istanbul"
    # Rows per block when a running scan is split for skew (see operators.scan).
    rank_block_rows: int = 1 << 20
    # Offsets per block when the per-topic clock is computed.
    offset_block_width: int = 1 << 22
    # Offsets per block when a topic's clock is only bounded, to tell which of two rows came first.
    clock_block_offsets: int = 1 << 12
    # Span of the time buckets used to merge the topics' logs into one order: a task sorts at most
    # one row per log and millisecond of a bucket.
    merge_bucket_ms: int = 60_000
    # Streaming only: a topic without new rows in a micro-batch is taken to stand this far behind the
    # other topic's clock, so that an idle topic holds nothing back.  None waits for it however long.
    idle_ms: int | None = None

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()

# Channel texts the producers are meant to send.
STANDARD_CHANNELS = ("WEB", "IOS", "ANDROID")

# Topic names of the event inputs and of the four derived stages.
IMPRESSION_TOPIC = "impression-topic"
CLICK_TOPIC = "click-topic"
STAGE_TOPICS = {
    "flattened-event-topic": "flattened",
    "aggregation-topic": "channel",
    "product-aggregation-topic": "product",
    "seller-aggregation-topic": "seller",
}
