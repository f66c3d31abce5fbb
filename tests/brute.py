"""Record-at-a-time restatement of the snapshot rule, for small inputs in tests.

It walks the rows in arrival order exactly as the rule is worded - one total,
one update time and one clock, window values replaced until the clock closes
them - with none of the set-based shortcuts of the Spark operators.
"""

from __future__ import annotations

from collections import defaultdict


def arrival_order(rows):
    """Sort flattened rows (dicts with kind, kafka_offset, item_pos, ts) into arrival order.

    ``topic_time`` is the running maximum of ``ts`` per kind in (offset, item) order.
    """
    out = []
    for kind in ("impression", "click"):
        clock = None
        for r in sorted((r for r in rows if r["kind"] == kind), key=lambda r: (r["kafka_offset"], r["item_pos"])):
            clock = r["ts"] if clock is None else max(clock, r["ts"])
            out.append(dict(r, topic_time=clock))
    out.sort(key=lambda r: (r["topic_time"], 0 if r["kind"] == "impression" else 1, r["kafka_offset"], r["item_pos"]))
    return out


def snapshot_rule(rows, key_of, window_ms=10_000, grace_ms=10, tie_of=None):
    """Run the snapshot rule over rows (dicts with ts, imp, clk) in the given order.

    Returns (published, still_open).  ``published`` is in emission order:
    (closing_position, window_end, tie, key) order, each item a dict with key,
    window_start, window_end, imp, clk, update_ts, and the key's first row.
    """
    tie_of = tie_of or (lambda key: str(key))
    total = defaultdict(lambda: [0, 0])
    update = {}
    first = {}
    values = {}
    pending = set()
    clock = None
    published = []
    for pos, r in enumerate(rows):
        k = key_of(r)
        first.setdefault(k, r)
        total[k][0] += r["imp"]
        total[k][1] += r["clk"]
        update[k] = r["ts"] if k not in update else max(update[k], r["ts"])
        clock = r["ts"] if clock is None else max(clock, r["ts"])
        ws = update[k] - update[k] % window_ms
        if ws + window_ms + grace_ms > clock:
            values[(k, ws)] = (total[k][0], total[k][1], update[k])
            pending.add((k, ws))
        closing = sorted(
            (p for p in pending if p[1] + window_ms + grace_ms <= clock),
            key=lambda p: (p[1], tie_of(p[0])),
        )
        for k2, ws2 in closing:
            pending.discard((k2, ws2))
            imp, clk, upd = values[(k2, ws2)]
            published.append(
                dict(key=k2, window_start=ws2, window_end=ws2 + window_ms, imp=imp, clk=clk, update_ts=upd,
                     first=first[k2], pos=pos)
            )
    still_open = []
    for k2, ws2 in sorted(pending, key=lambda p: (p[1], tie_of(p[0]))):
        imp, clk, upd = values[(k2, ws2)]
        still_open.append(dict(key=k2, window_start=ws2, window_end=ws2 + window_ms, imp=imp, clk=clk, update_ts=upd,
                               first=first[k2]))
    return published, still_open


def as_stage_rows(published, carry):
    """Published snapshots as the next stage's input rows (record time = update time)."""
    return [dict(carry(p), ts=p["update_ts"], imp=p["imp"], clk=p["clk"]) for p in published]
