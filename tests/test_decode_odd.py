"""Odd payloads, made up for the tests: valid values survive and nothing stops a job."""

import datetime as dt

import pytest

from vitrine.operators.flatten import flatten, invalid_records
from vitrine.sources.decode import decode_events

TS = dt.datetime(2026, 6, 1, 12)
DAY = dt.date(2026, 6, 1)
MS = 1_780_272_000_000


def events(spark, payloads):
    rows = [(k, TS, None, p) for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_offset long, record_ts timestamp, record_key string, payload string")


def decoded(spark, payloads):
    return {r.kafka_offset: r for r in decode_events(events(spark, payloads), "impression").collect()}


@pytest.mark.parametrize(
    "sent, day",
    [
        (str(MS), DAY), (f'"{MS}"', DAY), ('"2026-06-01"', DAY), (f"{MS}.0", DAY), ("1.780272e12", DAY), ("null", None), ('"soon"', None),
        (f"{MS}000", None), ("999999999999999999", None), ("99999999999999999999999", None), ("1.5", None), ('"2026-13-01"', None),
        (f'"{MS}.0"', None), ('"1.780272e12"', None), (f'"{MS}\\n"', None), ('"2026-06-01\\n"', None), ("[1]", None),
    ],
)
def test_display_date(spark, sent, day):
    found = decoded(spark, [f'{{"displayDate": {sent}, "timestamp": {sent}}}'])
    assert found[0].display_date == day


def test_ids_are_full_longs_and_bad_elements_lose_only_themselves(spark):
    top = 2**63 - 1
    items = f'[{{"sellerId": {top}, "productId": "{-top}"}}, 5, null, {{"sellerId": 1.0, "productId": "x"}}, {{"sellerId": {top + 1}, "productId": 2}}]'
    payload = f'{{"displayDate": {MS}, "data": {items}}}'
    found = decoded(spark, [payload])[0]["items"]
    assert [i and tuple(i) for i in found] == [(top, -top), (None, None), None, (1, None), (None, 2)]
    records = events(spark, [payload])
    assert flatten(decode_events(records, "impression")).count() == 1
    assert sorted(r.item_pos for r in invalid_records(records, "impression").collect()) == [1, 2, 3, 4]


def test_only_one_whole_object_is_an_event(spark):
    good = ['{"eventId": "a"}', ' {"eventId": "a", "more": {"deep": [1, "]"]}}\n', "{}"]
    bad = ['{"eventId": "a"} x', '{"eventId": "a"}{"eventId": "b"}', '{"eventId": "a"},{"eventId": "b"}', "{'eventId': 'a'}", '{"eventId": "a"',
           '{"eventId": "a"} ]', '[{"eventId": "a"}]', "5", "null", "", None]
    assert sorted(decoded(spark, good + bad)) == [0, 1, 2]
    assert invalid_records(events(spark, bad), "impression").count() == len(bad)


def test_texts_are_not_taken_for_numbers_or_lists(spark):
    items = '[{"sellerId": "7.0", "productId": 7.0}, {"sellerId": "1e3", "productId": 1e3}, {"sellerId": "12\\n", "productId": "12"}]'
    found = decoded(spark, [f'{{"data": {items}}}', '{"data": "[{\\"sellerId\\": 1, \\"productId\\": 2}]"}', '{"data": []}', '{"data": null}'])
    assert [tuple(i) for i in found[0]["items"]] == [(None, 7), (None, 1000), (None, 12)]
    assert [found[k]["items"] for k in (1, 2, 3)] == [None, [], None]


def test_only_the_dot_on_an_i_is_dropped_from_channels(spark):
    from vitrine.plans.corrections import unified_channel

    rows = spark.createDataFrame([("W\u0307EB",), ("ANDRO\u0130D",), ("i\u0307os",)], "channel string")
    assert [r[0] for r in rows.select(unified_channel("channel")).collect()] == ["W\u0307EB", "ANDROID", "IOS"]
