"""Test message decoding, validation and encoding."""

import json
import math

import pytest

from spendwatch import schemas
from spendwatch.operators.messages import decode, encode, message_events
from spendwatch.plans import ingest
from spendwatch.plans.inputs import read_archived_events
from spendwatch.sources.datasets import Dataset
from tests.builders import (
    timestamp_at,
    make_df,
    make_payload,
    make_payment,
    make_raw_message,
)
from tests.compare import assert_same_rows, collect_rows, collect_column

VALID_PAYLOAD = make_payload(5, 12.5)

# Synthetic payloads, most of them deliberately corrupted, paired with the expected decoded fields.
CASES = {
    "plain": (
        VALID_PAYLOAD,
        {"user_id": "a", "event_time": timestamp_at(5), "amount": 12.5, "reason": None},
    ),
    "spread over lines": (
        b"\n " + VALID_PAYLOAD.replace(b",", b",\r\n") + b"\n",
        {"reason": None},
    ),
    "extra field": (
        make_payload(5, 1, extra={"amount": 9}),
        {"amount": 1.0, "reason": None},
    ),
    "number as user": (make_payload(5, 1.0, 7), {"user_id": "7", "reason": None}),
    "decimal as user": (
        VALID_PAYLOAD.replace(b'"a"', b"1.50"),
        {"user_id": "1.50", "reason": None},
    ),
    "power as user": (VALID_PAYLOAD.replace(b'"a"', b"-1e3"), {"user_id": "-1e3"}),
    "quoted decimal": (
        b'{"extra": {"location": 1.50}, "location": "1.5"}',
        {"location": "1.5"},
    ),
    "empty user": (make_payload(5, 1.0, ""), {"user_id": "", "reason": None}),
    "negative amount": (make_payload(5, -3.0), {"amount": -3.0, "reason": None}),
    "quoted label": (
        make_payload(5, 1.0, injected_anomaly="true"),
        {"injected_anomaly": None},
    ),
    "offset": (
        make_payload(0, 1, timestamp="2024-01-01T05:30:05.25+05:30"),
        {"event_time": timestamp_at(5.25)},
    ),
    "zulu": (
        make_payload(0, 1, timestamp="2024-01-01T00:00:05Z"),
        {"event_time": timestamp_at(5)},
    ),
    "no offset": (
        make_payload(0, 1, timestamp="2024-01-01T00:00:05"),
        {"event_time": timestamp_at(5)},
    ),
    "no seconds": (
        make_payload(0, 1, timestamp="2024-01-01T00:01"),
        {"event_time": timestamp_at(60)},
    ),
    "basic format": (
        make_payload(0, 1, timestamp="20240101T000005Z"),
        {"event_time": timestamp_at(5)},
    ),
    "basic, no seconds": (
        make_payload(0, 1, timestamp="20240101T0531+0530"),
        {"event_time": timestamp_at(60)},
    ),
    "basic, no offset": (
        make_payload(0, 1, timestamp="20240101T000005,5"),
        {"event_time": timestamp_at(5.5)},
    ),
    "no such day": (
        make_payload(0, 1, timestamp="2023-02-29T00:00:00Z"),
        {"reason": "bad_time"},
    ),
    "bare year": (make_payload(0, 1, timestamp="2024"), {"reason": "bad_time"}),
    "quoted amount": (
        make_payload(5, "12.5"),
        {"user_id": "a", "amount": None, "reason": "bad_amount"},
    ),
    "quoted infinity": (
        make_payload(5, "Infinity"),
        {"amount": None, "reason": "bad_amount"},
    ),
    "bare infinity": (
        make_payload(5, -math.inf),
        {"amount": -math.inf, "reason": "bad_amount"},
    ),
    "bare nan": (make_payload(5, math.nan), {"user_id": "a", "reason": "bad_amount"}),
    "quoted beside bare nan": (
        make_payload(5, "NaN", extra=math.nan),
        {"user_id": "a", "amount": None},
    ),
    "miscased field": (
        VALID_PAYLOAD.replace(b"user_id", b"User_ID"),
        {"reason": "no_user"},
    ),
    "empty object": (b"{}", {"reason": "no_user"}),
    "null": (None, {"reason": "empty"}),
    "no bytes": (b"", {"reason": "empty"}),
    "white space": (b"  ", {"reason": "malformed"}),
    "json null": (b"null", {"reason": "malformed"}),
    "array": (b"[" + VALID_PAYLOAD + b"]", {"user_id": None, "reason": "malformed"}),
    "cut short": (VALID_PAYLOAD[:-3], {"user_id": None, "reason": "malformed"}),
    "trailing rubbish": (
        VALID_PAYLOAD + b" x",
        {"user_id": None, "reason": "malformed"},
    ),
    "two objects": (
        VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        {"user_id": None, "reason": "malformed"},
    ),
    "closes the list": (
        VALID_PAYLOAD + b",{}]",
        {"user_id": None, "reason": "malformed"},
    ),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), {"reason": "malformed"}),
    "not utf-8": (
        VALID_PAYLOAD.replace(b'"a"', b'"\xff"'),
        {"amount": None, "reason": "malformed"},
    ),
}


@pytest.fixture(scope="module")
def decoded(spark):
    messages = [
        make_raw_message(payload, key=name.encode())
        for name, (payload, _) in CASES.items()
    ]
    rows = decode(make_df(spark, messages, schemas.MESSAGES)).toArrow().to_pylist()
    return {row["msg_key"].decode(): row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_decoding(decoded, case):
    _, expected = CASES[case]
    assert {name: decoded[case][name] for name in expected} == expected


def test_encodes_timestamps_with_zero_or_six_fractional_digits(spark):
    events_df = make_df(
        spark, [make_payment(second, 1.0) for second in (2, 2.0304, 2.000001)]
    )
    payloads = [
        json.loads(value) for value in collect_column(encode(events_df), "msg_value")
    ]
    assert [payload["timestamp"] for payload in payloads] == [
        "2024-01-01T00:00:02+00:00",
        "2024-01-01T00:00:02.030400+00:00",
        "2024-01-01T00:00:02.000001+00:00",
    ]


def test_encode_decode_round_trip(spark, odd_data):
    events_df = read_archived_events(spark, odd_data).drop("received_at")
    assert_same_rows(
        message_events(encode(events_df)).select(*events_df.columns), events_df
    )


def test_publish_writes_plain_json_and_is_idempotent(spark, odd_data, folder):
    for _ in range(2):
        published_df = ingest.publish_transactions(spark, odd_data, output=folder.path)
    actual = [
        (key, timestamp, amount, *json.loads(value).items())
        for key, timestamp, amount, value in collect_rows(published_df)
    ]
    expected = []
    for event in read_archived_events(spark, odd_data).toArrow().to_pylist():
        event["timestamp"] = event["event_time"].isoformat()
        fields = [(name, event[name]) for name in schemas.PAYLOAD.names]
        expected.append(
            (event["user_id"], event["timestamp"], event["amount"], *fields)
        )
    assert_same_rows(actual, expected)
    unpublished_count = Dataset(spark, folder.path).table("unpublished").count()
    assert (
        len(actual) + unpublished_count
        == Dataset(spark, odd_data).transactions().count()
    )


def test_quarantine_accounts_for_all_messages_and_preserves_rejected_bytes(
    spark, odd_data, folder
):
    ingest.quarantine_bad_messages(spark, odd_data, output=folder.path)
    messages_df = Dataset(spark, odd_data).messages()
    output_dataset = Dataset(spark, folder.path)
    rejects_df = output_dataset.table("rejects").select(*messages_df.columns)
    assert (
        output_dataset.transactions().count() + rejects_df.count()
        == messages_df.count()
    )
    assert rejects_df.exceptAll(messages_df).isEmpty()
