"""Tests for decoding topic messages. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import timedelta

import pytest

from examlake.functions.messages import decode_messages, extract_valid_events
from examlake.schema import SESSION_MESSAGES
from tests.support import utc_timestamp, create_df, collect_records, collect_sorted_rows

ABSENT = object()


def make_payload(**overrides) -> bytes:
    fields = {
        "session_id": 1,
        "student_id": 2,
        "test_id": 3,
        "question_id": 4,
        "choice_id": 5,
        "session_start_time": "2024-01-01T10:00:00Z",
        "session_end_time": "2024-01-01T10:05:00Z",
        **overrides,
    }
    present_fields = {
        name: value for name, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, ensure_ascii=False).encode()


ERROR_REASON_CASES = {
    "plain": (make_payload(), None),
    "padded": (b" \n" + make_payload() + b"\t ", None),
    "viewed only": (make_payload(choice_id=None), None),
    "choice left out": (make_payload(choice_id=ABSENT), None),
    "extra fields": (
        make_payload(client={"test_id": "x", "tags": [1]}, note="é" * 50_000),
        None,
    ),
    "fields named like the parser's own": (
        make_payload(_seal=[1], failure=2, items=3),
        None,
    ),
    "extreme ids": (make_payload(session_id=2**63 - 1, test_id=-(2**63)), None),
    "no length": (make_payload(session_end_time="2024-01-01T15:30:00+05:30"), None),
    "null value": (None, "corrupt"),
    "empty": (b"", "corrupt"),
    "prose": (b"gateway timed out", "corrupt"),
    "cut off": (make_payload()[:-1], "corrupt"),
    "cut off after a bad field": (make_payload(session_id="x")[:-9], "corrupt"),
    "array": (b"[" + make_payload() + b"]", "corrupt"),
    "empty array": (b"[]", "corrupt"),
    "json null": (b"null", "corrupt"),
    "number": (b"7", "corrupt"),
    "empty string": (b'""', "corrupt"),
    "trailing text": (make_payload() + b" x", "corrupt"),
    "trailing brackets": (make_payload() + b"]}", "corrupt"),
    "two objects": (make_payload() + b"," + make_payload(), "corrupt"),
    "single quotes": (make_payload().replace(b'"', b"'"), "corrupt"),
    "not a number": (make_payload(extra=float("nan")), "corrupt"),
    "not utf-8": (make_payload(note="é").replace("é".encode(), b"\xe9"), "corrupt"),
    "empty object": (b"{}", "bad_field"),
    "id left out": (make_payload(student_id=ABSENT), "bad_field"),
    "null id": (make_payload(test_id=None), "bad_field"),
    "quoted id": (make_payload(question_id="4"), "bad_field"),
    "fractional id": (make_payload(session_id=1.0), "bad_field"),
    "boolean id": (make_payload(session_id=True), "bad_field"),
    "id too large": (make_payload(session_id=2**63), "bad_field"),
    "id only nested": (
        make_payload(test_id=ABSENT, client={"test_id": 3}),
        "bad_field",
    ),
    "id in upper case": (make_payload(test_id=ABSENT, TEST_ID=3), "bad_field"),
    "text choice": (make_payload(choice_id="none"), "bad_field"),
    "year as time": (make_payload(session_start_time="2024"), "bad_field"),
    "number as time": (make_payload(session_start_time=1704103200), "bad_field"),
    "impossible date": (
        make_payload(session_start_time="2023-02-30T10:00:00Z"),
        "bad_field",
    ),
    "backwards": (
        make_payload(session_end_time="2024-01-01T09:59:59.999Z"),
        "ends_before_start",
    ),
    "backwards by offset": (
        make_payload(session_end_time="2024-01-01T12:00+05"),
        "ends_before_start",
    ),
}
TIMESTAMP_CASES = {
    "2024-01-01T10:00:00.250Z": utc_timestamp("10:00") + timedelta(milliseconds=250),
    "2024-01-01T10:00:00,5Z": utc_timestamp("10:00") + timedelta(milliseconds=500),
    "2024-01-01T15:30:00+05:30": utc_timestamp("10:00"),
    "2024-01-01T08:00:00-0200": utc_timestamp("10:00"),
    "2024-01-01T11:00+01": utc_timestamp("10:00"),
    "2024-01-01T10:00:00": utc_timestamp("10:00"),
}


def topic(spark, payloads):
    rows = [
        (offset, 0, utc_timestamp("11:00"), payload)
        for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, SESSION_MESSAGES.schema, rows)


@pytest.fixture(scope="module")
def reasons(spark):
    decoded_df = decode_messages(
        topic(spark, [payload for payload, _ in ERROR_REASON_CASES.values()])
    )
    return {
        list(ERROR_REASON_CASES)[row["msg_offset"]]: row["error_reason"]
        for row in collect_records(decoded_df)
    }


@pytest.mark.parametrize("case", ERROR_REASON_CASES)
def test_error_reason(reasons, case):
    assert reasons[case] == ERROR_REASON_CASES[case][1]


def test_parses_iso_8601_timestamp_variants_to_utc(spark):
    events_df = extract_valid_events(
        topic(
            spark, [make_payload(session_start_time=text) for text in TIMESTAMP_CASES]
        )
    )
    actual = collect_sorted_rows(events_df.select("msg_offset", "session_start_time"))
    assert actual == list(enumerate(TIMESTAMP_CASES.values()))
