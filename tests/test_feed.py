"""Tests for feed parsing. Payloads are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import datetime

from logwarden.sources.feed import parse_messages
from logwarden.sources.records import get_accepted_records
from tests.support import make_input_df, collect_by_key
from tests.tables import make_feed_event, make_message


def parse(spark, *payloads):
    messages = [
        make_message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    return parse_messages(make_input_df(spark, "api_messages", messages))


def test_rejects_entire_payload_unless_single_valid_json_array(spark):
    payloads = [
        None,
        "",
        "null",
        "7",
        '"[]"',
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{},]",
    ]
    payloads += [
        "[{'user_id': 'u1'}]",
        "[NaN]",
        "[01]",
        '[{"a": "line\nbreak"}]',
        "[] // note",
    ]

    records = collect_by_key(parse(spark, *payloads), "message_id")

    assert {(row["record_no"], row["reason"]) for row in records.values()} == {
        (0, "bad_payload")
    }
    assert [
        records[message_id]["refused_text"] for message_id in range(len(payloads))
    ] == payloads


def test_elements_are_validated_independently_and_keep_record_numbers(spark):
    elements = [
        None,
        "{}",
        [{}],
        {},
        make_feed_event(timestamp="2026-05-03 08:15:00"),
        make_feed_event(),
    ]
    assert collect_by_key(parse(spark, elements, []), "record_no", "reason") == {
        1: "not_object",
        2: "not_object",
        3: "not_object",
        4: None,
        5: "bad_timestamp",
        6: None,
    }


def test_timestamp_parsing_is_strict_and_preserves_fractional_seconds(spark):
    times = [
        "08:15:00.5Z",
        "08:15:00.000001",
        "08:15:00.",
        "08:15:00.1234567",
        "24:00:00",
        "08:15",
    ]
    records = parse(
        spark, [make_feed_event(timestamp=f"2026-05-03T{time}") for time in times]
    )
    assert collect_by_key(get_accepted_records(records), "record_no", "timestamp") == {
        1: datetime(2026, 5, 3, 8, 15, 0, 500_000),
        2: datetime(2026, 5, 3, 8, 15, 0, 1),
    }


def test_reads_only_case_sensitive_top_level_keys(spark):
    element = {
        "USER_ID": "x",
        "agent": {"resource": "y"},
        "status": 403,
        "username": False,
    }
    row = parse(spark, [element]).first()
    assert (row.user_id, row.resource, row.status, row.username) == (
        None,
        None,
        "403",
        "false",
    )


def test_whitespace_and_escaping_do_not_affect_parsed_values(spark):
    elements = [make_feed_event(username='Żoë 🔒 "a},{b" \\')]
    payloads = (
        json.dumps(elements, ensure_ascii=False),
        f"\n {json.dumps(elements, indent=2)}\t",
    )
    assert {row.username for row in parse(spark, *payloads).collect()} == {
        elements[0]["username"]
    }


def test_duplicate_json_key_does_not_drop_events(spark):
    payload = (
        r'[{"user_id": "a", "user_id": "b"}, "\u007b}", {"user_id": "{c", "x": ["{"]}]'
    )
    records = parse(spark, payload)
    assert collect_by_key(get_accepted_records(records), "record_no", "user_id") == {
        1: "b",
        3: "{c",
    }


def test_large_message_is_not_truncated(spark):
    elements = [make_feed_event(resource=f"é🔒{i}" * 300) for i in range(400)]
    resources = collect_by_key(parse(spark, elements), "record_no", "resource")
    assert resources == {
        i: element["resource"] for i, element in enumerate(elements, 1)
    }


def test_fuzzed_payloads_match_python_json_parser(spark):
    rng = random.Random(13)
    valid_payload = json.dumps(
        [{"user_id": 'a,"{', "n": [10, {}]}, "{}", None, {"user_id": "[x]"}, 25]
    )
    payloads, expected = [], []
    for message_id in range(3_000):
        offset = rng.randrange(len(valid_payload) + 1)
        inserted = "".join(rng.choices('[]{}",:\\ 1', k=rng.randrange(3)))
        payloads.append(
            valid_payload[:offset]
            + inserted
            + valid_payload[offset + rng.randrange(3) :]
        )
        try:
            elements = json.loads(payloads[-1])
        except ValueError:
            expected.append((message_id, 0, "bad_payload", None))
            continue
        expected += [
            (
                (message_id, record_no, None, element.get("user_id"))
                if isinstance(element, dict)
                else (message_id, record_no, "not_object", None)
            )
            for record_no, element in enumerate(elements, 1)
        ]

    records = parse(spark, *payloads).select(
        "message_id", "record_no", "reason", "user_id"
    )

    assert sorted(map(tuple, records.collect())) == expected
