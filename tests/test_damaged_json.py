"""Fuzz tests comparing every JSON reader with Python's parser on thousands of corrupted events.

All events are synthetic and randomly corrupted.
"""

import json
import random
from collections import Counter

import pytest

from editpulse import schemas
from editpulse.analytics.renames import parse_page_moves
from editpulse.quality.feed_connections import classify_lines
from editpulse.quality.feed_schema import profile_fields
from editpulse.sources.feed import parse_feed_events, fields_or_defaults
from editpulse.sources.payloads import decode
from editpulse.streaming.feed_replays import deduplicate_events
from tests.support import (
    collect_dicts,
    make_edit,
    feed_line,
    df_from_dicts,
    stream_record,
    collect_tuples,
)

VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "-7",
        "1.0",
        "1e3",
        "1e400",
        "2147483648",
        "9" * 19,
        "9" * 45,
    ),
    *('""', '"7"', '"true"', '"NaN"', '"move"', r'"\"}{\\"', r'"é😀"', '"é"'),
    *(
        "[]",
        "{}",
        '[1, {"wiki": "inner"}]',
        '{"wiki": "inner", "bot": true}',
        '{"a": 1, "a": 2}',
    ),
    *(
        '{"id": 5}',
        '{"id": {"a": 1, "a": 2}}',
        '{"id": null, "id": "twice"}',
        '[{"id": "listed"}]',
    ),
    *('{"target": ["T"]}', '{"target": ""}', "NaN", "01", "+1", "'single'", "tru"),
]
JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPE_NAMES |= {dict: "object", list: "array"}
FIELD_TYPES = {
    "bot": bool,
    "namespace": int,
    "timestamp": int,
    "meta": tuple,
    "log_params": tuple,
}
FIELD_BIT_WIDTHS = {"namespace": 32, "timestamp": 64}


def make_malformed_event(rng: random.Random, index: int) -> str:
    event = make_edit(
        meta={"id": f"id-{index}"}, log_type="move", log_params={"target": "T"}
    )
    members = [
        (key, json.dumps(value)) for key, value in event.items() if rng.random() < 0.9
    ]
    members += [
        (rng.choice([*event, ""]), rng.choice(VALUES)) for _ in range(index % 4)
    ]
    rng.shuffle(members)
    text = "{" + ", ".join(f'"{key}": {value}' for key, value in members) + "}"
    if rng.random() < 0.4:
        split_index = rng.randrange(len(text) + 1)
        suffix = text[split_index + rng.choice([0, 1, 9, len(text)]) :]
        text = text[:split_index] + rng.choice(["", *'{}[],:"\\ \t']) + suffix
    return text


def parse_json_object(text: str, build=dict) -> dict | None:
    try:
        event = json.loads(text, parse_constant=int, object_pairs_hook=build)
    except ValueError:
        return None
    return event if isinstance(event, build) else None


def is_mistyped(key: str, value) -> bool:
    if key in FIELD_BIT_WIDTHS and type(value) is int:
        return value.bit_length() >= FIELD_BIT_WIDTHS[key]
    return (
        key in FIELD_TYPES and value is not None and type(value) is not FIELD_TYPES[key]
    )


def typed(text: str) -> dict:
    """Parse an event, nulling mistyped values. Duplicate keys keep the last well-typed value."""
    event = {
        key: None if key in FIELD_TYPES else value
        for key, value in parse_json_object(text).items()
    }
    for key, value in parse_json_object(text, build=tuple):
        if key in FIELD_TYPES and not is_mistyped(key, value):
            event[key] = dict(value) if isinstance(value, tuple) else value
    return event


def has_lone_surrogate(text: str) -> bool:
    return any(
        "\ud800" <= c <= "\udfff"
        for c in json.dumps(parse_json_object(text), ensure_ascii=False)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    raw_events = (make_malformed_event(rng, index) for index in range(6_000))
    return [text for text in raw_events if not has_lone_surrogate(text)]


@pytest.fixture(scope="module")
def events(texts):
    """Return the parseable events, keyed by their index in `texts`."""
    return {
        index: typed(text)
        for index, text in enumerate(texts)
        if parse_json_object(text) is not None
    }


@pytest.fixture(scope="module")
def lines(spark, texts):
    rows = [
        feed_line(f"data: {text}") | {"line_id": index}
        for index, text in enumerate(texts)
    ]
    return df_from_dicts(spark, rows, schemas.FEED_LINE_SCHEMA)


def assert_fields(row: dict, event: dict, field_names=schemas.EDIT_FIELDS) -> None:
    for name in field_names:
        expected, actual = event.get(name), row[name]
        if name in FIELD_TYPES or expected is None or isinstance(expected, str):
            assert actual == expected, event
        else:
            assert json.loads(actual) == expected, event


def get_string_at_path(event: dict, *path: str) -> str | None:
    for key in path:
        event = event.get(key) if isinstance(event, dict) else None
    return event if event and isinstance(event, str) else None


def test_decoded_payloads_match_python_parser(spark, texts, events):
    records_df = df_from_dicts(
        spark,
        [stream_record(text.encode()) for text in texts],
        schemas.STREAM_RECORD_SCHEMA,
    )
    rows = collect_dicts(
        decode(records_df, *schemas.EDIT_FIELDS).orderBy("sequence_number")
    )
    for index, row in enumerate(rows):
        assert row["readable"] == (index in events), texts[index]
        assert_fields(row, events.get(index, {}))


def test_feed_events_match_python_parser(lines, events):
    fields = fields_or_defaults(schemas.EDIT_FIELDS)
    rows = collect_dicts(
        parse_feed_events(lines, schemas.EDIT_RECORD_SCHEMA).select("line_id", *fields)
    )
    assert sorted(row["line_id"] for row in rows) == list(events)
    for row in rows:
        assert_fields(row, schemas.EDIT_DEFAULTS | events[row["line_id"]])


def test_line_outcomes_and_event_ids_match_python_parser(lines, texts, events):
    for line_id, outcome, event_id in collect_tuples(
        classify_lines(lines), "line_id", "outcome", "event_id"
    ):
        assert outcome == ("published" if line_id in events else "rejected"), texts[
            line_id
        ]
        assert get_string_at_path(events.get(line_id), "meta", "id") in (
            event_id,
            None,
        ), texts[line_id]


def test_deduplicate_events_keeps_first_occurrence(lines, events):
    first_line_ids = {
        get_string_at_path(event, "meta", "id") or n: n
        for n, event in reversed(events.items())
    }
    rows = collect_dicts(deduplicate_events(lines))
    assert {
        row["event_id"] or row["line_id"]: row["line_id"] for row in rows
    } == first_line_ids
    for row in rows:
        assert_fields(
            row, schemas.EDIT_DEFAULTS | events[row["line_id"]], schemas.PAGE_KEYS
        )


def test_field_type_counts_match_python_parser(lines, texts):
    members = (
        member for text in texts for member in (parse_json_object(text) or {}).items()
    )
    expected = Counter((key, JSON_TYPE_NAMES[type(value)]) for key, value in members)
    actual = collect_tuples(profile_fields(lines), "field", "kind", "events")
    assert {(field, json_type): count for field, json_type, count in actual} == expected


def test_page_moves_match_python_parser(lines, events):
    moves_by_id = {}
    for event in events.values():
        paths = [("meta", "id"), ("wiki",), ("title",), ("log_params", "target")]
        move = (
            *[get_string_at_path(event, *path) for path in paths],
            event.get("timestamp"),
        )
        has_valid_timestamp = type(move[-1]) is int and 0 < move[-1] < 2**63
        if event.get("log_type") == "move" and has_valid_timestamp and all(move):
            moves_by_id.setdefault(move[0], move)
    assert collect_tuples(parse_page_moves(lines)) == sorted(moves_by_id.values())


def test_float_literals_in_string_fields_are_preserved_verbatim(spark):
    values = [
        "12345678901234567890.5",
        "1e400",
        "-1E-400",
        "1.50",
        '[1,2.50,{"a 1.0":1e3}]',
    ]
    payloads = [
        f'{{"user":"\\"1.50","wiki":{value},"namespace":1}}'.encode()
        for value in values
    ]
    records_df = df_from_dicts(
        spark, map(stream_record, payloads), schemas.STREAM_RECORD_SCHEMA
    )
    decoded = collect_tuples(
        decode(records_df, "wiki", "user", "namespace"), "wiki", "user", "namespace"
    )
    assert decoded == sorted((value, '"1.50', 1) for value in values)


def test_payload_cannot_spoof_end_of_text_sentinel(spark):
    spoofed_record = stream_record(b'{"wiki":"x"},{"__end_of_text__":""}]} junk')
    decoded_df = decode(
        df_from_dicts(spark, [spoofed_record], schemas.STREAM_RECORD_SCHEMA), "wiki"
    )
    assert collect_tuples(decoded_df, "readable", "wiki") == [(False, None)]
