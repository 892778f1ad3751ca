"""Reading payloads, feed lines, raw files and epoch directories.

The malformed inputs in these tests are synthetic.
"""

import json
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.functions.raw_filters import may_contain_integer, may_contain_word
from editpulse.sources import epochs, raw_history, stream
from editpulse.sources.feed import parse_feed_events, fields_or_defaults
from editpulse.sources.payloads import decode, decode_with_event_time
from tests.awkward_data import NON_OBJECT_PAYLOADS
from tests.support import (
    BASE_TIMESTAMP,
    at,
    collect_dicts,
    make_edit,
    feed_line,
    df_from_dicts,
    live_edit,
    stream_record,
    df_from_tuples,
    collect_tuples,
)


def decode_payloads(spark, *payloads):
    records = df_from_dicts(
        spark, map(stream_record, payloads), schemas.STREAM_RECORD_SCHEMA
    )
    decoded_df = decode(records, *schemas.EDIT_FIELDS).orderBy("sequence_number")
    return collect_dicts(decoded_df.select("readable", *schemas.EDIT_FIELDS))


def test_only_single_utf8_json_object_is_readable(spark):
    null_fields = dict.fromkeys(schemas.EDIT_FIELDS)
    payloads = [text.encode() for text in NON_OBJECT_PAYLOADS] + [
        b'{"wiki": "\xff"}',
        b'{"a": NaN}',
    ]
    assert decode_payloads(spark, *payloads) == [
        {"readable": False} | null_fields
    ] * len(payloads)
    assert (
        decode_payloads(spark, b"{}", b' {"WIKI": "en"}\n')
        == [{"readable": True} | null_fields] * 2
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        ("bot", "true"),
        ("namespace", 2**31),
        ("namespace", "1"),
        ("timestamp", 1.5),
    ]
    rows = decode_payloads(
        spark, *[make_edit(**{name: value}) for name, value in invalid_fields]
    )
    assert rows == [
        {"readable": True} | make_edit(**{name: None}) for name, _ in invalid_fields
    ]


def test_non_string_values_in_string_fields_decode_as_json_text(spark):
    (row,) = decode_payloads(
        spark, make_edit(title='é "😀" \\', wiki=12, user=True, type={"a": [1]})
    )
    assert [row[name] for name in ("title", "wiki", "user", "type")] == [
        'é "😀" \\',
        "12",
        "true",
        '{"a":[1]}',
    ]


@pytest.mark.parametrize("first", [BASE_TIMESTAMP - 60, -150, 99_950])
def test_raw_filter_matches_every_integer_in_range(spark, first):
    target_range = range(first, first + 300)
    df = df_from_tuples(
        spark, "text string", [(json.dumps({"n": n}),) for n in target_range]
    )
    assert df.filter(may_contain_integer(df.text, target_range)).count() == 300
    assert df.filter(
        may_contain_integer(df.text, range(5_550_000, 5_550_300))
    ).isEmpty()


def test_raw_filter_matches_word_regardless_of_escaping(spark):
    variants = ['"move"', '"\\u006Dove"', '"mo\\u0076e"']
    df = df_from_tuples(
        spark, "text string", zip([*variants, '"removed"', '"\\u00e9"'])
    )
    assert collect_tuples(df.filter(may_contain_word(df.text, "move"))) == sorted(
        zip(variants)
    )


def test_event_times_remain_distinct_across_dublin_dst_overlap(spark):
    rows = [
        live_edit(1800),
        live_edit(5400),
        live_edit(timestamp=BASE_TIMESTAMP * 1000),
    ]
    decoded_df = decode_with_event_time(
        df_from_dicts(spark, rows, schemas.STREAM_RECORD_SCHEMA)
    )
    assert collect_tuples(decoded_df, "event_time") == [(at(1800),), (at(5400),)]


def test_feed_defaults_fill_missing_keys_but_not_nulls_or_type_mismatches(spark):
    events = [
        {"length": {"wiki": "inner"}},
        dict.fromkeys(make_edit()),
        {"bot": 1, "namespace": "0"},
    ]
    lines = df_from_dicts(spark, map(feed_line, events), schemas.FEED_LINE_SCHEMA)
    parsed_df = parse_feed_events(lines, schemas.EDIT_RECORD_SCHEMA).orderBy("line_id")
    assert collect_dicts(
        parsed_df.select(*fields_or_defaults(schemas.EDIT_FIELDS))
    ) == [
        schemas.EDIT_DEFAULTS,
        dict.fromkeys(make_edit()),
        schemas.EDIT_DEFAULTS | {"bot": None, "namespace": None},
    ]


@pytest.mark.parametrize("separator", ["", "\n", "\r\n", "\n \n"])
def test_raw_records_are_parsed_regardless_of_separator(spark, tmp_path, separator):
    titles = ["a}{b", '{"title": "inner"}', "last"]
    payloads = [json.dumps(make_edit(title=title)) for title in titles]
    payloads.insert(2, '{"title": "cut o')
    partition_dir = tmp_path / "year=2026/month=10/day=05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "delivery").write_bytes(separator.join(payloads).encode())

    records = raw_history.read_raw_history(spark, str(tmp_path))
    assert collect_tuples(records, "title", "folder_date") == [
        (title, date(2026, 10, 5)) for title in [None, *sorted(titles)]
    ]


def test_unpartitioned_history_has_null_folder_date(spark, tmp_path):
    (tmp_path / "delivery").write_text(json.dumps(make_edit()))
    records = raw_history.read_raw_history(spark, str(tmp_path))
    assert collect_tuples(records, "wiki", "folder_date") == [("en", None)]


def test_epochs_are_matched_by_number_not_prefix(spark, tmp_path):
    root = str(tmp_path / "epochs")
    assert epochs.latest_stored_epoch(spark, root) == 0
    schema = (
        "window_start timestamp, window_end timestamp, wiki string, edit_count bigint"
    )
    for epoch in (7, 9, 10, 71):
        epochs.write_epoch(
            df_from_tuples(spark, schema, [(at(0), at(300), "en", epoch)]), root, epoch
        )
    (tmp_path / "epochs/epoch=72/_temporary").mkdir(parents=True)

    assert epochs.latest_stored_epoch(spark, root) == 71
    assert collect_tuples(epochs.read_epoch(spark, root, 7), "epoch", "edit_count") == [
        (7, 7)
    ]
    assert epochs.read_epoch(spark, root, 8).isEmpty()
    assert collect_tuples(
        epochs.get_latest_counts(epochs.read_epochs(spark, root)), "edit_count"
    ) == [(71,)]


def test_reads_epoch_directories_with_nested_window_struct(spark, tmp_path):
    schema = "window struct<start: timestamp, end: timestamp>, wiki string, edit_count bigint"
    for epoch in (7, 71):
        counts = df_from_tuples(
            spark, schema, [({"start": at(0), "end": at(300)}, "en", epoch)]
        )
        counts.write.parquet(str(tmp_path / f"epoch-{epoch}"))

    columns = ("epoch", "window_end", "edit_count")
    assert epochs.latest_stored_epoch(spark, str(tmp_path)) == 71
    assert collect_tuples(epochs.read_epoch(spark, str(tmp_path), 7), *columns) == [
        (7, at(300), 7)
    ]
    assert collect_tuples(epochs.read_epochs(spark, str(tmp_path)), "epoch") == [
        (7,),
        (71,),
    ]

    next_epoch_df = epochs.read_epoch(spark, str(tmp_path), 71).drop(
        "written_at", "epoch"
    )
    epochs.write_epoch(
        next_epoch_df, str(tmp_path), epochs.next_free_epoch(spark, str(tmp_path))
    )
    assert collect_tuples(epochs.read_epochs(spark, str(tmp_path)), "epoch") == [
        (7,),
        (71,),
        (72,),
    ]


@pytest.mark.parametrize(
    ("broker", "columns", "messages"),
    [
        (
            "kafka",
            "key binary, value binary, timestamp timestamp, partition int, offset bigint",
            [
                (b"en", b"{}", at(0), 0, 1),
                (b"en", b"{}", at(0), 1, 1),
                (b"en", b"{}", at(0), 1, 0),
            ],
        ),
        (
            "kinesis",
            "partitionKey string, data binary, approximateArrivalTimestamp timestamp, "
            "streamName string, sequenceNumber string",
            [("en", b"{}", at(0), "edits", "9" * 50 + digit) for digit in "012"],
        ),
    ],
)
def test_broker_messages_are_converted_to_stream_records(
    spark, broker, columns, messages
):
    records = stream.BROKERS[broker].to_records(
        df_from_tuples(spark, columns, messages)
    )
    assert records.schema.simpleString() == schemas.STREAM_RECORD_SCHEMA.simpleString()
    assert (
        collect_tuples(records, "partition_key", "data", "arrived_at")
        == [("en", b"{}", at(0))] * 3
    )
    assert records.agg(F.count_distinct("sequence_number")).first()[0] == 3


@pytest.mark.parametrize("position", stream.STARTING_POSITIONS)
@pytest.mark.parametrize(
    ("broker", "name", "start"),
    [
        ("kafka", "subscribe", "startingOffsets"),
        ("kinesis", "streamName", "startingPosition"),
    ],
)
def test_connector_options_include_stream_name_and_starting_position(
    spark, broker, name, start, position
):
    mock_spark = MagicMock()
    stream.StreamSource(mock_spark, "edits", broker, {"region": "here"}).read_from(
        position, "unused"
    )
    mock_spark.readStream.format.assert_called_once_with(broker)
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.assert_called_once_with(
        **{name: "edits", start: position, "region": "here"}
    )
