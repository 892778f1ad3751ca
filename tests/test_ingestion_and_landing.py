"""Tests for publishing the feed to the stream and writing the stream to raw and typed history.

All malformed lines and payloads are synthetic.
"""

import json
from pathlib import Path

from pyspark import TaskContext

from editpulse.functions.times import DAY
from editpulse.schemas import EDIT_DEFAULTS
from editpulse.sources.feed import read_feed
from editpulse.sources.typed_history import filter_by_arrival_time, read_history
from editpulse.streaming.ingestion import publish_feed
from editpulse.streaming.landing import land_records, landing_report
from editpulse.streaming.recording import record_history
from tests.support import (
    BASE_TIMESTAMP,
    at,
    data_files,
    make_edit,
    feed_line,
    delete_last_commit,
    live_edit,
    stream_record,
    collect_tuples,
)


def test_events_are_published_with_partition_key_and_eight_fields(
    spark, feed, output, settings, job_log
):
    lines = [
        make_edit(comment="dropped"),
        {"wiki": None},
        {},
        "event: message",
        "",
        "data: {cut",
    ]
    totals = publish_feed(feed.deliver(*map(feed_line, lines)), output, settings)

    published = collect_tuples(
        spark.read.parquet(output), "sequence_number", "partition_key", "data"
    )
    assert [
        (key, list(json.loads(payload).items())) for _, key, payload in published
    ] == [
        ("en", list(make_edit().items())),
        ("unknown", list((EDIT_DEFAULTS | {"wiki": None}).items())),
        ("unknown", list(EDIT_DEFAULTS.items())),
    ]
    assert totals == {"published": 3, "rejected": 1}
    assert "Skipped 1 data lines" in job_log.text
    assert "'rejected_example': 'data: {cut'" in job_log.text
    assert "Published 3 records" in job_log.text


def test_ingestion_is_exactly_once_after_crash(spark, feed, output, settings):
    lines = [feed_line(make_edit(title=title)) for title in "abc"]
    publish_feed(feed.deliver(*lines[:2]), output, settings)
    delete_last_commit(settings.checkpoint)
    publish_feed(feed.deliver(lines[2]), output, settings)

    assert publish_feed(feed.source.read(), output, settings)["published"] == 0
    assert collect_tuples(spark.read.parquet(output), "sequence_number") == [
        (line["line_id"],) for line in lines
    ]


def test_capture_listing_avoids_one_task_per_file(spark, tmp_path, output, settings):
    def count_launched_tasks() -> int:
        probe_rdd = spark.sparkContext.parallelize([0], 1)
        return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()

    connection_ids = range(100 + 10 * spark.sparkContext.defaultParallelism)
    for connection_id in connection_ids:
        connection_dir = tmp_path / f"captures/connection-{connection_id}"
        connection_dir.mkdir(parents=True)
        (connection_dir / f"captured-{BASE_TIMESTAMP}.txt").write_text(
            f"data: {json.dumps(make_edit())}\n"
        )

    tasks_before = count_launched_tasks()
    publish_feed(read_feed(spark, f"{tmp_path}/captures", "text"), output, settings)
    assert count_launched_tasks() - tasks_before < len(connection_ids) / 2
    assert spark.read.parquet(output).count() == len(connection_ids)
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_payloads_land_unchanged_partitioned_by_arrival_date(
    spark, inbox, tmp_path, settings
):
    invalid_records = [
        stream_record(payload, 5) for payload in (b"", b"\xff", b"a\nb", b"a\r")
    ]
    records_df = inbox.deliver(
        stream_record(b"{cut ", -0.5), stream_record("é".encode()), *invalid_records
    )
    history_dir = tmp_path / "history"
    quarantine_dir = str(tmp_path / "set-aside")
    totals = land_records(records_df, str(history_dir), quarantine_dir, settings)

    landed = {
        file.parent.relative_to(history_dir): file.read_bytes()
        for file in data_files(history_dir)
    }
    assert landed == {
        Path("year=2026/month=10/day=24"): b"{cut \n",
        Path("year=2026/month=10/day=25"): "é\n".encode(),
    }
    assert collect_tuples(
        spark.read.parquet(quarantine_dir), "sequence_number", "data"
    ) == [(record["sequence_number"], record["data"]) for record in invalid_records]
    assert totals == {"landed": 2, "set_aside": 4}


def test_landing_is_exactly_once_after_crash(spark, inbox, tmp_path, settings):
    output_dirs = str(tmp_path / "history"), str(tmp_path / "set-aside")
    land_records(
        inbox.deliver(stream_record(b"one"), stream_record(b"")), *output_dirs, settings
    )
    delete_last_commit(settings.checkpoint)
    land_records(
        inbox.deliver(stream_record(b"one"), stream_record(b"")), *output_dirs, settings
    )
    assert collect_tuples(landing_report(spark, *output_dirs)) == [
        (2026, 10, 25, 2, 6, 2)
    ]


def test_record_history_keeps_malformed_records_and_recovers_from_crash(
    spark, inbox, output, settings
):
    totals = record_history(
        inbox.deliver(live_edit(0), stream_record(b"{cut")), output, settings
    )
    delete_last_commit(settings.checkpoint)
    record_history(inbox.deliver(live_edit(1, wiki="de")), output, settings)

    assert totals == {"recorded": 2, "unreadable": 1}
    assert collect_tuples(read_history(spark, output), "wiki") == [
        (None,),
        ("de",),
        ("en",),
    ]


def test_arrival_time_filter_prunes_typed_history_partitions(
    spark, inbox, output, settings
):
    record_history(
        inbox.deliver(*map(live_edit, (-1, 0, DAY - 1, DAY))), output, settings
    )
    for file in data_files(output) - data_files(f"{output}/arrival_date=2026-10-25"):
        file.write_text("opening this would fail")

    day_df = filter_by_arrival_time(
        read_history(spark, output), BASE_TIMESTAMP, BASE_TIMESTAMP + DAY
    )
    assert collect_tuples(day_df, "arrived_at") == [(at(0),), (at(DAY - 1),)]
