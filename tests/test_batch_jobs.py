"""Tests for batch job outputs, overwrite scope and idempotency.

All malformed files and records are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from editpulse import schemas
from editpulse.functions.times import DAY
from editpulse.plans import (
    backfill,
    batch_views,
    compaction,
    deduplication,
    incremental,
    restatement,
)
from editpulse.plans.end_to_end import Deployment, RecordCountMismatchError
from editpulse.quality.feed_connections import connection_report
from editpulse.sources.epochs import read_epochs
from editpulse.storage import files
from tests.support import (
    BASE_TIMESTAMP,
    at,
    data_files,
    make_edit,
    feed_line,
    df_from_dicts,
    history,
    history_row,
    live_edit,
    collect_tuples,
)


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def day_folder(root: Path, day: int) -> Path:
    partition_dir = root / f"history/year=2026/month=10/day={day:02}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    return partition_dir


def concat_json_records(*records: dict) -> str:
    return "".join(map(json.dumps, records))


def test_batch_layer_overwrites_four_snappy_views(spark, tmp_path, output, job_log):
    input_file = day_folder(tmp_path, 1) / "delivery"
    input_file.write_text(concat_json_records(make_edit(wiki="gone")))
    batch_views.run_batch_layer(spark, str(tmp_path / "history"), output)
    input_file.write_text(
        concat_json_records(
            make_edit(), make_edit(bot=True), make_edit(wiki="", type="log")
        )
        + "\njunk"
    )
    assert batch_views.run_batch_layer(spark, str(tmp_path / "history"), output) == 4

    rows_by_view = {
        path.name: collect_tuples(spark.read.parquet(str(path)))
        for path in Path(output).iterdir()
    }
    assert rows_by_view == {
        "domain_counts": [(None, 1), ("", 1), ("en", 2)],
        "type_counts": [(None, 1), ("edit", 2), ("log", 1)],
        "bot_counts": [(None, 1), (False, 2), (True, 1)],
        "wiki_type_counts": [(None, None, 1), ("", "log", 1), ("en", "edit", 2)],
    }
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0) for file in data_files(output)
    ]
    assert {chunk.compression for chunk in column_chunks} == {"SNAPPY"}
    assert "Read 4 records in" in job_log.text
    assert "wiki  total_edits\nen    2\n" in job_log.text


def test_daily_counts_prunes_partitions_outside_date_range(spark, tmp_path):
    for day in (2, 3):
        (day_folder(tmp_path, day) / "delivery").write_text(
            concat_json_records(*[make_edit()] * day)
        )
    for day in (1, 4):
        (day_folder(tmp_path, day) / "delivery.gz").write_text(
            "opening this would fail"
        )

    start_date = date(2026, 10, 2)
    end_date = date(2026, 10, 3)
    counts_df = batch_views.daily_counts(
        spark, str(tmp_path / "history"), start_date, end_date
    )
    assert collect_tuples(counts_df) == [(start_date, "en", 2), (end_date, "en", 3)]


def test_compaction_merges_files_and_quarantines_malformed_fragments(
    spark, output, quarantine
):
    def make_raw_files_df(day, bodies):
        partition_dir = f"history/year=2026/month=10/day={day}"
        rows = [
            {"file_path": f"{partition_dir}/{n}", "body": body}
            for n, body in enumerate(bodies)
        ]
        return df_from_dicts(spark, rows, schemas.RAW_FILE_SCHEMA)

    compaction.compact(
        make_raw_files_df(11, [concat_json_records(make_edit()), "junk"]),
        output,
        quarantine,
    )
    bodies = [concat_json_records(make_edit()) + '{"title": "cut'] + [
        concat_json_records(make_edit(), make_edit())
    ] * 5
    assert (
        compaction.compact(make_raw_files_df(12, bodies), output, quarantine).count()
        == 11
    )

    assert [file.parent.name for file in data_files(output)] == [
        "folder_date=2026-10-12"
    ]
    assert collect_tuples(
        spark.read.parquet(quarantine), "file_path", "piece_number", "piece"
    ) == [("history/year=2026/month=10/day=12/0", 2, '{"title": "cut')]


def test_deduplication_keeps_earliest_record_partitioned_by_arrival_date(
    spark, output, quarantine
):
    resent = history_row(0, arrived=DAY)
    original = history_row(0, arrived=1)
    malformed = history_row(**dict.fromkeys(make_edit()))
    deduplication.deduplicate(
        history(spark, [history_row(-DAY), malformed]), output, quarantine
    )
    edits_df = history(spark, [resent, original, original, malformed, malformed])
    deduplicated_df = deduplication.deduplicate(edits_df, output, quarantine)

    assert collect_tuples(deduplicated_df, "record_id", "copies", "sends") == [
        (original["record_id"], 3, 2)
    ]
    assert [file.parent.name for file in data_files(output)] == [
        "arrival_date=2026-10-25"
    ]
    assert (
        collect_tuples(spark.read.parquet(quarantine), "record_id")
        == [(malformed["record_id"],)] * 2
    )


def test_rejected_feed_lines_are_quarantined_unchanged(spark, quarantine):
    lines = [feed_line(line) for line in ("data:  {cut ", make_edit(), "Data: {cut")]
    connection_report(df_from_dicts(spark, lines, schemas.FEED_LINE_SCHEMA), quarantine)
    quarantined = collect_tuples(spark.read.parquet(quarantine), "line_id", "line")
    assert quarantined == [(lines[0]["line_id"], "data:  {cut ")]


def test_merge_day_is_incremental_and_idempotent(spark, output):
    table = incremental.counts_table(spark, output)
    today = at(0).date()
    earlier_rows = [history_row(-DAY, wiki=None), history_row(-1, wiki="de")]
    incremental.merge_days_before(table, history(spark, earlier_rows), today)
    for _ in range(2):
        incremental.merge_day(
            table, history(spark, [history_row(wiki=None), history_row()]), today
        )

    assert incremental.get_merged_days(table) == [at(-DAY).date(), today]
    assert collect_tuples(table.read(), "wiki", "total_edits", "action") == [
        (None, 2, "updated"),
        ("de", 1, "unchanged"),
        ("en", 1, "inserted"),
    ]


def test_partial_day_is_completed_by_later_merges(spark, output):
    table = incremental.counts_table(spark, output)
    rows = [history_row(n) for n in (1, 2, 3, 4)]
    for available_rows, expected_total in ((rows[:2], 2), (rows[:3], 3), (rows[:3], 3)):
        incremental.merge_day(table, history(spark, available_rows), at(0).date())
        assert collect_tuples(table.read(), "total_edits") == [(expected_total,)]
    incremental.merge_days_before(table, history(spark, rows), at(DAY).date())
    assert collect_tuples(table.read(), "total_edits") == [(4,)]


def test_interrupted_merge_preserves_previous_counts(spark, output, monkeypatch):
    table = incremental.counts_table(spark, output)
    edits_df = history(spark, [history_row(-DAY), history_row(0)])
    incremental.merge_day(table, edits_df, at(-DAY).date())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "create_json", raise_interrupted)
        incremental.merge_day(table, edits_df, at(0).date())
    assert collect_tuples(table.read(), "total_edits") == [(1,)]

    incremental.merge_day(table, edits_df, at(0).date())
    assert collect_tuples(table.read(), "total_edits") == [(2,)]


def test_restatement_overwrites_only_partitions_with_late_edits(spark, output):
    late_rows = [history_row(-5, arrived=3), history_row(-9, arrived=7, wiki=None)]
    edits_df = history(spark, [history_row(-5), history_row(5), *late_rows])
    restatement.publish_daily_counts(edits_df, output)
    unaffected_files = data_files(f"{output}/event_date=2026-10-25")
    for _ in range(2):
        restatement.restate_late_days(edits_df, output)

    assert data_files(f"{output}/event_date=2026-10-25") == unaffected_files
    restated_df = spark.read.parquet(f"{output}/event_date=2026-10-24")
    assert collect_tuples(
        restated_df, "wiki", "published_edits", "total_edits", "restated_at"
    ) == [
        (None, 0, 1, at(7)),
        ("en", 1, 2, at(3)),
    ]


def test_rebuild_epochs_overwrites_only_selected_epochs(spark, output):
    records = [live_edit(0, arrived=arrival_offset) for arrival_offset in (0, 60, 200)]
    backfill.rebuild_epochs(
        df_from_dicts(spark, records, schemas.STREAM_RECORD_SCHEMA), output
    )
    files_before = data_files(output)
    backfill.rebuild_epochs(
        df_from_dicts(spark, records, schemas.STREAM_RECORD_SCHEMA), output, [1]
    )

    assert {file.parent.name for file in files_before ^ data_files(output)} == {
        "epoch=1"
    }
    assert collect_tuples(read_epochs(spark, output), "epoch", "edit_count") == sorted(
        [(0, 1), (1, 2), (3, 3)] * 5
    )


def test_backfill_overwrites_previous_output(spark, output):
    backfill.backfill_window_counts(history(spark, [history_row(wiki="gone")]), output)
    counts_df = backfill.backfill_window_counts(
        history(spark, [history_row(arrived=DAY)]), output
    )
    assert collect_tuples(counts_df, "wiki", "edit_count") == [("en", 1)] * 5


def test_catch_up_is_idempotent_and_detects_data_loss(spark, feed, output):
    deployment = Deployment(spark, output)
    assert deployment.catch_up(feed.deliver(feed_line(make_edit(-900), -900))) == 1
    assert (
        deployment.catch_up(
            feed.deliver(feed_line(make_edit(-10)), feed_line("data: junk"))
        )
        == 2
    )
    assert deployment.catch_up(feed.source.read()) == 2
    assert collect_tuples(deployment.ranking(BASE_TIMESTAMP)) == [
        ("batch", "en", 2, 1),
        ("speed", "en", 1, 2),
    ]

    landed_file = min(data_files(f"{output}/history"))
    landed_file.write_text(" " * landed_file.stat().st_size)
    landed_file.with_name(f".{landed_file.name}.crc").unlink()
    with pytest.raises(RecordCountMismatchError):
        deployment.catch_up(feed.source.read())


def test_deduplication_of_empty_history_directory_returns_no_rows(
    spark, tmp_path, output
):
    edits_df = spark.read.schema(schemas.HISTORY_ROW_SCHEMA).parquet(str(tmp_path))
    assert deduplication.deduplicate(edits_df, output, f"{output}-quarantine").isEmpty()
