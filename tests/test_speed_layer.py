"""Tests for speed layer counts across epochs, restarts, late records and failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from editpulse.sources.epochs import (
    get_latest_counts,
    latest_stored_epoch,
    read_epochs,
    write_epoch,
)
from editpulse.streaming import speed_layer
from editpulse.streaming.runner import run_with_restarts
from tests.support import (
    BASE_TIMESTAMP,
    data_files,
    live_edit,
    stream_record,
    collect_tuples,
)


@pytest.fixture
def run(spark, inbox, output, settings):
    """Deliver records, run the job until it has caught up, and return each window's count."""

    def deliver_and_run(*records, start="earliest", **options):
        inbox.deliver(*records)
        speed_layer.run_speed_layer(inbox.source, output, settings, start, **options)
        return get_counts_by_window_start(get_latest_counts(read_epochs(spark, output)))

    return deliver_and_run


def get_counts_by_window_start(counts_df):
    rows = collect_tuples(counts_df, "window_start", "edit_count")
    return {start.timestamp() - BASE_TIMESTAMP: count for start, count in rows}


def test_edit_is_counted_in_five_overlapping_windows(run, job_log):
    assert run(live_edit(59), live_edit(60)) == {
        -240: 1,
        -180: 2,
        -120: 2,
        -60: 2,
        0: 2,
        60: 1,
    }
    assert "Largest counts of epoch 0" in job_log.text


def test_later_epoch_contains_only_updated_running_counts(spark, run, output):
    run(live_edit(10), live_edit(20), live_edit(30, wiki="de"))
    run(live_edit(65))

    later_epochs_df = read_epochs(spark, output).filter("epoch > 0")
    assert set(collect_tuples(later_epochs_df, "wiki")) == {("en",)}
    assert get_counts_by_window_start(later_epochs_df) == {
        -180: 3,
        -120: 3,
        -60: 3,
        0: 3,
        60: 1,
    }


def test_late_edit_is_counted_only_in_open_windows(run):
    run(live_edit(630))
    counts = run(live_edit(40), live_edit(430))
    # The watermark is 600, which closes the window that starts at 300.
    assert counts == {360: 2, 420: 2, 480: 1, 540: 1, 600: 1}


def test_max_lead_prevents_future_edit_from_advancing_watermark(run):
    run(live_edit(1_000_000, arrived=0), max_lead_seconds=60)
    assert sum(run(live_edit(10), max_lead_seconds=60).values()) == 5


def test_empty_epoch_writes_no_output(run, output):
    assert run(stream_record(b"{}"), live_edit(timestamp=0)) == {}
    assert not Path(output).exists()


def test_starting_from_latest_skips_backlog_only_on_first_run(run):
    assert run(live_edit(0), start="latest") == {}
    assert run(live_edit(1), start="latest")[0] == 1
    assert run(live_edit(2), start="latest")[0] == 2


def test_epoch_numbering_continues_after_checkpoint_loss(
    spark, run, inbox, output, settings
):
    run(live_edit(0))
    initial_files = data_files(output)
    inbox.deliver(live_edit(1))
    new_checkpoint_settings = replace(settings, checkpoint=f"{settings.checkpoint}-new")
    speed_layer.run_speed_layer(
        inbox.source, output, new_checkpoint_settings, "earliest"
    )

    assert latest_stored_epoch(spark, output) == 1
    assert data_files(output) > initial_files
    assert (
        get_counts_by_window_start(get_latest_counts(read_epochs(spark, output)))[0]
        == 2
    )


def test_rejects_unknown_starting_position(run):
    with pytest.raises(ValueError, match="starting position"):
        run(start="yesterday")


@pytest.fixture
def failures(monkeypatch):
    """Inject a failure after an epoch is written, once per error message in the returned list."""
    pending_errors = []

    def write_then_fail(*args):
        write_epoch(*args)
        if pending_errors:
            raise OSError(pending_errors.pop())

    monkeypatch.setattr(speed_layer, "write_epoch", write_then_fail)
    return pending_errors


def test_failed_epoch_is_retried_and_overwrites_its_files(spark, run, output, failures):
    failures.append("storage went away")
    counts = run_with_restarts(
        lambda: run(*[live_edit(0)] * len(failures)), 0, max_restarts=1
    )
    assert list(counts.values()) == [1] * 5
    assert read_epochs(spark, output).count() == 5


def test_raises_after_max_restarts(run, failures):
    failures.extend(["storage went away"] * 3)
    with pytest.raises(StreamingQueryException):
        run_with_restarts(lambda: run(live_edit(0)), 0, max_restarts=1)
    assert len(failures) == 1


def test_service_processes_records_arriving_while_running(
    spark, inbox, output, settings
):
    pending_records = [live_edit(5)]

    def deliver_next() -> bool:
        return (
            bool(pending_records) and inbox.deliver(pending_records.pop()).isStreaming
        )

    inbox.deliver(live_edit(0))
    interval_settings = replace(settings, interval_seconds=1, expect_more=deliver_next)
    speed_layer.run_speed_layer(inbox.source, output, interval_settings, "earliest")
    assert (
        list(
            get_counts_by_window_start(
                get_latest_counts(read_epochs(spark, output))
            ).values()
        )
        == [2] * 5
    )
    assert not spark.streams.active


def test_service_counts_match_single_run_on_retained_stream(spark, awkward_data):
    published_df = speed_layer.speed_layer_live_service(spark, awkward_data)
    expected_df = speed_layer.speed_layer_sliding_counts(spark, awkward_data)
    assert collect_tuples(get_latest_counts(published_df)) == collect_tuples(
        expected_df
    )
    assert published_df.select("epoch").distinct().count() >= 2
