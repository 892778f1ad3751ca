"""Checkpoint recovery and output timing for the remaining streaming jobs."""

from dataclasses import replace

import pytest

from editpulse.streaming import (
    active_editors,
    feed_replays,
    leaderboard,
    page_state,
    running_totals,
    silences,
    spike_alerts,
)
from editpulse.streaming.followups import new_page_followups
from editpulse.streaming.page_windows import page_window_counts
from editpulse.streaming.runner import append_to_parquet
from editpulse.streaming.sessions import editor_sessions
from tests.support import (
    BASE_TIMESTAMP,
    at,
    make_edit,
    feed_line,
    delete_last_commit,
    history,
    history_row,
    live_edit,
    physical_plan,
    stream_record,
    collect_tuples,
)


@pytest.fixture
def append(spark, inbox, output, settings):
    """Deliver records, run an append-mode job from its checkpoint, and return all its output."""

    def deliver_and_run(job, *records):
        append_to_parquet(job(inbox.deliver(*records)), output, settings)
        return spark.read.parquet(output)

    return deliver_and_run


def test_page_window_is_emitted_once_on_close(append):
    columns = ("window_end", "title", "edit_count", "bot_edits")
    assert append(
        page_window_counts, live_edit(10), live_edit(89, title="Clock")
    ).isEmpty()

    closed_df = append(
        page_window_counts, live_edit(20, bot=True), live_edit(90, title="Clock")
    )
    assert collect_tuples(closed_df, *columns) == [(at(60), "Page", 2, 1)]
    assert collect_tuples(append(page_window_counts, live_edit(30)), *columns) == [
        (at(60), "Page", 2, 1)
    ]


def test_session_survives_restart_and_gap_of_exactly_30_minutes(append):
    assert append(editor_sessions, live_edit(0)).isEmpty()
    assert append(
        editor_sessions, live_edit(1800, wiki="de"), live_edit(3601)
    ).isEmpty()
    closed_df = append(editor_sessions, live_edit(3630, user="Clock"))
    assert collect_tuples(closed_df) == [("Ada", at(0), at(1800), 2, 0, 2)]


def test_followups_join_across_micro_batches_in_either_order(append):
    append(new_page_followups, live_edit(3510, user="Early"))
    append(
        new_page_followups, live_edit(3500, type="new"), live_edit(3500, user="At once")
    )
    later_edits = [
        live_edit(3800, user="Just"),
        live_edit(3801, user="Too late"),
        live_edit(3600),
    ]
    followups_df = append(
        new_page_followups, *later_edits, live_edit(3499, user="Before")
    )
    delays = collect_tuples(followups_df, "delay_seconds", "editor")
    assert delays == [(0, "At once"), (10, "Early"), (300, "Just")]


def test_edits_are_evicted_from_join_state_without_new_page_creations(
    spark, append, settings
):
    append(
        new_page_followups, live_edit(0, type="new"), *map(live_edit, range(1000, 1020))
    )
    append(new_page_followups, live_edit(7200))
    state_reader = spark.read.format("statestore").option("joinSide", "right")
    assert state_reader.load(f"{settings.checkpoint}/rows").count() == 1


def test_running_totals_reject_different_checkpoint(spark, inbox, output, settings):
    table = running_totals.totals_table(spark, output)
    running_totals.keep_totals(inbox.deliver(live_edit()), table, settings)
    new_settings = replace(settings, checkpoint=f"{settings.checkpoint}-new")
    with pytest.raises(ValueError, match="another checkpoint"):
        running_totals.keep_totals(
            inbox.deliver(live_edit(wiki="de")), table, new_settings
        )


def test_running_totals_are_idempotent_on_epoch_replay(spark, inbox, output, settings):
    table = running_totals.totals_table(spark, output)
    running_totals.keep_totals(
        inbox.deliver(live_edit(9), stream_record(b"")), table, settings
    )
    delete_last_commit(settings.checkpoint)
    running_totals.keep_totals(inbox.deliver(stream_record(b"[]", 5)), table, settings)
    assert collect_tuples(table.read()) == [
        (None, None, None, 2, at(5)),
        ("en", "edit", False, 1, at(9)),
    ]


def test_older_record_does_not_overwrite_latest_page_state(
    spark, inbox, output, settings
):
    table = page_state.page_state_table(spark, output)
    tied = live_edit(9_000, user="Tied")
    latest = live_edit(9_000, user=None)
    page_state.keep_page_states(inbox.deliver(latest), table, settings)
    page_state.keep_page_states(
        inbox.deliver(live_edit(0, user="Late"), tied), table, settings
    )
    assert collect_tuples(table.read()) == [
        ("en", "Page", at(0), at(9_000), None, "edit", latest["sequence_number"], 3)
    ]


def test_leaderboard_retains_wikis_not_updated_in_epoch(spark, inbox, output, settings):
    def run_leaderboard(*wikis):
        records = inbox.deliver(*[live_edit(0, wiki=wiki) for wiki in wikis])
        leaderboard.keep_leaderboard(records, output, settings, size=2)
        ranking = leaderboard.leaderboard_table(spark, output).read()
        return collect_tuples(
            ranking.filter(ranking.window_start == at(0)).drop("window_start")
        )

    assert run_leaderboard("en", "en", "de", None) == [
        (1, "en", 2, 4, 3),
        (2, "de", 1, 4, 3),
    ]
    assert run_leaderboard(None, None) == [(1, None, 3, 6, 3), (2, "en", 2, 6, 3)]


def test_active_editors_are_deduplicated_across_restarts(
    spark, inbox, output, settings
):
    table = active_editors.active_editors_table(spark, output)
    for users in (["Ada", "Bo"], ["Bo", "Cy", ""]):
        records = inbox.deliver(*[live_edit(0, user=user) for user in users])
        active_editors.keep_audiences(records, table, settings)
    assert (
        collect_tuples(table.read(), "edit_count", "editors", "titles")
        == [(5, 3, 1)] * 5
    )


def test_spike_upserts_one_alert_per_window(spark, inbox, tmp_path, output, settings):
    baseline_path = str(tmp_path / "baseline")
    table = spike_alerts.alert_table(spark, output)
    history_df = history(spark, [history_row(-600, title="Always busy")])
    spike_alerts.store_baseline(history_df, BASE_TIMESTAMP, baseline_path)

    def run_and_collect_alerts(edit_count):
        records = [
            live_edit(0, title=title) for title in ["Page", "Always busy"] * edit_count
        ]
        spike_alerts.watch_for_spikes(
            inbox.deliver(*records), baseline_path, table, settings
        )
        return collect_tuples(table.read(), "title", "edit_count")

    assert run_and_collect_alerts(4) == []
    assert run_and_collect_alerts(1) == [("Page", 5)] * 5
    assert run_and_collect_alerts(2) == [("Page", 7)] * 5


@pytest.mark.parametrize("max_lookups", [1000, 5])
def test_baseline_lookup_pushes_down_page_filter_only_within_limit(
    spark, monkeypatch, output, max_lookups
):
    monkeypatch.setattr(spike_alerts, "MAX_LOOKUPS", max_lookups)
    edits = history(spark, [history_row(-600, title=str(n)) for n in range(100)])
    spike_alerts.store_baseline(edits, BASE_TIMESTAMP, output)
    baseline_df = spike_alerts.lookup_baseline(edits.filter("title < 25"), output)
    assert collect_tuples(baseline_df, "title") == sorted((str(n),) for n in range(25))
    assert ("In(page_hash" in physical_plan(baseline_df)) == (max_lookups > 25)


def test_replayed_events_are_deduplicated_regardless_of_lateness(
    spark, feed, output, settings
):
    def make_event(event_id, received_at):
        return feed_line(make_edit(meta={"id": event_id}), received_at)

    first_batch = [
        make_event("a", 5),
        make_event("a", 1),
        make_event("", 2),
        make_event("", 3),
    ]
    assert feed_replays.drop_replays(feed.deliver(*first_batch), output, settings) == 1
    delete_last_commit(settings.checkpoint)
    feed_replays.drop_replays(feed.source.read(), output, settings)
    second_batch = [make_event("a", 10_000_000), make_event("b", 10_000_001)]
    assert feed_replays.drop_replays(feed.deliver(*second_batch), output, settings) == 1

    assert collect_tuples(spark.read.parquet(output), "received_at", "event_id") == [
        (at(1), "a"),
        (at(2), None),
        (at(3), None),
        (at(10_000_001), "b"),
    ]


def test_inactivity_alert_opens_past_threshold_and_closes_on_new_activity(
    spark, inbox, output, settings
):
    def run_and_collect_alerts(**arrivals):
        records = [stream_record(b"", second, key) for key, second in arrivals.items()]
        silences.watch_for_silences(inbox.deliver(*records), output, settings)
        return collect_tuples(silences.silence_table(spark, output).read())

    assert run_and_collect_alerts(en=0, de=300) == []
    assert run_and_collect_alerts(de=300.001) == [("en", at(0), None, 1)]
    delete_last_commit(settings.checkpoint)
    assert run_and_collect_alerts(en=500) == [("en", at(0), at(500), 1)]
    assert run_and_collect_alerts(en=700) == [
        ("de", at(300.001), None, 2),
        ("en", at(0), at(500), 1),
    ]
