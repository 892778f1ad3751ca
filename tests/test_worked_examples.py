"""Hand-calculated examples that test each report's boundary conditions and tie-breaking."""

from datetime import date

import pytest

from editpulse.functions.times import DAY, HOUR
from editpulse.reports import REPORTS
from tests.support import (
    at,
    make_edit,
    make_epoch_row,
    feed_line,
    history_row,
    live_edit,
    stream_record,
    collect_tuples,
    write_data_folder,
)

YESTERDAY = date(2026, 10, 24)
TODAY = date(2026, 10, 25)


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given tables and return sorted rows with floats rounded to six places."""

    def run_report(name, *columns, **tables):
        rows = collect_tuples(
            REPORTS[name](spark, write_data_folder(tmp_path, **tables)), *columns
        )
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_report


def test_compares_trending_pages_with_history(report):
    # The last arrival is at 659, so the live window is [300, 600) and history spans ten minutes.
    records = [live_edit(second, arrived=659) for second in (299, 300, 599, 600)]
    records += [
        live_edit(400, title=title) for title in ("New", "New", "Once", "", None)
    ]
    edits = [history_row(second) for second in (0, 0, 100, 299, 300)]
    edits += [
        history_row(-300, title=None),
        history_row(timestamp=0),
        history_row(title="Idle"),
    ]
    assert report(
        "trending_titles_vs_history", stream_records=records, edits=edits
    ) == [
        ("en", "New", 2, 0, 0.4, 0.0, None, 1),
        ("en", "Once", 1, 0, 0.2, 0.0, None, 3),
        ("en", "Page", 2, 4, 0.4, 0.4, 1.0, 1),
    ]


# Epoch 10 has the highest ID, but epoch 9 was written last, just as the first window ended.
EPOCH_ROWS = [
    make_epoch_row("epoch-10/a", 240, 0, "en", 9),
    make_epoch_row("epoch-10/a", 240, 60, "en", 2),
    make_epoch_row("epoch-10/a", 240, 0, None, 4),
    make_epoch_row("epoch-9/a", 300, 0, "en", 3),
    make_epoch_row("epoch-9/b", 300, 0, "en", 4),
    make_epoch_row("epoch-9/a", 300, 0, "", 2),
    make_epoch_row("epoch-9/a", 300, 60, "open", 50),
]


def test_ranks_wikis_in_latest_complete_window(report):
    assert report("speed_top_complete_window", speed_epochs=EPOCH_ROWS) == [
        (1, "en", at(300), 4, 11),
        (2, None, at(300), 4, 4),
        (3, "", at(300), 2, 0),
    ]


def test_compares_live_and_historical_counts_by_wiki(report):
    edits = [history_row(wiki=wiki) for wiki in ("en", None, None, "de")]
    assert report("live_vs_history_by_wiki", speed_epochs=EPOCH_ROWS, edits=edits) == [
        (None, 4, 2, 0.4, 0.5, 0.8),
        ("", 2, 0, 0.2, 0.0, None),
        ("de", 0, 1, 0.0, 0.25, 0.0),
        ("en", 4, 1, 0.4, 0.25, 1.6),
    ]


def test_late_record_loss_by_watermark_delay(report):
    # After the first minute, the watermark is 600 with a 30s delay and 510 with a 120s delay.
    edits = [history_row(630), history_row(0, arrived=659)]
    edits += [history_row(second, arrived=660) for second in (600, 599, 359)]
    assert report("late_record_loss", edits=edits) == [
        (30, TODAY, 5, 3, 1, 1, 6),
        (120, TODAY, 5, 4, 1, 0, 3),
        (600, TODAY, 5, 5, 0, 0, 0),
        (3600, TODAY, 5, 5, 0, 0, 0),
    ]


def test_latency_by_ingest_rate(report):
    high_rate_edits = [history_row(100 - lag, arrived=100) for lag in (-1, 4, 60, 61)]
    high_rate_edits.append(history_row(arrived=100.9, timestamp=None))
    low_rate_edits = [
        history_row(arrived=second, timestamp=0) for second in (101, 101, 101, 101, 102)
    ]
    assert report("latency_by_ingest_rate", edits=high_rate_edits + low_rate_edits) == [
        (0, 2, 5, None, None, None, 0),
        (5, 1, 5, 31.0, 4.0, 61.0, 1),
    ]


def test_detects_ingest_outages_and_backlog_recovery(report):
    timings = [
        (0, 0),
        (60, 60),
        (60, 120.5),
        (61, 130),
        (120, 140),
        (121, 150),
        (300, 300),
    ]
    edits = [history_row(second, arrival_second) for second, arrival_second in timings]
    assert report("ingest_outages", edits=edits) == [
        (at(60), at(120.5), 60.5, 2, at(140)),
        (at(150), at(300), 150.0, 0, None),
    ]


def test_long_term_edit_frequency_per_page(report):
    edits = [
        history_row(-10),
        history_row(0, user=""),
        history_row(0),
        history_row(30, user="Bo"),
    ]
    edits += [
        history_row(90),
        history_row(590, title="Once"),
        history_row(timestamp=-1),
    ]
    assert report("title_edit_frequency", edits=edits) == [
        ("en", "Once", 1, 1, 1, at(590), at(590), 0.1, None),
        ("en", "Page", 5, 2, 2, at(-10), at(90), 0.5, 20.0),
    ]


def test_page_entering_top_15_has_no_previous_rank(report):
    edits = [history_row(0, title=f"A{n:02}") for n in range(15)] + [
        history_row(60, title="Z")
    ]
    columns = ("window_start", "rank", "title", "previous_rank")
    rows = report("trending_titles_every_window", *columns, edits=edits)
    assert len(rows) == 5 * 15 + 1
    assert rows[0] == (at(-240), 1, "A00", None)
    assert rows[-2:] == [(at(0), 15, "A14", 15), (at(60), 1, "Z", None)]


def test_single_window_below_threshold_splits_bursts(report):
    edits = [history_row(second) for second in [0] * 5 + [60] + [360] * 5 + [9_000] * 4]
    assert report("title_burst_episodes", edits=edits) == [
        ("en", "Page", at(-240), at(300), 5, 6, at(-180)),
        ("en", "Page", at(120), at(660), 5, 5, at(120)),
    ]


def test_detects_title_trending_across_wikis(report):
    timings = [(0, "fr"), (1, "fr"), (299, "en"), (299, "de"), (600, "it")]
    edits = [history_row(second, wiki=wiki) for second, wiki in timings]
    assert report("cross_wiki_trending_titles", edits=edits) == [
        (at(0), "Page", 3, 4, "fr", 299),
        *[(at(start), "Page", 2, 2, "de", 0) for start in (60, 120, 180, 240)],
    ]


def test_leaderboard_skips_dates_without_rows(report):
    wikis_by_offset = {-DAY: ["en", "en", "de"], DAY: ["de", None, None, None]}
    edits = [
        history_row(second, wiki=wiki)
        for second in wikis_by_offset
        for wiki in wikis_by_offset[second]
    ]
    tomorrow = date(2026, 10, 26)
    assert report("wiki_daily_leaderboard", edits=edits) == [
        (YESTERDAY, "de", 1, 1, 2, None),
        (YESTERDAY, "en", 2, 2, 1, None),
        (tomorrow, None, 3, 3, 1, None),
        (tomorrow, "de", 1, 2, 2, 0),
        (tomorrow, "en", 0, 2, 2, -1),
    ]


def test_hourly_anomalies_require_full_baseline(report):
    steady_edits = [history_row(-days * DAY, wiki="steady") for days in range(1, 8)]
    edits = steady_edits + [
        history_row(second) for second in [-DAY] * 7 + [HOUR - 1] * 7 + [HOUR]
    ]
    assert report("wiki_hourly_anomalies", edits=edits) == [
        ("en", at(0), 7, 1.0, 2.44949, 2.44949),
        ("steady", at(0), 0, 1.0, 0.0, None),
    ]


def test_live_window_percentile_against_historical_windows(report):
    # Historical windows start at 0 to 180 with 3, 1, 0 and 0 edits. The live window is [480, 780).
    edits = [history_row(second) for second in (0, 59, 60, 480, 780)] + [
        history_row(779, wiki="")
    ]
    assert report("wiki_live_window_percentile", edits=edits) == [
        ("", 1, 0, 0.0, 1.0),
        ("en", 1, 3, 1.0, 0.5),
    ]


def test_activity_mix_per_wiki(report):
    edit_fields = [
        ("edit", True, "Bo"),
        ("new", False, "Al"),
        ("Edit", None, ""),
        (None, None, ""),
    ]
    edits = [
        history_row(type=edit_type, bot=bot, user=user)
        for edit_type, bot, user in edit_fields
    ]
    edits.append(history_row(wiki=None, type="log", bot=None, user=None))
    assert report("wiki_activity_mix", edits=edits) == [
        (None, 1, 0, 0, 1, 0, 0, None, None, None),
        ("en", 4, 1, 1, 0, 0, 2, 0.5, "Al", 0.25),
    ]


def test_cube_distinguishes_null_wiki_from_all_wikis_subtotal(report):
    edits = [history_row(), history_row(wiki=None), history_row(wiki=None, user="")]
    rows = report("edit_count_cube", edits=edits)
    assert len(rows) == 8 * 2 + 8
    assert [row for row in rows if row[0] in (0, 8, 15)] == [
        (0, None, "edit", False, 0, 2, 1),
        (0, "en", "edit", False, 0, 1, 1),
        (8, None, "edit", False, 0, 3, 1),
        (15, None, None, None, None, 3, 1),
    ]


def test_repeated_hour_at_dublin_dst_end_is_counted_separately(report):
    edits = [
        history_row(-HOUR - 1),
        history_row(-HOUR),
        history_row(0, bot=True, wiki=""),
    ]
    assert report("edits_by_local_hour", edits=[*edits, history_row(HOUR)]) == [
        (at(-2 * HOUR), "24 Oct 2026 23:00", "24 October 2026", 60, 1, 0, 1, 1),
        (at(-HOUR), "25 Oct 2026 00:00", "25 October 2026", 60, 1, 0, 1, 1),
        (at(0), "25 Oct 2026 01:00", "25 October 2026", 60, 1, 1, 0, 2),
        (at(HOUR), "25 Oct 2026 01:00", "25 October 2026", 0, 1, 0, 1, 3),
    ]


def test_rolls_up_edits_by_family_and_language(report):
    servers = [
        " EN.Lore.example ",
        "en.lore.example",
        "de.lore.example",
        "en..example",
        None,
    ]
    edits = [history_row(server_name=server) for server in servers]
    assert report("language_family_rollup", edits=edits) == [
        ("all", None, None, 5, 1, 1.0),
        ("family", "lore", None, 3, 1, 0.6),
        ("family", "unknown", None, 2, 1, 0.4),
        ("language", "lore", "de", 1, 1, 0.333333),
        ("language", "lore", "en", 2, 1, 0.666667),
        ("language", "unknown", "unknown", 2, 1, 1.0),
    ]


def test_share_denominator_includes_articles_outside_top_15(report):
    edits = [history_row(title=f"A{n:02}") for n in range(16)] + [
        history_row(namespace=1)
    ]
    edits += [history_row(title="Z", bot=True)] * 4
    rows = report("top_titles_per_wiki", edits=edits)
    assert (len(rows), rows[0]) == (15, ("en", 1, "Z", 4, 4, 0.2, 0.2))
    assert rows[-1] == ("en", 15, "A13", 1, 0, 0.05, 0.9)


def test_edit_leaves_recent_window_after_exactly_five_minutes(report):
    edits = [history_row(0)] * 2 + [
        history_row(299),
        history_row(300),
        history_row(600),
    ]
    columns = ("event_time", "recent_edits", "earlier_edits", "ratio")
    assert report("title_velocity_at_each_edit", *columns, edits=edits) == [
        (at(0), 1, 0, None),
        (at(299), 2, 0, None),
        (at(300), 2, 1, 0.666667),
        (at(600), 1, 3, 0.5),
    ]


def test_editor_peak_velocity_breaks_ties_by_earliest_time(report):
    edits = [history_row(second) for second in (0, 299, 300)] + [
        history_row(user="Bo")
    ] * 2
    edits.append(history_row(5, user="Cy", wiki="", bot=True))
    assert report("editor_peak_velocity", edits=edits) == [
        ("Ada", 3, 0, 1, 2, at(299), 1),
        ("Bo", 1, 0, 1, 1, at(0), 2),
        ("Cy", 1, 1, 0, 1, at(5), 2),
    ]


def test_retention_across_midnight(report):
    edits = [
        history_row(-1),
        history_row(-1, user="Bo"),
        history_row(0),
        history_row(1),
    ]
    edits.append(history_row(0, user="Bo", bot=None))
    assert report("editor_retention_cohorts", edits=edits) == [
        (YESTERDAY, 0, 2, 2, 1.0),
        (YESTERDAY, 1, 1, 2, 0.5),
    ]


def test_detects_back_and_forth_edits_within_five_minutes(report):
    alternating_edits = zip((0, 1000, 1300, 1301, 1302, 1603), ["Bo", "Al"] * 3)
    edits = [history_row(second, user=user) for second, user in alternating_edits]
    assert report("back_and_forth_edits", edits=edits) == [
        ("en", "Page", "Al", "Bo", 3, at(1300), at(1302))
    ]


def test_heat_score_decays_exponentially(report):
    edits = [*map(history_row, (0, HOUR, HOUR - DAY)), history_row(-1, title="Cold")]
    # The two edits before the last minute are 1h and 24h old: long_heat = 0.5 ** (1 / 24) + 0.5.
    columns = ("title", "short_heat", "long_heat")
    assert report("title_decayed_heat", *columns, edits=edits) == [
        ("Page", 0.000244, 1.471532)
    ]


def test_hourly_load_per_shard(report):
    arrivals = [(0, "fr"), (0.9, "de"), (1, "it"), (HOUR - 1, "abc")]
    records = [stream_record(b"{}", second, key) for second, key in arrivals]
    assert report("shard_key_load", stream_records=records) == [
        ("shard-0", at(0), 1, 2, 1, "abc", 1.0, 0.25),
        ("shard-2", at(0), 3, 6, 2, "de", 0.333333, 0.75),
    ]


def test_epoch_audit_detects_retries_stale_epochs_and_prefix_collisions(report):
    epochs = [
        *EPOCH_ROWS,
        make_epoch_row("epoch-1/a", 240, 0, "en", 1),
        make_epoch_row("other/a", 0, 0, "en", 1),
    ]
    assert report("speed_epoch_audit", speed_epochs=epochs) == [
        (1, 1, 1, 1, 0, at(240), at(240), False, 1),
        (9, 2, 1, 4, 1, at(300), at(300), False, 0),
        (10, 1, 1, 3, 0, at(240), at(240), True, 0),
    ]


def test_truncated_messages_are_lost_unless_replayed(report):
    # Synthetic events, deliberately truncated.
    first_connection_lines = [
        "id: x",
        "id:  a ",
        "data: {",
        "",
        "id: fine",
        "data: {}",
        "",
        "data: {",
        "",
        "id: b",
    ]
    lines = [
        feed_line(line, second) for second, line in enumerate(first_connection_lines)
    ]
    lines += [feed_line(line, 20, 2) for line in ("data: {}", "", "data: {}", "id:a")]
    assert report("feed_lost_events", feed_lines=lines) == [
        ("a", 2, 1, at(0), at(20), "recovered"),
        ("b", 1, 1, at(9), None, "lost"),
    ]


def test_page_size_churn_sums_bytes_added_and_removed(report):
    lengths = [
        {"new": 10},
        {"old": None, "new": 5},
        {"old": "1", "new": 2},
        {"new": 2**31},
    ]
    lengths += [{"old": -1, "new": 2}, {"old": 1.0, "new": 2}, {"old": 1}, 7]
    lines = [feed_line(make_edit(length=length)) for length in lengths]
    lines += [
        feed_line(
            make_edit(
                length={"old": 9, "new": new_length}, meta={"id": "replayed"}, bot=True
            ),
            received_at,
        )
        for new_length, received_at in ((0, 5), (6, 4))
    ]
    assert report("page_size_churn", feed_lines=lines) == [
        ("en", "Page", 3, 15, 3, 12, 3)
    ]
