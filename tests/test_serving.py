"""Serving tables and the query results built from them."""

import itertools
import json
from pathlib import Path

import pytest

from editpulse import schemas
from editpulse.analytics.history import to_edit_counts
from editpulse.analytics.velocity import rank_trending_pages
from editpulse.functions.times import DAY, HOUR
from editpulse.plans.batch_views import write_views
from editpulse.serving import current_counts, dashboard, health, lists, trending
from editpulse.serving.cutover import batch_view, current_totals, store_batch_view
from editpulse.serving.snapshot import publish_dashboard
from editpulse.sources.epochs import write_epoch
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.parquet import read_table
from tests.support import (
    BASE_TIMESTAMP,
    at,
    make_epoch_row,
    df_from_dicts,
    history,
    history_row,
    live_edit,
    df_from_tuples,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture
def views(spark, tmp_path):
    views_dir = str(tmp_path / "the team's views")
    write_views(
        history(spark, [history_row(wiki=wiki) for wiki in ("en", None, None)]),
        views_dir,
    )
    return views_dir


def write_epoch_counts(spark, root, epoch, **counts):
    schema = (
        "window_start timestamp, window_end timestamp, wiki string, edit_count bigint"
    )
    rows = [(at(0), at(300), wiki, count) for wiki, count in counts.items()]
    write_epoch(df_from_tuples(spark, schema, rows), str(root), epoch)


def read_published_json(output_dir, name):
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def test_dashboard_is_published_as_json(spark, views, tmp_path, output):
    write_epoch_counts(spark, tmp_path / "epochs", 9, old=99)
    assert publish_dashboard(spark, views, str(tmp_path / "epochs"), output) == 9
    write_epoch_counts(
        spark, tmp_path / "epochs", 10, **{f"w{n:02}": n for n in range(1, 21)}
    )
    assert publish_dashboard(spark, views, str(tmp_path / "epochs"), output) == 10

    assert read_published_json(output, "speed") == [
        {"wiki": f"w{n:02}", "edit_count": str(n)} for n in range(20, 5, -1)
    ]
    assert read_published_json(output, "batch") == [
        {"wiki": "", "total_edits": "2"},
        {"wiki": "en", "total_edits": "1"},
    ]
    panels = [row["panel"] for row in read_published_json(output, "panels")]
    assert panels == ["batch"] * 2 + ["merged"] * 20 + ["speed"] * 12
    headline = read_published_json(output, "headline")
    assert (headline["hottest_wiki"], headline["active_wikis"]) == ("w20", 20)
    status = read_published_json(output, "health")
    assert (status["status"], status["latest_epoch"]) == ("ok", 10)


def test_speed_list_is_empty_array_before_first_epoch(spark, views, tmp_path, output):
    assert publish_dashboard(spark, views, str(tmp_path / "epochs"), output) == 0
    assert read_published_json(output, "speed") == []
    assert read_published_json(output, "headline")["hottest_wiki"] is None
    assert read_published_json(output, "health")["status"] == "empty"


def test_layer_is_stale_after_two_missed_deliveries(spark):
    arrivals = {
        "fresh": [0, 500],
        "just in time": [320],
        "stalled": [319],
        "unused": [],
    }
    layers = {
        name: df_from_tuples(spark, "t timestamp", zip(map(at, offsets)))
        for name, offsets in arrivals.items()
    }
    assert collect_tuples(
        health.measure_freshness(layers), "layer", "seconds_behind", "status"
    ) == [
        ("fresh", 0, "ok"),
        ("just in time", 180, "ok"),
        ("stalled", 181, "behind"),
        ("unused", None, "empty"),
    ]


def test_bar_percent_is_truncated_with_minimum_of_one(spark):
    totals = [("a", 1_000_000), ("b", 290_000), ("c", 1)]
    speed_df = df_from_tuples(spark, "wiki string, edit_count bigint", [("idle", 0)])
    panels = dashboard.panels(
        df_from_tuples(spark, "wiki string, total_edits bigint", totals), speed_df
    )
    assert collect_tuples(
        panels.filter("panel != 'merged'"), "wiki", "edits_text", "bar_percent"
    ) == [
        ("a", "1,000,000", 100),
        ("b", "290,000", 28),
        ("c", "1", 1),
        ("idle", "0", 1),
    ]


def test_merged_list_includes_only_selected_epoch(spark, tmp_path):
    epoch_rows = [
        make_epoch_row(f"live/epoch-{n}/a.parquet", 0, 0, "en", n) for n in (7, 71, 712)
    ]
    data_dir = write_data_folder(
        tmp_path, edits=[history_row()], speed_epochs=epoch_rows
    )
    assert collect_tuples(lists.serving_merged_top(spark, data_dir))[0] == (
        1,
        "en",
        71,
        "speed",
    )
    assert collect_tuples(lists.serving_merged_top(spark, data_dir, 7))[0] == (
        1,
        "en",
        7,
        "speed",
    )
    assert collect_tuples(lists.serving_merged_top(spark, data_dir, 1)) == [
        (1, "en", 1, "batch")
    ]


def test_upserts_are_order_independent(spark, tmp_path):
    older_rows = [
        make_epoch_row("a", 60, 0, None, 9),
        make_epoch_row("a", 60, 0, "", 2),
    ]
    newer_rows = [
        make_epoch_row("b", 120, 0, None, 3),
        make_epoch_row("b", 120, 7200, None, 1),
    ]
    for index, batches in enumerate(itertools.permutations([older_rows, newer_rows])):
        path = str(tmp_path / str(index))
        for rows in (*batches, older_rows):
            current_counts.upsert_counts(
                df_from_dicts(spark, rows, schemas.EPOCH_ROW_SCHEMA), path
            )
        stored_df = read_table(spark, path, current_counts.WINDOW_COUNTS_SCHEMA)
        assert collect_tuples(stored_df, "window_start", "wiki", "edit_count") == [
            (at(0), None, 3),
            (at(0), "", 2),
            (at(7200), None, 1),
        ]


def test_stored_cutoff_assigns_each_record_to_exactly_one_layer(spark, output):
    view = batch_view(spark, output)
    arrivals = (-1, 0, 1)
    store_batch_view(view, history(spark, map(history_row, arrivals)), BASE_TIMESTAMP)
    totals = current_totals(
        view,
        df_from_dicts(spark, map(live_edit, arrivals), schemas.STREAM_RECORD_SCHEMA),
    )
    assert collect_tuples(totals) == [("en", 1, 2, 3, at(0))]


def test_trends_from_page_view_match_full_history(spark, awkward_data, output):
    now = BASE_TIMESTAMP + 2 * HOUR
    records = STREAM_RECORDS.read(spark, awkward_data)
    future_dated_rows = [
        history_row(offset, arrived=-9 * DAY, title="A")
        for offset in (-5, HOUR, 2 * HOUR - 9)
    ]
    edits = EDITS.read(spark, awkward_data).union(history(spark, future_dated_rows))
    expected = collect_tuples(rank_trending_pages(records, to_edit_counts(edits), now))

    view = trending.page_view(spark, output)
    assert (
        collect_tuples(trending.trending_pages(records, edits, view, now)) == expected
    )
    for cutoff in (
        BASE_TIMESTAMP - 6 * DAY,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP - DAY,
    ):
        trending.update_page_view(view, edits, cutoff)
    edits_since_cutoff = edits.filter(edits.arrived_at >= at(0))
    assert (
        collect_tuples(trending.trending_pages(records, edits_since_cutoff, view, now))
        == expected
    )
    with pytest.raises(ValueError, match="into the window"):
        trending.trending_pages(records, edits_since_cutoff, view, BASE_TIMESTAMP + 240)
