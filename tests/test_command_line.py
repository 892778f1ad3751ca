"""Tests for every CLI command, invoked as a scheduler would. The feed capture is synthetic."""

import json

import pytest

from editpulse.cli import COMMANDS, main
from editpulse.plans.incremental import counts_table
from editpulse.schemas import EPOCH_ROW_SCHEMA
from tests.support import (
    BASE_TIMESTAMP,
    at,
    data_files,
    make_edit,
    make_epoch_row,
    feed_line,
    df_from_dicts,
    live_edit,
    collect_tuples,
)

NOW = BASE_TIMESTAMP + 60
MONITOR_COMMANDS = [
    command.name for command in COMMANDS if command.name.startswith("watch-")
]


@pytest.fixture
def run(spark, tmp_path, small_data):
    """Return a CLI runner that expands `@x` to `tmp_path/x` and `%` to the small dataset path."""

    def run_command(command_line):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        main(["--quiet", *[arg.replace("%", small_data) for arg in args]])

    return run_command


@pytest.fixture
def capture(tmp_path):
    events = [make_edit(0), make_edit(1), make_edit(2, wiki="de")]
    (tmp_path / "capture").mkdir()
    (tmp_path / "capture/connection-1").write_text(
        "".join(
            f"event: message\r\ndata: {json.dumps(event)}\r\n\r\n" for event in events
        )
    )


def read_published_list(path):
    return [tuple(row.values()) for row in json.loads(path.read_text())]


def test_layers_run_as_separate_commands(spark, run, capture, tmp_path):
    run(
        "ingest --feed @capture --feed-format text --stream @stream --checkpoint @a --once"
    )
    run(
        "land --stream @stream --history @history --quarantine @aside --checkpoint @b --once"
    )
    run("record --stream @stream --edits @edits --checkpoint @d --once")
    run("batch --history @history --views @views")
    run(
        "speed --stream @stream --epochs @epochs --start earliest --checkpoint @c --once"
    )
    run("catalog --database commanded --views @views --epochs @epochs")
    run("dashboard --views @views --epochs @epochs --output @site")
    run("compact --history @history --output @typed --quarantine @broken")
    run(
        "count-days --history @history --first 2000-01-01 --last 2999-01-01 --output @days"
    )
    run("fold-epochs --epochs @epochs --epoch 0 --output @current")
    run("check-live --epochs @epochs --edits @edits --output @miscounted")
    run("condense-pages --edits @edits --before 2026-10-24 --page-view @pages")
    run(
        f"trending --stream @stream --edits @edits --page-view @pages --output @hot --now {NOW}"
    )

    assert collect_tuples(spark.table("commanded.domain_counts")) == [
        ("de", 1),
        ("en", 2),
    ]
    assert read_published_list(tmp_path / "site/speed.json") == [
        ("en", "10"),
        ("de", "5"),
    ]
    expected_counts = {
        "typed": 3,
        "edits": 3,
        "days": 2,
        "current": 10,
        "miscounted": 0,
        "hot": 2,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize("older", ["epoch=0", "epoch-0"])
def test_archive_epochs_lists_files_without_deleting_them(
    spark, run, tmp_path, capsys, older
):
    for epoch_dir, start in ((older, 0), ("epoch=1", 60)):
        df = df_from_dicts(
            spark, [make_epoch_row("", start, start, "en", 3)], EPOCH_ROW_SCHEMA
        ).drop("file_path")
        df = df.selectExpr(
            "*", "struct(window_start AS start, window_end AS end) AS window"
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/epochs/{epoch_dir}")
    (old_file,) = data_files(tmp_path / "epochs" / older)
    run(
        f"archive-epochs --epochs @epochs --cutoff {BASE_TIMESTAMP + 300} --output @archive"
    )
    (listed_path,) = capsys.readouterr().out.split()
    assert listed_path.endswith(f"{older}/{old_file.name}") and old_file.exists()
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/archive"), "window_end") == [
        (at(300),)
    ]


def test_catch_up_runs_all_layers(run, capture, tmp_path):
    run("catch-up --feed @capture --feed-format text --root @root")
    published = read_published_list(tmp_path / "root/dashboard/batch.json")
    assert published == [("en", "2"), ("de", "1")]


@pytest.mark.parametrize(
    "line",
    [
        "backfill-windows --edits %/edits.parquet --output @output",
        "deduplicate --edits %/edits.parquet --output @output --quarantine @unreadable",
        "page-history --edits %/edits.parquet --output @output",
        "publish-days --edits %/edits.parquet --output @output",
        "rebuild-epochs --stream %/stream_records.parquet --epochs @output --only 0 1 2",
        "report wiki_activity_mix --data % --output @output",
        "restate-days --edits %/edits.parquet --output @output",
        "summarise --edits %/edits.parquet --output @output",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_commands_write_their_output(run, line, output):
    run(line)
    assert data_files(output)


def test_compacting_one_day_preserves_other_partitions(
    spark, run, inbox, tmp_path, output
):
    inbox.deliver(live_edit(-1), live_edit(0), live_edit(1))
    run(
        "land --stream @inbox --history @history --quarantine @aside --checkpoint @a --once"
    )
    (tmp_path / "history/year=2026/month=10/day=25/never-committed").write_text(
        json.dumps(make_edit())
    )
    row_counts = []
    for day in (24, 25, 25):
        run(
            f"compact --history @history --day 2026-10-{day} --output @output --quarantine @broken"
        )
        row_counts.append(spark.read.parquet(output).count())
    assert row_counts == [1, 3, 3]


@pytest.mark.parametrize(
    "days", [(24, 25, 25), (21, 25)], ids=["repeated run", "missed runs"]
)
def test_daily_merges_count_each_edit_exactly_once(
    spark, run, small_data, output, days
):
    for day in days:
        run(f"merge-day --edits %/edits.parquet --day 2026-10-{day} --output @output")
    totals_df = counts_table(spark, output).read().groupBy().sum("total_edits")
    assert collect_tuples(totals_df) == [
        (spark.read.parquet(f"{small_data}/edits.parquet").count(),)
    ]


@pytest.mark.parametrize("name", MONITOR_COMMANDS)
def test_monitors_write_their_output(run, inbox, feed, name, output):
    inbox.deliver(live_edit(0, type="new"), live_edit(1, user="Bo"), live_edit(9_000))
    feed.deliver(feed_line(make_edit()))
    source_args = "--feed @feed" if name == "watch-feed" else "--stream @inbox"
    if name == "watch-spikes":
        run(
            "spike-baseline --edits %/edits.parquet --before 2026-10-25 --output @baseline"
        )
        source_args += " --baseline @baseline"
    run(
        f"{name} {source_args} --output @output --checkpoint @checkpoint --state-partitions 1 --once"
    )
    assert data_files(output)


def test_report_prints_to_stdout_without_output_path(run, capsys):
    run("report serving_merged_top --data % --rows 3")
    assert "total_edits" in capsys.readouterr().out


def test_ranked_report_prints_top_rank_first(run, capsys):
    run("report editor_peak_velocity --data % --rows 1")
    assert "|1   |\n" in capsys.readouterr().out


def test_conf_option_without_value_is_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("--conf spark.master batch --history @history --views @views")
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_monitor_drops_future_dated_edits_beyond_max_lead(spark, run, inbox, output):
    command_line = (
        "watch-page-windows --stream @inbox --output @output --checkpoint @a --once"
    )
    for batch in (
        [live_edit(10**6, arrived=0)],
        [live_edit(0), live_edit(900, title="Clock")],
    ):
        inbox.deliver(*batch)
        run(f"{command_line} --max-lead 60")
    assert collect_tuples(spark.read.parquet(output), "title") == [("Page",)] * 5


def test_list_expired_prints_superseded_table_versions(run, capsys, output):
    for day in (23, 24):
        run(f"merge-day --edits %/edits.parquet --day 2026-10-{day} --output @output")
    run("list-expired --table @output")
    assert capsys.readouterr().out.split() == [f"{output}/version={n}" for n in (0, 1)]


def test_ingest_publishes_open_connection_files_incrementally(spark, run, tmp_path):
    connection_dir = tmp_path / "rolled/connection-7"
    connection_dir.mkdir(parents=True)
    for minute in (1, 2):
        text = f"event: message\ndata: {json.dumps(make_edit(wiki=str(minute)))}\n\n"
        (connection_dir / f"captured-{BASE_TIMESTAMP + 60 * minute}.txt").write_text(
            text
        )
        run(
            "ingest --feed @rolled --feed-format text --stream @stream --checkpoint @a --once"
        )
        published = collect_tuples(
            spark.read.parquet(f"{tmp_path}/stream"), "partition_key", "arrived_at"
        )
        assert published == [("1", at(60)), ("2", at(120))][:minute]
