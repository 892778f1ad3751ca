"""Retention archives expired windows before deleting their files and preserves current counts."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from editpulse.functions.times import HOUR
from editpulse.schemas import EPOCH_ROW_SCHEMA
from editpulse.serving import retention
from editpulse.serving.current_counts import read_counts_since
from editpulse.serving.retention import EpochCopy, archive_old_windows
from editpulse.sources.epochs import extract_epoch_from_path
from editpulse.storage import files
from tests.support import (
    BASE_TIMESTAMP,
    data_files,
    make_epoch_row,
    df_from_dicts,
    collect_tuples,
)

# The window starting at second 3300 ends on the hour, just before the last write.
EPOCH_ROWS = [
    make_epoch_row("live/epoch-7/a", 60, 0, "en", 1),
    make_epoch_row("live/epoch-8/a", 3400, 3300, "en", 2),
    make_epoch_row("live/epoch-8/a", 3400, 3360, None, 3),
    make_epoch_row("live/epoch-8/retry", 3400, 3360, None, 3),
    make_epoch_row("live/epoch-9/a", 3500, 3300, "en", 4),
    make_epoch_row("live/epoch-71/a", HOUR + 5, 3300, "", 5),
]
EXPECTED_KEPT = [
    ("live/epoch-71/a", 1, 0, 1, "kept"),
    ("live/epoch-8/a", 2, 1, 0, "kept"),
]
EXPECTED_REMOVED = [
    ("live/epoch-7/a", 1, 0, 1, "removed"),
    ("live/epoch-8/retry", 1, 0, 0, "removed"),
    ("live/epoch-9/a", 1, 0, 1, "removed"),
]
EXPECTED_ARCHIVED = [("", 5), ("en", 1), ("en", 4)]


@pytest.fixture
def epochs(spark):
    return df_from_dicts(spark, EPOCH_ROWS, EPOCH_ROW_SCHEMA).withColumn(
        "epoch", extract_epoch_from_path()
    )


def get_file_locations(epoch_copy: EpochCopy) -> dict[str, Path]:
    locations = epoch_copy.read().selectExpr(
        "file_path", "_metadata.file_path AS place"
    )
    return {
        source_path: Path(unquote(urlparse(uri).path))
        for source_path, uri in collect_tuples(locations)
    }


def test_prune_retains_only_required_files_and_directories(spark, epochs, output):
    epoch_copy = EpochCopy(epochs)
    retained_paths = {
        path
        for source_path, path in get_file_locations(epoch_copy).items()
        if source_path in (row[0] for row in EXPECTED_KEPT)
    }
    assert collect_tuples(epoch_copy.prune(output)) == sorted(
        EXPECTED_KEPT + EXPECTED_REMOVED
    )
    (root,) = {path.parents[2] for path in retained_paths}
    assert data_files(root) == retained_paths
    assert set(root.glob("*/*")) == {path.parent for path in retained_paths}
    assert len(list(root.glob("epoch*"))) == 2
    assert (
        collect_tuples(read_counts_since(spark, output, 0), "wiki", "edit_count")
        == EXPECTED_ARCHIVED
    )


def test_interrupted_prune_completes_on_next_run(spark, epochs, output, monkeypatch):
    epoch_copy = EpochCopy(epochs)
    original_remove = files.remove

    def remove_then_raise(*args):
        original_remove(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "remove", remove_then_raise)
        epoch_copy.prune(output)
    retry_actions = collect_tuples(epoch_copy.prune(output, BASE_TIMESTAMP + HOUR))
    assert len(retry_actions) == 4 and set(EXPECTED_KEPT) < set(retry_actions) < set(
        EXPECTED_KEPT + EXPECTED_REMOVED
    )
    assert (
        collect_tuples(epoch_copy.prune(output, BASE_TIMESTAMP + HOUR)) == EXPECTED_KEPT
    )
    assert (
        collect_tuples(read_counts_since(spark, output, 0), "wiki", "edit_count")
        == EXPECTED_ARCHIVED
    )


def test_prune_deletes_nothing_if_archive_write_fails(epochs, output, monkeypatch):
    def raise_os_error(*_):
        raise OSError

    monkeypatch.setattr(retention, "upsert_counts", raise_os_error)
    epoch_copy = EpochCopy(epochs)
    with pytest.raises(OSError):
        epoch_copy.prune(output)
    assert epoch_copy.read().count() == len(EPOCH_ROWS)


def test_earlier_cutoff_retains_more_files(spark, epochs, output):
    actions_df = archive_old_windows(epochs, output, BASE_TIMESTAMP + HOUR - 1)
    removable_paths = collect_tuples(
        actions_df.filter("action = 'removed'"), "file_path"
    )
    assert removable_paths == [("live/epoch-7/a",), ("live/epoch-8/retry",)]
    assert collect_tuples(
        read_counts_since(spark, output, 0), "wiki", "edit_count"
    ) == [("en", 1)]
