"""Tests for atomically updated versioned tables and scratch storage for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from editpulse.session import overridden
from editpulse.storage import files
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import (
    materialize,
    materialize_step,
    new_scratch_path,
    scratch_tables,
)
from tests.support import sort_nulls_first, df_from_tuples, collect_tuples

COLUMNS = "key string, value int"


@pytest.fixture
def table(spark, output):
    return VersionedTable(spark, output, COLUMNS, keys=["key"], max_parts=2)


def test_upserts_remain_correct_across_compaction(spark, table, output):
    expected = {}
    for epoch, changes in enumerate(
        [{None: 1, "": 1}, {"a": 2}, {None: 3}, {"a": None}]
    ):
        table.upsert(df_from_tuples(spark, COLUMNS, changes.items()), epoch)
        expected |= changes
        assert collect_tuples(table.read()) == sort_nulls_first(expected.items())
    assert table.last_commit().parts == [2, 3]
    assert table.superseded_folders() == [f"{output}/version=0", f"{output}/version=1"]


def test_small_upserts_do_not_rewrite_a_large_table(spark, table):
    table.upsert(
        df_from_tuples(spark, COLUMNS, [(str(n), 0) for n in range(20_000)]).coalesce(
            1
        ),
        0,
    )
    for epoch in (1, 2, 3):
        table.upsert(df_from_tuples(spark, COLUMNS, [(str(epoch % 2), epoch)]), epoch)

    assert table.last_commit().parts == [0, 3]
    assert collect_tuples(table.read().groupBy("value").count()) == [
        (0, 19_998),
        (2, 1),
        (3, 1),
    ]


def test_writer_expires_only_its_own_old_versions(spark, table, output):
    previous_writer = VersionedTable(spark, output, COLUMNS, keys=["key"])
    previous_writer.upsert(df_from_tuples(spark, COLUMNS, [("first", 0)]), 0)
    for epoch in range(1, 7):
        table.upsert(df_from_tuples(spark, COLUMNS, [("last", epoch)]), epoch)

    versions = sorted(folder.name for folder in Path(output).iterdir())
    assert versions[0] == "version=0" and len(versions) <= 1 + 2 * table.max_parts
    assert collect_tuples(table.read()) == [("first", 0), ("last", 6)]


def test_upsert_rejects_epochs_from_new_checkpoint(spark, table):
    table.upsert(df_from_tuples(spark, COLUMNS, [("a", 1)]), 5)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(df_from_tuples(spark, COLUMNS, [("a", 2)]), 0)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 10


def test_scratch_context_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_tables(spark):
        inner_files = materialize(outer_df, "inner").inputFiles()
    assert not any(files.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 1


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_step():
        numbers_df = materialize(spark.range(3), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df

    assert materialize_step(spark, run_step, "result").count() == 3
    assert intermediate_files and not any(
        files.exists(spark, file) for file in intermediate_files
    )


def test_local_session_without_checkpoint_dir_uses_warehouse_dir():
    context = SimpleNamespace(
        master="local", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "store:/all"}
    )
    assert new_scratch_path(session, "anything").startswith("store:/all/")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_overridden_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with pytest.raises(ZeroDivisionError), overridden(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
