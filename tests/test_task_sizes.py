"""Tests that partition sizes stay bounded as the edit history grows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.analytics import editors, rollups
from editpulse.operators import sizing, skew, sliding
from editpulse.schemas import PAGE_KEYS
from editpulse.storage.workspace import materialize
from tests.support import BASE_TIMESTAMP, collect_tuples

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_single_minute_edits(spark, size: int) -> DataFrame:
    """Create `size` edits within one minute, each with a distinct page and account."""
    edits_df = spark.range(size).selectExpr(
        "id AS record_id",
        "'en' AS wiki",
        "concat('page-', id) AS title",
        "concat('user-', id) AS user",
        "'edit' AS type",
        "false AS bot",
        "0 AS namespace",
        f"{BASE_TIMESTAMP} + id % 60 AS timestamp",
    )
    # Materialize like a real history table so the optimizer cannot fold the constant columns.
    return materialize(edits_df, "edits")


def get_max_partition_size(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_sliding_count_partitions_are_bounded_for_high_volume_minute(spark, size):
    counts_df = sliding.sliding_counts(make_single_minute_edits(spark, size), PAGE_KEYS)
    assert get_max_partition_size(counts_df) <= 2 * 5 * ROWS_PER_TASK
    assert collect_tuples(counts_df.groupBy("edit_count").count()) == [(1, 5 * size)]


def capture_plan_inputs(monkeypatch, module, func_name: str) -> list[DataFrame]:
    """Spy on a transform in `module` and return a list that collects its input DataFrames."""
    transform = getattr(module, func_name)
    captured_inputs = []

    def transform_spy(df: DataFrame) -> DataFrame:
        captured_inputs.append(df)
        return transform(df)

    monkeypatch.setattr(module, func_name, transform_spy)
    return captured_inputs


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_cube_expands_accounts_in_bounded_partitions(spark, monkeypatch, size):
    captured_inputs = capture_plan_inputs(monkeypatch, rollups, "_cells_per_account")
    cube_df = rollups.count_cube(make_single_minute_edits(spark, size))
    assert get_max_partition_size(captured_inputs[0]) <= 2 * ROWS_PER_TASK
    assert collect_tuples(cube_df, "total_edits", "editors") == [(size, size)] * 16


def test_account_exceeding_task_size_is_a_hot_key_despite_small_share(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    captured_inputs = capture_plan_inputs(monkeypatch, editors, "_profiles")
    skewed_user = F.when(F.col("record_id") < 600, "busy").otherwise(F.col("user"))
    profiles_df = editors.account_profiles(
        make_single_minute_edits(spark, 12_000).withColumn("user", skewed_user)
    )
    assert get_max_partition_size(captured_inputs[0]) <= 2 * ROWS_PER_TASK
    assert collect_tuples(profiles_df.groupBy("peak_edits", "rank").count()) == [
        (1, 2, 11_400),
        (600, 1, 1),
    ]
