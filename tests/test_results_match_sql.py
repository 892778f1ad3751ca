"""Compare reports that have exact results with their reference SQL queries in DuckDB."""

from pathlib import Path

import pytest

from editpulse import sql_checks
from editpulse.reports import REPORTS
from tests.awkward_data import make_skewed_edits
from tests.support import assert_same_rows, query_folder, write_data_folder

COLUMNS_DOC_PATH = Path(__file__).parents[1] / "docs/columns.md"

REPORTS_WITHOUT_SQL = sorted(REPORTS.keys() - set(sql_checks.names()))

REPORTS_WITH_HOT_KEY_PLANS = [
    "back_and_forth_edits",
    "edit_count_cube",
    "editor_peak_velocity",
    "history_deduplicate",
    "title_edit_frequency",
    "title_velocity_at_each_edit",
]


def assert_columns_documented(name, df):
    columns = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
    assert (
        f"| `{name}` | {columns} |"
        in COLUMNS_DOC_PATH.read_text(encoding="utf-8").splitlines()
    )


@pytest.mark.parametrize("name", REPORTS_WITH_HOT_KEY_PLANS)
def test_hot_key_plan_matches_reference_sql(spark, as_if_large, tmp_path, name):
    data_dir = write_data_folder(tmp_path, edits=make_skewed_edits())
    expected = query_folder(data_dir, sql_checks.build_statement(name))
    assert_same_rows(REPORTS[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_reports_without_sql_return_no_rows_for_empty_input(spark, empty_data, name):
    result_df = REPORTS[name](spark, empty_data)
    assert result_df.collect() == []
    assert_columns_documented(name, result_df)
