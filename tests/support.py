"""Helpers for building test data and comparing results."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editpulse import schemas
from editpulse.sources.stream import StreamSource
from editpulse.sources.tables import ALL_TABLES

# 2026-10-25 00:00 UTC, an hour before DST ends in Dublin. Test times are offsets in seconds.
BASE_TIMESTAMP = 1_792_886_400

_ids = itertools.count(1)


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(BASE_TIMESTAMP, UTC) + timedelta(seconds=seconds)


def make_edit(second: int = 0, **overrides) -> dict:
    """Build an edit record with an event time `second` seconds after BASE_TIMESTAMP."""
    defaults = {
        "title": "Page",
        "wiki": "en",
        "user": "Ada",
        "bot": False,
        "type": "edit",
        "namespace": 0,
        "timestamp": BASE_TIMESTAMP + second,
        "server_name": "en.lore.example",
    }
    return defaults | overrides


def history_row(second: int = 0, arrived: float | None = None, **overrides) -> dict:
    arrived_at = at(second if arrived is None else arrived)
    return {"record_id": next(_ids), "arrived_at": arrived_at} | make_edit(
        second, **overrides
    )


def stream_record(payload: dict | bytes, arrived: float = 0, key: str = "en") -> dict:
    return {
        "sequence_number": next(_ids),
        "shard": f"shard-{len(key) % 3}",
        "partition_key": key,
        "arrived_at": at(arrived),
        "data": payload if isinstance(payload, bytes) else json.dumps(payload).encode(),
    }


def live_edit(second: int = 0, arrived: float | None = None, **overrides) -> dict:
    """Build a stream record for an edit. Arrival time defaults to the event time."""
    return stream_record(
        make_edit(second, **overrides), second if arrived is None else arrived
    )


def feed_line(
    line: dict | str, received_offset: float = 0, connection: int = 1
) -> dict:
    return {
        "line_id": next(_ids),
        "connection_id": connection,
        "received_at": at(received_offset),
        "line": line if isinstance(line, str) else f"data: {json.dumps(line)}",
    }


def make_epoch_row(
    path: str,
    written_offset: float,
    start_offset: int,
    wiki: str | None,
    edit_count: int,
) -> dict:
    return {
        "file_path": path,
        "written_at": at(written_offset),
        "window_start": at(start_offset),
        "window_end": at(start_offset + 300),
        "wiki": wiki,
        "edit_count": edit_count,
    }


def _arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return df_from_dicts(spark, rows, schemas.HISTORY_ROW_SCHEMA)


def df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df_from_dicts(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def write_data_folder(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all five tables as Parquet. Omitted tables are written empty."""
    for table in ALL_TABLES:
        arrow_table = _arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(arrow_table, data_dir / table.file_name)
    return str(data_dir)


class FileStreamFixture:
    """A file-based streaming source that tests append to one batch at a time."""

    def __init__(
        self, spark: SparkSession, source_dir: Path, schema=schemas.STREAM_RECORD_SCHEMA
    ) -> None:
        source_dir.mkdir(parents=True)
        self.source = StreamSource(spark, str(source_dir), schema=schema)

    def deliver(self, *rows: dict) -> DataFrame:
        """Atomically add a Parquet file and return the streaming DataFrame over all files."""
        temp_path = Path(self.source.location) / ".draft"
        pq.write_table(_arrow_table(rows, self.source.schema), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(_ids)}.parquet"))
        return self.source.read()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_nulls_first(
        tuple(row[name] for name in columns or row) for row in collect_dicts(data)
    )


def query_folder(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.file_name}'"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        values = [table[name].drop_null().to_pylist() for table in (actual, expected)]
        assert values[0] == pytest.approx(values[1], rel=1e-9)


def data_files(directory: Path | str) -> set[Path]:
    """Return all part files under a directory. Spark gives each new file a unique name."""
    return set(Path(directory).rglob("part-*"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash between writing an epoch's output and committing it to the checkpoint."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
