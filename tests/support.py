"""Helpers for building small test inputs and comparing results with DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.schemas import TableSpec
from tickflow.sources.dataset import EXPORTED_TABLES, table_path

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    spark_schema = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[dict | tuple]]) -> str:
    """Write every exported table as Parquet; tables missing from `tables` are written empty."""
    for name, spec in EXPORTED_TABLES.items():
        pq.write_table(
            create_arrow_table(spec.schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def tick(
    offset: int,
    asset: str | None,
    seconds: float | None,
    price: float | None,
    **overrides,
):
    """Build a raw tick with its producer time 1s, and Kafka timestamp 2s, after its event time."""
    event_time = None if seconds is None else at(seconds)
    return {
        "event_id": f"e-{offset}",
        "event_time": event_time,
        "producer_time": at((seconds or 0) + 1),
        "producer_id": "feed",
        "id": asset,
        "symbol": asset,
        "current_price": price,
        "kafka_timestamp": at((seconds or 0) + 2),
        "kafka_partition": 0,
        "kafka_offset": offset,
        "event_date": event_time and event_time.date(),
        **overrides,
    }


def message(event_id: object = "e", seconds: float = 0, **overrides) -> bytes:
    """Build a JSON tick message from valid defaults and the given field overrides."""
    fields = {
        "event_id": event_id,
        "event_time": at(seconds).isoformat(),
        "producer_time": at(seconds + 1).isoformat(),
        "producer_id": "feed",
        "id": "a",
        "current_price": 1.5,
    }
    return json.dumps({**fields, **overrides}).encode()


def make_topic_records(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[tuple]:
    return [
        (0, offset, at(offset), p) for offset, p in enumerate(payloads, first_offset)
    ]


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def collect_column(result: DataFrame, order: str, column: str) -> list:
    """Collect the values of `column`, sorted by the `order` column."""
    return [value for _, value in rows_of(result, order, column)]


def list_data_files(directory: str) -> set[Path]:
    """Return the Parquet files visible to readers of the directory. File names are never reused."""
    paths = Path(directory).rglob("*.parquet")
    return {path for path in paths if "/_" not in f"/{path.relative_to(directory)}"}


@contextmanager
def unreadable(*directories: str) -> Iterator[None]:
    """Temporarily corrupt the directories' data files so that any attempt to read one fails."""
    original_contents = {
        path: path.read_bytes()
        for directory in directories
        for path in list_data_files(directory)
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not a Parquet file")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in EXPORTED_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(rows_of(actual), rows_of(expected))
    return actual.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    for row, expected_row in zip(*sorted_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-15)
    return value == expected


def _sort_key(row: Iterable) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _row_sort_key(row: tuple) -> tuple:
    return _sort_key(
        None if isinstance(value, float) else value for value in row
    ), _sort_key(row)
