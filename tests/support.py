"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.specs import read_sql_spec
from tiffin.model import LOGS, STORED_TABLES, get_fields

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in get_fields(table)]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table and log to `output_dir`. Omitted tables are empty and omitted columns are null."""
    for table in STORED_TABLES | LOGS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def read_tables(input_dir: str | Path) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
        for table in STORED_TABLES | LOGS
    }


def run_duckdb_query(input_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in STORED_TABLES | LOGS:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row, df.columns
    assert len(actual) == len(expected)


def assert_matches_spec(df: DataFrame, spec_name: str, input_dir: str | Path) -> None:
    expected = run_duckdb_query(input_dir, read_sql_spec(spec_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())
