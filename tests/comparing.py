"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def read_submission(output: Path) -> list[tuple[str, float]]:
    """Read the rows of a submission's CSV files, in file order."""
    rows = []
    for part_path in sorted((output / "submission").glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data = csv.reader(csv_file)
        assert header == ["user_session", "session_value"]
        rows += [(session, float(value)) for session, value in data]
    return rows


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Convert rows to dicts, with timestamps as epoch microseconds to avoid time zone effects."""
    table = _to_arrow(table)
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by ``key_cols``, asserting that the key is unique."""
    rows = to_records(table)
    by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and multiset of rows, with float tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def sort_key(row: dict) -> tuple[str, str]:
        rounded_floats = [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]
        return repr([row[name] for name in exact_cols]), repr(rounded_floats)

    sorted_tables = (
        sorted(to_records(table), key=sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        mismatched_cols = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
