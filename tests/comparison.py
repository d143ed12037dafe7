"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import io
import math
import re
import threading
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_STDOUT_LOCK = threading.Lock()


def run_sql(statement: str, tables_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement with every table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with Spark's expression IDs removed."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return _to_arrow_table(data).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sorted_rows(_to_arrow_table(df.select(*columns) if columns else df))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, row, expected_row)
        ), f"\nfound  {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    tz_naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing doubles last so that rounding can't change the order."""
    order = sorted(
        range(table.num_columns), key=lambda i: table.schema.types[i] == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in order])


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other
