"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from timepoint.plans.statements import statement

INPUT_TABLES = [
    "arrivals",
    "stop_times",
    "stops",
    "trips",
    "service_days",
    "timetable_files",
    "feed_snapshots",
    "feed_archives",
]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow so the system time zone does not affect local timestamps."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables present in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def reference_sql_rows(folder: str, query_name: str) -> list[tuple]:
    return collect_rows(run_sql(folder, statement(query_name)))


def assert_matches_reference_sql(
    actual: pa.Table, folder: str, query_name: str
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the named reference query."""
    expected = run_sql(folder, statement(query_name))
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(actual, collect_rows(expected))


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = collect_rows(result), [tuple(row) for row in expected]
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    surplus = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not surplus and not missing, (
        f"{surplus.total()} rows too many, such as {list(surplus)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )
    if any(map(_extract_floats, actual)):
        for actual_row, expected_row in zip(
            sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
        ):
            pairs = zip(_extract_floats(actual_row), _extract_floats(expected_row))
            assert all(
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) for a, b in pairs
            ), (actual_row, expected_row)


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _mask_floats(row: tuple | list) -> tuple:
    return tuple(
        (
            _mask_floats(value)
            if isinstance(value, list)
            else float if isinstance(value, float) else value
        )
        for value in row
    )


def _extract_floats(row: tuple | list) -> list[float]:
    nested = (value if isinstance(value, list) else [value] for value in row)
    return [value for values in nested for value in values if isinstance(value, float)]


def _sort_key(row: tuple) -> tuple:
    return repr(_mask_floats(row)), _extract_floats(row)
