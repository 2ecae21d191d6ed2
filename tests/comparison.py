"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from functools import cache
from itertools import zip_longest

import duckdb
import pyarrow
import pyarrow.parquet

from tripmart.sources.inputs import INPUT_SCHEMAS


@cache
def _read_input_tables(data_dir):
    return {
        name: pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet")
        for name in INPUT_SCHEMAS
    }


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query on the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, table in _read_input_tables(data_dir).items():
            # Copy into DuckDB, because a filter pushed down to Arrow would not follow SQL's NaN ordering.
            connection.register("loaded", table)
            connection.execute(f"CREATE TABLE {name} AS FROM loaded")
        return pyarrow.table(connection.sql(sql))


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pyarrow.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row, float_mask):
    exact_key = [
        repr(value)
        for value, is_float in zip(row, float_mask, strict=True)
        if not is_float
    ]
    # Scale by an irrational number so that round amounts don't fall on a rounding boundary.
    approx_key = [
        value and f"{value * math.e:.6e}" or ""
        for value, is_float in zip(row, float_mask, strict=True)
        if is_float
    ]
    return exact_key, approx_key, [value is None for value in row]


def _values_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert rows match in any order, counting duplicates. Accepts DataFrames, Arrow tables or lists of tuples."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*actual, *expected, strict=True)
    ]
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row, float_mask))
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=True):
        assert left == right or all(
            map(_values_close, left, right)
        ), f"{left} differs from {right}"


def assert_close_in_rank(median, p95, sorted_values):
    """Assert that both quantile estimates have a rank error of at most 1% in ``sorted_values``."""
    count = len(sorted_values)
    assert median <= p95
    for estimate, quantile in ((median, 0.5), (p95, 0.95)):
        low = math.floor((quantile - 0.01) * count)
        high = math.ceil((quantile + 0.01) * count) + 1
        assert (
            sorted_values[max(low, 1) - 1]
            <= estimate
            <= sorted_values[min(high, count) - 1]
        )


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    columns, expected_columns = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert columns == expected_columns, [
        pair for pair in zip_longest(columns, expected_columns) if pair[0] != pair[1]
    ]
    assert_same_rows(actual, expected)
