"""Test helpers for comparing and inspecting query results."""

import math
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql.functions import assert_true, rand

from provider_atlas.sources.tables import TABLE_SCHEMAS
from provider_atlas.specifications import Specifications


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_specification(data_dir, name):
    """Run the library's named SQL specification and return the rows as dicts."""
    return run_sql(data_dir, Specifications().sql(name)).to_pylist()


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(first, second):
    if isinstance(first, float) and second is not None:
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_rows(actual_df, expected):
    """Assert that a DataFrame matches the expected tuples in any order, with float tolerance."""
    actual_rows = _sort_rows(row.values() for row in actual_df.toArrow().to_pylist())
    expected_rows = _sort_rows(expected)
    if len(actual_rows) != len(expected_rows):
        assert actual_rows == expected_rows
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(actual_df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, [row.values() for row in expected.to_pylist()])


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_task_failure(df):
    """Inject a task failure that is raised when the DataFrame is evaluated."""
    return df.filter(assert_true(rand() > 2, "made to fail").isNull())
