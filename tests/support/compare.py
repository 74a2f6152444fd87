"""Compare Spark results against DuckDB reference queries."""

import datetime
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support.tables import load_table


def run_sql(sql, data_dir):
    table_names = {
        path.stem for path in Path(data_dir).iterdir() if path.suffix == ".parquet"
    }
    with duckdb.connect() as connection:
        for name in table_names.intersection(re.findall(r"\w+", sql)):
            connection.register("loaded", load_table(data_dir, name))
            connection.execute(f"CREATE TABLE {name} AS FROM loaded")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df, sql, data_dir):
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table):
    rows = [tuple(map(_normalise_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _normalise_value(value):
    return (
        value.astimezone(datetime.timezone.utc)
        if isinstance(value, datetime.datetime)
        else value
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
