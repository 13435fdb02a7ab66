"""Helpers for reading tables without Spark and comparing rows."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    rows = collect_records(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def read_table_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def is_close(left, right, tolerance):
    if isinstance(left, dict) and isinstance(right, dict):
        pairs = ((left[name], right[name]) for name in left)
        return left.keys() == right.keys() and all(
            is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, (float, int, np.number)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match within tolerance after sorting by integer, string and date columns."""

    def sort_key(row):
        excluded_types = (float, list, dict, type(None))
        return str(
            sorted(
                (k, str(v)) for k, v in row.items() if not isinstance(v, excluded_types)
            )
        )

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(left, right, tolerance), (left, right)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
