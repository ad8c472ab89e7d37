"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import contextlib
import importlib
import importlib.util
import io
import math
import os

import duckdb
import pyarrow as pa

from footfall.sources.tables import INPUT_TABLES


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = table.path(data_dir)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def read_report_sql(report):
    """Return the reference SQL for a standard report, or None if it has none."""
    module_name = f"{report.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{report.__name__.upper()}_SQL", None
    )


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = (
        sorted(collect_rows(result), key=sort_key) for result in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_same, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that the column names, types and rows match the result of ``sql`` in DuckDB."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert result.columns == list(relation.columns)
    assert [_to_duckdb_type(dtype) for _, dtype in result.dtypes] == [
        str(dtype).replace('"', "") for dtype in relation.types
    ]
    assert_same_rows(result, relation.fetchall())


def _same(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _to_duckdb_type(spark_type):
    return {
        "string": "VARCHAR",
        "int": "INTEGER",
        "timestamp_ntz": "TIMESTAMP",
        "array<int>": "INTEGER[]",
        "array<struct<name:string,variant:string>>": "STRUCT(name VARCHAR, variant VARCHAR)[]",
    }.get(spark_type, spark_type.upper())


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
