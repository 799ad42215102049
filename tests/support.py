"""Helpers for comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ridelake.plain_sql import statement
from ridelake.session import configured
from ridelake.sources.schemas import INPUT_SCHEMAS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
# Maps DuckDB type names to their Spark equivalents.
_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "list": "array",
}


def override_conf(
    spark: SparkSession, key: str, value: object
) -> AbstractContextManager:
    """Temporarily override a Spark session setting."""
    return configured(spark, {key: value})


def run_sql(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir``; return its column types and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        types = [_TYPE_NAMES.get(dtype.id, dtype.id) for dtype in result.types]
        return dict(zip(result.columns, types)), result.fetchall()


def get_sql_rows(data_dir: str, query_name: str, *columns: str) -> list[tuple]:
    """Return the rows of a named library query, sorted the same way as :func:`rows_of`."""
    sql = f"SELECT {', '.join(columns) or '*'} FROM ({statement(query_name)})"
    return sorted(run_sql(data_dir, sql)[1], key=_sort_key)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(map(_normalize_value, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, counting duplicates and using a float tolerance."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(
    frame: DataFrame, data_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> list:
    """Assert that ``frame`` matches a SQL result, except ``ignored_columns``; return its rows."""
    columns, expected = run_sql(data_dir, sql)
    types = [
        (name, re.match(r"\w+", dtype)[0])
        for name, dtype in frame.dtypes
        if name not in ignored_columns
    ]
    assert types == list(columns.items())
    rows = frame.collect()
    assert_same_rows(([row[name] for name in columns] for row in rows), expected)
    return rows


def get_physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_files_read(frame: DataFrame) -> int:
    """Count the files read by a query that only scans and filters one table."""
    return _get_scan_metric(frame, "numFiles")


def count_rows_read(frame: DataFrame) -> int:
    """Count the rows read, before filtering, by a query that only scans and filters one table."""
    return _get_scan_metric(frame, "numOutputRows")


def count_table_files_read(frame: DataFrame, table_name: str) -> int:
    """Count the files a query reads from the table stored in a directory named ``table_name``."""
    with override_conf(frame.sparkSession, "spark.sql.adaptive.enabled", False):
        replanned_df = frame.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    table_scans = [
        scan
        for scan in scans
        if re.match(rf"FileScan .*/{table_name}/", scan.toString())
    ]
    return sum(scan.metrics().apply("numFiles").value() for scan in table_scans)


def _get_scan_metric(frame: DataFrame, metric_name: str) -> int:
    replanned_df = frame.select("*")
    replanned_df.collect()
    scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric_name).value()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
