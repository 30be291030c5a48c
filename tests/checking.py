"""Helpers for checking results, query plans and output files, and for injecting job failures."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame

from tallywick.cli import discover_jobs
from tests.builders import INPUT_TABLES

JOBS = discover_jobs()

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, table.file_name)
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                table.name
            )
    return connection.sql(sql)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert multiset equality of the rows, comparing floats with a relative ``tolerance``."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert matches, f"{row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the scan's row count for a collected DataFrame with one scan and no shuffles."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    disallowed_operators = re.findall(
        r"Cartesian\w+|\w+NestedLoop\w+|\w+Python|\w+InPandas", get_physical_plan(df)
    )
    assert not disallowed_operators, disallowed_operators


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result has the same schema and rows as the reference query."""
    expected = run_sql(sql, data_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_rows_equal(result, expected.fetchall())


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark gives every file it writes a unique name."""
    return {path.relative_to(directory) for path in directory.rglob("part-*.parquet")}


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(owner: type, method: str, on_call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` instead of running on its ``on_call``-th call."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == on_call:
            raise Stopped
        return original(*args)

    with patch.object(owner, method, fail_on_nth_call):
        yield


def _sort_rows(rows: Iterable) -> list[tuple]:
    """Sort by non-float fields first, so that rounding cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = [repr(field) for field in row if not isinstance(field, float)]
        return exact_fields, [field for field in row if isinstance(field, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
