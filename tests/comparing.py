"""Helpers for comparing job results with expected rows."""

import importlib
import importlib.util
import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.jobs import JOBS
from matinee.sources.store import Store

TOLERANCE = 1e-8


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_json(store: Store, name: str) -> list[dict]:
    """Read the records of a published JSON output."""
    files = Path(store.location(name)).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to sorted tuples, using float values only to break ties."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact = [
            (str(type(v)), v)
            for v in row
            if isinstance(v, int | str) or hasattr(v, "year")
        ]
        return exact, [round(value, 6) for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two results have the same rows, in any order."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    diffs = [
        (a, b)
        for a, b in zip(actual, expected)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        not diffs
    ), f"{len(diffs)} of {len(actual)} rows differ, (actual, expected): {diffs[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that a result has the same schema and rows as the output of its reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert_rows_equal(actual, expected)


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"{t.value_type}[]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-10, abs_tol=tolerance
        )
    return actual == expected
