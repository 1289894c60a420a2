"""Helpers for comparing Spark results with DuckDB results and with each other."""

import importlib.util
import math
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from motecast.plans.catalog import PLANS
from motecast.schemas import INPUT_SCHEMAS


def get_reference_sql(plan_name: str) -> str | None:
    """Return the reference SQL from the plan's companion ``_sql`` module, or None if there is none."""
    module_name = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), plan_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def _is_float_vector(values) -> bool:
    return set(map(type, values)) == {float}


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(value if _is_float_vector(value) else map(_normalize_value, value))
    return value


def _row_sort_key(row: tuple):
    """Return a sort key that compares exact values before floats, so rows differing only by rounding stay aligned."""
    strings = [str(value) for value in row if isinstance(value, str | date)]
    integers = [value for value in row if isinstance(value, int)]
    return (
        strings,
        integers,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, converting timestamps to naive UTC and lists and structs to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(map(_normalize_value, table.to_pylist()), key=_row_sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        if (
            len(left) == len(right)
            and _is_float_vector(left)
            and _is_float_vector(right)
            and math.dist(left, right) <= tolerance
        ):
            return True
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order. ``expected`` may also be a list of tuples."""
    actual_rows = rows_of(actual)
    if isinstance(expected, list):
        expected_rows = sorted(
            (_normalize_value(list(row)) for row in expected), key=_row_sort_key
        )
    else:
        expected_rows = rows_of(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return (
        [_normalize_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(actual: pa.Table, sql: str, data_dir) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``sql``."""
    expected = run_sql(sql, data_dir)
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(actual, expected)


def compute_error_vs_naive_baseline(
    predictions_df: DataFrame, vectors_df: DataFrame
) -> float:
    """Return the mean standardised error of hold-out predictions relative to a naive previous-day forecast."""
    naive_forecast = "filled[CAST(array_position(days, target_day) AS INT) - 2]"
    joined_df = predictions_df.join(
        vectors_df.where("value_sd > 0"), ["device_id", "gas"]
    )
    error_ratio = f"avg(abs(predicted - actual) / value_sd) / avg(abs({naive_forecast} - actual) / value_sd)"
    return joined_df.selectExpr(error_ratio).first()[0]
