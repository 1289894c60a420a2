"""Validate, import and merge archived daily CSV files, whose schema changed over time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from motecast.functions.csv_text import split_csv_fields, first_line, split_lines
from motecast.functions.literals import string_array_literal, text_literal
from motecast.functions.numbers import parse_number
from motecast.functions.times import parse_file_date, parse_iso_date
from motecast.measures import DAILY_FILE_LAYOUT
from motecast.operators.daily import DAILY_VALUE_COLUMNS, DEVICE_DAY_KEYS
from motecast.operators.frames import (
    with_pushdown_barrier,
    filter_registered_devices,
    with_columns,
)
from motecast.operators.ranking import first_per_group

# Daily table rows have null file metadata and take precedence, followed by archives from newest to oldest.
_SOURCE_PRIORITY_ORDER = "modified_at DESC NULLS FIRST, file_path DESC"


def compare_with_daily_layout(headers: DataFrame) -> DataFrame:
    """Replace the array column ``header`` with columns describing how it differs from the current daily layout."""
    expected_header = string_array_literal(DAILY_FILE_LAYOUT.values())
    differences = with_columns(
        headers,
        n_columns="size(header)",
        missing_columns=f"sort_array(array_except({expected_header}, header))",
        extra_columns=f"sort_array(array_except(header, {expected_header}))",
    )
    return with_columns(
        differences,
        same_columns="size(missing_columns) + size(extra_columns) = 0",
        same_order=f"header = {expected_header}",
    ).drop("header")


def check_archive_schemas(files: DataFrame) -> DataFrame:
    """Compare every archived file's header with the current daily layout."""
    header_expr = (
        f"coalesce(split(nullif({first_line('body')}, ''), ','), array()) AS header"
    )
    return compare_with_daily_layout(
        files.selectExpr("file_path", "device_id", header_expr)
    )


def extract_csv_columns(
    files: DataFrame, column_headers: Mapping[str, str]
) -> DataFrame:
    """Split each file's ``body`` into non-empty data lines and extract fields by header name.

    ``column_headers`` maps output columns to header names. Each entry produces a string column, null
    if the file or line lacks the field, and ``<column>_at``, its 1-based position in the header, or 0
    if absent. Positions are resolved once per file, not once per line.
    """
    with_header = with_pushdown_barrier(
        with_columns(files, lines=split_lines("body")),
        "header",
        split_csv_fields("lines[0]"),
    )
    position_exprs = {
        f"{name}_at": f"CAST(array_position(header, {text_literal(header_name)}) AS INT)"
        for name, header_name in column_headers.items()
    }
    passthrough_columns = [
        *(name for name in files.columns if name != "body"),
        *position_exprs,
    ]
    lines = (
        with_columns(with_header, **position_exprs)
        .selectExpr(*passthrough_columns, "posexplode_outer(lines) AS (index, line)")
        .where("index > 0 AND line != ''")
    )
    return with_pushdown_barrier(lines, "cells", split_csv_fields("line")).selectExpr(
        *passthrough_columns,
        "index + 1 AS line_no",
        *[f"get(cells, {name}_at - 1) AS {name}" for name in column_headers],
    )


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Parse archived files of any layout into typed rows. Missing or malformed values become null; the row is kept.

    If a file has a ``timestamp`` column, the day is taken from it instead of ``DATE``.
    """
    day_expr = f"IF(iso_date_at > 0, {parse_iso_date('iso_date')}, {parse_file_date('date_text')})"
    raw_df = extract_csv_columns(files, DAILY_FILE_LAYOUT | {"iso_date": "timestamp"})
    return with_pushdown_barrier(raw_df, "day", day_expr).selectExpr(
        "file_path",
        "line_no",
        *DEVICE_DAY_KEYS,
        *[f"{parse_number(name)} AS {name}" for name in DAILY_VALUE_COLUMNS],
        "modified_at",
    )


def _union_sources(stored: DataFrame, archived: DataFrame) -> DataFrame:
    return stored.unionByName(
        archived.where("day IS NOT NULL"), allowMissingColumns=True
    )


def merge_archive(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Merge stored and archived rows. Per device-day, prefer the stored row, then the newest file's first line."""
    deduplicated = first_per_group(
        _union_sources(stored, archived),
        DEVICE_DAY_KEYS,
        f"{_SOURCE_PRIORITY_ORDER}, line_no",
    )
    return deduplicated.selectExpr(*DEVICE_DAY_KEYS, "file_path", *DAILY_VALUE_COLUMNS)


def select_history_with_fallback(
    stored: DataFrame, archived: DataFrame, devices: DataFrame
) -> DataFrame:
    """Select each registered device's history from the daily table, or else its newest archive with a dated row."""
    # Deduplicate first to keep the ranking window small. The top-priority source retains all of its days.
    deduplicated = first_per_group(
        _union_sources(stored, archived),
        DEVICE_DAY_KEYS,
        f"{_SOURCE_PRIORITY_ORDER}, line_no",
    )
    source_rank = (
        f"rank() OVER (PARTITION BY device_id ORDER BY {_SOURCE_PRIORITY_ORDER})"
    )
    return (
        with_columns(
            filter_registered_devices(deduplicated, devices), source_rank=source_rank
        )
        .where("source_rank = 1")
        .selectExpr(
            *DEVICE_DAY_KEYS,
            "IF(file_path IS NULL, 'local', 'archive') AS source",
            "file_path",
            *DAILY_VALUE_COLUMNS,
        )
    )
