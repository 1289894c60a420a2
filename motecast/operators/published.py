"""Parse the wide-format forecast files published by earlier runs. Files are keyed by ``device_id`` and ``written_at``."""

from pyspark.sql import DataFrame

from motecast.functions.limits import Limits
from motecast.functions.numbers import finite_or_null, is_finite
from motecast.functions.times import parse_iso_date
from motecast.measures import GASES
from motecast.operators.frames import aggregate, unpivot_by_gas, with_columns
from motecast.operators.ranking import with_row_number

_FILE_KEYS = ["device_id", "written_at"]


def parse_published_lines(forecast_rows: DataFrame) -> DataFrame:
    """Deduplicate each file's lines and add ``step`` (position in the file) and ``forecast_day`` (null if unparseable)."""
    numbered = with_row_number(
        forecast_rows.distinct(),
        _FILE_KEYS,
        "line_no",
        block="line_no DIV 65536",
        name="step",
    )
    return with_columns(
        numbered, step="CAST(step AS INT)", forecast_day=parse_iso_date("date_text")
    )


def unpivot_published_values(lines: DataFrame, limits: Limits) -> DataFrame:
    """Unpivot the output of ``parse_published_lines`` to one row per finite value, in both raw and clipped form."""

    def build_value_exprs(gas: str) -> dict[str, str]:
        value_col = f"forecasted_{gas}"
        capped_expr = f"""CASE
            WHEN {limits.is_below(gas, value_col)} THEN 'min' WHEN {limits.is_outside(gas, value_col)} THEN 'max' ELSE 'no'
        END"""
        return {
            "raw_value": value_col,
            "value": limits.clip(gas, value_col),
            "capped": capped_expr,
        }

    return (
        unpivot_by_gas(
            lines,
            ["device_id", "written_at", "step", "forecast_day"],
            build_value_exprs,
        )
        .where(is_finite("raw_value"))
        .selectExpr(
            "device_id",
            "written_at",
            "step",
            "gas",
            "forecast_day",
            "raw_value",
            "value",
            "capped",
        )
    )


def get_latest_published_sheets(forecast_rows: DataFrame) -> DataFrame:
    """Return each device's latest file as one row with a ``dates`` array and an array per gas. Non-finite values become null."""
    recency_expr = "rank() OVER (PARTITION BY device_id ORDER BY written_at DESC)"
    latest_rows = with_columns(forecast_rows.distinct(), age=recency_expr).where(
        "age = 1"
    )
    value_exprs = ", ".join(
        f"{finite_or_null(f'forecasted_{gas}')} AS {gas}" for gas in GASES
    )
    files = aggregate(
        latest_rows,
        ["device_id"],
        f"sort_array(collect_list(struct(line_no, date_text, {value_exprs}))) AS lines",
    )
    return files.selectExpr(
        "device_id",
        "lines.date_text AS dates",
        *[f"lines.{gas} AS {gas}" for gas in GASES],
    )
