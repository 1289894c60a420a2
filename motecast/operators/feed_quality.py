"""Data quality checks on the feed: rejected items, missing fields, clock drift and dead channels."""

from pyspark.sql import DataFrame

from motecast.functions.bits import has_bit
from motecast.functions.times import parse_file_date, parse_iso_date
from motecast.measures import MEASURE_ATTRIBUTES, MEASURES, REQUIRED_ATTRIBUTES
from motecast.operators.frames import aggregate, aggregate_by_measure, with_columns
from motecast.operators.readings import (
    IS_VALID,
    fill_reading_defaults,
    get_nullable_readings,
)

_IS_ATTRIBUTE_MISSING = {
    name: has_bit("absent", bit_index)
    for bit_index, name in enumerate(REQUIRED_ATTRIBUTES)
}


def count_outcomes(items: DataFrame) -> DataFrame:
    """Count each device's items by validation outcome and return the time range of the valid ones.

    Items without a payload or timestamp count as skipped; only unparseable timestamps and numbers count as errors.
    """
    rejection_reasons = ("no_payload", "no_time", "bad_time", "bad_number")
    return aggregate(
        items,
        ["device_id"],
        "count(*) AS n_items",
        *[
            f"count_if(outcome = '{outcome}') AS {outcome}"
            for outcome in rejection_reasons
        ],
        f"count_if({IS_VALID}) AS n_valid",
        "count_if(outcome IN ('bad_time', 'bad_number')) AS n_errors",
        f"min(ts) FILTER (WHERE {IS_VALID}) AS first_ts",
        f"max(ts) FILTER (WHERE {IS_VALID}) AS last_ts",
    )


def missing_fields(items: DataFrame) -> DataFrame:
    """Count each device's items by their missing required attributes; ``payload`` means the whole payload is missing."""
    missing_names_expr = ", ".join(
        f"IF({is_missing}, '{name}', NULL)"
        for name, is_missing in _IS_ATTRIBUTE_MISSING.items()
    )
    missing_fields_expr = f"IF(outcome = 'no_payload', 'payload', concat_ws(',', {missing_names_expr})) AS missing_fields"
    return aggregate(items, ["device_id", missing_fields_expr], "count(*) AS n_items")


def compute_payload_date_lags(items: DataFrame) -> DataFrame:
    """Summarize, per device, how many days the payload date lags behind the UTC receipt date."""
    payload_day_expr = (
        f"coalesce({parse_file_date('date_text')}, {parse_iso_date('date_text')})"
    )
    lags = (
        get_nullable_readings(items)
        .selectExpr("device_id", "day", "payload_date AS date_text")
        .selectExpr(
            "device_id", "date_text", f"datediff(day, {payload_day_expr}) AS lag"
        )
    )
    return aggregate(
        lags,
        ["device_id"],
        "count(*) AS n_readings",
        "count(*) - count(date_text) AS no_date",
        "count(date_text) - count(lag) AS bad_date",
        "count_if(lag = 0) AS same_day",
        "count_if(abs(lag) = 1) AS one_day_off",
        "count_if(abs(lag) > 1) AS further_off",
        "min(lag) AS min_lag_days",
        "max(lag) AS max_lag_days",
    )


def detect_dead_channels(items: DataFrame) -> DataFrame:
    """Classify each device's measures as ``absent`` (never sent), ``stuck`` (constant) or ``live``."""
    channel_stats = aggregate_by_measure(
        get_nullable_readings(items),
        ["device_id"],
        lambda measure: {
            "n_sent": f"count({measure})",
            "n_missing": f"count(*) - count({measure})",
            "n_zero": f"count_if({measure} = 0)",
            "min_sent": f"min({measure})",
            "max_sent": f"max({measure})",
        },
    )
    state_expr = "CASE WHEN n_sent = 0 THEN 'absent' WHEN n_sent > 1 AND min_sent = max_sent THEN 'stuck' ELSE 'live' END"
    return with_columns(channel_stats, state=state_expr)


def to_daily_file_rows(items: DataFrame) -> DataFrame:
    """Convert each valid reading that has a payload date to a daily file row, for inspection."""
    n_missing_expr = " + ".join(
        f"CAST({_IS_ATTRIBUTE_MISSING[name]} AS INT)"
        for name in MEASURE_ATTRIBUTES.values()
    )
    return fill_reading_defaults(
        get_nullable_readings(items).where("payload_date IS NOT NULL")
    ).selectExpr(
        "device_id",
        "ts",
        "date_text",
        f"{parse_file_date('date_text')} AS payload_day",
        *MEASURES,
        "1L AS sample_count",
        f"{n_missing_expr} AS n_missing",
    )
