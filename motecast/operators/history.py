"""Load, merge, clip and audit the cumulative daily history table."""

from datetime import date

from pyspark.sql import DataFrame

from motecast.functions.limits import Limits
from motecast.functions.literals import date_literal
from motecast.functions.numbers import finite_or_null
from motecast.functions.times import format_file_date, parse_file_date
from motecast.measures import MEASURES
from motecast.operators.daily import DAILY_VALUE_COLUMNS, DEVICE_DAY_KEYS
from motecast.operators.frames import (
    aggregate,
    aggregate_by_measure,
    with_pushdown_barrier,
    repartition_by_device,
    with_columns,
)
from motecast.operators.ranking import first_per_group, top_n_per_group

# Window spec over each device's days in chronological order.
DEVICE_DAY_WINDOW = "PARTITION BY device_id ORDER BY day"
NUM_RECENT_ENTRIES = 5


def stored_days(lines: DataFrame) -> DataFrame:
    """Parse daily file lines and deduplicate by device and day, keeping the first line.

    Lines without a valid date are dropped. NaN and infinite measures become null; values are not clipped.
    """
    dated_lines = with_pushdown_barrier(
        lines, "day", parse_file_date("date_text")
    ).where("day IS NOT NULL")
    measure_exprs = [f"{finite_or_null(measure)} AS {measure}" for measure in MEASURES]
    return first_per_group(dated_lines, DEVICE_DAY_KEYS, "line_no").selectExpr(
        *DEVICE_DAY_KEYS, *measure_exprs, "sample_count"
    )


def to_daily_lines(days: DataFrame) -> DataFrame:
    """Convert stored days back to daily file lines, with ``line_no`` increasing in date order."""
    line_no_expr = "CAST(unix_date(day) AS BIGINT)"
    date_text_expr = format_file_date("day")
    return days.selectExpr(
        "device_id",
        f"{line_no_expr} AS line_no",
        f"{date_text_expr} AS date_text",
        *DAILY_VALUE_COLUMNS,
    )


def unstored_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` whose device and day are not in ``stored``."""
    return incoming.join(stored.select(*DEVICE_DAY_KEYS), DEVICE_DAY_KEYS, "left_anti")


def upsert_days(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Merge two daily tables by device and day, keeping the entire row from ``preferred`` on conflict."""
    ranked = [
        days.selectExpr(*DEVICE_DAY_KEYS, *DAILY_VALUE_COLUMNS, f"{rank} AS rank")
        for rank, days in enumerate([preferred, fallback])
    ]
    # Partition by device: each input has one row per day, so groups are small, and the next step needs them co-located.
    return first_per_group(
        repartition_by_device(ranked[0].unionByName(ranked[1])), DEVICE_DAY_KEYS, "rank"
    ).drop("rank")


def clip_days(days: DataFrame, limits: Limits) -> DataFrame:
    """Clip every measure to its plausible range."""
    return with_columns(days, **{measure: limits.clip(measure) for measure in MEASURES})


def clip_and_count(days: DataFrame, limits: Limits) -> DataFrame:
    """Clip every measure and add ``n_clipped``, the number of values clipped in each row."""
    n_clipped_expr = " + ".join(
        f"IF({limits.is_outside(measure)}, 1, 0)" for measure in MEASURES
    )
    return clip_days(with_columns(days, n_clipped=n_clipped_expr), limits)


def count_outliers(days: DataFrame, limits: Limits) -> DataFrame:
    """Count the stored values below and above the plausible range, per device and measure."""

    def build_count_exprs(measure: str) -> dict[str, str]:
        n_below_expr = f"count_if({limits.is_below(measure)})"
        n_outside_expr = f"count_if({limits.is_outside(measure)})"
        return {
            "n_values": f"count({measure})",
            "n_below": n_below_expr,
            "n_above": f"{n_outside_expr} - {n_below_expr}",
            "n_outliers": n_outside_expr,
        }

    return aggregate_by_measure(days, ["device_id"], build_count_exprs)


def get_recent_entries(
    days: DataFrame, run_day: date, limit: int = NUM_RECENT_ENTRIES
) -> DataFrame:
    """Return each device's latest ``limit`` stored days, flagging ``run_day`` with ``is_today``."""
    return top_n_per_group(
        days, ["device_id"], "day DESC", limit, "recency"
    ).selectExpr(
        *DEVICE_DAY_KEYS,
        "recency",
        "pm25",
        "temperature",
        "sample_count",
        f"day = {date_literal(run_day)} AS is_today",
    )


def audit_incomplete_days(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare stored days with averages recomputed from all readings to flag days stored before they were complete."""

    def select_with_prefix(days: DataFrame, prefix: str) -> DataFrame:
        return days.selectExpr(
            *DEVICE_DAY_KEYS,
            f"sample_count AS {prefix}_count",
            f"pm25 AS {prefix}_pm25",
        )

    joined = select_with_prefix(stored, "stored").join(
        select_with_prefix(actual, "actual"), DEVICE_DAY_KEYS
    )
    return joined.selectExpr(
        *DEVICE_DAY_KEYS,
        "stored_count",
        "actual_count",
        "actual_count - stored_count AS missed_readings",
        "stored_pm25",
        "actual_pm25",
        "actual_pm25 - stored_pm25 AS pm25_shift",
        "coalesce(actual_count > stored_count, false) AS frozen_early",
    )


def profile_daily_files(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Report each daily file's line count and date range, and whether its dates are parseable, unique and sorted.

    A file is sorted if all lines of each day come after all lines of the previous day. This check needs
    only each day's first and last line number, which avoids sorting the lines themselves.
    """
    daily_stats = aggregate(
        lines,
        ["device_id", f"{parse_file_date('date_text')} AS day"],
        "count(*) AS n",
        "min(line_no) AS first_line",
        "max(line_no) AS last_line",
    )
    is_out_of_order = (
        f"first_line < lag(IF(day IS NULL, NULL, last_line)) OVER ({DEVICE_DAY_WINDOW})"
    )
    file_stats = aggregate(
        with_columns(daily_stats, too_early=is_out_of_order),
        ["device_id"],
        "sum(n) AS n_lines",
        "sum(n) FILTER (WHERE day IS NULL) AS bad_date_lines",
        "sum(n - 1) FILTER (WHERE day IS NOT NULL) AS repeated_lines",
        "count(day) AS n_days",
        "min(day) AS first_day",
        "max(day) AS last_day",
        "any(too_early) AS unsorted",
    )
    count_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("n_lines", "bad_date_lines", "repeated_lines", "n_days")
    ]
    return file_stats.join(devices, "device_id", "full").selectExpr(
        "device_id",
        *count_exprs,
        "first_day",
        "last_day",
        "unsorted IS NOT TRUE AS in_order",
    )


def find_calendar_gaps(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Find gaps in each device's stored days and count the missing days that can be backfilled from readings.

    Stored days and days with readings are numbered in one sequence. The row numbers skipped between
    two stored days give the number of restorable days, which avoids a range join.
    """
    combined = days.selectExpr(*DEVICE_DAY_KEYS, "true AS is_stored").unionByName(
        readings.selectExpr(*DEVICE_DAY_KEYS, "false AS is_stored")
    )
    known_days = aggregate(combined, DEVICE_DAY_KEYS, "any(is_stored) AS is_stored")
    return (
        with_columns(known_days, number=f"row_number() OVER ({DEVICE_DAY_WINDOW})")
        .where("is_stored")
        .selectExpr(
            "device_id",
            f"date_add(lag(day) OVER ({DEVICE_DAY_WINDOW}), 1) AS gap_start",
            "date_sub(day, 1) AS gap_end",
            f"datediff(day, lag(day) OVER ({DEVICE_DAY_WINDOW})) - 1 AS missing_days",
            f"number - lag(number) OVER ({DEVICE_DAY_WINDOW}) - 1 AS restorable_days",
        )
        .where("missing_days > 0")
    )


def plan_day_repairs(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` days with their matching ``stored_count`` and ``stored_pm25`` and the repair ``action``.

    A day is ``added`` if it isn't stored, and ``replaced`` if it now has more readings. Otherwise it
    is ``kept``, since the stored row may be based on readings that are no longer in the feed.
    """
    stored_values = stored.selectExpr(
        *DEVICE_DAY_KEYS,
        "struct(sample_count AS stored_count, pm25 AS stored_pm25) AS before",
    )
    action_expr = "IF(before IS NULL, 'added', IF(sample_count > before.stored_count, 'replaced', 'kept'))"
    return incoming.join(stored_values, DEVICE_DAY_KEYS, "left").selectExpr(
        *incoming.columns, "before.*", f"{action_expr} AS action"
    )
