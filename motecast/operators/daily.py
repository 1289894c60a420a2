"""Aggregate readings to one row per device and UTC day, and select the days that a run processes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from motecast.functions.literals import as_utc, date_literal, utc_date
from motecast.functions.numbers import round_to_hundredths
from motecast.functions.times import second_of_day
from motecast.measures import MEASURES
from motecast.operators.frames import (
    aggregate,
    aggregate_by_measure,
    filter_registered_devices,
    with_columns,
)
from motecast.operators.ranking import top_n_per_group
from motecast.operators.readings import (
    IS_VALID,
    filter_received_from_day,
    filter_received_since,
    get_nullable_readings,
)

DEVICE_DAY_KEYS = ["device_id", "day"]
DAILY_VALUE_COLUMNS = (*MEASURES, "sample_count")

SECONDS_PER_READING = 10
READINGS_PER_DAY = 86_400 // SECONDS_PER_READING
LOOKBACK_DAYS = 7
REFRESH_WINDOW_DAYS = 4


def daily_averages(readings: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute each device-day's means, rounded to two decimals, and ``sample_count``. Supports streaming input."""
    mean_exprs = [f"avg({measure}) AS {measure}" for measure in MEASURES]
    daily_df = aggregate(
        readings,
        DEVICE_DAY_KEYS,
        *mean_exprs,
        "count(pm25) AS sample_count",
        *extra_aggregates,
    )
    return with_columns(
        daily_df, **{measure: round_to_hundredths(measure) for measure in MEASURES}
    )


def compute_daily_sums(readings: DataFrame) -> DataFrame:
    """Compute each device-day's ``<measure>_sum`` and ``sample_count``. Unlike means, these merge incrementally."""
    sum_exprs = [f"sum({measure}) AS {measure}_sum" for measure in MEASURES]
    return aggregate(readings, DEVICE_DAY_KEYS, *sum_exprs, "count(*) AS sample_count")


def sum_by_device_day(df: DataFrame) -> DataFrame:
    """Group by device-day and sum every non-key column."""
    return aggregate(
        df,
        DEVICE_DAY_KEYS,
        *[
            f"sum({name}) AS {name}"
            for name in df.columns
            if name not in DEVICE_DAY_KEYS
        ],
    )


def merge_daily_sums(sums: DataFrame) -> DataFrame:
    """Merge partial results of ``compute_daily_sums`` per device-day, and add the daily averages."""
    mean_exprs = {
        measure: round_to_hundredths(f"{measure}_sum / sample_count")
        for measure in MEASURES
    }
    return with_columns(sum_by_device_day(sums), **mean_exprs)


def compute_daily_stats(items: DataFrame) -> DataFrame:
    """Compute the daily averages and ``n_items``, which includes rejected items, in one pass.

    A day with only rejected items has null means and a ``sample_count`` of 0.
    """
    value_exprs = {
        measure: f"IF({IS_VALID}, coalesce({measure}, 0D), NULL)"
        for measure in MEASURES
    }
    return daily_averages(with_columns(items, **value_exprs), "count(*) AS n_items")


def compute_daily_averages_skip_missing(items: DataFrame) -> DataFrame:
    """Compute two means per device, day and measure: one skipping missing values and one treating them as 0."""
    sums = aggregate_by_measure(
        get_nullable_readings(items),
        DEVICE_DAY_KEYS,
        lambda measure: {
            "sample_count": "count(*)",
            "n_sent": f"count({measure})",
            "total": f"sum({measure})",
        },
    )
    return with_columns(
        sums,
        mean_sent=round_to_hundredths("try_divide(total, n_sent)"),
        mean_with_zeros=round_to_hundredths("coalesce(total, 0D) / sample_count"),
    ).drop("total")


def get_lookback_start(run_day: date) -> date:
    return run_day - timedelta(days=LOOKBACK_DAYS - 1)


def daily_coverage(readings: DataFrame, devices: DataFrame, run_day: date) -> DataFrame:
    """Compute the completeness of each device-day. Registered devices get zeros for missing days in the last week.

    Filled ten-second slots are aggregated as bitmaps, 64 slots per row, to avoid a distinct count over readings.
    """
    slots = readings.selectExpr(
        *DEVICE_DAY_KEYS,
        f"CAST({second_of_day('ts')} DIV {SECONDS_PER_READING} AS INT) AS slot",
    )
    bitmaps = aggregate(
        slots,
        [*DEVICE_DAY_KEYS, "slot DIV 64 AS word"],
        "count(*) AS n",
        "bit_or(shiftleft(1L, slot % 64)) AS bits",
    )
    last_week = f"sequence({date_literal(get_lookback_start(run_day))}, {date_literal(run_day)})"
    date_spine = devices.selectExpr(
        "device_id", f"explode({last_week}) AS day", "0L AS n", "0L AS bits"
    )
    return aggregate(
        bitmaps.drop("word").unionByName(date_spine),
        DEVICE_DAY_KEYS,
        "sum(n) AS n_readings",
        f"sum(n) / {READINGS_PER_DAY} AS coverage",
        "CAST(sum(bit_count(bits)) AS INT) AS filled_slots",
    )


def scan_run_day(items: DataFrame, devices: DataFrame, run_day: date) -> DataFrame:
    """Return each registered device's daily stats for the run day, or for the last week if it sent nothing that day.

    ``source`` records which was used. The week is aggregated first, so the window has at most seven rows per device.
    """
    today = date_literal(run_day)
    daily_stats = compute_daily_stats(
        filter_received_from_day(items, get_lookback_start(run_day)).where(
            f"day <= {today}"
        )
    )
    source = (
        f"IF(max(day) OVER (PARTITION BY device_id) = {today}, 'run_day', 'look_back')"
    )
    return with_columns(
        filter_registered_devices(daily_stats, devices), source=source
    ).where(f"source = 'look_back' OR day = {today}")


def flag_new_days(scanned: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``n_rejected`` and ``is_new``, which is true for scanned days that have readings and aren't stored yet."""
    return scanned.join(
        stored.selectExpr(*DEVICE_DAY_KEYS, "true AS is_stored"),
        DEVICE_DAY_KEYS,
        "left",
    ).selectExpr(
        *scanned.columns,
        "n_items - sample_count AS n_rejected",
        "sample_count > 0 AND is_stored IS NULL AS is_new",
    )


def build_update_report(
    flagged_days: DataFrame, devices: DataFrame, stored: DataFrame
) -> DataFrame:
    """Report the outcome of a daily update, per registered device and overall.

    ``flagged_days`` is the output of ``flag_new_days`` and ``stored`` is the table before the update.
    A device succeeds if it sent a valid reading, even if no new day was added.
    """
    device_stats = aggregate(
        flagged_days,
        ["device_id"],
        "max(source) AS source",
        "sum(n_items) AS n_items",
        "sum(sample_count) AS n_valid",
        "sort_array(collect_list(day) FILTER (WHERE is_new)) AS added_days",
    )
    device_report = devices.join(device_stats, "device_id", "left").selectExpr(
        "device_id",
        "coalesce(source, 'none') AS source",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(n_valid, 0) AS n_valid",
        "coalesce(added_days, array()) AS added_days",
    )
    run_outcome = device_report.selectExpr(
        "CASE WHEN every(n_valid > 0) THEN 'all' WHEN any(n_valid > 0) THEN 'partial' ELSE 'none' END"
    )
    return (
        device_report.join(
            aggregate(stored, ["device_id"], "count(*) AS n_stored"),
            "device_id",
            "left",
        )
        .selectExpr(
            "device_id",
            "source",
            "n_items",
            "n_valid",
            "coalesce(n_stored, 0) AS days_before",
            "added_days",
            "coalesce(n_stored, 0) + size(added_days) AS days_after",
            "IF(n_valid > 0, 'SUCCESS', 'FAILED') AS status",
        )
        .withColumn("run_outcome", run_outcome.scalar())
    )


def scan_last_week(
    items: DataFrame, devices: DataFrame, run_time: datetime
) -> DataFrame:
    """Return daily stats for items received from registered devices since 7 * 24 hours before ``run_time``."""
    daily_stats = compute_daily_stats(
        filter_received_since(items, as_utc(run_time) - timedelta(days=LOOKBACK_DAYS))
    )
    return with_columns(
        filter_registered_devices(daily_stats, devices),
        is_today=f"day = {date_literal(utc_date(run_time))}",
    )


def latest_days(last_week: DataFrame, count: int = REFRESH_WINDOW_DAYS) -> DataFrame:
    """Return each device's latest ``count`` days with readings from the output of ``scan_last_week``."""
    latest_df = top_n_per_group(
        last_week.where("sample_count > 0"), ["device_id"], "day DESC", count
    )
    return latest_df.selectExpr(*DEVICE_DAY_KEYS, *DAILY_VALUE_COLUMNS, "is_today")
