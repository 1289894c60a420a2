"""Plans for daily averages and incremental updates of the cumulative history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.functions.literals import utc_date
from motecast.jobs.history import (
    adopt_history,
    refresh_latest_days,
    update_history,
    with_origins,
)
from motecast.operators import daily
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs
from motecast.sinks.scratch import checkpoint


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and the means of all eleven measures per device and UTC day."""
    return daily.daily_averages(FleetInputs(spark, data_dir).readings)


def daily_averages_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means that exclude missing values, alongside the default means that treat them as zero."""
    return daily.compute_daily_averages_skip_missing(FleetInputs(spark, data_dir).items)


def daily_coverage(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each device-day's fraction of the expected 8,640 readings, including empty days in the last week."""
    fleet = FleetInputs(spark, data_dir)
    return daily.daily_coverage(fleet.readings, fleet.devices, utc_date(run_time))


def day_scan_with_fallback(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the days that the daily update scans for each device: the run day, falling back to the last week."""
    fleet = FleetInputs(spark, data_dir)
    scanned_df = daily.scan_run_day(
        fleet.recent_items("scan", run_time), fleet.devices, utc_date(run_time)
    )
    return scanned_df.selectExpr("device_id", "day AS scan_day", "source", "n_items")


def daily_update_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Add each device's new days to the cumulative history table and return the updated table."""
    fleet = FleetInputs(spark, data_dir, output, ingested=ingested)
    adopt_history(fleet.days, fleet.store)
    previous_history_df = fleet.store.history.read()
    items_df = fleet.recent_items("update", run_time)
    return with_origins(
        previous_history_df,
        update_history(items_df, fleet.devices, fleet.store, utc_date(run_time)),
    )


def daily_update_report(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Dry-run the daily update and report each device's scanned items, new days and status. No table is modified."""
    fleet = FleetInputs(spark, data_dir)
    scanned_df = daily.scan_run_day(
        fleet.recent_items("report", run_time), fleet.devices, utc_date(run_time)
    )
    flagged_df = daily.flag_new_days(scanned_df, fleet.days)
    counts_df = flagged_df.selectExpr(
        "device_id", "day", "source", "n_items", "sample_count", "is_new"
    )
    return daily.build_update_report(checkpoint(counts_df), fleet.devices, fleet.days)


def recent_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Recompute each device's four latest days, including the current partial day, into a separate table."""
    fleet = FleetInputs(spark, data_dir, output, ingested=ingested)
    items_df = fleet.recent_items("refresh", run_time)
    return refresh_latest_days(
        daily.scan_last_week(items_df, fleet.devices, run_time), fleet.store
    )
