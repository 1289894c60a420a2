"""Plans to load, repair, export and audit the daily history table and its archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.functions.literals import utc_date
from motecast.jobs.history import (
    adopt_history,
    backfill_history,
    export_history,
    read_history_export,
    rebuild_history,
    upsert_history,
    with_origins,
)
from motecast.jobs.ingest import load_new_files
from motecast.jobs.repair import repair_affected_days
from motecast.operators import archive, history
from motecast.operators.daily import daily_averages
from motecast.operators.dumps import parse_dump_lines
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs


def history_load(
    spark: SparkSession, data_dir: str, *, device_id: str | None = None
) -> DataFrame:
    """Load the stations' daily files as a typed table with one row per device and day."""
    return FleetInputs(spark, data_dir).days_of(device_id)


def history_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill missed runs by inserting days that have readings but are missing from the history table."""
    inputs = FleetInputs(spark, data_dir, output)
    adopt_history(inputs.days, inputs.store)
    existing_df = inputs.store.history.read()
    return with_origins(
        existing_df, backfill_history(daily_averages(inputs.readings), inputs.store)
    )


def history_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the daily averages of every day that has readings, repairing incomplete days."""
    inputs = FleetInputs(spark, data_dir, output)
    adopt_history(inputs.days, inputs.store)
    return upsert_history(daily_averages(inputs.readings), inputs.store)


def history_repair_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    feed: str | None = None
) -> DataFrame:
    """Ingest new feed files and upsert only the days that have received readings since the last repair."""
    inputs = FleetInputs(spark, data_dir, output, feed=feed)
    adopt_history(inputs.days, inputs.store)
    load_new_files(inputs.feed, inputs.store, "repair")
    return repair_affected_days(inputs.store)


def history_rebuild_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild a lost or corrupt history table from the feed, dump files and archived daily files."""
    inputs = FleetInputs(spark, data_dir, output)
    dump_lines_df = parse_dump_lines(inputs.table("export_lines"))
    return rebuild_history(
        inputs.items, dump_lines_df, inputs.archived_lines, inputs.store
    )


def frozen_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored days with their readings, reporting missed readings and the PM2.5 difference."""
    inputs = FleetInputs(spark, data_dir)
    return history.audit_incomplete_days(inputs.days, daily_averages(inputs.readings))


def history_csv_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the history as daily CSV files, then read back and return the exported rows."""
    inputs = FleetInputs(spark, data_dir, output)
    export_history(inputs.days, inputs.store)
    return read_history_export(inputs.store)


def history_recent_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    device_id: str | None = None
) -> DataFrame:
    """Return the latest five daily records per device, flagging the record for the run date."""
    return history.get_recent_entries(
        FleetInputs(spark, data_dir).days_of(device_id), utc_date(run_time)
    )


def history_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's daily file: row counts, date range, invalid or duplicate dates, and sort order."""
    inputs = FleetInputs(spark, data_dir)
    return history.profile_daily_files(inputs.daily_lines, inputs.devices)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each device's history and count the days that can be backfilled from the feed."""
    inputs = FleetInputs(spark, data_dir)
    return history.find_calendar_gaps(inputs.days, inputs.readings)


def history_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with each measure clipped to its valid range."""
    inputs = FleetInputs(spark, data_dir)
    return history.clip_and_count(inputs.days, inputs.limits)


def history_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range history values per device and measure."""
    inputs = FleetInputs(spark, data_dir)
    return history.count_outliers(inputs.days, inputs.limits)


def history_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived file's columns with the current daily file schema."""
    return archive.check_archive_schemas(
        FleetInputs(spark, data_dir).table("history_files")
    )


def history_files_import(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load archived files with differing schemas into one typed table, matching columns by name."""
    inputs = FleetInputs(spark, data_dir, output)
    return inputs.store.archive_lines.replace(inputs.archived_lines)


def history_archive_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the daily history with days found only in the archives and write the result."""
    inputs = FleetInputs(spark, data_dir, output)
    return inputs.store.extended_history.replace(
        archive.merge_archive(inputs.days, inputs.archived_lines)
    )


def history_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered device's clipped history from the daily table, falling back to its latest archive."""
    inputs = FleetInputs(spark, data_dir)
    history_df = archive.select_history_with_fallback(
        inputs.days, inputs.archived_lines, inputs.devices
    )
    return history.clip_days(history_df, inputs.limits)
