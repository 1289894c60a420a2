"""Streaming jobs that process all available input and stop. Reuse ``output`` to resume from the last checkpoint."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.forecasting.horizon import explode_forecast_steps
from motecast.jobs.history import adopt_history
from motecast.plans.inputs import DEFAULT_RUN_TIME, HISTORY_DAYS, FleetInputs
from motecast.streaming import aggregates, change_logs, readings


def stream_daily_averages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily averages as readings arrive, including the current partial day."""
    inputs = FleetInputs(spark, data_dir, output)
    return aggregates.DailyAverages(inputs.store).catch_up(inputs.stream())


def stream_daily_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    feed: str | None = None,
    after_batch: int = -1
) -> DataFrame:
    """Log how late readings revise the means of closed days, with the batch id and the old and new values."""
    inputs = FleetInputs(spark, data_dir, output, feed=feed)
    job = change_logs.DailyRevisions(inputs.store)
    job.start(inputs.stream()).awaitTermination()
    return job.since(after_batch)


def stream_history_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append only closed days to the history table, so that partial aggregates are never stored as final."""
    inputs = FleetInputs(spark, data_dir, output)
    adopt_history(inputs.days, inputs.store)
    return aggregates.HistoryAppend(inputs.store).catch_up(inputs.stream())


def stream_late_reading_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Finalize each day after a one-day grace period and route later readings to a separate table."""
    inputs = FleetInputs(spark, data_dir, output)
    return readings.LateReadingSplit(inputs.store).catch_up(inputs.stream())


def stream_quality_counters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain running counts of very high, inconsistent and out-of-range readings per device and day."""
    inputs = FleetInputs(spark, data_dir, output)
    return aggregates.QualityCounters(inputs.store, inputs.limits).catch_up(
        inputs.stream()
    )


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    feed: str | None = None,
    after_batch: int = -1
) -> DataFrame:
    """Raise and clear alerts for very high, swapped or out-of-range readings per device and day."""
    inputs = FleetInputs(spark, data_dir, output, feed=feed)
    job = change_logs.QualityAlerts(inputs.store, inputs.limits)
    job.start(inputs.stream()).awaitTermination()
    return job.since(after_batch)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest dump files as they arrive and count the loaded and quarantined lines per file."""
    inputs = FleetInputs(spark, data_dir, output)
    return readings.DumpIngest(inputs.store).catch_up(inputs.stream("export_lines"))


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated table of readings, even if the feed redelivers them."""
    inputs = FleetInputs(spark, data_dir, output)
    return readings.DistinctReadings(inputs.store).catch_up(inputs.stream())


def stream_device_status(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None
) -> DataFrame:
    """Track each station's latest reading and flag stations that have stopped reporting."""
    inputs = FleetInputs(spark, data_dir, output)
    return aggregates.DeviceStatus(inputs.store, inputs.devices, run_time).catch_up(
        inputs.stream()
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each device's readings. Gaps between sessions reveal the outages that cause incomplete days."""
    inputs = FleetInputs(spark, data_dir, output)
    return readings.ReportingSessions(inputs.store).catch_up(inputs.stream())


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recompute a device's trend forecast whenever new readings change its daily averages."""
    inputs = FleetInputs(spark, data_dir, output)
    job = aggregates.ForecastRefresh(inputs.store, inputs.days, inputs.limits)
    forecasts_df = job.catch_up(inputs.stream())
    return explode_forecast_steps(forecasts_df, HISTORY_DAYS)
