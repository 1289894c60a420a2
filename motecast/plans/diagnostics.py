"""Statistics and health reports on readings, devices and the fleet as a whole."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.jobs.diagnostics import diagnose_particles
from motecast.jobs.ingest import summarise_particles
from motecast.operators import fleet as fleet_views
from motecast.operators import particles, sketches, statistics
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs


def pm_diagnostics_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    device_id: str | None = None,
    start_day: date | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Write all particle reports, and return each device's exact statistics and warnings."""
    fleet = FleetInputs(spark, data_dir, output, ingested=ingested)
    return diagnose_particles(
        fleet.items_from(start_day), fleet.store, device_id, start_day
    )


def pm25_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's PM2.5 readings by health band."""
    return particles.compute_band_histogram(FleetInputs(spark, data_dir).readings)


def pm25_outlier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device's first ten PM2.5 readings above 150, with a count of the remaining outliers."""
    return particles.list_outliers(FleetInputs(spark, data_dir).readings)


def first_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first and last ten readings with their PM2.5/PM10 ratio, to detect sensor drift."""
    return particles.get_first_and_last_readings(FleetInputs(spark, data_dir).readings)


def pm_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each device's PM2.5 exceeds its PM10, which indicates swapped channels or wrong units."""
    return particles.check_pm_ratio(FleetInputs(spark, data_dir).readings)


def fleet_measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, including the median, for every measure across all readings."""
    return statistics.describe_fleet(FleetInputs(spark, data_dir).readings)


def approx_device_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each measure per device."""
    return sketches.estimate_device_quantiles(FleetInputs(spark, data_dir).readings)


def approx_weekly_pm_quantiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store daily quantile sketches of particle readings, and estimate trailing seven-day percentiles."""
    fleet = FleetInputs(spark, data_dir, output)
    return sketches.estimate_trailing_quantiles(
        summarise_particles(fleet.readings, fleet.store)
    )


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of active devices and distinct readings, to detect outages and duplicate deliveries."""
    return sketches.estimate_daily_distinct_counts(
        FleetInputs(spark, data_dir).readings
    )


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed quality, history backlog and training status for each device, registered or not."""
    fleet = FleetInputs(spark, data_dir)
    return fleet_views.build_device_health_report(
        fleet.devices, fleet.items, fleet.daily_lines, fleet.training_log, fleet.limits
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, size and last modification time of each device's archives and documents."""
    fleet = FleetInputs(spark, data_dir)
    return fleet_views.build_file_inventory(
        fleet.devices, fleet.table("history_files"), fleet.documents
    )


def output_freshness_job(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report each registered device's last training time and the freshness and completeness of its outputs."""
    fleet = FleetInputs(spark, data_dir)
    output_dfs = fleet.training_log, fleet.forecast_rows, fleet.documents
    return fleet_views.check_output_freshness(fleet.devices, *output_dfs, run_time)


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stations' daily values to one row per day and gas."""
    return fleet_views.compute_daily_summary(FleetInputs(spark, data_dir).history)


def worst_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest PM2.5 for each day."""
    fleet = FleetInputs(spark, data_dir)
    return fleet_views.rank_worst_stations(fleet.history, fleet.devices)
