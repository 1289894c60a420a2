"""Ingestion and data quality checks for the raw item feed and its dump files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.functions.literals import utc_date
from motecast.jobs.diagnostics import INSPECTION_WINDOW, inspect_feed
from motecast.jobs.ingest import ingest_dump_lines, ingest_items, load_new_files
from motecast.measures import MEASURES
from motecast.operators import dumps, feed_quality, readings
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs


def receipt_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each item's ``received_at`` into a UTC timestamp and date, or nulls if it can't be parsed."""
    return readings.parse_receipt_times(
        FleetInputs(spark, data_dir).table("raw_readings")
    )


def readings_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None, delivery: str = ""
) -> DataFrame:
    """Ingest new feed files, or a delivery, as flattened readings and rejected items, and return all valid readings."""
    fleet = FleetInputs(spark, data_dir, output)
    if delivery:
        raw_df, delivery_name = fleet.delivered("raw_readings", delivery)
        ingest_items(raw_df, fleet.store, delivery_name)
    else:
        load_new_files(fleet.feed, fleet.store)
    valid_df = fleet.store.items.read().where(readings.IS_VALID)
    return valid_df.selectExpr("device_id", "ts", "day", "date_text", *MEASURES)


def reading_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's accepted, skipped and rejected items by reason."""
    return feed_quality.count_outcomes(FleetInputs(spark, data_dir).items)


def newest_readings_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5,000 readings for each device, including ties."""
    return readings.get_latest_readings(FleetInputs(spark, data_dir).readings)


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's items by which required payload fields are missing."""
    return feed_quality.missing_fields(FleetInputs(spark, data_dir).items)


def payload_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's lag between payload date and receipt date, to detect clock skew and late data."""
    return feed_quality.compute_payload_date_lags(FleetInputs(spark, data_dir).items)


def dead_channel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each channel of each device as live, stuck on one value or absent."""
    return feed_quality.detect_dead_channels(FleetInputs(spark, data_dir).items)


def feed_inspection_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None
) -> DataFrame:
    """Write the last 24 hours of readings as CSV in the daily file's schema, with reports on nonconforming data."""
    fleet = FleetInputs(spark, data_dir, output)
    return inspect_feed(
        fleet.items_from(utc_date(run_time) - INSPECTION_WINDOW), fleet.store, run_time
    )


def export_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None, delivery: str = ""
) -> DataFrame:
    """Ingest typed-JSON dump files, and return every line with its outcome and parsed reading."""
    fleet = FleetInputs(spark, data_dir, output)
    lines_df, delivery_name = fleet.delivered("export_lines", delivery)
    ingest_dump_lines(lines_df, fleet.store, delivery_name)
    return fleet.store.dump_lines.read().drop("day", "line_text")


def payload_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload attribute and type tag in the dump files, expected or not, to detect schema drift."""
    return dumps.profile_payload_attributes(
        FleetInputs(spark, data_dir).table("export_lines")
    )
