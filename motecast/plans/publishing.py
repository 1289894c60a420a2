"""Plans to publish forecasts and the dashboard, and to audit previously published output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.forecasting.metrics import evaluate_published_forecasts
from motecast.forecasting.trend import forecast_trend
from motecast.functions.literals import utc_date
from motecast.jobs.publish import publish_dashboard, publish_sheets
from motecast.jobs.site import Site
from motecast.jobs.store import Store
from motecast.operators import dashboard, documents, published
from motecast.operators.series import collect_series_arrays
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs


def _build_trend_forecast_sheets(inputs: FleetInputs, run_time: datetime) -> DataFrame:
    forecasts_df = forecast_trend(
        collect_series_arrays(inputs.history, devices=inputs.devices),
        inputs.limits,
        utc_date(run_time),
    )
    return documents.build_forecast_sheets(forecasts_df, inputs.devices)


def _stations(inputs: FleetInputs) -> DataFrame:
    return dashboard.station_status(
        inputs.devices, inputs.forecast_rows, inputs.documents
    )


def device_documents_build(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build each station's trend forecast as the JSON document consumed by its dashboard page."""
    documents_df = documents.with_json_documents(
        _build_trend_forecast_sheets(FleetInputs(spark, data_dir), run_time), run_time
    )
    return documents_df.selectExpr(
        "device_id",
        "station_name",
        "forecast_days",
        "historical_data_days",
        "dates",
        "document",
    )


def forecast_publish_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None,
    destinations: Sequence[str] = (),
) -> DataFrame:
    """Publish each station's trend forecast as CSV and JSON, then read back and return the CSV rows."""
    inputs = FleetInputs(spark, data_dir, output, destinations)
    publish_sheets(
        _build_trend_forecast_sheets(inputs, run_time), inputs.store, run_time
    )
    return inputs.store.publication.lines().drop("written_at", "line_no")


def forecast_republish_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None,
    destinations: Sequence[str] = (),
) -> DataFrame:
    """Republish each device's latest forecast file with a JSON document, then read back the JSON as one row per gas."""
    inputs = FleetInputs(spark, data_dir, output, destinations)
    publish_sheets(
        published.get_latest_published_sheets(inputs.forecast_rows),
        inputs.store,
        run_time,
        is_new=False,
    )
    gases_df = documents.explode_document_gases(inputs.store.publication.documents())
    return gases_df.selectExpr(
        "device_id", "gas", "forecast_days", "dates", "forecast_values", "unit"
    )


def station_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Write the fleet dashboard from the stations' published files and return its station rows."""
    inputs = FleetInputs(spark, data_dir, output)
    stations_df = _stations(inputs)
    return dashboard.dashboard_rows(
        stations_df, publish_dashboard(stations_df, inputs.store, run_time)
    )


def fleet_dashboard_pages(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Paginate the fleet dashboard into JSON pages of about 500 stations for the caller to serve to browsers."""
    stations_df = _stations(FleetInputs(spark, data_dir))
    totals = dashboard.count_stations(stations_df)
    return dashboard.dashboard_pages(
        dashboard.dashboard_rows(stations_df, totals), totals, run_time
    )


def published_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all published forecast files to long format, clipping values to their valid range."""
    inputs = FleetInputs(spark, data_dir)
    return published.unpivot_published_values(
        published.parse_published_lines(inputs.forecast_rows), inputs.limits
    )


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against the actuals in the daily history, by gas and horizon."""
    inputs = FleetInputs(spark, data_dir)
    return evaluate_published_forecasts(
        published.parse_published_lines(inputs.forecast_rows),
        inputs.history,
        inputs.limits,
    )


def station_documents_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract forecast values from published station documents in both the legacy and current formats."""
    return documents.flatten_document_values(FleetInputs(spark, data_dir).documents)


def station_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published document and report any errors."""
    return documents.validate_documents(FleetInputs(spark, data_dir).documents)


def publish_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device's filenames and the devices they would collide with in a flat directory."""
    return documents.find_filename_collisions(FleetInputs(spark, data_dir).devices)


def site_audit(
    spark: SparkSession, data_dir: str, *, station_folder: str | None = None
) -> DataFrame:
    """Check the station files referenced by the site index and report missing, corrupt or inconsistent ones.

    ``station_folder`` defaults to the site published by runs that write to the data directory. The audit is read-only.
    """
    site = Site(Store(spark, data_dir), station_folder or f"{data_dir}/stations")
    return site.audit(FleetInputs(spark, data_dir).devices)
