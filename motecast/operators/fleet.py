"""Fleet-wide reports: device health, file inventory, output freshness and daily roll-ups."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from motecast.functions.csv_text import count_lines
from motecast.functions.limits import Limits
from motecast.functions.literals import timestamp_literal
from motecast.functions.numbers import is_finite
from motecast.functions.times import parse_file_date, parse_timestamp, utc_day
from motecast.measures import GASES
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.frames import aggregate, aggregate_by_gas, with_columns
from motecast.operators.ranking import first_per_group, top_n_per_group
from motecast.operators.readings import IS_VALID, fill_reading_defaults

# Station display name; falls back to a name derived from the device ID.
STATION_NAME = "coalesce(station_name, concat('Station-', device_id))"
NUM_WORST_STATIONS = 10


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_training_times(training_log: DataFrame) -> DataFrame:
    """Return the latest parseable training timestamp for each device."""
    return aggregate(
        training_log,
        ["device_id"],
        f"max({parse_timestamp('trained_at')}) AS last_trained",
    )


def build_device_health_report(
    devices: DataFrame,
    items: DataFrame,
    history_lines: DataFrame,
    training_log: DataFrame,
    limits: Limits,
) -> DataFrame:
    """Return one row per known device with feed counts, duplicate timestamps, history backlog and last training time.

    Items are scanned once and rolled up by timestamp, then day, then device. The history and device
    tables are unioned in at the matching grain to avoid outer joins.
    """
    history_days = history_lines.selectExpr(
        "device_id", f"{parse_file_date('date_text')} AS day"
    )
    timestamp_stats = aggregate(
        fill_reading_defaults(items),
        ["device_id", f"IF({IS_VALID}, ts, NULL) AS ts"],
        "count(*) AS n_items",
        f"count_if({IS_VALID} AND {limits.any_outside()}) AS n_out_of_range",
    )
    daily_stats = aggregate(
        _union_by_name(
            with_columns(timestamp_stats, day=utc_day("ts")),
            with_columns(history_days, is_stored="day IS NOT NULL"),
        ),
        DEVICE_DAY_KEYS,
        "sum(n_items) AS n_items",
        "sum(n_out_of_range) AS n_out_of_range",
        "count(ts) AS n_moments",
        "max(ts) AS last_ts",
        "any(is_stored) IS TRUE AS is_stored",
    )
    device_stats = aggregate(
        _union_by_name(
            daily_stats, devices.selectExpr("device_id", "true AS registered")
        ),
        ["device_id"],
        "any(registered) IS TRUE AS registered",
        "coalesce(sum(n_items), 0) AS n_items",
        "coalesce(sum(n_items) FILTER (WHERE n_moments > 0), 0) AS n_valid",
        "coalesce(sum(n_items - n_moments) FILTER (WHERE n_moments > 0), 0) AS n_repeated_times",
        "coalesce(sum(n_out_of_range), 0) AS n_out_of_range",
        "max(last_ts) AS last_ts",
        "count_if(is_stored) AS stored_days",
        "count_if(n_moments > 0 AND NOT is_stored) AS unstored_days",
    )
    return device_stats.join(
        get_latest_training_times(training_log), "device_id", "left"
    )


def build_file_inventory(
    devices: DataFrame, archives: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the file count, size, line count and last modified time of each known device's archives and document."""

    def get_file_stats(files: DataFrame, kind: str) -> DataFrame:
        return files.selectExpr(
            "device_id",
            f"'{kind}' AS kind",
            "modified_at",
            "octet_length(body) AS n_bytes",
            f"{count_lines('body')} AS n_lines",
        )

    entries = _union_by_name(
        get_file_stats(archives, "archive"),
        get_file_stats(documents, "document"),
        devices.selectExpr("device_id", "'device' AS kind"),
    )
    return aggregate(
        entries.selectExpr("*", "explode(array('archive', 'document')) AS listed"),
        ["device_id", "listed AS kind"],
        "any(kind = 'device') AS registered",
        "count_if(kind = listed) AS n_files",
        "coalesce(sum(n_bytes) FILTER (WHERE kind = listed), 0) AS n_bytes",
        "coalesce(sum(n_lines) FILTER (WHERE kind = listed), 0) AS n_lines",
        "max(modified_at) FILTER (WHERE kind = listed) AS last_modified",
    )


def check_output_freshness(
    devices: DataFrame,
    training_log: DataFrame,
    forecast_rows: DataFrame,
    documents: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Report each registered device's last training time and the age and completeness of its latest outputs."""
    forecast_files = aggregate(
        forecast_rows.distinct(),
        ["device_id", "written_at"],
        "count(*) AS n_lines",
        " + ".join(
            f"CAST(any({is_finite(f'forecasted_{gas}')}) AS INT)" for gas in GASES
        )
        + " AS n_gases",
        "min_by(date_text, line_no) AS first_date_text",
    )
    return (
        devices.join(get_latest_training_times(training_log), "device_id", "left")
        .join(
            first_per_group(forecast_files, ["device_id"], "written_at DESC"),
            "device_id",
            "left",
        )
        .join(documents, "device_id", "left")
        .selectExpr(
            "device_id",
            "last_trained",
            "written_at AS forecast_written_at",
            "coalesce(n_lines, 0) AS forecast_lines",
            "coalesce(n_gases, 0) AS forecast_gases",
            "first_date_text",
            f"(unix_micros({timestamp_literal(run_time)}) - unix_micros(written_at)) / 3600e6 AS forecast_age_hours",
            "modified_at AS document_modified_at",
        )
    )


def compute_daily_summary(history: DataFrame) -> DataFrame:
    """Compute fleet-wide statistics per day and gas, including the unweighted and sample-count-weighted means."""

    def build_summary_exprs(gas: str) -> dict[str, str]:
        weight_filter = f"FILTER (WHERE sample_count > 0 AND {gas} IS NOT NULL)"
        return {
            "n_devices": f"count({gas})",
            "mean": f"avg({gas})",
            "minimum": f"min({gas})",
            "maximum": f"max({gas})",
            "weighted_mean": f"sum({gas} * sample_count) {weight_filter} / sum(CAST(sample_count AS DOUBLE)) {weight_filter}",
        }

    return aggregate_by_gas(history, ["day"], build_summary_exprs).where(
        "n_devices > 0"
    )


def rank_worst_stations(
    history: DataFrame, devices: DataFrame, limit: int = NUM_WORST_STATIONS
) -> DataFrame:
    """Return the ``limit`` registered stations with the highest PM2.5 on each day."""
    station_days = history.where("pm25 IS NOT NULL").join(devices, "device_id")
    return top_n_per_group(
        station_days, ["day"], "pm25 DESC, device_id", limit
    ).selectExpr("day", "place", "device_id", f"{STATION_NAME} AS station_name", "pm25")
