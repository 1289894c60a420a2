"""Build the CSV lines and JSON document that a station publishes, and parse published documents.

Both formats are built from a forecast *sheet*: one row per device with the array ``dates`` and an
equal-length array of values for each gas. This keeps the two outputs consistent.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from motecast import schemas
from motecast.functions.json_text import to_json_line, parse_json_object
from motecast.functions.literals import (
    iso_string_literal,
    build_named_struct,
    string_array_literal,
    text_literal,
)
from motecast.functions.times import parse_timestamp
from motecast.measures import GASES, MEASURE_LABELS, CONCENTRATION_UNIT
from motecast.operators.fleet import STATION_NAME
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns

# SQL expression for the device id as it appears in file names.
FILE_SUFFIX = "replace(device_id, '-', '_')"


def build_forecast_sheets(forecasts: DataFrame, devices: DataFrame) -> DataFrame:
    """Pivot ``forecasts`` into one sheet per registered device, with its station name and history length."""
    pivoted = aggregate(
        forecasts,
        [
            "device_id",
            "last_day",
            "CAST(n_days AS BIGINT) AS historical_data_days",
            "size(forecast) AS n_steps",
        ],
        *[f"max(forecast) FILTER (WHERE gas = '{gas}') AS {gas}" for gas in GASES],
    )
    return pivoted.join(devices, "device_id").selectExpr(
        "device_id",
        f"{STATION_NAME} AS station_name",
        "historical_data_days",
        "transform(sequence(1, n_steps), step -> CAST(date_add(last_day, step) AS STRING)) AS dates",
        *GASES,
    )


def sheets_to_csv_lines(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into the lines of its wide-format CSV file, numbered by ``line_no``."""
    return sheets.selectExpr("*", "posexplode(dates) AS (index, date_text)").selectExpr(
        "device_id",
        "index + 1 AS line_no",
        "date_text",
        *[f"{gas}[index] AS forecasted_{gas}" for gas in GASES],
    )


def with_json_documents(
    sheets: DataFrame, run_time: datetime, unit: str = CONCENTRATION_UNIT
) -> DataFrame:
    """Add each sheet's JSON ``document`` and its ``forecast_days``.

    Gases with no values are omitted. The station name and history length are included if those columns exist.
    """

    def build_gas_entry(gas: str) -> str:
        return f"IF(array_max({gas}) IS NULL, NULL, {build_named_struct({'values': gas, 'unit': text_literal(unit)})})"

    def optional_field(column: str) -> dict[str, str]:
        return {column: column} if column in sheets.columns else {}

    fields = {
        "device_id": "device_id",
        **optional_field("station_name"),
        "updated_at": iso_string_literal(run_time),
        "forecast_days": "size(dates)",
        **optional_field("historical_data_days"),
        "gases": build_named_struct(
            {MEASURE_LABELS[gas]: build_gas_entry(gas) for gas in GASES}
        ),
        "dates": "dates",
    }
    return with_columns(
        sheets,
        forecast_days="size(dates)",
        document=to_json_line(build_named_struct(fields)),
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with the struct ``document``, which is null unless the body is one well-formed JSON object."""
    return with_pushdown_barrier(
        documents,
        "document",
        parse_json_object("body", schemas.STATION_DOCUMENT_SCHEMA),
    ).drop("body")


def explode_document_gases(documents: DataFrame) -> DataFrame:
    """Return one row per gas entry of each parseable document, including unknown gases."""
    entries = with_columns(
        parse_documents(documents), updated_at=parse_timestamp("document.updated_at")
    ).selectExpr(
        "device_id",
        "updated_at",
        *[
            f"document.{name} AS {name}"
            for name in ("station_name", "forecast_days", "dates")
        ],
        "explode(document.gases) AS (gas, entry)",
    )
    return with_columns(
        entries, forecast_values="entry.values", unit="entry.unit"
    ).drop("entry")


def flatten_document_values(documents: DataFrame) -> DataFrame:
    """Flatten documents in the legacy or current format into one row per forecast value."""
    return (
        explode_document_gases(documents)
        .selectExpr("*", "posexplode(forecast_values) AS (index, value)")
        .selectExpr(
            "device_id",
            "gas",
            "index + 1 AS step",
            "get(dates, index) AS date_text",
            "value",
            "unit",
            "updated_at",
            "station_name",
        )
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Check that each document parses, matches its device id, and has the expected gases and array lengths."""
    expected_gases = string_array_literal(MEASURE_LABELS[gas] for gas in GASES)
    actual_gases = "coalesce(map_keys(document.gases), array())"

    def has_declared_length(array_expr: str) -> str:
        return f"coalesce(array_size({array_expr}), 0) <=> document.forecast_days"

    entries = "coalesce(map_values(document.gases), array())"
    checks = {
        "id_state": """CASE
            WHEN document.device_id IS NULL THEN 'absent' WHEN document.device_id = device_id THEN 'same' ELSE 'other'
        END""",
        "missing_gases": f"sort_array(array_except({expected_gases}, {actual_gases}))",
        "unknown_gases": f"sort_array(array_except({actual_gases}, {expected_gases}))",
        "lengths_agree": (
            f"{has_declared_length('document.dates')} AND forall({entries}, gas -> {has_declared_length('gas.values')})"
        ),
    }
    return parse_documents(documents).selectExpr(
        "device_id",
        "document IS NOT NULL AS readable",
        *[
            f"IF(document IS NULL, NULL, {check_expr}) AS {name}"
            for name, check_expr in checks.items()
        ],
    )


def find_filename_collisions(devices: DataFrame) -> DataFrame:
    """Return each device's file names in a flat directory, and the other devices whose names collide with them."""
    with_suffix = devices.selectExpr("device_id", f"{FILE_SUFFIX} AS suffix")
    return with_suffix.selectExpr(
        "*",
        "concat('forecast_', suffix, '.csv') AS csv_name",
        "concat('forecast_', suffix, '.json') AS json_name",
        "sort_array(array_remove(collect_list(device_id) OVER (PARTITION BY suffix), device_id)) AS clashes_with",
    )
