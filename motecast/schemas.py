"""Explicit schemas for the inputs and main tables, as DDL strings. The library never uses schema inference."""

from motecast.measures import MEASURE_ATTRIBUTES, GASES, MEASURES, TEXT_ATTRIBUTES

MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)
FORECAST_FIELDS = ", ".join(f"forecasted_{gas} double" for gas in GASES)


def _build_attribute_fields(string_tag: str, number_tag: str) -> str:
    string_fields = [f"{name} struct<{string_tag} string>" for name in TEXT_ATTRIBUTES]
    number_fields = [
        f"{name} struct<{number_tag} string>" for name in MEASURE_ATTRIBUTES.values()
    ]
    return ", ".join(string_fields + number_fields)


# Every attribute value is wrapped in a type tag: lowercase in tables, uppercase in JSON dumps.
PAYLOAD_TYPE = f"struct<m struct<{_build_attribute_fields('s', 'n')}>>"
TYPED_JSON_ITEM_SCHEMA = f"device_id struct<S string>, received_at struct<S string>, payload struct<M struct<{_build_attribute_fields('S', 'N')}>>"

STATION_DOCUMENT_SCHEMA = (
    "device_id string, station_name string, updated_at string, forecast_days int, historical_data_days bigint, "
    "gases map<string, struct<values array<double>, unit string>>, dates array<string>"
)

READINGS_SCHEMA = f"device_id string, ts timestamp_ltz, day date, {MEASURE_FIELDS}"
DUMP_LINES_SCHEMA = f"file_path string, line_no bigint, outcome string, {READINGS_SCHEMA}, line_text string"
DAILY_SCHEMA = f"device_id string, day date, {MEASURE_FIELDS}, sample_count bigint"
DAILY_WITH_SUMS_SCHEMA = DAILY_SCHEMA + "".join(
    f", {measure}_sum double" for measure in MEASURES
)
FORECASTS_SCHEMA = "device_id string, gas string, n_days int, last_day date, method string, forecast array<double>"

INPUT_SCHEMAS = {
    "raw_readings": f"device_id string, received_at string, payload {PAYLOAD_TYPE}",
    "export_lines": "file_path string, line_no bigint, line_text string",
    "devices": "device_id string, station_name string, csv_file string",
    "measure_limits": "measure string, label string, lo double, hi double, default_forecast double",
    "daily_history": f"device_id string, line_no bigint, date_text string, {MEASURE_FIELDS}, sample_count bigint",
    "history_files": "file_path string, device_id string, modified_at timestamp_ltz, body string",
    "forecast_rows": f"device_id string, written_at timestamp_ltz, line_no bigint, date_text string, {FORECAST_FIELDS}",
    "station_documents": "device_id string, modified_at timestamp_ltz, body string",
    "training_log": "device_id string, trained_at string",
    "saved_models": (
        "device_id string, gas string, saved_at timestamp_ltz, bias double, "
        "value_weights array<double>, mean3_weights array<double>, mean7_weights array<double>"
    ),
}
