"""Migrate a fleet's per-station files and dumps into the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from motecast.functions.literals import text_literal
from motecast.operators.documents import FILE_SUFFIX
from motecast.operators.dumps import dump_items
from motecast.operators.ranking import first_per_group
from motecast.sources import files


@dataclass(frozen=True)
class StationFileNames:
    """File name templates for a station. ``%s`` is the station ID with hyphens replaced by underscores."""

    forecast_csv: str = "forecast_%s.csv"
    forecast_json: str = "forecast_%s.json"
    training_time: str = "trained_%s.txt"


def import_station_files(
    devices_df: DataFrame, folder: str, data_dir: str, templates: StationFileNames
) -> None:
    """Create the device, daily history, forecast, document and training log tables under ``data_dir``.

    The ``csv_file`` column names each station's daily file. If several files share a name, the most
    recently modified one is used. An existing table raises an error and is left unchanged.
    """

    def read_latest_files(file_name_expr: str) -> DataFrame:
        files_df = files.read_station_files(
            devices_df.sparkSession, folder, devices_df, file_name_expr
        )
        return first_per_group(
            files_df, ["device_id"], "modified_at DESC, file_path DESC"
        )

    def read_by_template(template: str) -> DataFrame:
        return read_latest_files(
            f"format_string({text_literal(template)}, {FILE_SUFFIX})"
        )

    tables = {
        "devices": devices_df,
        "daily_history": files.parse_daily_files(read_latest_files("csv_file")),
        "forecast_rows": files.parse_forecast_files(
            read_by_template(templates.forecast_csv)
        ),
        "station_documents": read_by_template(templates.forecast_json).drop(
            "file_path"
        ),
        "training_log": read_by_template(templates.training_time).selectExpr(
            "device_id", "body AS trained_at"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")


def import_dumps(lines_df: DataFrame, data_dir: str) -> None:
    """Create two tables under ``data_dir``: all dump lines, and the raw items extracted from them."""
    lines_df.write.parquet(f"{data_dir}/export_lines.parquet")
    stored_df = lines_df.sparkSession.read.schema(lines_df.schema).parquet(
        f"{data_dir}/export_lines.parquet"
    )
    items_df = (
        dump_items(stored_df)
        .where("device_id != ''")
        .select("device_id", "received_at", "payload")
    )
    items_df.write.parquet(f"{data_dir}/raw_readings.parquet")
