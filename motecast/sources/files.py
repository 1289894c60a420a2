"""Readers for a fleet that has no tables yet: raw JSON dumps and per-station CSV, JSON and text files.

Every function returns one of the input tables defined in ``schemas.INPUT_SCHEMAS``.
"""

from pyspark.sql import DataFrame, SparkSession

from motecast.functions.numbers import parse_number
from motecast.measures import DAILY_FILE_LAYOUT, FORECAST_FILE_LAYOUT, GASES, MEASURES
from motecast.operators.archive import extract_csv_columns
from motecast.operators.ranking import with_row_number
from motecast.schemas import INPUT_SCHEMAS


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``devices`` table from a CSV file with the header ``device_id,station_name,csv_file``."""
    options = {"header": True, "enforceSchema": False, "escape": '"', "multiLine": True}
    return spark.read.schema(INPUT_SCHEMAS["devices"]).options(**options).csv(path)


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``export_lines``. Large files are read and numbered in parallel splits."""
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    numbered_df = with_row_number(
        lines_df, ["file_path"], "read_order", block="piece", name="line_no"
    )
    return numbered_df.select("file_path", "line_no", "line_text")


def read_station_files(
    spark: SparkSession, folder: str, devices_df: DataFrame, file_name_expr: str
) -> DataFrame:
    """Find each device's file recursively under ``folder`` and read it as one ``history_files`` row.

    ``file_name_expr`` is a SQL expression over ``devices_df``. Devices whose file is missing or
    empty are omitted.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Joining on every path suffix keeps the join key selective even if all stations use the same file name.
    suffixes_expr = "transform(sequence(1, size(split(path, '/'))), depth -> substring_index(path, '/', -depth))"
    suffixes_df = files_df.selectExpr("path", f"explode({suffixes_expr}) AS ending")
    device_paths_df = suffixes_df.join(
        devices_df.selectExpr("device_id", f"{file_name_expr} AS ending"), "ending"
    )
    return files_df.join(device_paths_df, "path").selectExpr(
        "path AS file_path",
        "device_id",
        "modificationTime AS modified_at",
        "make_valid_utf8(CAST(content AS STRING)) AS body",
    )


def parse_daily_files(files_df: DataFrame) -> DataFrame:
    """Parse the stations' daily CSV files into ``daily_history``, regardless of column order."""
    return extract_csv_columns(files_df, DAILY_FILE_LAYOUT).selectExpr(
        "device_id",
        "CAST(line_no AS BIGINT) AS line_no",
        "date_text",
        *[f"{parse_number(measure)} AS {measure}" for measure in MEASURES],
        f"try_cast({parse_number('sample_count')} AS BIGINT) AS sample_count",
    )


def parse_forecast_files(files_df: DataFrame) -> DataFrame:
    """Parse the stations' wide-format forecast CSV files into ``forecast_rows``."""
    return extract_csv_columns(files_df, FORECAST_FILE_LAYOUT).selectExpr(
        "device_id",
        "modified_at AS written_at",
        "CAST(line_no AS BIGINT) AS line_no",
        "date_text",
        *[f"{parse_number(f'forecasted_{gas}')} AS forecasted_{gas}" for gas in GASES],
    )
