"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motecast import filesystem
from motecast.functions.limits import STANDARD_LIMITS, Limits
from motecast.functions.literals import string_array_literal
from motecast.measures import MEASURES
from motecast.schemas import INPUT_SCHEMAS

# Outputs of previous runs. A new fleet has none of these, so a missing table is read as empty.
OPTIONAL_TABLES = frozenset(
    {
        "daily_history",
        "history_files",
        "forecast_rows",
        "station_documents",
        "training_log",
        "saved_models",
    }
)

FILES_PER_BATCH = 10_000

# The schema of Spark's binaryFile source, and the metadata columns available without opening a file.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_LISTING_COLUMNS = "path", "length AS size", "modificationTime AS modified_at"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which inlines the rows in the plan with a known size and no Python task."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _get_file_lookup_options(
    spark: SparkSession, path: str, schema: str
) -> dict[str, bool]:
    """Return options that enable recursive file lookup unless ``path`` is partitioned by a column of ``schema``.

    Recursive lookup and partition discovery both list each file once. With neither, a stream rereads
    all files in a batch for each of its paths that contains a glob metacharacter.
    """
    partition_cols = {
        name.partition("=")[0]
        for name in filesystem.list_names(spark, path)
        if "=" in name
    }
    return {
        "recursiveFileLookup": not partition_cols
        or partition_cols.isdisjoint(StructType.fromDDL(schema).names)
    }


def read_parquet_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, skipping names that start with ``_`` or ``.``."""
    return spark.read.schema(schema).parquet(
        path, **_get_file_lookup_options(spark, path, schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = get_table_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if name in OPTIONAL_TABLES and not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_parquet_files(spark, path, schema)


def _read_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, files_per_batch: int
) -> DataFrame:
    lookup_options = _get_file_lookup_options(spark, path, schema)
    if filesystem.is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, _, file_name = filesystem.qualified(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # By default, Spark skips a new file whose modification time is over a week older than the newest file's.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d", **lookup_options
    )
    return reader.load(path, file_format, schema)


def stream_parquet_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream new files from a Parquet file or directory, processing any backlog in bounded micro-batches."""
    return _read_stream(spark, path, "parquet", schema, files_per_batch)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``size`` and ``modified_at`` of the non-empty files at ``path``, which need not exist."""
    if not filesystem.glob_exists(spark, path):
        return create_empty_df(spark, _BINARY_FILE_SCHEMA).selectExpr(*_LISTING_COLUMNS)
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        *_LISTING_COLUMNS
    )


def stream_file_listing(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like ``list_files``, but return a stream that emits each path once."""
    return _read_stream(
        spark, path, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    ).selectExpr(*_LISTING_COLUMNS)


def read_listed_files(files_df: DataFrame, schema: str) -> DataFrame:
    """Read the Parquet files listed in ``files_df``. The paths are collected to the driver, as in any file read."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for (path,) in files_df.select("path").collect()
    ]
    spark = files_df.sparkSession
    return (
        spark.read.schema(schema).parquet(*escaped_paths)
        if escaped_paths
        else create_empty_df(spark, schema)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet_files(
        spark, get_table_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )


def read_limits(spark: SparkSession, data_dir: str) -> Limits:
    """Load the limits table (at most one row for each of the eleven measures), or the standard limits if absent."""
    if not filesystem.exists(spark, f"{data_dir}/measure_limits.parquet"):
        return STANDARD_LIMITS
    limits_df = read_table(spark, data_dir, "measure_limits").where(
        f"array_contains({string_array_literal(MEASURES)}, measure)"
    )
    rows = limits_df.take(len(MEASURES) + 1)
    if len({row.measure for row in rows}) < len(rows):
        raise ValueError(f"measure_limits under {data_dir} lists a measure twice")
    return Limits(
        ranges={row.measure: (row.lo, row.hi) for row in rows},
        default_forecasts={
            row.measure: row.default_forecast
            for row in rows
            if row.default_forecast is not None
        },
    )
