"""Output directory layout: the tables and exports written by the batch jobs."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from motecast import schemas
from motecast.forecasting.kinds import ModelKind
from motecast.forecasting.metrics import HOLDOUT_METRICS_SCHEMA
from motecast.forecasting.pooled_ridge import COEFFICIENTS_SCHEMA
from motecast.functions.literals import as_utc
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.series import SERIES_KEYS
from motecast.sinks.commits import CommitLog
from motecast.sinks.exports import Dashboard, ForecastPublisher
from motecast.sinks.history import HistoryTable
from motecast.sinks.table import CommitLogTable

_ITEMS_SCHEMA = (
    f"{schemas.READINGS_SCHEMA}, date_text string, absent int, unsent int, "
    f"outcome string, received_at string, payload {schemas.PAYLOAD_TYPE}"
)
_FEED_FILES_SCHEMA = "path string, size bigint, modified_at timestamp_ltz, batch_no bigint, found_by string"
_DAILY_SCANS_SCHEMA = f"{schemas.DAILY_SCHEMA}, source string, n_items bigint, n_rejected bigint, is_new boolean"
_ARCHIVE_VALUE_FIELDS = f"{schemas.MEASURE_FIELDS}, sample_count double"
_ARCHIVE_LINES_SCHEMA = f"file_path string, line_no int, device_id string, day date, {_ARCHIVE_VALUE_FIELDS}"
_EXTENDED_HISTORY_SCHEMA = (
    f"device_id string, day date, file_path string, {_ARCHIVE_VALUE_FIELDS}"
)
_SKETCHES_SCHEMA = (
    "day date, measure string, n_readings bigint, maximum double, sketch binary"
)
_RUN_LOG_SCHEMA = "job string, run_time timestamp_ltz, total_stations bigint, successful_stations bigint, failed_stations bigint"


def make_run_tag(job: str, run_time: datetime) -> str:
    """Build the tag that identifies a run's commits. Restarting a job with the same run time resumes that run."""
    return f"{job}-{as_utc(run_time):%Y%m%dT%H%M%S.%f}"


class ModelTables(NamedTuple):
    """The tables for one model kind."""

    models: CommitLogTable
    training_log: CommitLogTable
    forecasts: CommitLogTable  # latest run only, including the columns its downstream steps need
    holdout_metrics: CommitLogTable


class Store:
    """The tables under ``root``, a directory on any file system accessible to all executors.

    Forecasts are published to ``destinations``, which defaults to two directories under the root.
    """

    def __init__(
        self, spark: SparkSession, root: str, destinations: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")

        # Valid and rejected rows are partitions of one table, so both are written in one pass and committed atomically.
        partitioned_layout = {
            "partition_by": ["day", "outcome"],
            "sort_by": ["device_id", "ts"],
        }
        self.items = self.table("items", _ITEMS_SCHEMA, **partitioned_layout)
        self.feed_files = self.table("items/_files", _FEED_FILES_SCHEMA)
        self.dump_lines = self.table(
            "dump_lines", schemas.DUMP_LINES_SCHEMA, **partitioned_layout
        )
        self.sketches = self.table(
            "particle_sketches", _SKETCHES_SCHEMA, key=["day", "measure"]
        )

        self.history = HistoryTable(spark, f"{self.root}/history")
        self.daily_scans = self.table(
            "daily_scans", _DAILY_SCANS_SCHEMA, key=DEVICE_DAY_KEYS
        )
        self.latest_days = self.table(
            "latest_days",
            f"{schemas.DAILY_SCHEMA}, is_today boolean",
            key=["device_id"],
        )
        self.archive_lines = self.table(
            "archive_lines", _ARCHIVE_LINES_SCHEMA, sort_by=DEVICE_DAY_KEYS
        )
        self.extended_history = self.table(
            "extended_history", _EXTENDED_HISTORY_SCHEMA, key=DEVICE_DAY_KEYS
        )
        self.history_csv = CommitLog(spark, f"{self.root}/history_csv")
        self.inspection_csv = CommitLog(spark, f"{self.root}/inspection_csv")

        self.ridge_coefficients = self.table("ridge_coefficients", COEFFICIENTS_SCHEMA)

        destinations = destinations or [
            f"{self.root}/published/devices",
            f"{self.root}/published/latest",
        ]
        self.publications = [ForecastPublisher(spark, path) for path in destinations]
        self.publication = self.publications[0]  # primary destination, used for reads
        self.dashboard = Dashboard(spark, f"{self.root}/dashboard")
        self.run_log = self.table("run_log", _RUN_LOG_SCHEMA)

    def table(self, name: str, schema: str, **layout: Sequence[str]) -> CommitLogTable:
        """Return the table ``name`` under the root directory."""
        return CommitLogTable(self.spark, f"{self.root}/{name}", schema, **layout)

    def model_tables(self, kind: ModelKind) -> ModelTables:
        """Return the tables in the directory of the given model kind."""
        models_schema = (
            f"device_id string, gas string, saved_at timestamp_ltz, {kind.schema}"
        )
        forecasts_schema = f"{schemas.FORECASTS_SCHEMA}, retrain boolean, new_model struct<{kind.schema}>"
        metrics_schema = f"{HOLDOUT_METRICS_SCHEMA}, holdout_predicted array<double>"
        return ModelTables(
            models=self.table(f"{kind.name}/models", models_schema, key=SERIES_KEYS),
            training_log=self.table(
                f"{kind.name}/training_log", schemas.INPUT_SCHEMAS["training_log"]
            ),
            forecasts=self.table(
                f"{kind.name}/forecasts", forecasts_schema, key=SERIES_KEYS
            ),
            holdout_metrics=self.table(
                f"{kind.name}/holdout_metrics", metrics_schema, key=SERIES_KEYS
            ),
        )

    def compact(self, kinds: Sequence[ModelKind]) -> None:
        """Compact the tables that accumulate commits across runs, to keep reads fast."""
        per_model_tables = [
            table for kind in kinds for table in self.model_tables(kind)[:2]
        ]
        for table in (
            self.history,
            self.latest_days,
            self.sketches,
            self.feed_files,
            *per_model_tables,
        ):
            if table.exists():
                table.compact()

    def save_report(self, name: str, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite a report with ``df``, sorted by ``device_id`` if that column exists, and read it back."""
        sort_columns = ["device_id"] if "device_id" in df.columns else []
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return self.table(f"reports/{name}", schema, sort_by=sort_columns).replace(
            df, tag
        )
