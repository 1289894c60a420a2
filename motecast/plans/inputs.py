"""Shared access to the current fleet tables and the output store for all plans."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from motecast import filesystem, schemas
from motecast.forecasting.linear import LINEAR
from motecast.functions.limits import Limits
from motecast.functions.literals import text_literal, utc_date
from motecast.jobs.ingest import load_new_files, read_pending_items
from motecast.jobs.store import Store, make_run_tag
from motecast.operators.archive import parse_archive_files
from motecast.operators.daily import LOOKBACK_DAYS
from motecast.operators.features import build_series_vectors
from motecast.operators.frames import repartition_by_device
from motecast.operators.history import to_daily_lines, clip_days, stored_days
from motecast.operators.readings import parse_items, get_valid_readings
from motecast.operators.series import FEATURES
from motecast.operators.stored_items import to_parsed_schema
from motecast.sinks.scratch import new_scratch_path
from motecast.sinks.table import CommitLogTable
from motecast.sources.tables import (
    read_parquet_files,
    read_limits,
    read_table,
    stream_parquet_files,
    get_table_path,
)

# Plans never read the system clock, which keeps them reproducible. The CLI passes in the current time.
DEFAULT_RUN_TIME = datetime(2024, 3, 6, 12, tzinfo=UTC)

FEED_TABLE = "raw_readings"
HISTORY_DAYS = "CAST(n_days AS BIGINT) AS history_days"


class FleetInputs:
    """Provide the input tables under ``data_dir``, updated with the output of previous jobs.

    Job output is read from ``output``, or from ``data_dir`` if ``output`` is not set. Jobs that write
    to the data directory therefore make their history, models and publications visible to every
    report. ``feed`` overrides the raw items directory if it is separate from the other tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        destinations: Sequence[str] = (),
        ingested: bool = False,
        feed: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.destinations = destinations
        self.ingested = ingested
        self.feed = feed or get_table_path(data_dir, FEED_TABLE)
        self._written = Store(spark, output or data_dir, destinations)

    @cached_property
    def store(self) -> Store:
        """The output store for this run, at ``output`` or in a new scratch directory on shared cluster storage."""
        return Store(
            self.spark,
            self.output or new_scratch_path(self.spark, "run"),
            self.destinations,
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        if name == FEED_TABLE:
            return read_parquet_files(
                self.spark, self.feed, schemas.INPUT_SCHEMAS[FEED_TABLE]
            )
        return read_table(self.spark, self.data_dir, name)

    def delivered(self, name: str, delivery_path: str) -> tuple[DataFrame, str]:
        """Return the rows to load and their idempotency key, for ``delivery_path`` if set, else the whole table.

        A delivery is a standalone Parquet file or directory. Paths inside the input table are rejected
        because a full-table load may already have included them.
        """
        if not delivery_path:
            return self.table(name), ""
        path, table_path = (
            filesystem.qualified(self.spark, p)
            for p in (delivery_path, self._path(name))
        )
        if f"{path}/".startswith(f"{table_path}/"):
            raise ValueError(f"a delivery must lie outside {table_path}")
        return (
            read_parquet_files(self.spark, path, schemas.INPUT_SCHEMAS[name]),
            sha256(path.encode()).hexdigest()[:32],
        )

    def stream(self, name: str = FEED_TABLE) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_parquet_files(
            self.spark, self._path(name), schemas.INPUT_SCHEMAS[name]
        )

    @cached_property
    def devices(self) -> DataFrame:
        """The registered devices."""
        return self.table("devices")

    @cached_property
    def limits(self) -> Limits:
        """The valid range and default forecast for each measure."""
        return read_limits(self.spark, self.data_dir)

    @cached_property
    def items(self) -> DataFrame:
        """All parsed and classified feed items, including those ingested from files that have since expired."""
        return self.items_from(None)

    def items_from(self, start_date: date | None) -> DataFrame:
        """Return parsed items covering at least ``start_date`` onward, pruning earlier days from the items table.

        Pending feed files are unioned with that table unless ``ingested`` is set.
        """
        existing_store = self._written
        if self.ingested:
            if not existing_store.items.exists():
                raise FileNotFoundError(
                    f"no items have been ingested under {existing_store.root}"
                )
            return to_parsed_schema(existing_store.items.read(start_date))
        if not existing_store.feed_files.exists():
            return parse_items(self.table(FEED_TABLE))
        return to_parsed_schema(existing_store.items.read(start_date)).unionByName(
            read_pending_items(self.feed, existing_store)
        )

    def recent_items(self, job_name: str, run_time: datetime) -> DataFrame:
        """Return parsed items covering the run's one-week lookback window.

        New feed files are first loaded into the items table unless ``ingested`` is set, and only the
        lookback window is read from that table. Reports and runs without an output directory skip
        the load and union the pending files with that window instead.
        """
        start_date = utc_date(run_time) - timedelta(days=LOOKBACK_DAYS)
        if self.ingested or not self.output:
            return self.items_from(start_date)
        load_new_files(self.feed, self.store, make_run_tag(job_name, run_time))
        return to_parsed_schema(self.store.items.read(start_date))

    @cached_property
    def readings(self) -> DataFrame:
        """The valid readings."""
        return get_valid_readings(self.items)

    @cached_property
    def daily_lines(self) -> DataFrame:
        """The daily history in daily file format, one row per line."""
        return (
            to_daily_lines(self.days)
            if self._written.history.exists()
            else self.table("daily_history")
        )

    @cached_property
    def days(self) -> DataFrame:
        """The daily history before clipping."""
        history_table = self._written.history
        return (
            history_table.read()
            if history_table.exists()
            else stored_days(self.table("daily_history"))
        )

    def days_of(self, device_id: str | None) -> DataFrame:
        """Return the daily history of one device, or of all if None. Uses bucket pruning on a job-written table."""
        if device_id is None:
            return self.days
        if self._written.history.exists():
            return self._written.history.read(device_id=device_id)
        return self.days.where(f"device_id = {text_literal(device_id)}")

    @cached_property
    def days_by_device(self) -> DataFrame:
        """The daily history for per-series processing, which shares one shuffle by device with deduplication."""
        return (
            self.days
            if self._written.history.exists()
            else stored_days(repartition_by_device(self.daily_lines))
        )

    @cached_property
    def history(self) -> DataFrame:
        """The daily history, clipped to the measure limits."""
        return clip_days(self.days_by_device, self.limits)

    @cached_property
    def archived_lines(self) -> DataFrame:
        """The parsed rows of the archived daily files."""
        return parse_archive_files(self.table("history_files"))

    def vectors(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Build the model input vectors, one row per series."""
        return build_series_vectors(self.history, features)

    @cached_property
    def saved_models(self) -> DataFrame:
        """The saved linear models."""
        return self._written_or_input(
            self._written.model_tables(LINEAR).models, "saved_models"
        )

    @cached_property
    def training_log(self) -> DataFrame:
        """The training timestamps of the linear models."""
        return self._written_or_input(
            self._written.model_tables(LINEAR).training_log, "training_log"
        )

    @cached_property
    def forecast_rows(self) -> DataFrame:
        """The rows of all published forecast files, including past releases."""
        return self.table("forecast_rows").unionByName(
            self._written.publication.lines_of_all_releases()
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The current station documents."""
        publication = self._written.publication
        return (
            publication.documents()
            if publication.exists()
            else self.table("station_documents")
        )

    def _path(self, name: str) -> str:
        return self.feed if name == FEED_TABLE else get_table_path(self.data_dir, name)

    def _written_or_input(self, output_table: CommitLogTable, name: str) -> DataFrame:
        return output_table.read() if output_table.exists() else self.table(name)
