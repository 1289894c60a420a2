"""CSV and JSON exports for non-Spark consumers, bucketed by device id.

One file per device would create millions of small files, and ``node-7`` would collide with ``NODE-7``
on case-insensitive file systems. Instead, devices are hashed into buckets, one file each, under
``buckets=<count>/bucket=<number>``, and every row includes its exact device id. Each device's rows
are contiguous and sorted, and a single-device lookup reads only one file.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motecast import filesystem, schemas
from motecast.functions.literals import (
    as_utc,
    build_lookup_expr,
    text_literal,
    timestamp_literal,
)
from motecast.measures import FORECAST_FILE_LAYOUT
from motecast.session import run_concurrently, get_shuffle_partitions
from motecast.sinks.commits import Commit, CommitLog
from motecast.sources.tables import create_empty_df, create_small_df

_BUCKET_FIELDS = "buckets int, bucket int"
_COMMIT_FROM_PATH_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/commit=', -1), '/', 1)"
)
_RUN_TIME_MARKER_FORMAT = "_RUN_TIME-%Y%m%dT%H%M%S.%f"

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write_buckets(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    sort_cols: Sequence[str],
    file_format: str,
    **options,
) -> None:
    # The bucket number equals the hash partition id, so each task writes one file.
    # Put the bucket count in the path, since a constant partition column would make the writer re-sort.
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    bucketed_df = (
        rows.repartition(num_buckets, "device_id")
        .selectExpr("*", f"pmod(hash(device_id), {num_buckets}) AS bucket")
        .sortWithinPartitions("bucket", "device_id", *sort_cols)
        .selectExpr(*columns, "bucket")
    )
    bucketed_df.write.save(
        f"{path}/buckets={num_buckets}", file_format, partitionBy="bucket", **options
    )


def _filter_by_device(rows: DataFrame, device_id: str | None) -> DataFrame:
    if device_id is not None:
        device_literal = text_literal(device_id)
        rows = rows.where(
            f"bucket = pmod(hash({device_literal}), buckets) AND device_id = {device_literal}"
        )
    return rows.drop("buckets", "bucket")


def _build_header_aliases(layout: Mapping[str, str]) -> list[str]:
    return [*(f"{name} AS `{header}`" for name, header in layout.items()), "device_id"]


def write_csv(
    rows: DataFrame, path: str, layout: Mapping[str, str], order_by: str
) -> None:
    """Write bucketed CSV with the ``layout`` columns renamed to their headers, followed by ``device_id``."""
    _write_buckets(
        rows, path, _build_header_aliases(layout), [order_by], "csv", **_CSV_OPTIONS
    )


def write_unsorted_csv(rows: DataFrame, path: str, layout: Mapping[str, str]) -> None:
    """Like ``write_csv``, but unbucketed: for individual readings, where one device may have too many for one file."""
    rows.selectExpr(*_build_header_aliases(layout)).write.options(**_CSV_OPTIONS).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    layout: Mapping[str, str],
    fields_ddl: str,
    device_id: str | None = None,
    written_at_expr: str = "_metadata.file_modification_time",
) -> DataFrame:
    """Read ``write_csv`` output from ``paths`` under ``base_path``. A header that doesn't match ``layout`` is an error.

    Returns ``device_id``, ``written_at``, ``line_no`` (increasing within each file) and the ``fields_ddl`` columns.
    """
    csv_fields = [
        f"`{layout[field.name]}` {field.dataType.simpleString()}"
        for field in StructType.fromDDL(fields_ddl)
    ]
    reader = spark.read.schema(
        f"{', '.join(csv_fields)}, device_id string, {_BUCKET_FIELDS}"
    )
    # multiLine allows newlines in quoted ids and disables file splitting, which preserves row order.
    raw_df = reader.options(
        basePath=base_path, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    ).csv(list(paths))
    renamed_df = raw_df.selectExpr(
        "coalesce(device_id, '') AS device_id",
        f"{written_at_expr} AS written_at",
        *[f"`{header}` AS {name}" for name, header in layout.items()],
        "buckets",
        "bucket",
    )
    return _filter_by_device(renamed_df, device_id).selectExpr(
        "device_id", "written_at", "monotonically_increasing_id() AS line_no", *layout
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files at ``path``."""
    return (
        spark.read.options(multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS)
        .csv(path)
        .columns
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each device's ``document`` as one line of JSON."""
    _write_buckets(documents, path, ["document"], [], "text")


def read_documents(
    spark: SparkSession, path: str, device_id: str | None = None
) -> DataFrame:
    """Read ``write_documents`` output into ``device_id``, ``modified_at`` and ``body`` columns."""
    if not filesystem.glob_exists(spark, f"{path}/buckets=*/bucket=*"):
        return create_empty_df(spark, schemas.INPUT_SCHEMAS["station_documents"])
    documents_df = (
        spark.read.schema(f"body string, {_BUCKET_FIELDS}")
        .text(path)
        .selectExpr(
            "get_json_object(body, '$.device_id') AS device_id",
            "_metadata.file_modification_time AS modified_at",
            "*",
        )
    )
    return _filter_by_device(documents_df, device_id)


class ForecastPublisher:
    """A forecast sink that publishes the CSV and JSON files of each release in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitLog(spark, path)

    def replace(
        self,
        forecasts_df: DataFrame,
        documents: DataFrame,
        run_time: datetime | None,
        tag: str = "",
    ) -> None:
        """Publish the wide-format ``forecasts_df`` and JSON ``documents``, replacing the previous release.

        ``run_time`` is the time of the run that generated the forecasts, or None when republishing.
        """

        def write_release(path: str) -> None:
            run_concurrently(
                self.spark,
                partial(
                    write_csv,
                    forecasts_df,
                    f"{path}/format=csv",
                    FORECAST_FILE_LAYOUT,
                    "line_no",
                ),
                partial(write_documents, documents, f"{path}/format=json"),
            )
            if run_time:
                filesystem.touch(
                    self.spark, f"{path}/{as_utc(run_time):{_RUN_TIME_MARKER_FORMAT}}"
                )

        self.commits.add("replace", write_release, tag)

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return bool(self.commits.live())

    def lines(self, device_id: str | None = None) -> DataFrame:
        """Read the current release's wide-format CSV as ``forecast_rows``, optionally for a single device."""
        return self._lines_of(
            {self._made_at(release): release for release in self.commits.live()},
            device_id,
        )

    def lines_of_all_releases(self) -> DataFrame:
        """Read the wide-format CSV of every run with an unexpired release as ``forecast_rows``.

        Each forecast appears once, with its original run time: reruns are deduplicated to their
        latest release, and republished releases are ignored.
        """
        releases_by_run_time = {
            self._made_at(release): release for release in self.commits.complete()
        }
        return self._lines_of(
            {
                run_time: release
                for run_time, release in releases_by_run_time.items()
                if run_time
            }
        )

    def documents(self, device_id: str | None = None) -> DataFrame:
        """Read the current release's JSON documents as ``station_documents``, optionally for a single device."""
        if not self.exists():
            return create_empty_df(
                self.spark, schemas.INPUT_SCHEMAS["station_documents"]
            )
        return read_documents(
            self.spark, f"{self.commits.newest().path}/format=json", device_id
        )

    def _made_at(self, release: Commit) -> datetime | None:
        markers = [
            name
            for name in filesystem.list_names(self.spark, release.path)
            if name.startswith("_RUN_TIME")
        ]
        return (
            datetime.strptime(markers[0], _RUN_TIME_MARKER_FORMAT) if markers else None
        )

    def _lines_of(
        self, releases: Mapping[datetime | None, Commit], device_id: str | None = None
    ) -> DataFrame:
        if not releases:
            return create_empty_df(self.spark, schemas.INPUT_SCHEMAS["forecast_rows"])
        paths = [f"{release.path}/format=csv" for release in releases.values()]
        run_times = {
            release.path.rpartition("=")[2]: timestamp_literal(run_time)
            for run_time, release in releases.items()
            if run_time
        }
        written_at_expr = (
            build_lookup_expr(_COMMIT_FROM_PATH_EXPR, run_times)
            if run_times
            else "CAST(NULL AS TIMESTAMP_LTZ)"
        )
        fields_ddl = f"date_text string, {schemas.FORECAST_FIELDS}"
        return read_csv(
            self.spark,
            self.commits.path,
            paths,
            FORECAST_FILE_LAYOUT,
            fields_ddl,
            device_id,
            written_at_expr,
        )


class Dashboard:
    """The fleet dashboard: one JSON line per station under ``stations``, and one with the totals under ``summary``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitLog(spark, path)

    def replace(self, stations_df: DataFrame, summary_json: str, tag: str = "") -> None:
        """Write each station's ``document`` and ``summary_json``, replacing the previous dashboard."""

        def write_dashboard(path: str) -> None:
            run_concurrently(
                self.spark,
                partial(write_documents, stations_df, f"{path}/stations"),
                partial(
                    create_small_df(
                        self.spark, [(summary_json,)], "body string"
                    ).write.text,
                    f"{path}/summary",
                ),
            )

        self.commits.add("replace", write_dashboard, tag)

    def exists(self) -> bool:
        """Return whether a dashboard has been written."""
        return bool(self.commits.live())

    def stations(self, device_id: str | None = None) -> DataFrame:
        """Return ``device_id``, ``modified_at`` and the JSON ``body`` per station, optionally for a single device."""
        return read_documents(
            self.spark, f"{self.commits.newest().path}/stations", device_id
        )

    def summary(self) -> DataFrame:
        """Return a single row whose ``body`` contains the totals, run time and format version."""
        return self.spark.read.text(f"{self.commits.newest().path}/summary").toDF(
            "body"
        )
