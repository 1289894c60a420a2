"""Streaming jobs that route or merge individual readings.

Their state grows with the input stream, so it is kept in their own tables instead of Spark's state
store. Each micro-batch reads only the day or hour partitions that it affects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from motecast import filesystem, schemas
from motecast.functions.literals import date_literal
from motecast.jobs.store import Store
from motecast.measures import MEASURES
from motecast.operators.daily import (
    DEVICE_DAY_KEYS,
    compute_daily_sums,
    merge_daily_sums,
)
from motecast.operators.dumps import summarize_dump_files, parse_dump_lines
from motecast.operators.frames import aggregate, with_columns
from motecast.operators.sessions import merge_sessions, build_partial_sessions
from motecast.session import cached
from motecast.sinks.batch_folders import BatchFolderTable
from motecast.sources.tables import create_empty_df
from motecast.streaming.base import MergingJob, StreamJob

# Number of a batch's most recent hour partitions that get a time range filter. Older ones are read in full.
_MAX_RANGE_FILTER_HOURS = 48


class DumpIngest(StreamJob):
    """Ingests dump lines as they arrive. Spark's file sink writes each line exactly once, to readings or quarantine."""

    name = "dump_ingest"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = (
            parse_dump_lines(stream)
            .writeStream.format("parquet")
            .partitionBy("outcome", "day")
        )
        return stream_writer.option("path", self.folder)

    def lines(self) -> DataFrame:
        """Return all lines ingested so far, partitioned by ``outcome`` and ``day``."""
        if not filesystem.exists(self.store.spark, self.folder):
            return create_empty_df(self.store.spark, schemas.DUMP_LINES_SCHEMA)
        return self.store.spark.read.schema(schemas.DUMP_LINES_SCHEMA).parquet(
            self.folder
        )

    def result(self) -> DataFrame:
        return summarize_dump_files(self.lines())


class DistinctReadings(MergingJob):
    """Deduplicates and appends readings, no matter how late a duplicate arrives.

    The table is partitioned by hour, and each batch reads only its own time range within each
    partition. The anti join against those rows also drops any that an interrupted attempt already wrote.
    The first batch, often a large backfill, creates the table and skips the anti join.
    """

    name = "distinct_readings"
    schema = f"{schemas.READINGS_SCHEMA}, micros bigint, hour bigint"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Also store the time as epoch microseconds, because Parquet can't skip row groups on Spark's default timestamps.
        deduped_df = with_columns(
            batch_df.distinct(),
            micros="unix_micros(ts)",
            hour="floor(unix_seconds(ts) / 3600)",
        )
        if not filesystem.exists(self.store.spark, self.folder):
            self._append(deduped_df)
            return
        with cached(deduped_df) as incoming_df:
            hour_ranges = sorted(
                aggregate(incoming_df, ["hour"], "min(micros)", "max(micros)").collect()
            )
            existing_df = self._read(
                *[f"{self.folder}/hour={hour}" for hour, _, _ in hour_ranges]
            )
            predicates = [
                f"micros >= {start} AND micros <= {end}"
                for _, start, end in hour_ranges[-_MAX_RANGE_FILTER_HOURS:]
            ]
            predicates += [
                f"micros <= {end}"
                for _, _, end in hour_ranges[:-_MAX_RANGE_FILTER_HOURS][-1:]
            ]
            self._append(
                incoming_df.join(
                    existing_df.where(" OR ".join(predicates) or "false"),
                    incoming_df.columns,
                    "left_anti",
                )
            )

    def result(self) -> DataFrame:
        return self._read(self.folder).select("device_id", "ts", *MEASURES)

    def _append(self, df: DataFrame) -> None:
        sorted_df = df.hint("rebalance", "hour").sortWithinPartitions("hour", "ts")
        sorted_df.write.parquet(self.folder, mode="append", partitionBy="hour")

    def _read(self, *paths: str) -> DataFrame:
        spark = self.store.spark
        if not (
            existing_paths := [path for path in paths if filesystem.exists(spark, path)]
        ):
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*existing_paths)
        )


class LateReadingSplit(MergingJob):
    """Averages readings until their day closes, and routes late arrivals to a side table."""

    name = "late_reading_split"

    def __init__(self, store: Store):
        super().__init__(store)
        self.counted = self.day_table("days", schemas.DAILY_WITH_SUMS_SCHEMA)
        self.late = BatchFolderTable(
            store.spark,
            f"{self.folder}/late_readings",
            schemas.READINGS_SCHEMA,
            partition="day",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = f"day < {date_literal(self.counted.first_open_day(before=batch_id))}"
        with cached(batch_df) as readings_df, cached(
            compute_daily_sums(readings_df.where(f"NOT {is_late}"))
        ) as on_time_df:
            self.late.append(readings_df.where(is_late), batch_id)
            self.counted.upsert(on_time_df, batch_id, merge_daily_sums)

    def result(self) -> DataFrame:
        on_time_df = self.counted.latest().selectExpr(
            *DEVICE_DAY_KEYS,
            "sample_count AS n",
            "pm25_sum AS pm25",
            "false AS is_late",
        )
        late_df = self.late.latest().selectExpr(
            *DEVICE_DAY_KEYS, "1L AS n", "pm25", "true AS is_late"
        )
        return aggregate(
            on_time_df.unionByName(late_df),
            DEVICE_DAY_KEYS,
            "sum(n) AS n_readings",
            "sum(pm25) AS pm25_sum",
            "sum(IF(is_late, 0, n)) AS n_counted",
            "sum(IF(is_late, 0, pm25)) AS pm25_counted_sum",
            "sum(IF(is_late, n, 0)) AS n_late",
            "sum(IF(is_late, pm25, 0)) AS pm25_late_sum",
        )


class ReportingSessions(MergingJob):
    """Sessionizes each device's readings into periods of continuous reporting. A late reading may merge two sessions.

    Sessions are stored split at midnight, so that a batch rewrites only its own device-days, and are merged on read.
    """

    name = "reporting_sessions"

    def __init__(self, store: Store):
        super().__init__(store)
        metrics_ddl = "first_ts timestamp_ltz, last_ts timestamp_ltz, n_readings bigint, pm25_sum double"
        self.sessions = self.day_table(
            "sessions", f"device_id string, day date, {metrics_ddl}"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(batch_df)) as partial_sessions_df:
            self.sessions.upsert(
                partial_sessions_df,
                batch_id,
                partial(merge_sessions, within=DEVICE_DAY_KEYS),
            )

    def result(self) -> DataFrame:
        sessions_df = merge_sessions(self.sessions.latest())
        return sessions_df.selectExpr(
            "* EXCEPT (pm25_sum)", "pm25_sum / n_readings AS mean_pm25"
        )
