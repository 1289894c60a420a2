"""Incremental aggregates of the readings stream, and the tables derived from them.

Each micro-batch is aggregated to sums per device and day. These are merged with the stored sums for
the same device-days, and only those rows are written. Other devices and days add no cost to the batch.
"""

from abc import abstractmethod
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from motecast import filesystem, schemas
from motecast.forecasting.trend import TREND_ROWS, forecast_trend
from motecast.functions.limits import Limits
from motecast.functions.literals import as_utc, text_literal, timestamp_literal
from motecast.jobs.store import Store
from motecast.measures import GASES
from motecast.operators.daily import (
    DAILY_VALUE_COLUMNS,
    DEVICE_DAY_KEYS,
    LOOKBACK_DAYS,
    sum_by_device_day,
    compute_daily_sums,
    merge_daily_sums,
)
from motecast.operators.frames import aggregate, unpivot_by_gas, with_columns
from motecast.operators.history import unstored_days
from motecast.operators.particles import quality_counters
from motecast.session import cached
from motecast.streaming.base import MergingJob
from motecast.streaming.closing import as_date


class DailyAggregate(MergingJob):
    """Maintains a table with one row per device and day, including open days. Late readings are never dropped."""

    schema: str

    def __init__(self, store: Store):
        super().__init__(store)
        self.days = self.day_table("days", self.schema)

    @abstractmethod
    def summarise(self, readings_df: DataFrame) -> DataFrame:
        """Aggregate readings into counts and sums by ``device_id`` and ``day``."""

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per device-day."""
        return sum_by_device_day(partials_df)

    def after_batch(self, updated_days: list[str], batch_id: int) -> None:
        """Hook called after a batch has written to ``updated_days``. No-op by default."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.summarise(batch_df)) as partials_df:
            updated_days = self.days.upsert(partials_df, batch_id, self.combine)
        self.after_batch(updated_days, batch_id)

    def result(self) -> DataFrame:
        return self.days.latest()


class DailyAverages(DailyAggregate):
    """Maintains daily averages per device, along with the unrounded sums needed to merge later readings."""

    name = "daily_averages"
    schema = schemas.DAILY_WITH_SUMS_SCHEMA

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        return compute_daily_sums(readings_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_daily_sums(partials_df)

    def result(self) -> DataFrame:
        return self.days.latest().selectExpr(*DEVICE_DAY_KEYS, *DAILY_VALUE_COLUMNS)


class QualityCounters(DailyAggregate):
    """Maintains daily counts of very high, inconsistent and out-of-range readings."""

    name = "quality_counters"
    schema = (
        "device_id string, day date, n_readings bigint, pm25_over_150 bigint, pm25_over_200 bigint, "
        "pm10_over_200 bigint, pm25_above_pm10 bigint, n_out_of_range bigint"
    )

    def __init__(self, store: Store, limits: Limits):
        super().__init__(store)
        self.limits = limits

    def summarise(self, readings_df: DataFrame) -> DataFrame:
        return quality_counters(readings_df, self.limits)


class HistoryAppend(DailyAverages):
    """Adds closed days to the history table and corrects them when late readings arrive.

    Corrections are buffered in the job's own table and flushed in one commit when the stream reaches
    a new day, together with the day that just closed. A running stream therefore commits once a day,
    and ``catch_up`` at most once more on completion. ``result`` includes rows not yet flushed.

    The job corrects only its own rows. Rows written by another job, earlier or later, are never changed.
    """

    name = "history_append"

    def after_batch(self, updated_days: list[str], batch_id: int) -> None:
        if not self.days.knew(updated_days, before=batch_id):
            self._settle(batch_id)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        self.start(stream_df).awaitTermination()
        self._settle(self.days.last_batch())
        return self.result()

    def result(self) -> DataFrame:
        history_df = self.store.history.with_writers()
        if (pending_df := self._unsettled(self.days.last_batch())) is not None:
            history_df = unstored_days(history_df, pending_df).unionByName(
                with_columns(pending_df, writer=text_literal(self.name))
            )
        return with_columns(
            history_df, origin=f"IF(writer = '{self.name}', 'added', 'stored')"
        ).drop("writer")

    def _settle(self, batch_id: int) -> None:
        """Flush pending rows up to ``batch_id``. After a crash before the marker write, the next flush repeats them."""
        if (pending_df := self._unsettled(batch_id)) is not None:
            self.store.history.upsert(pending_df, self.name)
            filesystem.touch(self.store.spark, f"{self.folder}/settled/{batch_id}")

    def _unsettled(self, batch_id: int) -> DataFrame | None:
        """Return the days closed since the last flush plus corrections to earlier days, or None if there are none."""
        flushed_batch_id = max(
            map(int, filesystem.list_names(self.store.spark, f"{self.folder}/settled")),
            default=-1,
        )
        prev_open_day, open_day = (
            self.days.first_open_day(before=last_id + 1)
            for last_id in (flushed_batch_id, batch_id)
        )
        corrected_days = [
            day
            for day in self.days.between(date.min, prev_open_day)
            if self.days.last_batch([day]) > flushed_batch_id
        ]
        closed_days = self.days.between(prev_open_day, open_day)
        if not (pending_days := corrected_days + closed_days):
            return None
        pending_df = self.days.latest(closed_days).unionByName(
            self.days.changes(corrected_days, after=flushed_batch_id)
        )
        other_writers_df = self.store.history.with_writers(
            since=min(map(as_date, pending_days))
        ).where(f"writer != '{self.name}'")
        return unstored_days(
            pending_df.selectExpr(*DEVICE_DAY_KEYS, *DAILY_VALUE_COLUMNS),
            other_writers_df,
        )


def _build_forecast_state(daily_df: DataFrame) -> DataFrame:
    """Build each device's trend forecast state: all of its ``days`` and the most ``recent`` gas values."""
    newest_first_expr = (
        f"sort_array(collect_list(struct(day, {', '.join(GASES)})), false)"
    )
    recent_expr = f"slice({newest_first_expr}, 1, {TREND_ROWS}) AS recent"
    return aggregate(daily_df, ["device_id"], "collect_list(day) AS days", recent_expr)


class ForecastRefresh(DailyAverages):
    """Refreshes the trend forecasts of the devices in each batch. Streamed days override those in ``history_df``.

    The history is read only once, by the first batch.
    """

    name = "forecast_refresh"

    def __init__(self, store: Store, history_df: DataFrame, limits: Limits):
        super().__init__(store)
        self.stored = history_df
        self.limits = limits
        recent_ddl = f"recent array<struct<day date, {', '.join(f'{gas} double' for gas in GASES)}>>"
        self.calendars = self.device_table(
            "calendars", f"device_id string, days array<date>, {recent_ddl}"
        )
        self.forecasts = self.device_table("forecasts", schemas.FORECASTS_SCHEMA)

    def after_batch(self, updated_days: list[str], batch_id: int) -> None:
        if batch_id == 0:
            self.calendars.append(_build_forecast_state(self.stored), -1)
        with cached(
            _build_forecast_state(self.days.changes(updated_days, after=batch_id - 1))
        ) as updates_df:
            with cached(self._merged(updates_df, batch_id)) as state_df:
                self.calendars.upsert(state_df, batch_id)
                self.forecasts.upsert(self._forecast(state_df), batch_id)

    def _merged(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        previous_df = self.calendars.matching(updates_df, before=batch_id)
        joined_df = updates_df.join(
            previous_df.selectExpr("device_id", "struct(days, recent) AS earlier"),
            "device_id",
            "left",
        )
        unchanged_expr = "filter(coalesce(earlier.recent, array()), entry -> NOT array_contains(days, entry.day))"
        return with_columns(
            joined_df,
            days="sort_array(array_union(days, coalesce(earlier.days, array())))",
            recent=f"slice(sort_array(concat(recent, {unchanged_expr}), false), 1, {TREND_ROWS})",
        ).drop("earlier")

    def _forecast(self, state_df: DataFrame) -> DataFrame:
        series_df = unpivot_by_gas(
            with_columns(
                state_df,
                n_days="size(recent)",
                all_days="size(days)",
                last_day="array_max(days)",
            ),
            ["device_id", "n_days", "all_days", "last_day"],
            lambda gas: {
                "value": f"transform(reverse(recent.{gas}), x -> {self.limits.clip(gas, 'x')})"
            },
        )
        return with_columns(forecast_trend(series_df, self.limits), n_days="all_days")

    def result(self) -> DataFrame:
        return self.forecasts.latest()


class DeviceStatus(MergingJob):
    """Tracks each device's latest reading. The result shows which ``devices`` are inactive as of ``run_time``."""

    name = "device_status"
    output_mode = "update"

    def __init__(self, store: Store, devices: DataFrame, run_time: datetime):
        super().__init__(store)
        self.devices = devices
        self.run_time = as_utc(run_time)
        reading_ddl = "last_ts timestamp_ltz, pm25 double, temperature double"
        self.readings = self.device_table(
            "latest", f"device_id string, n_readings bigint, {reading_ddl}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_expr = "max(struct(ts AS last_ts, pm25, temperature)) AS latest"
        return aggregate(
            super().transform(stream_df),
            ["device_id"],
            "count(*) AS n_readings",
            latest_expr,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.selectExpr("device_id", "n_readings", "latest.*")
        ) as updates_df:
            self.readings.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        status_expr = f"""CASE
            WHEN last_ts IS NULL THEN 'never'
            WHEN last_ts >= {timestamp_literal(datetime.combine(self.run_time.date(), time.min))} THEN 'today'
            WHEN last_ts >= {timestamp_literal(self.run_time - timedelta(days=LOOKBACK_DAYS))} THEN 'recent'
            ELSE 'silent'
        END"""
        registered_df = self.devices.select("device_id").join(
            self.readings.latest(), "device_id", "left"
        )
        return with_columns(
            registered_df, n_readings="coalesce(n_readings, 0)", status=status_expr
        )
