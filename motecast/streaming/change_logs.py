"""Streaming jobs that emit change logs, so consumers don't have to diff two versions of a fleet-wide table.

Each batch compares the rows it has just written with their previous versions and logs the relevant
differences. Both are looked up by the batch's own device-days, so cost scales with the size of the
change. A replayed batch overwrites its earlier events, so each event is logged exactly once.
"""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from motecast.functions.limits import Limits
from motecast.jobs.store import Store
from motecast.operators.changes import (
    DEFAULT_ALERT_RULES,
    AlertRule,
    detect_alert_events,
    detect_revisions,
    join_before_after,
)
from motecast.operators.frames import with_columns
from motecast.session import cached
from motecast.sinks.batch_folders import BatchFolderTable
from motecast.streaming.aggregates import DailyAggregate, DailyAverages, QualityCounters
from motecast.streaming.closing import as_date


class ChangeLog(DailyAggregate):
    """A daily aggregate whose result is an event log. Each event records the ``batch_no`` that produced it."""

    event_fields: str

    @abstractmethod
    def events(self, changes_df: DataFrame) -> DataFrame:
        """Derive events from a batch's changed rows, as returned by ``join_before_after``."""

    def watched(self, updated_days: list[str], batch_id: int) -> list[str]:
        """Return the updated days whose changes should be logged. Defaults to all of them."""
        return updated_days

    @cached_property
    def log(self) -> BatchFolderTable:
        """The event log table, with one directory per batch that produced events."""
        schema = f"batch_no bigint, device_id string, day date, {self.event_fields}"
        return BatchFolderTable(self.store.spark, f"{self.folder}/log", schema)

    def after_batch(self, updated_days: list[str], batch_id: int) -> None:
        if watched_days := self.watched(updated_days, batch_id):
            with cached(
                self.days.changes(watched_days, after=batch_id - 1)
            ) as written_df:
                changes_df = join_before_after(
                    self.days.matching(written_df, before=batch_id), written_df
                )
                self.log.append(
                    with_columns(self.events(changes_df), batch_no=f"{batch_id}L"),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.log.latest()

    def since(self, batch_id: int) -> DataFrame:
        """Return the events after ``batch_id``, the last batch a consumer has seen, without scanning earlier ones."""
        return self.log.changes(self.log.partitions(), after=batch_id)


class DailyRevisions(ChangeLog, DailyAverages):
    """Logs changes to a daily mean after its day has closed, when consumers may have treated it as final."""

    name = "daily_revisions"
    event_fields = "measure string, previous double, revised double, n_late bigint, sample_count bigint"

    def watched(self, updated_days: list[str], batch_id: int) -> list[str]:
        first_open_day = self.days.first_open_day(before=batch_id)
        return [day for day in updated_days if as_date(day) < first_open_day]

    def events(self, changes_df: DataFrame) -> DataFrame:
        return detect_revisions(changes_df)


class QualityAlerts(ChangeLog, QualityCounters):
    """Logs an event when a device-day's counters start or stop violating one of the ``rules``.

    Late readings raise and clear alerts for the day they belong to. New rules apply to a device-day
    on its next update, as if they had always been in effect.
    """

    name = "quality_alerts"
    event_fields = "alert string, event string, n_flagged bigint, n_readings bigint"

    def __init__(
        self,
        store: Store,
        limits: Limits,
        rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    ):
        if not rules:
            raise ValueError("there must be at least one rule")
        super().__init__(store, limits)
        self.rules = rules

    def events(self, changes_df: DataFrame) -> DataFrame:
        return detect_alert_events(changes_df, self.rules)
