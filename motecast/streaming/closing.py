"""Determine when a day is closed. A day closes once the stream's event time is a full day past its end."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.sinks.batch_folders import BatchFolderTable

GRACE_DAYS = 1


def as_date(day: str) -> date:
    """Parse a day partition value, clamping it to Python's date range, which is narrower than Spark's."""
    if day.startswith("+"):
        return date.max
    return date.fromisoformat(max(day, date.min.isoformat()))


def _get_first_open_day(latest_day: date) -> date:
    return latest_day - min(timedelta(days=GRACE_DAYS), latest_day - date.min)


class DayPartitionedTable(BatchFolderTable):
    """A streaming table keyed by device and day. The batch that closes a day compacts it into one directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, DEVICE_DAY_KEYS, "day")

    def first_open_day(self, before: int) -> date:
        """Return the earliest open day, based on the days written by batches with an ID below ``before``.

        A batch's own writes never affect the result, so it is stable on replay.
        """
        days_desc = sorted(self.partitions(), key=as_date, reverse=True)
        return _get_first_open_day(
            next(
                (as_date(day) for day in days_desc if self.knew([day], before)),
                date.min,
            )
        )

    def knew(self, days: Iterable[str], before: int) -> bool:
        """Return whether each of ``days`` was written by a batch with an ID below ``before``."""
        return all(
            any(folder.first < before for folder in self.live_folders(day))
            for day in days
        )

    def between(self, start: date, end: date) -> list[str]:
        """Return the day partitions from ``start`` (inclusive) to ``end`` (exclusive)."""
        return [day for day in self.partitions() if start <= as_date(day) < end]

    def finished_by(self, updated_days: Sequence[str], batch_id: int) -> list[str]:
        return self.between(
            self.first_open_day(batch_id),
            _get_first_open_day(max(map(as_date, updated_days), default=date.min)),
        )
