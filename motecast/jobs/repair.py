"""Backfill late-arriving readings into the cumulative history table, reprocessing only the affected days.

The daily run never updates a stored day, so a day written in the morning stays incomplete. This job
takes the items loaded since its last run, recomputes their device-day averages from those days'
partitions, and upserts the device-days that gained readings. Older feed and history data is not scanned.
"""

from datetime import date

from pyspark.sql import DataFrame

from motecast import filesystem
from motecast.functions.literals import string_array_literal
from motecast.jobs.store import Store
from motecast.operators.daily import (
    DAILY_VALUE_COLUMNS,
    DEVICE_DAY_KEYS,
    daily_averages,
)
from motecast.operators.frames import aggregate
from motecast.operators.history import plan_day_repairs
from motecast.operators.readings import get_valid_readings
from motecast.session import cached


def _compute_repairs(affected_df: DataFrame, store: Store) -> DataFrame:
    days = sorted(
        day
        for (day,) in affected_df.selectExpr("CAST(day AS STRING)").distinct().collect()
    )
    # As strings, dates outside either end of Python's supported range sort before ``date.min``.
    first_day = min(days, default=str(date.max))
    since = date.fromisoformat(first_day) if first_day >= str(date.min) else None
    day_filter = (
        f"array_contains(CAST({string_array_literal(days)} AS array<date>), day)"
    )
    recomputed_df = daily_averages(
        get_valid_readings(store.items.read(since, day_filter))
    )
    return plan_day_repairs(
        recomputed_df.join(affected_df, DEVICE_DAY_KEYS),
        store.history.read(since).where(day_filter),
    )


def repair_affected_days(store: Store) -> DataFrame:
    """Repair the device-days with readings loaded since the last call, and return the ``plan_day_repairs`` result.

    The result is saved as the ``history_repairs`` report, with a ``new_readings`` count per day. The report
    is committed first and the progress marker written last, so the next call completes an interrupted one.
    """
    progress_dir = f"{store.items.commits.path}/_repaired"
    last_repaired_commit = max(
        map(int, filesystem.list_names(store.spark, progress_dir)), default=0
    )
    new_items_df, latest_commit = store.items.written_after(last_repaired_commit)
    with cached(
        aggregate(
            get_valid_readings(new_items_df),
            DEVICE_DAY_KEYS,
            "count(*) AS new_readings",
        )
    ) as affected_df:
        repairs_df = store.save_report(
            "history_repairs",
            _compute_repairs(affected_df, store),
            f"items-{last_repaired_commit}-{latest_commit}",
        )
    changed_df = repairs_df.where("action != 'kept'").select(
        *DEVICE_DAY_KEYS, *DAILY_VALUE_COLUMNS
    )
    if not changed_df.isEmpty():
        store.history.upsert(changed_df, "repair")
    if latest_commit > last_repaired_commit:
        filesystem.touch(store.spark, f"{progress_dir}/{latest_commit}")
    return repairs_df
