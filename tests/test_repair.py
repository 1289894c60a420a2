"""Test that late-arriving readings are merged into the history table by reprocessing only the affected days."""

from datetime import timedelta
from pathlib import Path

import pytest

from motecast.plans import daily, feed
from motecast.plans.history import history_repair_job
from tests.builders import (
    RUN_DAY,
    RUN_TIME,
    add_parquet_file,
    to_history_lines,
    make_daily_rows,
    item,
    write_input_tables,
)
from tests.comparison import assert_same_rows
from tests.scans import corrupt_files
from tests.stops import stopped_while_writing


def repair(spark, folder, store):
    repairs = history_repair_job(spark, str(folder), output=store.root)
    return repairs.select(
        "device_id", "action", "new_readings", "stored_count", "sample_count", "pm25"
    )


def test_repair_updates_stored_day_without_reading_other_partitions(
    spark, tmp_path, store
):
    items = [
        item(name, RUN_TIME - timedelta(days=days_ago), pm25=1)
        for name in ("late", "calm")
        for days_ago in (0, 1, 60)
    ]
    folder = write_input_tables(
        tmp_path / "fleet", devices=[{"device_id": "late"}], raw_readings=items
    )
    daily.daily_update_job(spark, str(folder), output=store.root)
    assert dict(repair(spark, folder, store).groupBy("action").count().collect()) == {
        "kept": 1,
        "added": 5,
    }

    root = Path(store.root)
    other_day_files = [
        file
        for file in root.glob("items/*/day=*/*/*.parquet")
        if f"day={RUN_DAY}" not in file.parts
    ]
    corrupt_files(
        *folder.glob("raw_readings.parquet/*"),
        *other_day_files,
        *root.glob("history/*/month=2024-01-01/*/*.parquet"),
    )
    add_parquet_file(
        folder,
        "raw_readings",
        [item("late", RUN_TIME, pm25=5), item("calm", RUN_TIME, pm25="?")],
    )
    assert_same_rows(repair(spark, folder, store), [("late", "replaced", 1, 1, 2, 3.0)])
    assert_same_rows(
        store.history.read(RUN_DAY).select("device_id", "pm25"),
        [("late", 3.0), ("calm", 1.0)],
    )

    commits = store.history.table.commits.complete()
    assert (
        repair(spark, folder, store).isEmpty()
        and store.history.table.commits.complete() == commits
    )
    assert spark.read.parquet(commits[-1].path).count() == 1


def test_repair_keeps_stored_day_with_higher_sample_count(spark, tmp_path, store):
    stored = to_history_lines(make_daily_rows("n", RUN_DAY, pm25=[8.0]))
    folder = write_input_tables(
        tmp_path / "fleet",
        daily_history=stored,
        raw_readings=[item("n", RUN_TIME, pm25=99)],
    )
    assert_same_rows(repair(spark, folder, store), [("n", "kept", 1, 10, 1, 99.0)])
    assert_same_rows(store.history.read().select("pm25"), [(8.0,)])


@pytest.mark.parametrize("table", ["history_repairs", "history"])
def test_interrupted_repair_resumes_and_includes_new_readings(
    spark, tmp_path, store, table
):
    folder = write_input_tables(
        tmp_path / "fleet", raw_readings=[item("first", RUN_TIME, pm25=1)]
    )
    store.history.replace(store.history.read(), "test")
    with stopped_while_writing(table, after_commit=True):
        repair(spark, folder, store)
    add_parquet_file(folder, "raw_readings", [item("second", RUN_TIME, pm25=2)])
    feed.readings_ingest(spark, str(folder), output=store.root)
    repair(spark, folder, store)
    assert_same_rows(store.history.read(), daily.daily_averages(spark, str(folder)))
