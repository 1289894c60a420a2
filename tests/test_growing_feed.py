"""Tests for incremental ingestion: each feed file is loaded once, and a run scans only the day partitions it needs."""

from datetime import timedelta
from pathlib import Path

import pytest

from motecast import cli, filesystem
from motecast.jobs.ingest import get_feed_file_status
from motecast.jobs.store import Store
from motecast.plans import daily, feed, history
from motecast.plans.inputs import FleetInputs
from tests.builders import RUN_DAY, RUN_TIME, add_parquet_file, item, write_input_tables
from tests.comparison import assert_same_rows
from tests.scans import corrupt_files
from tests.stops import stopped_while_writing


@pytest.mark.parametrize("after_commit", [False, True])
def test_next_job_completes_interrupted_load_exactly_once(
    spark, tmp_path, store, after_commit
):
    initial_items = [
        item("n", RUN_TIME, pm25=1),
        item("n", None),
        item("n", RUN_TIME, pm25="?"),
    ]
    data_dir = write_input_tables(
        tmp_path / "fleet", devices=[{"device_id": "n"}], raw_readings=initial_items
    )
    with stopped_while_writing("items", after_commit):
        daily.daily_update_job(spark, str(data_dir), output=store.root)
    add_parquet_file(data_dir, "raw_readings", initial_items[:1])
    assert feed.readings_ingest(spark, str(data_dir), output=store.root).count() == 2
    assert_same_rows(
        store.items.read().select("outcome"),
        [("valid",), ("valid",), ("no_time",), ("bad_number",)],
    )


def test_reports_and_dry_runs_scan_only_last_week_and_pending_files(spark, tmp_path):
    ingested_items = [
        item("n", RUN_TIME - timedelta(days=days_ago), pm25=1) for days_ago in (0, 30)
    ]
    data_dir = str(
        write_input_tables(
            tmp_path, devices=[{"device_id": "n"}], raw_readings=ingested_items
        )
    )
    feed.readings_ingest(spark, data_dir, output=data_dir)
    corrupt_files(
        *tmp_path.glob("raw_readings.parquet/*"),
        *tmp_path.glob("items/*/day=2024-02-*/*/*.parquet"),
    )
    add_parquet_file(
        tmp_path,
        "raw_readings",
        [item("n", RUN_TIME, pm25=3), item("n", RUN_TIME, pm25="?")],
    )
    files_before = set(tmp_path.rglob("*"))

    assert_same_rows(
        daily.day_scan_with_fallback(spark, data_dir), [("n", RUN_DAY, "run_day", 3)]
    )
    assert_same_rows(
        daily.daily_update_report(spark, data_dir).select("n_items", "n_valid"),
        [(3, 2)],
    )
    assert_same_rows(
        daily.daily_update_job(spark, data_dir).select("pm25", "sample_count"),
        [(2.0, 2)],
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_history_upsert_includes_readings_from_expired_files(spark, tmp_path, store):
    data_dir = write_input_tables(
        tmp_path / "fleet",
        devices=[{"device_id": "n"}],
        raw_readings=[item("n", RUN_TIME, pm25=1)],
    )
    daily.daily_update_job(spark, str(data_dir), output=store.root)
    add_parquet_file(data_dir, "raw_readings", [item("n", RUN_TIME, pm25=5)]).with_name(
        "part-0.parquet"
    ).unlink()
    history.history_upsert(spark, str(data_dir), output=store.root)
    assert_same_rows(store.history.read().select("pm25", "sample_count"), [(3.0, 2)])


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("table", ["_files", "items"])
def test_after_crash_file_counts_once_and_is_loaded_only_if_items_committed(
    spark, tmp_path, table, after_commit
):
    data_dir = str(write_input_tables(tmp_path, raw_readings=[item("n", RUN_TIME)]))

    def get_ingest_state() -> tuple:
        inputs = FleetInputs(spark, data_dir)
        status_df = get_feed_file_status(inputs.feed, Store(spark, data_dir))
        return inputs.readings.count(), [row.status for row in status_df.collect()]

    with stopped_while_writing(table, after_commit):
        feed.readings_ingest(spark, data_dir, output=data_dir)
    assert get_ingest_state() == (
        1,
        ["loaded" if table == "items" and after_commit else "waiting"],
    )
    feed.readings_ingest(spark, data_dir, output=data_dir)
    assert get_ingest_state() == (1, ["loaded"])


def test_file_status_handles_special_characters_in_names(spark, tmp_path, store):
    def write_feed_file(name: str, n_items: int = 1) -> Path:
        file = add_parquet_file(
            tmp_path, "raw_readings", [item("n", RUN_TIME)] * n_items
        )
        return file.replace(file.with_name(name))

    names = {
        "loaded": "100% [a-z]{1,2} é",
        "expired": "old",
        "changed": "*",
        "waiting": "new?",
    }
    files = {
        status: write_feed_file(names[status])
        for status in ("loaded", "expired", "changed")
    }
    assert feed.readings_ingest(spark, str(tmp_path), output=store.root).count() == 3
    store.compact([])
    files["expired"].unlink()
    write_feed_file(names["changed"], 50)
    write_feed_file(names["waiting"])

    cli.main(
        [
            "feed_files",
            "--data",
            str(tmp_path),
            "--output",
            store.root,
            "--save",
            str(tmp_path / "listed"),
        ]
    )
    status_df = spark.read.parquet(str(tmp_path / "listed")).selectExpr(
        "status", "substring_index(path, '/', -1)"
    )
    assert (
        dict(status_df.collect()) == names
        and FleetInputs(spark, str(tmp_path), store.root).readings.count() == 4
    )


def test_filesystem_calls_for_recent_days_stay_constant_as_commits_grow(
    spark, store, monkeypatch
):
    table = store.table("dated", "n int, day date", partition_by=["day"])
    calls = []

    def append_days(*days_ago: int) -> None:
        table.append(
            spark.sql(
                f"SELECT 1 AS n, date_sub(DATE'{RUN_DAY}', col) AS day FROM explode(array{days_ago})"
            )
        )

    def locate_spy(session, path, locate=filesystem._locate):
        calls.append(path)
        return locate(session, path)

    def count_rows_and_calls() -> tuple[int, int]:
        calls.clear()
        return table.read(since=RUN_DAY - timedelta(days=1)).count(), len(calls)

    monkeypatch.setattr(filesystem, "_locate", locate_spy)
    append_days(0, 1)
    append_days(1, 400)
    baseline = count_rows_and_calls()
    for days_ago in range(2, 12):
        append_days(days_ago, 400)
    assert (
        count_rows_and_calls() == baseline
        and baseline[0] == 3
        and table.read().count() == 24
    )
