"""Test different jobs running sequentially against a shared output directory."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from motecast import cli
from motecast.plans import daily, feed, history, publishing, streams
from tests.builders import (
    RUN_DAY,
    RUN_TIME,
    add_parquet_file,
    to_history_lines,
    make_daily_rows,
    item,
    write_input_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    get_reference_sql,
)


def test_update_backfill_stream_and_upsert_share_history_table(spark, tmp_path, store):
    first_day = to_history_lines(
        make_daily_rows("n", RUN_DAY.replace(day=1), pm25=[1.0])
    )
    folder = write_input_tables(
        tmp_path / "fleet", devices=[{"device_id": "n"}], daily_history=first_day
    )

    def run_plan(plan, new_readings: dict[int, int], **options) -> dict:
        add_parquet_file(
            folder,
            "raw_readings",
            [
                item("n", RUN_TIME.replace(day=day), pm25=x)
                for day, x in new_readings.items()
            ],
        )
        df = plan(spark, str(folder), output=store.root, **options)
        assert_same_rows(df.drop("origin"), store.history.read())
        return {row.day.day: (row.pm25, row.origin) for row in df.collect()}

    def with_origin(origin: str, values: dict[int, int]) -> dict:
        return {day: (x, origin) for day, x in values.items()}

    result = run_plan(
        daily.daily_update_job, {1: 9, 2: 2}, run_time=RUN_TIME.replace(day=2)
    )
    assert result == {1: (1, "stored"), 2: (2, "added")}
    result = run_plan(
        daily.daily_update_job, {2: 4, 3: 3, 4: 4}, run_time=RUN_TIME.replace(day=4)
    )
    assert result == with_origin("stored", {1: 1, 2: 2}) | {4: (4, "added")}
    assert run_plan(history.history_backfill, {}) == with_origin(
        "stored", {1: 1, 2: 2, 4: 4}
    ) | {3: (3, "added")}

    # The stream updates days it wrote itself, but never overwrites days written by the batch jobs.
    unchanged = with_origin("stored", {1: 1, 2: 2, 3: 3, 4: 4})
    assert run_plan(streams.stream_history_append, {3: 7, 5: 5, 7: 7}) == unchanged | {
        5: (5, "added")
    }
    cli.main(["compact_tables", "--data", str(folder), "--output", store.root])
    assert len(store.history.table.commits.live()) == 1
    assert run_plan(streams.stream_history_append, {5: 7}) == unchanged | {
        5: (6, "added")
    }

    repaired = {1: 9, 2: 3, 3: 5, 4: 4, 5: 6}
    assert run_plan(history.history_upsert, {}) == with_origin("replaced", repaired) | {
        7: (7, "added")
    }
    for plan in (
        daily.daily_update_job,
        history.history_backfill,
        streams.stream_history_append,
    ):
        assert run_plan(plan, {5: 0}) == with_origin("stored", repaired | {7: 7})


def test_daily_update_continues_from_rebuilt_table(spark, awkward, store):
    for _ in range(2):
        rebuilt = history.history_rebuild_job(spark, str(awkward), output=store.root)
    updated = daily.daily_update_job(spark, str(awkward), output=store.root)
    assert_same_rows(
        *[days.select("device_id", "day", "pm25") for days in (updated, rebuilt)]
    )


def test_batch_and_stream_each_ingest_lines_exactly_once(spark, awkward, store):
    for plan in (feed.export_ingest, streams.stream_export_ingest) * 2:
        assert_matches_sql(
            plan(spark, str(awkward), output=store.root).toArrow(),
            get_reference_sql(plan.__name__),
            awkward,
        )


def test_delivery_ingest_is_incremental_and_idempotent(spark, tmp_path, store):
    initial_path = add_parquet_file(
        tmp_path, "raw_readings", [item("loaded", RUN_TIME)]
    )
    delivery_path = add_parquet_file(
        tmp_path / "monday", "raw_readings", [item("delivered", RUN_TIME)]
    )
    for delivery in ("", str(delivery_path), f"file:{delivery_path}"):
        readings = feed.readings_ingest(
            spark, str(tmp_path), output=store.root, delivery=delivery
        )
    assert_same_rows(readings.select("device_id"), [("loaded",), ("delivered",)])
    with pytest.raises(ValueError, match="outside"):
        feed.readings_ingest(
            spark, str(tmp_path), output=store.root, delivery=str(initial_path)
        )


def test_republished_forecast_is_scored_once_and_keeps_original_timestamp(
    spark, tmp_path
):
    days = to_history_lines(make_daily_rows("n", RUN_DAY, pm25=[5.0, 7.0]))
    data_dir = str(
        write_input_tables(
            tmp_path, devices=[{"device_id": "n"}], daily_history=days[:1]
        )
    )
    for _ in range(2):
        publishing.forecast_publish_job(spark, data_dir, output=data_dir)
    add_parquet_file(tmp_path, "daily_history", days[1:])
    for day_offset in (1, 2):
        publishing.forecast_republish_job(
            spark,
            data_dir,
            output=data_dir,
            run_time=RUN_TIME + timedelta(days=day_offset),
        )
    for file in Path(data_dir, "published").rglob("*.csv"):
        os.utime(file, (0, 0))
    assert rows_of(
        publishing.published_forecast_accuracy(spark, data_dir).select(
            "n_pairs", "bias"
        )
    ) == [(1, -2.0)]
    assert_same_rows(
        publishing.published_forecast_long(spark, data_dir).select("written_at"),
        [(RUN_TIME,)] * 28,
    )
