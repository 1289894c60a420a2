"""Test streaming jobs across multiple micro-batches with out-of-order input, crashes and restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest

from motecast.functions.limits import STANDARD_LIMITS
from motecast.jobs.store import Store
from motecast.plans import daily, streams
from motecast.sources.tables import stream_table
from motecast.streaming.aggregates import DailyAverages, ForecastRefresh, HistoryAppend
from motecast.streaming.readings import (
    DistinctReadings,
    LateReadingSplit,
    ReportingSessions,
)
from tests.awkward_fleet import build_edge_case_tables
from tests.builders import (
    RUN_DAY,
    RUN_TIME,
    add_parquet_file,
    make_daily_rows,
    days_of,
    make_devices_df,
    item,
    write_input_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.stops import crash_after_each_write

# Minimum number of writes per micro-batch for each plan. Export ingest has 0 because it uses Spark's built-in sink.
EXPECTED_WRITES = {
    streams.stream_daily_averages: 1,
    streams.stream_history_append: 3,
    streams.stream_quality_counters: 1,
    streams.stream_export_ingest: 0,
    streams.stream_distinct_readings: 1,
    streams.stream_device_status: 1,
    streams.stream_reporting_sessions: 1,
    streams.stream_forecast_refresh: 3,
}


def remove_last_checkpoint_commit(store: Store) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and Spark's commit."""
    (commits_dir,) = Path(store.root).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink()


@pytest.mark.parametrize("plan", EXPECTED_WRITES, ids=lambda plan: plan.__name__)
def test_result_is_independent_of_order_batching_and_crashes(
    spark, tmp_path, store, plan
):
    tables = build_edge_case_tables()
    source = "raw_readings" if EXPECTED_WRITES[plan] else "export_lines"
    rows = random.Random(5).sample(tables[source], len(tables[source]))
    input_dir = write_input_tables(tmp_path / "fleet", **tables | {source: []})
    for batch_rows in (rows[0::3], rows[1::3]):
        add_parquet_file(input_dir, source, batch_rows)
        assert (
            crash_after_each_write(
                lambda: plan(spark, str(input_dir), output=store.root)
            )
            >= EXPECTED_WRITES[plan]
        )
        if not EXPECTED_WRITES[plan]:
            remove_last_checkpoint_commit(store)

    add_parquet_file(input_dir, source, rows[2::3])
    assert_matches_sql(
        plan(spark, str(input_dir), output=store.root).toArrow(),
        get_reference_sql(plan.__name__),
        input_dir,
    )


def test_deduplicates_after_partially_written_batch(spark, tmp_path, store):
    class FailingDistinctReadings(DistinctReadings):
        def write_batch(self, batch, tag):
            super().write_batch(batch.where("pm10 < 20"), tag)
            raise OSError("made-up stop")

    rows = build_edge_case_tables()["raw_readings"]
    input_dir = write_input_tables(tmp_path / "fleet", raw_readings=rows[::3])
    streams.stream_distinct_readings(spark, str(input_dir), output=store.root)
    add_parquet_file(input_dir, "raw_readings", rows)
    with pytest.raises(Exception, match="made-up stop"):
        FailingDistinctReadings(store).catch_up(
            stream_table(spark, str(input_dir), "raw_readings")
        )
    add_parquet_file(
        input_dir,
        "raw_readings",
        [item("unregistered", " 2024-03-06 09:00:00", pm25="-0.0e0"), *rows[::2]],
    )
    result_df = streams.stream_distinct_readings(
        spark, str(input_dir), output=store.root
    )
    assert_matches_sql(
        result_df.toArrow(), get_reference_sql("stream_distinct_readings"), input_dir
    )


@pytest.mark.parametrize(
    "first", [[], [item("n", "not a time")]], ids=["empty", "rejected"]
)
def test_distinct_readings_handles_first_batch_without_valid_readings(
    spark, tmp_path, store, first
):
    add_parquet_file(tmp_path, "raw_readings", first)
    assert streams.stream_distinct_readings(
        spark, str(tmp_path), output=store.root
    ).isEmpty()
    add_parquet_file(tmp_path, "raw_readings", [item("n", RUN_TIME)] * 2)
    assert (
        streams.stream_distinct_readings(
            spark, str(tmp_path), output=store.root
        ).count()
        == 1
    )


def test_daily_averages_include_late_readings(spark, tmp_path, store):
    def run_stream():
        return streams.stream_daily_averages(spark, str(tmp_path), output=store.root)

    late_rows = [item("n", RUN_TIME - timedelta(days=days)) for days in (3, 2)]
    add_parquet_file(tmp_path, "raw_readings", [*late_rows, item("n", RUN_TIME)])
    run_stream()
    os.utime(add_parquet_file(tmp_path, "raw_readings", late_rows), (0, 0))
    assert [row.sample_count for row in run_stream().orderBy("day").collect()] == [
        2,
        2,
        1,
    ]


def test_history_appends_closed_days_and_applies_late_corrections(
    spark, tmp_path, store
):
    input_dir = write_input_tables(tmp_path / "fleet")

    def run_batch(*rows):
        add_parquet_file(input_dir, "raw_readings", list(rows))
        return streams.stream_history_append(
            spark, str(input_dir), output=store.root
        ).select("device_id", "pm25")

    assert run_batch(
        item("n", "2024-03-01", pm25=1), item("clock", "2024-03-02T23:59:59.999999")
    ).isEmpty()
    assert_same_rows(run_batch(item("clock", "2024-03-03T00:00:00")), [("n", 1.0)])
    assert_same_rows(run_batch(item("n", "2024-03-01", pm25=3)), [("n", 2.0)])


def test_running_stream_exposes_corrections_immediately_and_commits_when_next_day_closes(
    spark, tmp_path, store
):
    job = HistoryAppend(store)

    def run_batch(*rows):
        add_parquet_file(tmp_path, "raw_readings", list(rows))
        job.start(stream_table(spark, str(tmp_path), "raw_readings")).awaitTermination()
        result_and_history = job.result(), store.history.read()
        return [
            dict(df.where("device_id != 'clock'").select("device_id", "pm25").collect())
            for df in result_and_history
        ]

    assert (
        run_batch(item("n", "2024-03-01", pm25=1), item("clock", "2024-03-03"))
        == [{"n": 1}] * 2
    )
    late_rows = item("n", "2024-03-01", pm25=3), item("m", "2024-03-01", pm25=5)
    assert run_batch(*late_rows) == [{"n": 2, "m": 5}, {"n": 1}]
    assert run_batch(item("clock", "2024-03-04")) == [{"n": 2, "m": 5}] * 2
    assert len(store.history.table.commits.complete()) == 2


def test_stream_handles_min_and_max_dates(spark, tmp_path, store):
    for _ in range(2):
        timestamps = "0001-01-01T00:00:00+05:00", RUN_TIME, "9999-12-31T23:00:00-05:00"
        add_parquet_file(
            tmp_path, "raw_readings", [item("n", timestamp) for timestamp in timestamps]
        )
    stream_result_df = DailyAverages(store).catch_up(
        stream_table(spark, str(tmp_path), "raw_readings", files_per_batch=1)
    )
    batch_result_df = daily.daily_averages(spark, str(tmp_path))
    assert_same_rows(
        *[
            df.selectExpr("string(day)", "sample_count")
            for df in (stream_result_df, batch_result_df)
        ]
    )


def test_late_readings_go_to_side_table_without_updating_closed_days(
    spark, tmp_path, store
):
    job = LateReadingSplit(store)
    closed_day_ts = RUN_TIME - timedelta(days=2)
    open_day_ts = RUN_TIME - timedelta(days=1)

    def run_batch(*rows):
        add_parquet_file(tmp_path, "raw_readings", list(rows))
        assert (
            crash_after_each_write(
                lambda: job.catch_up(stream_table(spark, str(tmp_path), "raw_readings"))
            )
            == 2
        )
        return job.result()

    run_batch(
        item("n", closed_day_ts, pm25=1),
        item("n", open_day_ts, pm25=2),
        item("clock", RUN_TIME, pm25=4),
    )
    run_batch(
        item("n", closed_day_ts, pm25=8),
        item("n", open_day_ts, pm25=16),
        item("clock", "2024-03-09", pm25=32),
    )
    expected = [
        ("n", closed_day_ts.date(), 2, 9.0, 1, 1.0, 1, 8.0),
        ("n", open_day_ts.date(), 3, 82.0, 2, 18.0, 1, 64.0),
        ("clock", RUN_DAY, 1, 4.0, 1, 4.0, 0, 0.0),
        ("clock", RUN_DAY + timedelta(days=3), 1, 32.0, 1, 32.0, 0, 0.0),
    ]
    assert_same_rows(
        run_batch(item("n", open_day_ts, pm25=64), item("n", closed_day_ts, pm25="?")),
        expected,
    )
    on_time_df = job.counted.latest().where("device_id = 'n'")
    assert_same_rows(on_time_df.select("pm25", "sample_count"), [(1.0, 1), (9.0, 2)])


def test_late_reading_merges_sessions_with_gap_of_exactly_five_minutes(
    spark, tmp_path, store
):
    def timestamp_at(seconds: float):
        return RUN_TIME + timedelta(hours=12, seconds=seconds - 400)

    for offsets in ([0, 600, 900.000001], [300]):
        add_parquet_file(
            tmp_path,
            "raw_readings",
            [item("n", timestamp_at(offset), pm25=int(offset)) for offset in offsets],
        )
    sessions_df = ReportingSessions(store).catch_up(
        stream_table(spark, str(tmp_path), "raw_readings", files_per_batch=1)
    )
    assert_same_rows(
        sessions_df,
        [
            ("n", timestamp_at(0), timestamp_at(600), 3, 300.0),
            ("n", timestamp_at(900.000001), timestamp_at(900.000001), 1, 900.0),
        ],
    )


def test_running_forecast_refresh_rewrites_only_devices_in_batch(
    spark, tmp_path, store
):
    job = ForecastRefresh(
        store,
        days_of(make_daily_rows("a", pm25=[1.0]), make_daily_rows("mute", pm25=[1.0])),
        STANDARD_LIMITS,
    )
    add_parquet_file(
        tmp_path,
        "raw_readings",
        [item("a", RUN_TIME, pm25=1), item("b", RUN_TIME, pm25=1)],
    )
    job.catch_up(stream_table(spark, str(tmp_path), "raw_readings"))
    add_parquet_file(tmp_path, "raw_readings", [item("b", RUN_TIME, pm25=5)])
    query = job.start(
        stream_table(spark, str(tmp_path), "raw_readings"), every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rewritten_df = spark.read.parquet(f"{job.forecasts.path}/batches=1-1")
    assert {row.device_id for row in rewritten_df.collect()} == {"b"}
    current_df = (
        job.result().where("gas = 'pm25'").select("device_id", "n_days", "forecast")
    )
    assert_same_rows(current_df, [("a", 2, [1.0] * 4), ("b", 1, [(1 + 5) / 2] * 4)])
