"""The logs of revised means and of alerts: by hand, and against their SQL through stops and restarts."""

import random
from datetime import timedelta

import pytest

from motecast.functions.limits import STANDARD_LIMITS
from motecast.measures import MEASURES
from motecast.operators.changes import AlertRule
from motecast.plans import streams, streams_sql
from motecast.sources.tables import stream_table
from motecast.streaming.change_logs import QualityAlerts
from tests.awkward_fleet import build_edge_case_tables
from tests.builders import RUN_DAY, RUN_TIME, add_parquet_file, item, write_input_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import crash_after_each_write

CHANGE_LOG_SQL = {
    streams.stream_daily_revisions: streams_sql.REVISIONS_BY_BATCH,
    streams.stream_quality_alerts: streams_sql.ALERTS_BY_BATCH,
}


@pytest.mark.parametrize("plan", CHANGE_LOG_SQL, ids=lambda plan: plan.__name__)
def test_every_event_is_logged_once_however_often_the_stream_stops(
    spark, tmp_path, store, plan
):
    tables = build_edge_case_tables()
    rng = random.Random(5)
    # Devices whose shares of odd readings hover around the limits of the alerts.
    levels = rng.choices([5, 30, 250, -1], weights=[79, 15, 2, 4], k=900)
    wavering = [
        item(f"w{n % 9}", RUN_TIME - timedelta(days=n % 4), pm25=pm25, pm10=9)
        for n, pm25 in enumerate(levels)
    ]
    rows = tables["raw_readings"] + wavering
    rng.shuffle(rows)
    folder = write_input_tables(tmp_path / "fleet", **tables)
    feed = tmp_path / "inbox/raw_readings.parquet"

    def catch_up():
        return plan(spark, str(folder), output=store.root, feed=str(feed))

    for part in (rows[0::3], rows[1::3], rows[2::3]):
        add_parquet_file(feed.parent, "raw_readings", part)
        n_stops = crash_after_each_write(catch_up)
    events = catch_up().toArrow()
    assert n_stops >= 2 and {1, 2} <= set(events["batch_no"].to_pylist())

    batch_no = r"regexp_extract(filename, 'part-(\d+)', 1)::BIGINT AS batch_no"
    batches = f"WITH raw_readings AS (SELECT *, {batch_no} FROM read_parquet('{feed}/*.parquet', filename = true))"
    assert_matches_sql(events, f"{batches} FROM ({CHANGE_LOG_SQL[plan]})", folder)


def test_only_changed_means_of_closed_days_are_revisions(spark, tmp_path, store):
    closed = RUN_TIME - timedelta(days=2)
    still_open = RUN_TIME - timedelta(days=1)

    def logged(batch_no: int, *rows: dict):
        add_parquet_file(tmp_path, "raw_readings", list(rows))
        return streams.stream_daily_revisions(
            spark, str(tmp_path), output=store.root, after_batch=batch_no - 1
        )

    assert logged(
        0, item("n", closed, pm25=1, pm10=5), item("n", still_open, pm25=1)
    ).isEmpty()
    # The batch that closes a day may still add to it.
    assert logged(
        1, item("n", closed, pm25=3, pm10=5), item("clock", RUN_TIME)
    ).isEmpty()
    late = (
        item("n", closed, pm25=8, pm10=5),
        item("n", closed, pm25="?"),
        item("n", still_open, pm25=9),
    )
    assert_same_rows(
        logged(2, *late), [(2, "n", closed.date(), "pm25", 2.0, 4.0, 1, 3)]
    )
    assert logged(3, item("n", closed, pm25=4, pm10=5)).isEmpty()

    newcomer = logged(4, *[item("m", closed)] * 2)
    assert_same_rows(
        newcomer,
        [(4, "m", closed.date(), measure, None, 0.0, 2, 2) for measure in MEASURES],
    )
    assert all("/batches=4-4/" in file for file in newcomer.inputFiles())


def test_an_alert_is_raised_and_cleared_as_its_share_crosses_the_limit(
    spark, tmp_path, store
):
    swapped = item("n", RUN_TIME, pm25=9, pm10=1)
    sound = item("n", RUN_TIME, pm25=1, pm10=9)
    month_later = item("n", RUN_TIME + timedelta(days=30))
    for batch in (
        [swapped] * 2,
        [sound] * 2,
        [sound],
        [sound] * 3,
        [month_later],
        [swapped],
    ):
        add_parquet_file(tmp_path, "raw_readings", batch)
        job = QualityAlerts(
            store,
            STANDARD_LIMITS,
            [AlertRule("swapped", "pm25_above_pm10", 25, min_readings=4)],
        )
        events = job.catch_up(stream_table(spark, str(tmp_path), "raw_readings"))
    expected = [(1, "raised", 2, 4), (3, "cleared", 2, 8), (5, "raised", 3, 9)]
    assert_same_rows(
        events,
        [(batch_no, "n", RUN_DAY, "swapped", *rest) for batch_no, *rest in expected],
    )


def test_alerts_need_a_rule(store):
    with pytest.raises(ValueError, match="rule"):
        QualityAlerts(store, STANDARD_LIMITS, [])
