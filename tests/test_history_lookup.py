"""Tests for single-device lookups in the cumulative history table."""

from datetime import date

import pytest
from motecast.measures import MEASURES
from motecast.plans.history import history_load
from motecast.sinks.history import HistoryTable
from tests.comparison import assert_same_rows
from tests.scans import sum_scan_metric


def make_daily_history_df(spark, n_devices: int, days: list[str], value: float):
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    measure_exprs = [f"{value}D AS {measure}" for measure in MEASURES]
    columns = (
        "concat('n', id) AS device_id",
        f"explode(array({date_literals})) AS day",
        *measure_exprs,
        "1L AS sample_count",
    )
    return spark.range(n_devices).selectExpr(*columns)


@pytest.mark.parametrize(("n_devices", "n_buckets"), [(300, 4), (3000, 32)])
def test_lookup_scans_one_small_file_per_month_and_commit_at_any_scale(
    spark, tmp_path, n_devices, n_buckets
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    history = HistoryTable(session, str(tmp_path), bucket_rows=100)
    history.replace(
        make_daily_history_df(session, n_devices, ["2024-01-31", "2024-02-01"], 1.0),
        "test",
    )
    assert sum_scan_metric(history.read(), "numFiles") == 2 * n_buckets
    assert sum_scan_metric(history.read(device_id="n7"), "numFiles") == 2
    assert sum_scan_metric(history.read(date(2024, 2, 1), "n7"), "numOutputRows") <= 130

    # This commit is smaller than the first, and may have fewer buckets.
    history.upsert(
        make_daily_history_df(session, 10, ["2024-02-01", "2024-03-01"], 2.0), "test"
    )
    assert history.read().count() == 2 * n_devices + 10
    assert_same_rows(
        history.read(device_id="n7").select("pm25"), [(1.0,), (2.0,), (2.0,)]
    )
    history.compact()
    assert sum_scan_metric(history.read(device_id="n7"), "numFiles") == 3
