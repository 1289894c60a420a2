"""Test the skew-resistant ranking and statistics operators against a full sort in Python."""

from datetime import timedelta

import numpy as np
import pytest

from motecast import schemas
from motecast.measures import MEASURES
from motecast.operators import particles, ranking, sketches, statistics
from motecast.operators.readings import get_latest_readings
from motecast.session import get_shuffle_partitions
from tests.builders import RUN_TIME, make_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Skewed data: one hot device, a third of whose readings are identical, plus devices with 1 to 8 readings."""
    rng = np.random.default_rng(3)

    def make_reading(device_id: str) -> dict:
        ts = RUN_TIME - timedelta(seconds=int(rng.integers(3000)) * 300)
        values = dict(zip(MEASURES, rng.normal(0, 40, len(MEASURES)).round(1).tolist()))
        return values | {
            "device_id": device_id,
            "ts": ts,
            "day": ts.date(),
            "pressure": 1e9 + rng.random(),
            "aqi": 0.1,
        }

    small_device_rows = [
        make_reading(f"size-{size}") for size in range(1, 9) for _ in range(size)
    ]
    return (
        small_device_rows
        + [make_reading("hot") for _ in range(4000)]
        + [make_reading("hot")] * 2000
    )


@pytest.fixture(scope="module")
def readings(spark, rows):
    return make_df(schemas.READINGS_SCHEMA, rows).repartition(11)


def group_values_by_device(rows: list[dict], column: str) -> dict[str, list]:
    device_ids = {row["device_id"] for row in rows}
    return {
        device: sorted(row[column] for row in rows if row["device_id"] == device)
        for device in device_ids
    }


def test_head_and_tail_per_group(rows, readings):
    expected = [
        (device, value, rank, len(values))
        for device, values in group_values_by_device(rows, "pm25").items()
        for rank, value in enumerate(values, 1)
        if rank <= 3 or rank > len(values) - 3
    ]
    assert_same_rows(
        ranking.head_and_tail_per_group(
            readings.select("device_id", "pm25"), ["device_id"], "pm25", 3
        ),
        expected,
    )


def test_with_row_number(rows, readings):
    expected = [
        (device, x, i)
        for device, values in group_values_by_device(rows, "pm25").items()
        for i, x in enumerate(values, 1)
    ]
    numbered = ranking.with_row_number(
        readings.select("device_id", "pm25"),
        ["device_id"],
        "pm25",
        "floor(pm25 / 9)",
        "at",
    )
    assert_same_rows(numbered, expected)


@pytest.mark.parametrize("count", [1, 5, 5000])
def test_latest_readings_include_ties(rows, readings, count):
    expected = []
    for device, timestamps in group_values_by_device(rows, "ts").items():
        recency = {ts: len(timestamps) - i for i, ts in enumerate(timestamps)}
        expected += [
            (device, ts, recency[ts]) for ts in timestamps if recency[ts] <= count
        ]
    assert_same_rows(
        get_latest_readings(readings, count).select("device_id", "ts", "recency"),
        expected,
    )


def test_medians_are_exact(rows, readings):
    measures = ["pm25", "pressure", "aqi"]
    expected = [
        (device, name, np.median(x))
        for name in measures
        for device, x in group_values_by_device(rows, name).items()
    ]
    actual = statistics.compute_exact_medians(
        statistics.value_counts(readings, ["device_id"], measures), ["device_id"]
    )
    assert_same_rows(actual, expected, tolerance=0)


@pytest.mark.parametrize("large", ["false", "device_id IN ('hot', 'size-4')"])
def test_medians_are_independent_of_large_group_predicate(rows, readings, large):
    measures = ["pm25", "pressure", "aqi"]
    expected = [
        (device, name, np.median(x))
        for name in measures
        for device, x in group_values_by_device(rows, name).items()
    ]
    actual = statistics.compute_exact_medians(
        statistics.value_counts(readings, ["device_id"], measures), ["device_id"], large
    )
    assert_same_rows(actual, expected, tolerance=0)


@pytest.mark.parametrize("hot_id", [None, "", "o'clock\\"])
def test_particle_medians_handle_edge_case_ids_and_duplicates(spark, hot_id):
    values = {
        None: [1.0],
        "even": [-3.0, -0.0, 0.0, 8.0, 8.0, 9.0],
        hot_id: [2.0, 300.0] * 500,
    }
    values |= {
        f"busy-{n}": [n / 4, 1.0, 5.0] * 3 for n in range(get_shuffle_partitions(spark))
    }
    rows = [
        {"device_id": device, "pm25": x, "pm10": 2 * x}
        for device, pm25_values in values.items()
        for x in pm25_values
    ]
    readings = make_df(schemas.READINGS_SCHEMA, rows)
    actual = particles.particle_statistics(
        readings, particles.compute_particle_stats(readings)
    )
    expected = [
        (device, np.median(x), 2 * np.median(x))
        for device, x in values.items()
        if device is not None
    ]
    assert_same_rows(
        actual.select("device_id", "pm25_median", "pm10_median"), expected, tolerance=0
    )


def test_particle_statistics_are_empty_for_empty_input(spark):
    readings = make_df(schemas.READINGS_SCHEMA, [])
    assert particles.particle_statistics(
        readings, particles.compute_particle_stats(readings)
    ).isEmpty()


def test_fleet_statistics_are_numerically_stable_for_large_values(rows, readings):
    columns = {
        measure: np.array([row[measure] for row in rows]) for measure in MEASURES
    }
    expected = [
        (name, len(x), x.mean(), x.min(), x.max(), np.median(x), x.std())
        for name, x in columns.items()
    ]
    assert_same_rows(statistics.describe_fleet(readings), expected)


def assert_rank_within(
    values: list[float], estimate: float, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_device_quantiles(rows, readings):
    estimates = sketches.estimate_device_quantiles(readings).collect()
    values = {measure: group_values_by_device(rows, measure) for measure in MEASURES}
    assert len(estimates) == 9 * len(MEASURES)
    for row in estimates:
        assert row.n_readings == len(values[row.measure][row.device_id])
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert_rank_within(
                values[row.measure][row.device_id], estimate, quantile, 0.005
            )


def test_weekly_quantiles_from_daily_sketches(rows, readings):
    missing_day = RUN_TIME.date() - timedelta(days=4)
    rows = [row for row in rows if row["day"] != missing_day]
    daily_sketches = sketches.build_daily_particle_sketches(
        readings.where(f"day != '{missing_day}'")
    )
    weeks = sketches.estimate_trailing_quantiles(daily_sketches).collect()
    assert len(weeks) == 2 * len({row["day"] for row in rows})
    for week in weeks:
        values = [
            row[week.measure] for row in rows if 0 <= (week.day - row["day"]).days < 7
        ]
        assert (week.n_readings, week.maximum) == (len(values), max(values))
        assert_rank_within(values, week.p50, 0.5, 0.02)
        assert_rank_within(values, week.p95, 0.95, 0.02)


def test_distinct_counts(spark):
    readings = spark.range(200_000).selectExpr(
        "IF(id % 30000 = 0, '', concat('node-', id % 30000)) AS device_id",
        "timestamp_seconds(id % 90000 DIV 30000) AS ts",
        "DATE'1970-01-01' AS day",
    )
    (counts,) = sketches.estimate_daily_distinct_counts(readings).collect()
    assert counts.n_readings == 200_000
    assert counts.approx_devices == pytest.approx(30_000, rel=0.05)
    assert counts.approx_moments == pytest.approx(90_000, rel=0.05)
