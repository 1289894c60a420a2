"""Diagnostics on raw PM2.5 and PM10 readings, for investigating suspicious averages."""

from itertools import zip_longest

from pyspark.sql import DataFrame

from motecast.functions.limits import Limits
from motecast.functions.literals import build_named_struct, text_literal
from motecast.functions.numbers import divide_or_zero
from motecast.functions.times import format_utc_timestamp
from motecast.measures import PARTICLES
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.frames import aggregate, with_columns
from motecast.operators.ranking import head_and_tail_per_group
from motecast.operators.statistics import compute_exact_medians, value_counts
from motecast.session import get_shuffle_partitions

# PM2.5 health bands mapped to their inclusive lower concentration bounds.
PM25_BANDS = {
    "Good": 0,
    "Moderate": 25,
    "Unhealthy for Sensitive": 50,
    "Unhealthy": 100,
    "Very Unhealthy": 200,
    "Hazardous": 300,
}
PM25_OUTLIER_THRESHOLD = 150
VERY_HIGH_THRESHOLD = 200
SUSPECT_MEAN_PM25 = 100
SUSPECT_PERCENT_HIGHER = 20
NUM_LISTED_READINGS = 10

_PM_RATIO = divide_or_zero("pm25", "pm10")
_VERY_HIGH_COUNTS = [
    f"count_if({measure} > {VERY_HIGH_THRESHOLD}) AS {measure}_over_{VERY_HIGH_THRESHOLD}"
    for measure in PARTICLES
]


def _band_counts_expr() -> str:
    bounds = list(PM25_BANDS.values())
    band_structs = [
        build_named_struct(
            {
                "band": text_literal(band),
                "lower_bound": str(lower),
                "n_readings": f"count_if(pm25 >= {lower}"
                + (f" AND pm25 < {upper})" if upper else ")"),
            }
        )
        for band, lower, upper in zip_longest(PM25_BANDS, bounds, bounds[1:])
    ]
    return f"array({', '.join(band_structs)})"


def compute_particle_stats(readings: DataFrame) -> DataFrame:
    """Compute the per-device statistics, band counts and ratios shared by three reports. Spark prunes unused aggregates."""
    agg_functions = {"mean": "avg", "min": "min", "max": "max", "sd": "stddev_pop"}
    return aggregate(
        readings,
        ["device_id"],
        "count(*) AS n_readings",
        *[
            f"{function}({measure}) AS {measure}_{stat}"
            for measure in PARTICLES
            for stat, function in agg_functions.items()
        ],
        *_VERY_HIGH_COUNTS,
        f"{_band_counts_expr()} AS bands",
        "count_if(pm25 > pm10) AS n_higher",
        f"avg({_PM_RATIO}) AS mean_ratio",
    )


def _hot_devices_predicate(stats: DataFrame) -> str:
    """Build a predicate matching the top N devices by reading count, where N is the number of shuffle partitions.

    No other device can have more readings than the average partition.
    """
    sorted_counts = (
        stats.select("device_id", "n_readings")
        .dropna()
        .orderBy("n_readings", ascending=False)
    )
    hot_device_ids = [
        text_literal(row.device_id)
        for row in sorted_counts.take(get_shuffle_partitions(stats.sparkSession))
    ]
    return f"device_id IN ({', '.join(hot_device_ids)})" if hot_device_ids else "false"


def particle_statistics(
    readings: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    """Return exact PM2.5 and PM10 statistics per device, with counts of very high readings and a suspect-unit flag.

    Here and in the other reports, ``stats`` is the optional precomputed result of ``compute_particle_stats(readings)``.
    """
    # Spark doesn't reuse a shuffle across two uses of cached readings, so limit the second pass to hot devices.
    is_hot_device = _hot_devices_predicate(stats) if stats else None
    medians = aggregate(
        compute_exact_medians(
            value_counts(readings, ["device_id"], PARTICLES),
            ["device_id"],
            is_hot_device,
        ),
        ["device_id"],
        *[
            f"max(median) FILTER (WHERE measure = '{measure}') AS {measure}_median"
            for measure in PARTICLES
        ],
    )
    return (
        (stats or compute_particle_stats(readings))
        .join(medians, "device_id")
        .selectExpr(
            "device_id",
            "n_readings",
            *[
                f"{measure}_{stat}"
                for measure in PARTICLES
                for stat in ("mean", "min", "max", "median", "sd")
            ],
            *[f"{measure}_over_{VERY_HIGH_THRESHOLD}" for measure in PARTICLES],
            f"pm25_mean > {SUSPECT_MEAN_PM25} AS unit_suspect",
        )
    )


def compute_band_histogram(
    readings: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    """Compute each device's distribution of PM2.5 readings by health band. Negative values fall outside all bands."""
    band_counts = (stats or compute_particle_stats(readings)).selectExpr(
        "device_id", "n_readings AS total", "inline(bands)"
    )
    return with_columns(band_counts, percent="100 * n_readings / total").drop("total")


def list_outliers(readings: DataFrame, limit: int = NUM_LISTED_READINGS) -> DataFrame:
    """Return each device's first ``limit`` PM2.5 outliers and the number of remaining ones."""
    outliers = readings.where(f"pm25 > {PM25_OUTLIER_THRESHOLD}").selectExpr(
        "device_id", "ts", "pm25"
    )
    first_outliers = head_and_tail_per_group(
        outliers, ["device_id"], "ts, pm25", limit
    ).where(f"position <= {limit}")
    return first_outliers.selectExpr(
        "device_id",
        "CAST(position AS INT) AS position",
        f"{format_utc_timestamp('ts')} AS time_text",
        "pm25",
        "n_rows AS n_outliers",
        f"greatest(n_rows - {limit}, 0) AS n_more",
    )


def get_first_and_last_readings(
    readings: DataFrame, limit: int = NUM_LISTED_READINGS
) -> DataFrame:
    """Return each device's first ``limit`` readings and, if it has more, its last ``limit``. The two sets may overlap."""
    columns = ["ts", "pm25", "pm10", "temperature"]
    head_and_tail = head_and_tail_per_group(
        readings.selectExpr("device_id", *columns),
        ["device_id"],
        ", ".join(columns),
        limit,
    )
    return (
        head_and_tail.selectExpr("*", "explode(array('first', 'last')) AS side")
        .where(
            f"IF(side = 'first', position <= {limit}, n_rows > {limit} AND position > n_rows - {limit})"
        )
        .selectExpr(
            "device_id", "side", "position", *columns, f"{_PM_RATIO} AS pm_ratio"
        )
    )


def check_pm_ratio(readings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Flag devices whose PM2.5 exceeds PM10 too often. PM2.5 is a subset of PM10, so it should never be higher."""
    return (stats or compute_particle_stats(readings)).selectExpr(
        "device_id",
        "n_readings",
        "n_higher",
        "100 * n_higher / n_readings AS percent_higher",
        f"100 * n_higher > {SUSPECT_PERCENT_HIGHER} * n_readings AS warning",
        "mean_ratio",
    )


def quality_counters(readings: DataFrame, limits: Limits) -> DataFrame:
    """Count very high, inconsistent and out-of-range readings per device and day. Supports streaming DataFrames."""
    return aggregate(
        readings,
        DEVICE_DAY_KEYS,
        "count(*) AS n_readings",
        f"count_if(pm25 > {PM25_OUTLIER_THRESHOLD}) AS pm25_over_{PM25_OUTLIER_THRESHOLD}",
        *_VERY_HIGH_COUNTS,
        "count_if(pm25 > pm10) AS pm25_above_pm10",
        f"count_if({limits.any_outside()}) AS n_out_of_range",
    )
