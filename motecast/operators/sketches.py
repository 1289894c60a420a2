"""Approximate aggregations using mergeable sketches, for when an exact result isn't worth the shuffle."""

from pyspark.sql import DataFrame

from motecast.measures import PARTICLES
from motecast.operators.frames import aggregate, aggregate_by_measure

QUANTILE_ACCURACY = 1000  # Rank error of at most 0.1%
QUANTILE_SKETCH_SIZE = 1024  # Rank error of about 0.2%, roughly 25 kB per sketch
DISTINCT_SKETCH_BITS = 14  # Standard error of 0.8%, 16 kB per sketch


def estimate_device_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the median and the 95th and 99th percentiles of every measure per device."""
    quantiles_df = aggregate_by_measure(
        readings,
        ["device_id"],
        lambda measure: {
            "n_readings": "count(*)",
            "quantiles": f"percentile_approx({measure}, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})",
        },
    )
    return quantiles_df.selectExpr(
        "device_id",
        "measure",
        "n_readings",
        "quantiles[0] AS p50",
        "quantiles[1] AS p95",
        "quantiles[2] AS p99",
    )


def build_daily_particle_sketches(readings: DataFrame) -> DataFrame:
    """Build one fleet-wide KLL sketch per day and particle size, for storage."""
    return aggregate_by_measure(
        readings,
        ["day"],
        lambda measure: {
            "n_readings": "count(*)",
            "maximum": f"max({measure})",
            "sketch": f"kll_sketch_agg_double({measure}, {QUANTILE_SKETCH_SIZE})",
        },
        PARTICLES,
    )


def estimate_trailing_quantiles(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate percentiles over the trailing window of each day that has a sketch."""
    merged_df = aggregate(
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age"),
        ["date_add(day, age) AS day", "measure"],
        "min(age) AS newest_age",
        "sum(n_readings) AS n_readings",
        "max(maximum) AS maximum",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    return merged_df.where("newest_age = 0").selectExpr(
        "day",
        "measure",
        "n_readings",
        "maximum",
        "kll_sketch_get_quantile_double(sketch, 0.5D) AS p50",
        "kll_sketch_get_quantile_double(sketch, 0.95D) AS p95",
    )


def estimate_daily_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct devices and distinct ``(device_id, ts)`` pairs per day."""

    def approx_distinct_expr(columns: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {DISTINCT_SKETCH_BITS}))"

    return aggregate(
        readings,
        ["day"],
        "count(*) AS n_readings",
        f"{approx_distinct_expr('device_id')} AS approx_devices",
        f"{approx_distinct_expr('device_id, ts')} AS approx_moments",
    )
