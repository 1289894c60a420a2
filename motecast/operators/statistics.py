"""Exact descriptive statistics of readings, including medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from motecast.measures import MEASURES
from motecast.operators.frames import aggregate, with_columns
from motecast.operators.ranking import get_values_at_ranks

# Order-preserving log-scale buckets, each with a relative width of about 0.1%, regardless of unit.
_VALUE_BUCKET = "floor(sign(value) * log1p(abs(value)) * 1024)"


def value_counts(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count the occurrences ``n`` of each ``value`` per group and ``measure``. Sensor values repeat heavily."""
    unpivoted_df = readings.unpivot(list(keys), list(measures), "measure", "value")
    return aggregate(unpivoted_df, [*keys, "measure", "value"], "count(*) AS n")


def compute_exact_medians(
    counts_df: DataFrame, keys: Sequence[str], large_groups: str | None = None
) -> DataFrame:
    """Compute the exact ``median`` per group and measure from the output of ``value_counts``.

    Spark's built-in ``median`` would buffer all distinct values of a group in a single task's memory.
    ``large_groups`` optionally identifies the few groups too large to sort in full; see ``get_values_at_ranks``.
    """
    group_keys = [*keys, "measure"]
    median_ranks = "(total + 1) DIV 2", "total DIV 2 + 1"
    middle_values_df = get_values_at_ranks(
        counts_df, group_keys, "value", _VALUE_BUCKET, *median_ranks, large_groups
    )
    return aggregate(middle_values_df, group_keys, "avg(value) AS median")


def describe_fleet(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, range, median and population standard deviation of every measure in one pass."""
    counts_df = value_counts(readings, [], MEASURES)
    # Centre each of the eleven measures on its median to avoid catastrophic cancellation between the
    # two variance terms. This works because the mean is within one standard deviation of the median.
    centred_df = with_columns(
        counts_df.join(broadcast(compute_exact_medians(counts_df, [])), "measure"),
        shift="value - median",
    )
    return aggregate(
        centred_df,
        ["measure"],
        "sum(n) AS n_readings",
        "sum(n * value) / sum(n) AS mean",
        "min(value) AS minimum",
        "max(value) AS maximum",
        "max(median) AS median",
        "sqrt(greatest(sum(n * shift * shift) / sum(n) - pow(sum(n * shift) / sum(n), 2), 0D)) AS sd",
    )
