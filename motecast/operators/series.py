"""Daily time series per device and gas, and their rolling means.

``history`` is the clipped daily table. Windows are row-based and ignore calendar gaps. A null
value still occupies a row in the window but is excluded from the mean.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from motecast.measures import GASES
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.frames import (
    aggregate,
    unpivot_by_gas,
    repartition_by_device,
    with_columns,
)
from motecast.operators.history import DEVICE_DAY_WINDOW

SERIES_KEYS = ["device_id", "gas"]

# Trailing window size of each model feature, in rows, including the current row.
FEATURE_WINDOW_ROWS = {"value": 1, "mean3": 3, "mean7": 7}
FEATURES = tuple(FEATURE_WINDOW_ROWS)
VALUE_ONLY = ("value",)

HAS_VALUES = "array_max(value) IS NOT NULL"

MIN_ROLLING_WIDTH = 3
MAX_ROLLING_WIDTH = 7


def select_daily_gases(history: DataFrame) -> DataFrame:
    """Select the key and gas columns of the daily table and repartition by device."""
    return repartition_by_device(history.selectExpr(*DEVICE_DAY_KEYS, *GASES))


def _feature_window_expr(gas: str, feature: str) -> str:
    """Build the window expression for one feature of one gas over the wide daily table, with no look-ahead."""
    window_rows = FEATURE_WINDOW_ROWS[feature]
    return (
        gas
        if window_rows == 1
        else f"avg({gas}) OVER ({DEVICE_DAY_WINDOW} ROWS {window_rows - 1} PRECEDING)"
    )


def _with_series_length(daily_df: DataFrame) -> DataFrame:
    unbounded_window = (
        f"{DEVICE_DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return with_columns(
        daily_df, n_days=f"CAST(count(*) OVER ({unbounded_window}) AS INT)"
    )


def gas_series(history: DataFrame) -> DataFrame:
    """Return one row per device, gas and day, with its ``position`` in the series and the series length."""
    numbered_df = with_columns(
        _with_series_length(select_daily_gases(history)),
        position=f"row_number() OVER ({DEVICE_DAY_WINDOW})",
    )
    unpivoted_df = unpivot_by_gas(
        numbered_df,
        [*DEVICE_DAY_KEYS, "position", "n_days"],
        lambda gas: {"value": gas},
    )
    return unpivoted_df.selectExpr(*SERIES_KEYS, "day", "position", "n_days", "value")


def compute_trailing_means(history: DataFrame) -> DataFrame:
    """Return each value with the 3-row and 7-row trailing means of its series."""
    unpivoted_df = unpivot_by_gas(
        select_daily_gases(history),
        DEVICE_DAY_KEYS,
        lambda gas: {name: _feature_window_expr(gas, name) for name in FEATURES},
    )
    return unpivoted_df.selectExpr(*SERIES_KEYS, "day", *FEATURES)


def collect_series_arrays(
    history: DataFrame,
    features: Sequence[str] = VALUE_ONLY,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Collect each series into one row with ``n_days``, ``last_day``, and date-ordered ``days`` and feature arrays.

    The arrays hold one element per day of the device's history, so the rows stay small. All
    forecasting starts from these rows and needs no further shuffle. Devices in ``devices`` that
    have no history still get rows, with empty arrays.
    """
    if devices is not None:
        history = history.unionByName(
            devices.select("device_id"), allowMissingColumns=True
        )
    feature_exprs = {
        f"{gas}_{name}": _feature_window_expr(gas, name)
        for gas in GASES
        for name in features
    }
    device_arrays_df = aggregate(
        select_daily_gases(history).selectExpr(
            *DEVICE_DAY_KEYS,
            *[f"{expr} AS {name}" for name, expr in feature_exprs.items()],
        ),
        ["device_id"],
        "CAST(count(day) AS INT) AS n_days",
        "max(day) AS last_day",
        f"sort_array(collect_list(struct(day, {', '.join(feature_exprs)})) FILTER (WHERE day IS NOT NULL)) AS entries",
    )
    return unpivot_by_gas(
        device_arrays_df.selectExpr("*", "entries.day AS days"),
        ["device_id", "n_days", "last_day", "days"],
        lambda gas: {name: f"entries.{gas}_{name}" for name in features},
    )


def compute_centred_means(history: DataFrame) -> DataFrame:
    """Compute centred rolling means for one or two window widths, chosen by series length.

    A window frame can't vary by row, so each row fetches its neighbours within the widest frame
    once, and each width then averages only the neighbours inside its own frame.
    """
    max_offset = MAX_ROLLING_WIDTH // 2
    neighbour_offsets = {
        f"neighbour{offset + max_offset}": offset
        for offset in range(-max_offset, max_offset + 1)
    }
    max_width_expr = f"least({MAX_ROLLING_WIDTH}, CAST(n_days DIV 2 AS INT))"
    widths_expr = f"IF({max_width_expr} > {MIN_ROLLING_WIDTH}, array({MIN_ROLLING_WIDTH}, {max_width_expr}), array(least({MIN_ROLLING_WIDTH}, n_days - 1)))"
    unpivoted_df = unpivot_by_gas(
        _with_series_length(select_daily_gases(history)),
        [*DEVICE_DAY_KEYS, "n_days"],
        lambda gas: {
            name: f"lead({gas}, {offset}) OVER ({DEVICE_DAY_WINDOW})"
            for name, offset in neighbour_offsets.items()
        },
    )
    include_conditions = {
        name: f"{name} IS NOT NULL AND width >= {-2 * offset if offset < 0 else 2 * offset + 1}"
        for name, offset in neighbour_offsets.items()
    }
    sum_expr = " + ".join(
        f"IF({condition}, {name}, 0D)" for name, condition in include_conditions.items()
    )
    count_expr = " + ".join(
        f"IF({condition}, 1D, 0D)" for condition in include_conditions.values()
    )
    return (
        unpivoted_df.where("n_days > 1")
        .selectExpr("*", f"explode({widths_expr}) AS width")
        .selectExpr(
            *SERIES_KEYS,
            "day",
            "width",
            f"try_divide({sum_expr}, {count_expr}) AS rolling_mean",
        )
    )
