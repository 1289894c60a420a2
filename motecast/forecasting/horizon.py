"""Apply a one-step-ahead model over the forecast horizon or the holdout period.

A *prediction* is a Column that computes the next standardised value from a row's ``<feature>_lags``.
Linear models and recurrent networks differ only in that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from motecast.functions.limits import Limits
from motecast.functions.numbers import array_sum
from motecast.measures import FORECAST_DAYS
from motecast.operators.features import (
    build_lag_columns,
    unstandardise_expr,
    explode_from_index,
    standardise_expr,
)
from motecast.operators.frames import with_pushdown_barrier, with_columns
from motecast.operators.series import FEATURE_WINDOW_ROWS, FEATURES, SERIES_KEYS

FORECAST_STEPS_EXPR = f"sequence(1, {FORECAST_DAYS})"


def explode_forecast_steps(forecasts_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per series and step, with ``extra_columns`` between ``forecast_day`` and ``value``."""
    return forecasts_df.selectExpr(
        "*", f"explode({FORECAST_STEPS_EXPR}) AS step"
    ).selectExpr(
        *SERIES_KEYS,
        "step",
        "date_add(last_day, step) AS forecast_day",
        *extra_columns,
        "forecast[step - 1] AS value",
    )


def clip_predictions(predictions_expr: str, limits: Limits) -> str:
    """Return SQL that clips an array of predictions to the valid range of the row's gas. NaN becomes null."""
    return f"transform({predictions_expr}, x -> IF(isnan(x), NULL, {limits.clip_gas('x')}))"


def recursive_forecast(
    vectors_df: DataFrame,
    prediction: Column,
    limits: Limits,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``forecast`` by feeding each prediction and its rolling means back into the lag window.

    Predictions are fed back unclipped. Every step is a projection, so there is no shuffle.
    """

    def shift_lags_expr(feature: str) -> str:
        window_size = FEATURE_WINDOW_ROWS[feature]
        mean_expr = f"{array_sum(f'slice(path, -{window_size}, {window_size})')} / {window_size}"
        return f"concat(slice({feature}_lags, 2, window_rows - 1), array({standardise_expr(feature, mean_expr)}))"

    max_window = max(FEATURE_WINDOW_ROWS.values())
    state_df = with_columns(
        vectors_df,
        path=f"slice(filled, -{max_window}, {max_window})",
        **build_lag_columns("n_days", features),
    )
    next_lags = {f"{feature}_lags": shift_lags_expr(feature) for feature in features}
    for _ in range(FORECAST_DAYS):
        extended_df = with_columns(
            state_df.withColumn("z", prediction),
            path=f"concat(path, array({unstandardise_expr('z')}))",
        )
        state_df = with_columns(extended_df, **next_lags)
    forecasts_df = with_pushdown_barrier(
        state_df,
        "forecast",
        clip_predictions(f"slice(path, -{FORECAST_DAYS}, {FORECAST_DAYS})", limits),
    )
    return forecasts_df.drop("path", "z", *next_lags)


def predict_holdout(vectors_df: DataFrame, prediction: Column) -> DataFrame:
    """Predict each holdout day from the preceding actual values, unclipped and in the series' original units."""
    samples_df = with_columns(
        explode_from_index(vectors_df, "n_days - n_test"), **build_lag_columns("index")
    )
    return samples_df.withColumn("z", prediction).selectExpr(
        *SERIES_KEYS,
        "days[index] AS target_day",
        "filled[index] AS actual",
        f"{unstandardise_expr('z')} AS predicted",
    )
