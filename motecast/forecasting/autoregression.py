"""Per-series AR(1) models, fitted by least-squares regression of each value on the previous one."""

from pyspark.sql import DataFrame

from motecast.forecasting.horizon import FORECAST_STEPS_EXPR, clip_predictions
from motecast.forecasting.trend import TREND_ROWS
from motecast.functions.limits import Limits
from motecast.functions.numbers import TOLERANCE, array_sum, dot_product
from motecast.measures import FORECAST_DAYS
from motecast.operators.features import HAS_ENOUGH_DAYS, explode_from_index
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns
from motecast.operators.series import SERIES_KEYS


def _with_ar1_coefficients(
    vectors_df: DataFrame, first_index: str, n_pairs: str
) -> DataFrame:
    """Add ``slope`` and ``intercept``, fitted on ``n_pairs`` targets starting at ``first_index``."""
    pairs_df = with_columns(
        vectors_df.where(HAS_ENOUGH_DAYS),
        earlier=f"slice(filled, {first_index}, {n_pairs})",
        later=f"slice(filled, {first_index} + 1, {n_pairs})",
    )
    means_expr = f"struct({array_sum('earlier')} / size(earlier) AS x, {array_sum('later')} / size(later) AS y)"
    centred_df = with_columns(
        with_pushdown_barrier(pairs_df, "centre", means_expr),
        earlier="transform(earlier, entry -> entry - centre.x)",
        later="transform(later, entry -> entry - centre.y)",
    )
    sum_squares_df = with_columns(centred_df, squares=dot_product("earlier", "earlier"))
    slope_expr = f"IF(sqrt(squares / size(earlier)) < {TOLERANCE}, 0D, {dot_product('earlier', 'later')} / squares)"
    fitted_df = with_columns(
        with_columns(sum_squares_df, slope=slope_expr),
        intercept="centre.y - slope * centre.x",
    )
    return fitted_df.drop("earlier", "later", "centre", "squares")


def forecast_ar1(vectors_df: DataFrame, limits: Limits) -> DataFrame:
    """Fit AR(1) on the full history of each series with enough days and forecast recursively from its last value."""
    path_expr = f"""aggregate({FORECAST_STEPS_EXPR}, slice(filled, -1, 1),
        (path, step) -> concat(path, array(intercept + slope * element_at(path, -1))))"""
    fitted_df = _with_ar1_coefficients(vectors_df, "1", "n_days - 1")
    return with_columns(
        fitted_df,
        forecast=clip_predictions(f"slice({path_expr}, 2, {FORECAST_DAYS})", limits),
    )


def predict_ar1_holdout(vectors_df: DataFrame) -> DataFrame:
    """Fit on the training split and predict each holdout day from the previous day's actual value."""
    holdout_df = explode_from_index(
        _with_ar1_coefficients(vectors_df, "window_rows", "n_train"), "n_days - n_test"
    )
    return with_columns(
        holdout_df,
        actual="filled[index]",
        predicted="intercept + slope * filled[index - 1]",
    )


def compare_forecast_methods(vectors_df: DataFrame) -> DataFrame:
    """Compare the holdout MAE of the last-value, trend and AR(1) forecasts. Ties go to the simpler method."""
    lag_exprs = [f"filled[index - {lag}]" for lag in range(TREND_ROWS, 0, -1)]
    trend_expr = f"greatest(0D, ({' + '.join(lag_exprs)}) / {TREND_ROWS} + ({lag_exprs[-1]} - {lag_exprs[0]}) / {TREND_ROWS})"
    methods = {"last": lag_exprs[-1], "trend": trend_expr, "ar1": "predicted"}
    errors_df = aggregate(
        predict_ar1_holdout(vectors_df),
        SERIES_KEYS,
        *[
            f"avg(abs({prediction} - actual)) AS mae_{name}"
            for name, prediction in methods.items()
        ],
    )
    min_mae_expr = f"least({', '.join(f'mae_{name}' for name in methods)})"
    when_clauses = " ".join(
        f"WHEN mae_{name} <= {min_mae_expr} + {TOLERANCE} THEN '{name}'"
        for name in methods
    )
    return with_columns(errors_df, best_method=f"CASE {when_clauses} END")
