"""Forecast error metrics over rows with ``predicted`` and ``actual`` columns."""

from pyspark.sql import DataFrame

from motecast.functions.limits import Limits
from motecast.functions.numbers import TOLERANCE, finite_or_null
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.frames import aggregate, unpivot_by_gas
from motecast.operators.series import SERIES_KEYS

_R2_EXPR = "1 - try_divide(avg(pow(predicted - actual, 2)), var_pop(actual))"

HOLDOUT_METRICS_SCHEMA = (
    "device_id string, gas string, n_test int, mae double, rmse double, r2 double"
)


def build_error_aggregates(error_expr: str = "predicted - actual") -> dict[str, str]:
    """Return SQL aggregate expressions for the ``mae``, ``rmse`` and ``bias`` of ``error_expr``."""
    return {
        "mae": f"avg(abs({error_expr}))",
        "rmse": f"sqrt(avg(({error_expr}) * ({error_expr})))",
        "bias": f"avg({error_expr})",
    }


def holdout_metrics(predictions_df: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute MAE, RMSE and R2 per series. For constant actuals, R2 is 1 if the prediction is perfect, else 0."""
    mae, rmse, _ = build_error_aggregates().values()
    r2 = f"IF(stddev_pop(actual) < {TOLERANCE}, IF({rmse} < {TOLERANCE}, 1D, 0D), {_R2_EXPR})"
    metric_exprs = (
        "CAST(count(*) AS INT) AS n_test",
        f"{mae} AS mae",
        f"{rmse} AS rmse",
        f"{r2} AS r2",
    )
    return aggregate(predictions_df, SERIES_KEYS, *metric_exprs, *extra_aggregates)


def evaluate_published_forecasts(
    published_df: DataFrame, history_df: DataFrame, limits: Limits
) -> DataFrame:
    """Evaluate clipped forecasts from ``parse_published_lines`` against the stored actuals, by gas and step."""
    pairs_df = unpivot_by_gas(
        published_df.withColumnRenamed("forecast_day", "day").join(
            history_df, DEVICE_DAY_KEYS
        ),
        ["device_id", "step"],
        lambda gas: {
            "predicted": limits.clip(gas, finite_or_null(f"forecasted_{gas}")),
            "actual": gas,
        },
    ).where("predicted IS NOT NULL AND actual IS NOT NULL")
    return aggregate(
        pairs_df,
        ["gas", "step"],
        "count(*) AS n_pairs",
        "count(DISTINCT device_id) AS n_devices",
        *[f"{expr} AS {name}" for name, expr in build_error_aggregates().items()],
        f"IF(min(actual) = max(actual), NULL, {_R2_EXPR}) AS r2",
    )
