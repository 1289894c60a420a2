"""Per-gas ridge regression on lagged values, fitted on standardised samples pooled across all devices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motecast.forecasting.horizon import recursive_forecast
from motecast.forecasting.linear import build_linear_prediction, with_gas_model
from motecast.forecasting.pooling import (
    RIDGE_PENALTY,
    build_sample_matrix,
    solve_ridge,
    sum_by_gas,
    select_training_series,
)
from motecast.functions.limits import Limits
from motecast.functions.literals import string_array_literal
from motecast.measures import GASES
from motecast.operators.features import HAS_ENOUGH_DAYS, MAX_WINDOW_ROWS
from motecast.operators.frames import aggregate
from motecast.operators.series import VALUE_ONLY
from motecast.sources.tables import create_small_df

COEFFICIENTS_SCHEMA = "gas string, lag int, weight double, n_train bigint"


def compute_gram_matrices(series_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute each gas's Gram matrix of the constant term, value lags and target over all training samples."""

    def compute_batch_gram(_gas: str, batch: pa.RecordBatch) -> np.ndarray:
        samples = build_sample_matrix(batch, VALUE_ONLY)
        return samples.T @ samples

    return {
        gas: sums.reshape(MAX_WINDOW_ROWS + 2, -1)
        for gas, sums in sum_by_gas(series_df, compute_batch_gram).items()
    }


def fit_pooled_ridge(vectors_df: DataFrame) -> DataFrame:
    """Fit each gas's model in closed form with a single pass. Lag 1 is the newest row, and lag 0 holds the bias."""
    rows = []
    for gas, gram_matrix in compute_gram_matrices(
        select_training_series(vectors_df, VALUE_ONLY)
    ).items():
        bias, *weights = solve_ridge(gram_matrix, RIDGE_PENALTY).tolist()
        rows += [
            (gas, lag, weight, int(gram_matrix[0, 0]))
            for lag, weight in enumerate([bias, *reversed(weights)])
        ]
    return create_small_df(vectors_df.sparkSession, rows, COEFFICIENTS_SCHEMA)


def forecast_pooled_ridge(
    vectors_df: DataFrame, coefficients_df: DataFrame, limits: Limits
) -> DataFrame:
    """Forecast each series with enough days using its gas's coefficients. Constant series need no coefficients."""
    gas_models_df = aggregate(
        coefficients_df.where(f"array_contains({string_array_literal(GASES)}, gas)"),
        ["gas"],
        "max(weight) FILTER (WHERE lag = 0) AS bias",
        "sort_array(collect_list(struct(lag, weight)) FILTER (WHERE lag > 0), false).weight AS value_weights",
    )
    series_df = with_gas_model(
        vectors_df.where(HAS_ENOUGH_DAYS), gas_models_df, VALUE_ONLY
    )
    return recursive_forecast(
        series_df, build_linear_prediction(VALUE_ONLY), limits, VALUE_ONLY
    )
