"""Train the forecast job's linear models on lag windows of values and rolling means.

A single station has too little history to estimate ninety weights, so all series of a gas share one
model on their standardised features. Training takes one pass over the data, and the result matches
the model store's format.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motecast.forecasting.pooling import (
    build_sample_matrix,
    get_sample_indices,
    solve_ridge,
    sum_by_gas,
    select_training_series,
)
from motecast.measures import GASES
from motecast.operators.features import MAX_WINDOW_ROWS
from motecast.operators.series import FEATURES
from motecast.sources.tables import create_small_df

# Penalty search grid. Each candidate is strength * lag**power, since older days matter less.
PENALTY_STRENGTHS = (0.001, 0.01, 0.1, 1.0)
PENALTY_POWERS = (0, 1, 2)

# Samples are quantised to this step, in standard deviations. Their products then sum without
# rounding error (for up to 10**11 samples per gas), so the model is bit-identical under any
# partitioning, and a restarted run publishes the same output as an uninterrupted one.
_QUANTIZATION_STEP = 1 / 256

_NUM_WEIGHTS = len(FEATURES) * MAX_WINDOW_ROWS
_GAS_MODEL_SCHEMA = "gas string, bias double, " + ", ".join(
    f"{name}_weights array<double>" for name in FEATURES
)


def _compute_split_gram_matrices(_gas: str, batch: pa.RecordBatch) -> np.ndarray:
    samples = (
        np.rint(build_sample_matrix(batch, FEATURES) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
    series_idx, sample_idx = get_sample_indices(batch)
    fit_mask = sample_idx < batch["n_fit"].to_numpy()[series_idx]
    return np.stack(
        [split.T @ split for split in (samples[fit_mask], samples[~fit_mask])]
    )


def _tune_and_fit_coefficients(
    fit_gram: np.ndarray, validation_gram: np.ndarray
) -> np.ndarray:
    """Select the penalty on the validation split, then refit on the fit and validation splits combined."""
    lags = np.tile(np.arange(MAX_WINDOW_ROWS, 0, -1), len(FEATURES))

    def compute_validation_error(penalty: np.ndarray) -> float:
        residual_weights = np.append(solve_ridge(fit_gram, penalty), -1.0)
        return residual_weights @ validation_gram @ residual_weights

    penalties = [
        strength * lags**power
        for strength, power in product(PENALTY_STRENGTHS, PENALTY_POWERS)
    ]
    return solve_ridge(
        fit_gram + validation_gram, min(penalties, key=compute_validation_error)
    )


def fit_gas_models(vectors_df: DataFrame) -> DataFrame:
    """Fit one model for each of the seven gases. A gas without samples gets zeros, which predict the series mean."""
    gram_sums = sum_by_gas(
        select_training_series(vectors_df, FEATURES), _compute_split_gram_matrices
    )
    rows = []
    for gas in GASES:
        if gas in gram_sums:
            coefficients = _tune_and_fit_coefficients(
                *gram_sums[gas].reshape(2, _NUM_WEIGHTS + 2, -1)
            )
        else:
            coefficients = np.zeros(_NUM_WEIGHTS + 1)
        rows.append(
            (
                gas,
                float(coefficients[0]),
                *coefficients[1:].reshape(len(FEATURES), -1).tolist(),
            )
        )
    return create_small_df(vectors_df.sparkSession, rows, _GAS_MODEL_SCHEMA)
