"""Per-series ridge regression, with the penalty tuned on a chronological validation split."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from motecast.functions.numbers import TOLERANCE
from motecast.operators.features import IS_TRAINABLE
from motecast.operators.series import SERIES_KEYS

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

_MODEL_SCHEMA = (
    "device_id string, gas string, penalty double, bias double, weights array<double>, "
    "validation_mae double, test_mae double"
)
_SERIES_PER_BATCH = 256


def _tune_equal_length_series(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fit equal-length series for all penalties in one vectorised solve and return the best model per series."""
    window_rows, n_fit, n_train = (
        batch[name][0].as_py() for name in ("window_rows", "n_fit", "n_train")
    )
    values = batch["z_value"].flatten().to_numpy().reshape(batch.num_rows, -1)
    samples = sliding_window_view(values, window_rows + 1, axis=1)

    # Centre on the fit split's means to eliminate the unpenalised bias from the normal equations.
    fit_means = samples[:, :n_fit].mean(axis=1)
    centred = samples - fit_means[:, None]
    covariance = (centred[:, :n_fit].transpose(0, 2, 1) @ centred[:, :n_fit] / n_fit)[
        :, None
    ]
    penalty_matrices = np.multiply.outer(PENALTIES, np.eye(window_rows))
    weights = np.linalg.solve(
        covariance[..., :-1, :-1] + penalty_matrices, covariance[..., :-1, -1:]
    )[..., 0]

    abs_errors = np.abs(
        centred[..., :-1] @ weights.transpose(0, 2, 1) - centred[..., -1:]
    )
    validation_mae = abs_errors[:, n_fit:n_train].mean(axis=1)
    test_mae = abs_errors[:, n_train:].mean(axis=1)
    is_best = validation_mae <= validation_mae.min(axis=1, keepdims=True) + TOLERANCE
    best_penalty_idx = np.where(is_best, PENALTIES, 0).argmax(axis=1)
    best_model_idx = np.arange(batch.num_rows), best_penalty_idx
    return pa.record_batch(
        {
            **{name: batch[name] for name in SERIES_KEYS},
            "penalty": np.take(PENALTIES, best_penalty_idx),
            "bias": fit_means[:, -1]
            - (fit_means[:, :-1] * weights[best_model_idx]).sum(axis=1),
            "weights": list(weights[best_model_idx]),
            "validation_mae": validation_mae[best_model_idx],
            "test_mae": test_mae[best_model_idx],
        }
    )


def _tune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["n_days"].to_numpy()
        for length in np.unique(lengths):
            equal_length_batch = batch.filter(lengths == length)
            for start in range(0, equal_length_batch.num_rows, _SERIES_PER_BATCH):
                yield _tune_equal_length_series(
                    equal_length_batch.slice(start, _SERIES_PER_BATCH)
                )


def tune_series_ridge(vectors_df: DataFrame) -> DataFrame:
    """Tune, fit and evaluate a model for each non-constant series with enough days, in standardised units.

    Ties go to the largest penalty, and the model is not refitted on the validation split.
    """
    trainable_df = vectors_df.where(IS_TRAINABLE)
    input_df = trainable_df.selectExpr(
        *SERIES_KEYS, "n_days", "window_rows", "n_fit", "n_train", "z_value"
    )
    return input_df.mapInArrow(_tune_batches, _MODEL_SCHEMA)
