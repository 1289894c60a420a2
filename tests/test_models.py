"""Test the fitted linear models against NumPy reference computations on all samples, and on holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from motecast.forecasting.absolute_error import fit_absolute_error
from motecast.forecasting.horizon import predict_holdout
from motecast.forecasting.linear import LINEAR
from motecast.forecasting.pooled_ridge import fit_pooled_ridge, forecast_pooled_ridge
from motecast.forecasting.sequence import fit_gas_models
from motecast.forecasting.series_ridge import PENALTIES, tune_series_ridge
from motecast.functions.limits import Limits
from motecast.operators.features import lag_windows, build_series_vectors
from motecast.operators.frames import with_columns
from motecast.operators.series import FEATURES
from motecast.sinks.scratch import checkpoint
from tests.builders import make_daily_rows, days_of, generate_gas_series
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def vectors(spark):
    """Series of several lengths, with outliers and nulls. NH3 is constant on all devices, and SO2 on all but one."""
    device_rows = []
    for index, n_days in enumerate([13, 14, 25, 25, 60, 130]):
        gases = generate_gas_series(n_days, index) | {
            "nh3": [3.3] * n_days,
            "co": [None] * n_days,
        }
        gases["pm25"][5], gases["pm25"][-2], gases["pm10"][7] = 400.0, None, None
        device_rows.append(
            make_daily_rows(
                f"n{index}", **gases | ({} if n_days == 14 else {"so2": [0.0] * n_days})
            )
        )
    return checkpoint(build_series_vectors(days_of(*device_rows)))


@pytest.fixture(scope="module")
def samples(vectors) -> pd.DataFrame:
    return (
        lag_windows(vectors.where("value_sd > 0"))
        .orderBy("target_day")
        .toArrow()
        .to_pandas()
    )


def pool_training_samples(samples: pd.DataFrame):
    """Yield each gas with its training inputs (most recent lag first, zero-padded to 30) and targets."""
    for gas, rows in samples[samples.split == "train"].groupby("gas"):
        inputs = [np.pad(lags[::-1], (0, 30 - len(lags))) for lags in rows.value_lags]
        yield gas, np.array(inputs), rows.target.to_numpy()


def fit_ridge(
    inputs: np.ndarray, targets: np.ndarray, penalty: float, sample_weights=1.0
) -> np.ndarray:
    """Return the ridge bias and weights, using least squares augmented with one penalty row per weight."""
    n_samples, n_features = inputs.shape
    sqrt_weights = np.sqrt(np.broadcast_to(sample_weights, n_samples))
    weighted = np.column_stack([np.ones(n_samples), inputs]) * sqrt_weights[:, None]
    augmented = np.vstack(
        [weighted, np.sqrt(penalty * n_samples) * np.eye(n_features + 1)[1:]]
    )
    return np.linalg.lstsq(
        augmented, np.concatenate([targets * sqrt_weights, np.zeros(n_features)])
    )[0]


def test_pooled_ridge_fit(vectors, samples):
    expected = [
        (gas, lag, weight, len(targets))
        for gas, inputs, targets in pool_training_samples(samples)
        for lag, weight in enumerate(fit_ridge(inputs, targets, 0.001))
    ]
    assert_same_rows(fit_pooled_ridge(vectors), expected)


def test_pooled_ridge_forecast_recurses_on_unclipped_predictions(vectors, samples):
    models = {
        gas: fit_ridge(inputs, targets, 0.001)
        for gas, inputs, targets in pool_training_samples(samples)
    }
    expected = []
    for series in vectors.where("n_days >= 14").collect():
        z = list(series.z_value)
        model = models.get(series.gas, np.zeros(31))
        for _ in range(4):
            z.append(
                model[0]
                + np.dot(
                    model[1 : series.window_rows + 1], z[::-1][: series.window_rows]
                )
            )
        values = np.array(z[-4:]) * series.value_sd + series.value_mean
        clipped = np.clip(values, 19.5, 20) if series.gas == "o3" else values
        expected.append((series.device_id, series.gas, list(clipped)))
    forecasts = forecast_pooled_ridge(
        vectors, fit_pooled_ridge(vectors), Limits({"o3": (19.5, 20)})
    )
    assert_same_rows(forecasts.select("device_id", "gas", "forecast"), expected)


def test_series_ridge_tuning(vectors, samples):
    expected = []
    for series_key, rows in samples.groupby(["device_id", "gas"]):
        inputs = np.stack(rows.value_lags)
        targets = rows.target.to_numpy()
        n_train = sum(rows.split == "train")
        n_fit = 4 * n_train // 5
        candidates = []
        for penalty in PENALTIES:
            bias, *weights = fit_ridge(inputs[:n_fit], targets[:n_fit], penalty)
            errors = np.abs(bias + inputs @ weights - targets)
            candidates.append(
                (
                    *series_key,
                    penalty,
                    bias,
                    weights,
                    errors[n_fit:n_train].mean(),
                    errors[n_train:].mean(),
                )
            )
        best_mae = min(candidate[-2] for candidate in candidates)
        expected.append(
            [candidate for candidate in candidates if candidate[-2] <= best_mae + 1e-9][
                -1
            ]
        )
    assert_same_rows(tune_series_ridge(vectors), expected, tolerance=1e-8)


def test_series_ridge_breaks_ties_by_largest_penalty(spark):
    (model,) = tune_series_ridge(
        build_series_vectors(days_of(make_daily_rows("n", pm25=[5.0] * 29 + [9.0])))
    ).collect()
    assert model.penalty == 10 and model.validation_mae == pytest.approx(0)


def test_absolute_error_fit_is_within_tolerance_of_optimum(vectors, samples):
    fitted = {row.gas: row for row in fit_absolute_error(vectors).collect()}
    assert set(fitted) == set(samples.gas)
    for gas, inputs, targets in pool_training_samples(samples):

        def absolute_errors(model: np.ndarray) -> np.ndarray:
            return np.abs(model[0] + inputs @ model[1:] - targets)

        def objective(model: np.ndarray) -> float:
            return absolute_errors(model).mean() + 0.001 * model[1:] @ model[1:]

        # Use iteratively reweighted least squares as the reference: it is slow but converges reliably.
        reference_model = np.zeros(31)
        for _ in range(600):
            reference_model = fit_ridge(
                inputs,
                targets,
                0.001,
                0.5 / np.maximum(absolute_errors(reference_model), 1e-8),
            )
        row = fitted[gas]
        assert row.n_train == len(targets)
        assert row.objective == pytest.approx(
            objective(np.array([row.bias, *row.weights])), rel=1e-9
        )
        assert row.objective <= 1.001 * objective(reference_model)


def test_absolute_error_fit_terminates_on_perfect_fit(spark):
    (model,) = fit_absolute_error(
        build_series_vectors(days_of(make_daily_rows("n", pm25=[5.0] * 29 + [9.0])))
    ).collect()
    assert model.objective < 1e-12


def test_sequence_model_is_independent_of_partitioning_and_holdout_data(vectors):
    corrupted = {
        f"z_{name}": f"transform(z_{name}, (z, at) -> IF(at < n_days - n_test, z, 99D))"
        for name in FEATURES
    }
    assert rows_of(
        fit_gas_models(with_columns(vectors, **corrupted).repartition(3))
    ) == rows_of(fit_gas_models(vectors))


def test_holdout_predictions_use_only_sample_lags(vectors):
    fitted = LINEAR.fit(vectors.where("n_days >= 14"), "true")
    expected = []
    for row in (
        lag_windows(vectors)
        .where("split = 'test'")
        .join(fitted, ["device_id", "gas"])
        .collect()
    ):
        z = row.model.bias + sum(
            np.dot(row.model[f"{f}_weights"], row[f"{f}_lags"]) for f in FEATURES
        )
        actual, predicted = (
            z_score * row.value_sd + row.value_mean for z_score in (row.target, z)
        )
        expected.append((row.device_id, row.gas, row.target_day, actual, predicted))
    assert_same_rows(predict_holdout(fitted, LINEAR.prediction()), expected)
