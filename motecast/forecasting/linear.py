"""Linear lag models with a bias and one weight per feature and lag, ordered oldest lag first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from motecast.forecasting.kinds import ModelKind
from motecast.forecasting.sequence import fit_gas_models
from motecast.functions.literals import build_named_struct
from motecast.functions.numbers import all_finite, dot_product, is_finite
from motecast.operators.frames import with_columns
from motecast.operators.series import FEATURES


def with_gas_model(
    vectors_df: DataFrame, gas_models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Join each series to the fleet-wide ``model`` for its gas, truncating the weights to the series' window.

    Lags beyond a series' window are zero-padded in training, so dropping their weights has no effect.
    ``gas_models_df`` has one row per gas, which makes it safe to broadcast.
    """
    weight_exprs = {
        f"{name}_weights": f"slice({name}_weights, -window_rows, window_rows)"
        for name in features
    }
    joined_df = vectors_df.join(
        broadcast(gas_models_df.selectExpr("gas", "bias", *weight_exprs)), "gas", "left"
    )
    return with_columns(
        joined_df, model=build_named_struct({"bias": "bias", **weight_exprs})
    ).drop("bias", *weight_exprs)


def build_linear_prediction(features: Sequence[str]) -> Column:
    """Build a Column that predicts the next standardised value from ``model`` and the lags of ``features``."""
    return expr(
        " + ".join(
            [
                "model.bias",
                *(dot_product(f"model.{f}_weights", f"{f}_lags") for f in features),
            ]
        )
    )


class LinearModels(ModelKind):
    """Linear models on the value and its rolling means. New models are trained per gas across all devices."""

    name = "linear"
    fields = {"bias": "double"} | {
        f"{name}_weights": "array<double>" for name in FEATURES
    }
    window_rows = "array_size(model.value_weights)"
    is_sound = " AND ".join(
        [
            is_finite("model.bias"),
            *[
                f"array_size(model.{name}_weights) = array_size(model.value_weights)"
                for name in FEATURES[1:]
            ],
            *[all_finite(f"model.{name}_weights") for name in FEATURES],
        ]
    )

    def fit(self, vectors_df: DataFrame, condition: str) -> DataFrame:
        return with_gas_model(vectors_df, fit_gas_models(vectors_df.where(condition)))

    def prediction(self) -> Column:
        return build_linear_prediction(FEATURES)


LINEAR = LinearModels()
