"""Model inputs: imputed and standardised features, lag windows, and the chronological train/test split.

The models consume *vectors*: the rows of ``collect_series_arrays`` with their standardised features. The
overlapping lag windows are up to thirty times larger, so they are built only where used and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from motecast.functions.literals import build_named_struct, text_literal
from motecast.functions.numbers import TOLERANCE, array_sum, is_finite
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns
from motecast.operators.series import (
    FEATURES,
    HAS_VALUES,
    SERIES_KEYS,
    collect_series_arrays,
)

MIN_MODEL_DAYS = 14
MAX_WINDOW_ROWS = 30

HAS_ENOUGH_DAYS = f"n_days >= {MIN_MODEL_DAYS}"
# A constant series has no training signal, and one whose variance overflows would corrupt a shared model.
IS_TRAINABLE = f"{HAS_ENOUGH_DAYS} AND value_sd > 0 AND {is_finite('value_sd')}"
WINDOW_ROWS = f"least({MAX_WINDOW_ROWS}, CAST(n_days DIV 3 AS INT))"


def scale_expr(feature: str) -> str:
    """Return SQL for a feature's scale: its standard deviation, or 1 if it is constant."""
    return f"IF({feature}_sd = 0, 1D, {feature}_sd)"


def standardise_expr(feature: str, value: str) -> str:
    """Return SQL for the z-score of a feature value."""
    return f"({value} - {feature}_mean) / {scale_expr(feature)}"


def unstandardise_expr(z: str) -> str:
    """Return SQL that converts a standardised prediction to original units. A constant series yields its constant."""
    return f"IF(value_sd = 0, value_mean, {z} * value_sd + value_mean)"


def with_split_sizes(series: DataFrame) -> DataFrame:
    """Add the window and split sizes derived from ``n_days``.

    Every row after the first ``window_rows`` is the target of a sample. The last ``n_test`` samples
    are held out: 20% for short series, 10% for long ones. Of the remaining ``n_train``, the first
    ``n_fit`` are used for fitting and the rest for validation if the model requires it.
    """
    samples = with_columns(
        series, window_rows=WINDOW_ROWS, n_samples=f"n_days - {WINDOW_ROWS}"
    )
    n_test = (
        "CAST(least((n_samples + 4) DIV 5, greatest(5, (n_samples + 9) DIV 10)) AS INT)"
    )
    return with_columns(
        samples,
        n_test=n_test,
        n_train=f"n_samples - {n_test}",
        n_fit=f"CAST(4 * (n_samples - {n_test}) DIV 5 AS INT)",
    )


def compute_holdout_split(days: DataFrame) -> DataFrame:
    """Compute the lag window size and train/test split for each device with enough days."""
    days_by_device = aggregate(
        days,
        ["device_id"],
        "CAST(count(*) AS INT) AS n_days",
        "collect_list(day) AS days",
    )
    return with_split_sizes(days_by_device.where(HAS_ENOUGH_DAYS)).selectExpr(
        "device_id",
        "n_days",
        "window_rows",
        "n_samples",
        "n_train",
        "n_test",
        "element_at(sort_array(days), -n_test) AS first_test_day",
    )


def _with_scalers(arrays: DataFrame, features: Sequence[str]) -> DataFrame:
    non_null_exprs = {}
    mean_exprs = {}
    raw_sd_exprs = {}
    sd_exprs = {}
    for name in features:
        non_null = f"{name}_known"
        mean = f"{name}_mean"
        sd = f"{name}_sd"
        non_null_exprs[non_null] = f"array_compact({name})"
        mean_exprs[mean] = f"try_divide({array_sum(non_null)}, size({non_null}))"
        mean_exprs[f"{name}_holes"] = f"n_days - size({non_null})"
        # Imputed values equal the mean, so they count in the denominator but add no deviation.
        sum_squares = f"aggregate({non_null}, 0D, (total, x) -> total + (x - {mean}) * (x - {mean}))"
        raw_sd_exprs[sd] = f"sqrt(try_divide({sum_squares}, n_days))"
        sd_exprs[sd] = f"IF({sd} < {TOLERANCE}, 0D, {sd})"
    for column_exprs in (non_null_exprs, mean_exprs, raw_sd_exprs, sd_exprs):
        arrays = with_columns(arrays, **column_exprs)
    return with_pushdown_barrier(arrays.drop(*non_null_exprs), "value_sd", "value_sd")


def with_model_inputs(arrays: DataFrame) -> DataFrame:
    """Convert the output of ``collect_series_arrays`` to vectors by applying ``with_split_sizes`` and adding:

    ``<feature>_mean``, ``_sd``, ``_holes``  each feature's scaler parameters and null count.
    ``filled``                             the values, with nulls imputed by the series mean.
    ``z_<feature>``                        each feature, mean-imputed and standardised.
    """
    features = [name for name in FEATURES if name in arrays.columns]
    vectors = with_columns(
        _with_scalers(arrays, features),
        filled="transform(value, x -> coalesce(x, value_mean))",
        **{
            f"z_{name}": f"transform({name}, x -> coalesce({standardise_expr(name, 'x')}, 0D))"
            for name in features
        },
    )
    return with_split_sizes(vectors.drop(*features[1:]))


def build_series_vectors(
    history: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the vectors for all series with at least one non-null value."""
    return with_model_inputs(collect_series_arrays(history, features).where(HAS_VALUES))


def get_feature_scalers(vectors: DataFrame) -> DataFrame:
    """Return the mean and scale used to impute, standardise and inverse-transform each feature of each series."""
    scalers = [
        build_named_struct(
            {
                "feature": text_literal(name),
                "n_filled": f"{name}_holes",
                "mean": f"{name}_mean",
                "sd": f"{name}_sd",
                "scale": scale_expr(name),
            }
        )
        for name in FEATURES
    ]
    return vectors.selectExpr(*SERIES_KEYS, f"inline(array({', '.join(scalers)}))")


def explode_from_index(vectors: DataFrame, first_index: str) -> DataFrame:
    """Explode each series into one row per array ``index``, from ``first_index`` to the end."""
    return vectors.selectExpr(
        "*", f"explode(sequence({first_index}, n_days - 1)) AS index"
    )


def build_model_features(vectors: DataFrame) -> DataFrame:
    """Return the imputed value and standardised features for every day of every series."""
    return explode_from_index(vectors, "0").selectExpr(
        *SERIES_KEYS,
        "days[index] AS day",
        "filled[index] AS filled_value",
        *[f"z_{name}[index] AS z_{name}" for name in FEATURES],
    )


def build_lag_columns(index: str, features: Sequence[str] = FEATURES) -> dict[str, str]:
    """Build ``<feature>_lags`` expressions: the ``window_rows`` standardised values before ``index``, oldest first."""
    return {
        f"{name}_lags": f"slice(z_{name}, {index} - window_rows + 1, window_rows)"
        for name in features
    }


def lag_windows(vectors: DataFrame) -> DataFrame:
    """Build sliding-window samples for series with enough days: each feature's lags, and the next value as target."""
    return explode_from_index(vectors.where(HAS_ENOUGH_DAYS), "window_rows").selectExpr(
        *SERIES_KEYS,
        "days[index] AS target_day",
        "IF(index < n_days - n_test, 'train', 'test') AS split",
        "z_value[index] AS target",
        *[f"{lags} AS {name}" for name, lags in build_lag_columns("index").items()],
    )
