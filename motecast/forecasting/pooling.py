"""Distributed aggregation of the sufficient statistics used to fit pooled models.

A linear fit needs only the Gram matrix of its samples. Each task builds the lag windows for its
partition and computes partial sums by matrix multiplication; Spark then sums those element-wise.
The driver collects one fixed-size matrix per gas, regardless of the number of devices.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from motecast.operators.features import IS_TRAINABLE, MAX_WINDOW_ROWS
from motecast.operators.frames import aggregate

RIDGE_PENALTY = 0.001

# Limits each task's in-memory sample matrix to a few megabytes.
_SERIES_PER_BATCH = 128


def select_training_series(vectors_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter to trainable series and select only the columns that ``build_sample_matrix`` needs."""
    trainable_df = vectors_df.where(IS_TRAINABLE)
    return trainable_df.selectExpr(
        "gas", "window_rows", "n_train", "n_fit", *[f"z_{name}" for name in features]
    )


def get_sample_indices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the series index and zero-based index within that series for each row of ``build_sample_matrix``."""
    counts = batch["n_train"].to_numpy()
    series_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        series_idx,
        np.arange(len(series_idx)) - (np.cumsum(counts) - counts)[series_idx],
    )


def build_sample_matrix(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """Build one row per training sample: a constant 1, each feature's 30 lags (oldest first) and the target.

    Lags beyond a series' window are padded with 0, the mean of a standardised feature.
    """
    series_idx, sample_idx = get_sample_indices(batch)
    window_rows = batch["window_rows"].to_numpy()[series_idx]
    lengths = batch["z_value"].value_lengths().to_numpy()
    target_idx = (np.cumsum(lengths) - lengths)[series_idx] + window_rows + sample_idx
    window_mask = np.arange(MAX_WINDOW_ROWS, 0, -1) <= window_rows[:, None]

    def build_lags(feature: str) -> np.ndarray:
        padded_values = np.concatenate(
            [np.zeros(MAX_WINDOW_ROWS), batch[f"z_{feature}"].flatten().to_numpy()]
        )
        return (
            sliding_window_view(padded_values, MAX_WINDOW_ROWS)[target_idx]
            * window_mask
        )

    return np.column_stack(
        [
            np.ones(len(target_idx)),
            *map(build_lags, features),
            batch["z_value"].flatten().to_numpy()[target_idx],
        ]
    )


def sum_by_gas(
    series_df: DataFrame, statistic_fn: Callable[[str, pa.RecordBatch], np.ndarray]
) -> dict[str, np.ndarray]:
    """Apply ``statistic_fn`` to batches of each gas's series and sum its flattened, fixed-size results per gas."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for gas in batch["gas"].unique().to_pylist():
                gas_batch = batch.filter(pc.equal(batch["gas"], gas))
                for start in range(0, gas_batch.num_rows, _SERIES_PER_BATCH):
                    sums[gas] = (
                        sums.get(gas, 0)
                        + statistic_fn(
                            gas, gas_batch.slice(start, _SERIES_PER_BATCH)
                        ).ravel()
                    )
        for gas, values in sums.items():
            yield pa.record_batch(
                {
                    "gas": pa.repeat(gas, values.size),
                    "cell": np.arange(values.size),
                    "total": values,
                }
            )

    partial_sums_df = series_df.mapInArrow(
        sum_partition, "gas string, cell bigint, total double"
    )
    totals = (
        aggregate(partial_sums_df, ["gas", "cell"], "sum(total) AS total")
        .toArrow()
        .sort_by("cell")
    )
    return {
        gas: totals.filter(pc.equal(totals["gas"], gas))["total"].to_numpy()
        for gas in sorted(totals["gas"].unique().to_pylist())
    }


def solve_ridge(gram_matrix: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
    """Return the bias and weights that minimise the mean squared error plus an L2 penalty on the weights.

    ``gram_matrix`` is ``samples.T @ samples``. ``penalty`` is a scalar or one value per weight.
    """
    moments = gram_matrix / gram_matrix[0, 0]
    penalties = np.concatenate([[0.0], np.broadcast_to(penalty, len(moments) - 2)])
    return np.linalg.solve(moments[:-1, :-1] + np.diag(penalties), moments[:-1, -1])
