"""PCA whitening of embeddings, based on an exact scatter matrix.

1. Entries are quantized to integers by rounding down. Vectors are deduplicated so that duplicates
   don't bias the components.
2. Tasks compute exact partial moments from bit planes, and Spark sums them. No sum is rounded, so
   the model is bit-for-bit identical regardless of partitioning or task retries.
3. The driver centres the moments in integer arithmetic to avoid cancellation error, then computes
   the eigenvectors in double precision. It holds one matrix, whose size depends only on the dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from motecast.llm import bit_slices
from motecast.llm.frames import materialize

_BLOCK_ROWS = 8192

# Moments are split into signed limbs of this many bits, so Spark can sum over 2 ** 31 tasks without overflow.
_LIMB_BITS = 32

_MAX_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. All values are in quantized units, with ``resolution`` steps per input unit.

    ``sums`` holds the exact sums over the ``n`` distinct vectors. Each row of ``components`` is a unit
    eigenvector of their covariance with its largest entry positive, sorted by descending ``variances``.
    """

    resolution: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centre quantized vectors, project them onto the components and scale to unit variance."""
        # Subtract the mean's integer and fractional parts separately to preserve precision far from the origin.
        mean_int = [float(total // self.n) for total in self.sums]
        mean_frac = [
            (total - self.n * int(int_part)) / self.n
            for total, int_part in zip(self.sums, mean_int)
        ]
        return (vectors - np.array(mean_int) - np.array(mean_frac)) @ (
            self.components.T / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each quantized vector's squared distance from the mean, times ``n`` squared, as a Python integer."""
        mean_int = np.array(self.sums, object) // self.n
        remainder = np.array(self.sums, object) % self.n
        bound = max(-int(vectors.min(initial=0)), int(vectors.max(initial=0))) + max(
            map(abs, mean_int), default=0
        )
        dtype = (
            np.int64 if len(mean_int) * bound * max(bound, self.n) < 1 << 63 else object
        )
        offsets = vectors.astype(dtype) - mean_int.astype(dtype)
        squares = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainder.astype(dtype)).astype(object)
        return (
            self.n * self.n * squares
            - 2 * self.n * cross_terms
            + sum(remainder * remainder)
        )


@dataclass(frozen=True)
class WhitenedEmbeddings:
    """A fitted ``model``, the output of ``apply_whitening`` on its embeddings, and the whitening error.

    ``identity_error`` is the largest absolute entry of the covariance minus the identity, measured
    on the whitened distinct vectors.
    """

    model: WhiteningModel
    vectors: DataFrame
    identity_error: float


def _quantize_embeddings(embeddings: DataFrame, resolution: int) -> DataFrame:
    valid_df = embeddings.where(
        "forall(embedding, entry -> abs(double(entry)) < double('inf'))"
    )
    steps_expr = (
        f"transform(embedding, entry -> floor({resolution}D * double(entry))) AS steps"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", steps_expr)


def _iter_padded_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited slices of the batches, each with its ``steps`` as a matrix zero-padded to ``width``."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            sizes = pc.list_value_length(block["steps"]).to_numpy()
            matrix = np.zeros((len(block), width), np.int64)
            if sizes.max() > width:
                raise ValueError(
                    f"a vector has {sizes.max()} entries, but the model only {width}"
                )
            matrix[np.arange(width) < sizes[:, None]] = (
                block["steps"].flatten().to_numpy()
            )
            yield block, matrix


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's moment matrix, with one ``value`` per ``limb`` and ``cell``."""
    moments = np.zeros((width + 1, width + 1), object)
    for _, matrix in _iter_padded_blocks(batches, width):
        moments += bit_slices.compute_moments(matrix)
    cells = moments[np.triu_indices(width + 1)]
    signs = np.sign(cells).astype(np.int64)
    remaining = np.abs(cells)
    limb = 0
    while remaining.any():
        values = signs * (remaining & ((1 << _LIMB_BITS) - 1)).astype(np.int64)
        yield pa.record_batch(
            {
                "limb": np.full(len(cells), limb),
                "cell": np.arange(len(cells)),
                "value": values,
            }
        )
        remaining = remaining >> _LIMB_BITS
        limb = limb + 1


def _compute_moments(distinct_df: DataFrame, width: int) -> np.ndarray:
    partials = distinct_df.mapInArrow(
        partial(_compute_partial_moments, width=width),
        "limb long, cell long, value long",
    )
    limbs, cells, values = map(
        np.asarray, partials.groupBy("limb", "cell").sum("value").toArrow().columns
    )
    upper = np.triu_indices(width + 1)
    moments = np.zeros((width + 1, width + 1), object)
    np.add.at(
        moments,
        (upper[0][cells], upper[1][cells]),
        values.astype(object) << (_LIMB_BITS * limbs).astype(object),
    )
    return moments + np.triu(moments, 1).T


def _fit_whitening_model(
    distinct_df: DataFrame, n_components: int | None, resolution: int
) -> WhiteningModel:
    (width,) = distinct_df.selectExpr("coalesce(max(size(steps)), 0)").first()
    moments = _compute_moments(distinct_df, width)
    n, sums = moments[0, 0], moments[0, 1:]
    covariance = ((n * moments[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(
        np.float64
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * width * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][: max(n - 1, 0)][
        :n_components
    ]
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[top_indices]
    ]
    components = np.reshape(components, (len(top_indices), width))
    return WhiteningModel(
        resolution,
        n,
        tuple(sums),
        components,
        variances[top_indices],
        covariance.trace(),
    )


def _compute_identity_error(distinct_df: DataFrame, model: WhiteningModel) -> float:
    size = len(model.variances) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for _, matrix in _iter_padded_blocks(batches, len(model.sums)):
            augmented = np.column_stack([np.ones(len(matrix)), model.project(matrix)])
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    if size == 1:
        return 0.0
    sums = (
        distinct_df.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    means = sums.sort_by("cell").column(1).to_numpy().reshape(size, size) / model.n
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(size - 1)
        ).max()
    )


def apply_whitening(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return each valid row's ``vec_id``, ``whitened`` vector and exact ``deviation`` (null beyond 38 digits).

    Rows are handled as in ``whiten_embeddings``. A vector longer than the model's dimension raises an error.
    """

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in _iter_padded_blocks(batches, len(model.sums)):
            whitened = model.project(matrix)
            list_array = pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * whitened.shape[1], whitened.ravel()
            )
            deviations = [
                value if value < 10**_MAX_DECIMAL_PRECISION else None
                for value in model.deviations(matrix)
            ]
            columns = (
                block["vec_id"],
                list_array,
                pa.array(deviations, pa.decimal128(_MAX_DECIMAL_PRECISION)),
            )
            yield pa.record_batch(list(columns), ["vec_id", "whitened", "deviation"])

    schema = f"vec_id long, whitened array<double>, deviation decimal({_MAX_DECIMAL_PRECISION}, 0)"
    return _quantize_embeddings(embeddings, model.resolution).mapInArrow(
        whiten_batches, schema
    )


def whiten_embeddings(
    embeddings: DataFrame, n_components: int | None = None, resolution: int = 256
) -> WhitenedEmbeddings:
    """Fit the top ``n_components`` (default: all) on rows of ``vec_id`` and ``embedding``, and whiten those rows.

    Rows whose vector is null or contains a null or non-finite entry are dropped. Shorter vectors,
    including empty ones, are zero-padded to the longest, and quantized entries are clamped to the
    64-bit range. Duplicate rows and vectors are deduplicated for fitting, but all are whitened. Null
    ids are allowed. Zero-variance directions can't be whitened and are omitted, so a small input may
    yield fewer components. For tied variances, any basis of the eigenspace is valid, and the choice
    is deterministic. Other columns are ignored, whatever their names. Empty input gives empty output.
    """
    distinct_df = materialize(
        _quantize_embeddings(embeddings, resolution).select("steps").distinct(),
        "distinct-grid-vectors",
    )
    model = _fit_whitening_model(distinct_df, n_components, resolution)
    return WhitenedEmbeddings(
        model,
        apply_whitening(embeddings, model),
        _compute_identity_error(distinct_df, model),
    )
