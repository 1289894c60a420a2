"""Tests for embedding whitening against exact integer arithmetic and an SVD reference implementation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from motecast.llm import bit_slices, plans, plans_sql
from motecast.llm.whitening import apply_whitening, whiten_embeddings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_corpus_sql,
    make_df_from_tuples,
    add_conflicting_columns,
)


def make_embeddings_df(rows):
    return add_conflicting_columns(
        make_df_from_tuples("vec_id bigint, embedding array<double>", list(rows))
    )


def whiten_with_svd(
    quantized: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows, using the operator's sign convention, and the explained variance ratios."""
    quantized = quantized - quantized[0]
    unique_rows = np.unique(quantized, axis=0)
    _, singular_values, components = np.linalg.svd(
        unique_rows - unique_rows.mean(axis=0), full_matrices=False
    )
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    whitened = (
        (quantized - unique_rows.mean(axis=0))
        @ components[:n_components].T
        / singular_values[:n_components]
        * len(unique_rows) ** 0.5
    )
    return whitened, (singular_values**2 / (singular_values**2).sum())[:n_components]


@pytest.mark.parametrize("n_rows", [1, 63, 64, 65, 700])
@pytest.mark.parametrize("bits", [0, 8, 63])
def test_popcount_moments_are_exact(n_rows, bits):
    rows = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits - 1, (n_rows, 5), endpoint=True
    )
    rows[:, 2] = -7
    with_ones = np.column_stack([np.ones(n_rows, np.int64), rows]).astype(object)
    assert (bit_slices.compute_moments(rows) == with_ones.T @ with_ones).all()


@pytest.mark.parametrize(
    "reach", [2**power + step for power in range(25, 33) for step in (-1, 0)]
)
def test_moments_are_exact_beyond_64_bits(reach):
    rows = np.array([[-reach, reach, -reach]] + [[reach, -reach, -reach]] * 99)
    with_ones = np.column_stack([np.ones(100, np.int64), rows]).astype(object)
    assert (bit_slices.compute_moments(rows) == with_ones.T @ with_ones).all()


@pytest.mark.parametrize("n_rows", [255, 256, 65_535, 65_536, 70_000])
def test_handles_full_bit_planes_and_mixed_bit_widths_across_tiles(n_rows):
    rows = np.random.default_rng(0).integers(0, [2, 2**20, 1, 8, 2**19], (n_rows, 5))
    with_ones = np.column_stack([np.ones(n_rows, np.int64), rows])
    assert (bit_slices.compute_moments(rows) == with_ones.T @ with_ones).all()
    assert (
        len(bit_slices.pack_bit_planes(rows.T.astype(np.uint64))[0])
        == 1 + 20 + 1 + 3 + 19
    )


@pytest.mark.parametrize(("offset", "scale"), [(0, 1), (1e12, 1), (0, 1e9)])
def test_fit_ignores_duplicates_and_keeps_precision_at_large_offset_or_scale(
    spark, offset, scale
):
    rng = np.random.default_rng(1)
    vectors = offset + scale * rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors = np.concatenate([vectors, [vectors[0]] * 150])
    quantized = np.floor(256 * vectors).astype(np.int64)
    embeddings_df = make_embeddings_df(enumerate(vectors.tolist()))
    result = whiten_embeddings(embeddings_df.repartition(5), 4)
    rows, (whitened, explained) = result.vectors.orderBy(
        "vec_id"
    ).collect(), whiten_with_svd(quantized, 4)

    assert np.array([row.whitened for row in rows]) == pytest.approx(whitened, abs=1e-9)
    assert (
        result.model.explained == pytest.approx(explained, rel=1e-12)
        and result.identity_error < 1e-11
    )
    scaled_deviations = 300 * quantized.astype(object) - quantized[:300].astype(
        object
    ).sum(axis=0)
    assert [int(row.deviation) for row in rows] == (
        scaled_deviations * scaled_deviations
    ).sum(axis=1).tolist()
    assert (
        whiten_embeddings(embeddings_df.coalesce(1), 4).model.components
        == result.model.components
    ).all()


def test_handles_edge_case_vectors_and_tied_variances(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    valid_rows = [
        (1, [1.0]),
        (1, [1.0]),
        (None, [-1.0, 0.0, -0.0]),
        (3, [0.0, 1.0]),
        (4, [0.001, -1.0]),
        (5, []),
    ]
    result = whiten_embeddings(
        make_embeddings_df([*enumerate(invalid_vectors, 10), *valid_rows])
    )
    assert (
        result.model.n == 5
        and result.model.explained.tolist() == [0.5, 0.5]
        and result.identity_error < 1e-12
    )
    norms_df = result.vectors.selectExpr("vec_id", "hypot(whitened[0], whitened[1])")
    assert_same_rows(
        norms_df,
        [(vec_id, 2.5**0.5 if vector else 0.0) for vec_id, vector in valid_rows],
    )
    with pytest.raises(Exception, match="4 entries"):
        apply_whitening(make_embeddings_df([(1, [0.0] * 4)]), result.model).collect()


def test_clamps_values_to_quantization_range(spark):
    result = whiten_embeddings(make_embeddings_df([(1, [1e300]), (2, [-1e300])]))
    assert_same_rows(result.vectors, [(1, [1.0], None), (2, [-1.0], None)])


@pytest.mark.parametrize("vectors", [[], [[]], [[0.5, 1.0]] * 2])
def test_zero_variance_yields_no_components(spark, vectors):
    result = whiten_embeddings(make_embeddings_df(enumerate(vectors)), 4)
    assert result.identity_error == 0 and [
        row[1:] for row in result.vectors.collect()
    ] == [([], 0)] * len(vectors)


def test_plan_matches_reference_sql_and_svd(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    actual = (
        plans.whitened_embeddings(spark, str(data_dir))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    expected = run_corpus_sql(plans_sql.EMBEDDING_DEVIATIONS, data_dir, "embeddings")
    assert_same_rows(
        actual.select(expected.column_names).take(np.arange(0, len(actual), 4)),
        expected,
    )
    vectors = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    whitened, explained = whiten_with_svd(np.floor(256 * vectors), 4)
    assert actual["whitened"].to_numpy() == pytest.approx(whitened.ravel(), abs=1e-9)
    assert (
        actual["explained"].to_numpy()[:4] == pytest.approx(explained)
        and actual["identity_error"][0].as_py() < 1e-12
    )
