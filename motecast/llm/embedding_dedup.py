"""Near-duplicate embedding detection using multi-pass random-hyperplane LSH.

In each pass, a vector's *key* is its concatenated random-hyperplane bits. Vectors are sorted by
key, and each is compared with a bounded window of its neighbours. A *run* is an LSH bucket: the
vectors that share a key prefix. If a run is larger than the window, the window extends over the
whole run, so large groups of near duplicates lose no links. The verified links of all passes are unioned.

Real embeddings are anisotropic, so hyperplanes through the origin would put most of them in a few
runs. The hyperplanes therefore pass through the centroid of a bounded sample. Centring widens the
angle between linked vectors, and the number of passes accounts for that.

The sort order is partitioned at run boundaries into *segments*, which tasks sort and search
independently. A run too large for one task is hash-partitioned into *tiles*, and each task compares
one pair of tiles, so even a run holding a third of all vectors is distributed across the cluster.
Pairs within a run are never shuffled: each is counted in the first pass in which its vectors share
a run, and the task returns only per-vector counts and a spanning forest. That pass can be computed
from the two vectors alone, so the passes are independent.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import acos, ceil, log1p, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from motecast.llm.components import union_edges, with_component_leaders
from motecast.llm.frames import (
    MAX_BROADCAST_ROWS,
    join_salted,
    materialize,
    with_salt,
    salts,
    with_group_aggregates,
)

_KEY_BITS = 48
_ROWS_PER_BATCH = 256
_NO_PASS = -1

_RUN_KEYS = ["pass_no", "dimensions", "run"]
_CELL_KEYS = ["pass_no", "dimensions", "segment", "lower", "upper"]
_EDGE_SCHEMA = "node long, other long, n_links long, is_pair boolean"


@dataclass(frozen=True)
class ProjectionSettings:
    """LSH settings. The number of passes is chosen to find a pair at exactly ``min_cosine`` with probability ``recall``.

    Counting the links in a group of g near duplicates takes about g * g / 2 comparisons. With
    ``whole_runs`` disabled, windows are never extended: the cost is linear, and ``n_links`` is a lower bound.
    The centroid is estimated from at most ``sample_vectors`` vectors.
    Each shuffle holds ``passes_at_a_time`` copies of the vectors; this and ``max_broadcast_rows`` affect only performance.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    window: int = 256
    segment_windows: int = 8
    whole_runs: bool = True
    seed: int = 0
    sample_vectors: int = 1024
    passes_at_a_time: int = 3
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")
        if min(self.window, self.segment_windows, self.passes_at_a_time) < 1:
            raise ValueError("windows, segments and groups of passes must not be empty")

    def _passes_for(self, n_bits: int, mean_cosine: float) -> int:
        centred_cosine = (self.min_cosine - mean_cosine) / (1 - mean_cosine)
        collision_prob = (1 - acos(centred_cosine) / pi) ** n_bits
        return (
            ceil(log1p(-self.recall) / log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def run_bits(self, n_vectors: int, mean_cosine: float = 0.0) -> int:
        """Return the key prefix length that minimises comparisons, given the ``mean_cosine`` of unrelated vectors."""

        def estimate_cost(n_bits: int) -> float:
            return self._passes_for(n_bits, mean_cosine) * max(
                n_vectors / 2**n_bits, self.window
            )

        return min(range(_KEY_BITS), key=estimate_cost)

    def n_passes(self, n_vectors: int, mean_cosine: float = 0.0) -> int:
        """Return the number of passes needed for the target recall, assuming each compares all pairs within a run."""
        return self._passes_for(self.run_bits(n_vectors, mean_cosine), mean_cosine)


def estimate_centroid(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Estimate the centroid of unrelated unit vectors, scaled so that its squared norm is their mean cosine.

    Only the first of any near duplicates is used, so that even a very large group doesn't bias the estimate.
    """
    deduplicated = sample[~np.tril(sample @ sample.T >= min_cosine, -1).any(axis=1)]
    n = len(deduplicated)
    total = deduplicated.sum(axis=0)
    if n < 2 or total @ total <= n:
        return np.zeros_like(total)
    mean_cosine = min((total @ total - n) / (n * (n - 1)), min_cosine * (1 - 1e-9))
    return total * np.sqrt(mean_cosine / (total @ total))


class Hyperplanes:
    """Random-hyperplane hash functions for all passes. Each task generates them lazily from the seed.

    The hyperplanes pass through ``centroid`` for vectors of the same dimension, and through the origin otherwise.
    """

    def __init__(
        self, settings: ProjectionSettings, n_vectors: int, centroid: np.ndarray
    ) -> None:
        dataset_stats = n_vectors, float(centroid @ centroid)
        self.n_passes = settings.n_passes(*dataset_stats)
        self.run_bits = settings.run_bits(*dataset_stats)
        self._seed = settings.seed
        self._centre = centroid
        self._drawn = {}

    def keys(
        self, vectors: np.ndarray, pass_no: int, n_bits: int = _KEY_BITS
    ) -> np.ndarray:
        """Return the leading ``n_bits`` of each vector's key."""
        cache_key = self._seed, vectors.shape[1], pass_no
        if cache_key not in self._drawn:
            self._drawn[cache_key] = np.random.default_rng(cache_key).normal(
                size=(_KEY_BITS, vectors.shape[1])
            )
        normals = self._drawn[cache_key][:n_bits]
        thresholds = (
            normals @ self._centre if vectors.shape[1] == len(self._centre) else 0
        )
        return (vectors @ normals.T > thresholds) @ (1 << np.arange(n_bits)[::-1])

    def runs(self, vectors: np.ndarray, pass_no: int) -> np.ndarray:
        """Return each vector's run (LSH bucket) in the given pass."""
        return self.keys(vectors, pass_no, self.run_bits)

    def first_shared_pass(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the first pass in which each pair of rows shares a run, or ``_NO_PASS`` if there is none."""
        first_pass = np.full(len(left), _NO_PASS)
        pending = np.arange(len(left))
        for pass_no in range(self.n_passes):
            if not len(pending):
                break
            is_paired = np.zeros(len(vectors), bool)
            runs = np.zeros(len(vectors), np.int64)
            is_paired[left] = is_paired[right] = True
            runs[is_paired] = self.runs(vectors[is_paired], pass_no)
            runs_differ = runs[left] != runs[right]
            first_pass[pending[~runs_differ]] = pass_no
            pending = pending[runs_differ]
            left = left[runs_differ]
            right = right[runs_differ]
        return first_pass


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        np.asarray(pc.list_flatten(embeddings))
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_hyperplanes(nodes: DataFrame, settings: ProjectionSettings) -> Hyperplanes:
    """Build hyperplanes through the centroid of the sampled vectors that have the most common dimension."""
    n_vectors = nodes.count()
    oversampled = nodes.where(
        col("tie") / 2.0**64 + 0.5 <= 2 * settings.sample_vectors / max(n_vectors, 1)
    )
    sample = oversampled.orderBy("tie").limit(settings.sample_vectors).toArrow()
    if not len(sample):
        return Hyperplanes(settings, n_vectors, np.zeros(0))
    embeddings = sample["embedding"].filter(
        pc.equal(sample["dimensions"], pc.mode(sample["dimensions"])[0]["mode"])
    )
    return Hyperplanes(
        settings,
        n_vectors,
        estimate_centroid(_normalize_vectors(embeddings), settings.min_cosine),
    )


def _assign_runs(
    nodes: DataFrame, planes: Hyperplanes, passes: tuple[int, ...]
) -> DataFrame:
    """Return one row per node and pass, with the node's ``run``. ``passes`` must be consecutive."""

    @arrow_udf("array<long>")
    def compute_runs(embeddings: pa.Array) -> pa.Array:
        dims = np.asarray(pc.list_value_length(embeddings))
        runs = np.empty((len(embeddings), len(passes)), np.int64)
        for dim in np.unique(dims):
            vectors = _normalize_vectors(embeddings.filter(dims == dim))
            runs[dims == dim] = np.stack(
                [planes.runs(vectors, pass_no) for pass_no in passes], axis=1
            )
        return pa.ListArray.from_arrays(
            np.arange(0, runs.size + 1, len(passes)), runs.ravel()
        )

    node_runs = nodes.select(
        "*", posexplode(compute_runs("embedding")).alias("pass_no", "run")
    )
    return node_runs.withColumn("pass_no", col("pass_no") + passes[0])


def _assign_cells(node_runs: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Assign each node to its *cells* (comparison groups): its segment, or every pair of tiles that includes its own."""
    n_tiles = F.ceil(count("*") / (settings.window * settings.segment_windows)).alias(
        "n_tiles"
    )
    skewed_runs = materialize(
        node_runs.groupBy(*_RUN_KEYS).agg(n_tiles).where("n_tiles > 1"), "crowded-runs"
    )
    if skewed_runs.count() <= settings.max_broadcast_rows:
        node_runs = node_runs.join(broadcast(skewed_runs), _RUN_KEYS, "left").fillna(
            1, "n_tiles"
        )
    else:
        node_runs = with_group_aggregates(node_runs, _RUN_KEYS, "node", n_tiles)
    tiled = node_runs.withColumn("tile", pmod(xxhash64("tie", "pass_no"), "n_tiles"))
    tile_pairs = tiled.withColumn(
        "facing",
        expr("explode(sequence(0, n_tiles - 1))" if settings.whole_runs else "tile"),
    )
    segment_expr = (
        f"if(n_tiles > 1, -1 - run, run DIV {settings.segment_windows}) AS segment"
    )
    cells = tile_pairs.selectExpr(
        "*",
        segment_expr,
        "least(tile, facing) AS lower",
        "greatest(tile, facing) AS upper",
    )
    return cells.drop("n_tiles", "facing")


def _compare_cell_pairs(
    cell: pa.Table, planes: Hyperplanes, settings: ProjectionSettings
) -> pa.Table:
    """Sort a cell and verify the pairs in each window. In a two-tile cell, only cross-tile pairs are compared."""
    pass_no = cell["pass_no"][0].as_py()
    vectors = _normalize_vectors(cell["embedding"])
    order = np.lexsort(
        [cell["tie"], planes.keys(vectors, pass_no), cell["run"], cell["tile"]]
    )
    nodes, copies, runs, tiles = (
        cell[name].to_numpy()[order] for name in ("node", "copies", "run", "tile")
    )
    vectors = vectors[order]
    window_ends = np.arange(len(cell)) + settings.window + 1
    if settings.whole_runs:
        window_ends = np.maximum(window_ends, np.searchsorted(runs, runs, "right"))
    lower_end = np.searchsorted(tiles, tiles[0], "right")
    upper_start = np.searchsorted(tiles, tiles[-1])
    n_links = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    edge_tables = []

    def emit_edges(
        src: np.ndarray, dst: np.ndarray, counts: np.ndarray, is_pair: bool
    ) -> None:
        columns = nodes[src], nodes[dst], counts, np.full(len(src), is_pair)
        edge_tables.append(
            pa.table(list(columns), ["node", "other", "n_links", "is_pair"])
        )

    for start in range(0, lower_end, _ROWS_PER_BATCH):
        stop = min(start + _ROWS_PER_BATCH, lower_end)
        right_start = max(start, upper_start)
        left, right = np.nonzero(
            vectors[start:stop] @ vectors[right_start : window_ends[stop - 1]].T
            >= settings.min_cosine
        )
        pairs = np.stack([left + start, right + right_start])
        pairs = pairs.compress(
            (pairs[0] < pairs[1]) & (pairs[1] < window_ends[pairs[0]]), axis=1
        )
        owner_pass = (
            planes.first_shared_pass(vectors, *pairs)
            if settings.whole_runs
            else np.full(pairs.shape[1], _NO_PASS)
        )
        owned_pairs = pairs[:, owner_pass == pass_no]
        unowned_pairs = pairs[:, owner_pass == _NO_PASS]
        np.add.at(n_links, owned_pairs.ravel(), copies[owned_pairs[::-1].ravel()])
        union_edges(roots, *owned_pairs)
        emit_edges(
            unowned_pairs.ravel(),
            unowned_pairs[::-1].ravel(),
            copies[unowned_pairs[::-1].ravel()],
            True,
        )
    linked = np.flatnonzero(n_links)
    emit_edges(linked, roots[linked], n_links[linked], False)
    return pa.concat_tables(edge_tables).combine_chunks()


def _build_similarity_edges(
    nodes: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return edges (``node``, ``other``) that span the similarity graph, each with a partial ``n_links`` for its node."""
    nodes = nodes.selectExpr(
        "node", "digest[0] AS tie", "copies", "dimensions", "embedding"
    )
    planes = _build_hyperplanes(nodes, settings)
    edge_dfs = []
    for passes in batched(range(planes.n_passes), settings.passes_at_a_time):
        cells = _assign_cells(_assign_runs(nodes, planes, passes), settings).groupBy(
            *_CELL_KEYS
        )
        edge_dfs.append(
            materialize(
                cells.applyInArrow(
                    lambda cell: _compare_cell_pairs(cell, planes, settings),
                    _EDGE_SCHEMA,
                ),
                "links",
            )
        )
    edges = reduce(DataFrame.union, edge_dfs)
    # Deduplicate pairs that no pass owns, since every window containing them emits them.
    return (
        edges.where("NOT is_pair")
        .union(edges.where("is_pair").distinct())
        .drop("is_pair")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; nor
    are vectors of different dimensions. Identical vectors, including duplicate rows, are always linked
    and are deduplicated before the search. Null ids sort last. An empty input returns no rows.
    """
    is_valid = expr(
        "(forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)) IS TRUE"
    )
    inputs = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid_rows = with_salt(inputs.where(is_valid), "vec_id")
    member_aggs = F.min("vec_id").alias("first_member"), count("*").alias("copies")
    distinct_vectors = valid_rows.groupBy("embedding").agg(*member_aggs, salts())
    # Join rows back to their nodes on a 128-bit digest to avoid shuffling the vectors again.
    digest = array(*(xxhash64(lit(seed), "embedding") for seed in range(2)))
    node_cols = {
        "node": monotonically_increasing_id(),
        "digest": digest,
        "dimensions": size("embedding"),
    }
    nodes = materialize(distinct_vectors.withColumns(node_cols), "distinct-vectors")

    edges = _build_similarity_edges(nodes, settings)
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    leaders = with_component_leaders(nodes.drop("embedding"), edges).join(
        link_counts, "node", "left"
    )
    joined = join_salted(
        valid_rows.select("vec_id", "salt", digest.alias("digest")), leaders, ["digest"]
    )
    valid_results = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "leader AS component_id",
    )
    invalid_results = inputs.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )
