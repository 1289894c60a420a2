"""Near-duplicate detection with SimHash, using multi-index hashing for exact Hamming distance search.

Identical fingerprints are first deduplicated into one node. Distinct fingerprints are bucketed into
the slots of a ``HammingIndex``, each slot is joined to the slots in a small Hamming ball around it,
and tasks verify the full distances. Skewed slots are split into tiles and tasks emit spanning
forests, so a large cluster of near duplicates neither overloads one task nor produces all its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    pmod,
    struct,
)

from motecast.llm.arrays import slice_by_total_size, sizes_to_offsets, ranges
from motecast.llm.components import union_edges, with_component_leaders
from motecast.llm.documents import (
    anti_join_documents,
    document_key_columns,
    semi_join_documents,
    map_texts,
)
from motecast.llm.frames import (
    join_salted,
    materialize,
    with_salt,
    salts,
    with_group_aggregates,
)
from motecast.llm.hamming import FINGERPRINT_BITS, HammingIndex

_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() affects only A-Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` (a signed 64-bit integer) of each document.

    After ASCII lowercasing, a bit is set if it is set in the XXH64 of more than half of the shingles,
    counting duplicates. A text shorter than ``shingle_words`` is a single shingle, and a text with no
    words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(packed, np.int64)]

    return map_texts(
        documents, document_key_columns(), fingerprint_batch, "fingerprint long"
    )


def _build_tile_pairs(
    nodes: DataFrame, index: HammingIndex, tile_size: int
) -> DataFrame:
    """Return pairs of fingerprint lists, ``members`` and ``others``, that cover every pair within the Hamming radius."""
    bucketed = nodes.select("node", explode(index.slots("node")).alias("slot"))
    bucketed = with_group_aggregates(
        bucketed, ["slot"], "node", ceil(count("*") / tile_size).alias("n_tiles")
    )
    tiles = bucketed.groupBy(
        "slot", "n_tiles", pmod(F.hash("node"), "n_tiles").alias("tile")
    )
    tiles = materialize(
        tiles.agg(collect_list("node").alias("members")), "fingerprint-index"
    )

    # Hamming distance is symmetric, so probe only from the lower slot. The fingerprint lists are joined last.
    probes = tiles.select(
        "slot",
        "tile",
        "n_tiles",
        "members",
        explode(index.probes("slot")).alias("other_slot"),
    )
    probes = probes.where(
        "other_slot > slot OR other_slot = slot AND (n_tiles > 1 OR size(members) > 1)"
    )
    other_tiles = tiles.selectExpr(
        "slot AS other_slot", "tile AS other_tile", "members AS others"
    )
    matches = probes.select("slot", "tile", "other_slot").join(
        other_tiles.drop("others"), "other_slot"
    )
    matches = matches.where("other_slot > slot OR other_tile >= tile")
    return (
        matches.join(tiles, ["slot", "tile"])
        .join(other_tiles, ["other_slot", "other_tile"])
        .select("members", "others")
    )


def _build_spanning_forest(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's two lists pairwise and return a spanning forest of the pairs within ``max_distance``."""
    n_members, n_others = (
        column.value_lengths().to_numpy() for column in tile_pairs.columns
    )
    values = np.concatenate(
        [column.flatten().to_numpy() for column in tile_pairs.columns]
    )
    nodes, node_indices = np.unique(values, return_inverse=True)
    bits = values.view(np.uint64)
    roots = np.arange(len(nodes))
    candidate_offsets = np.repeat(
        n_members.sum() + sizes_to_offsets(n_others)[:-1], n_members
    )
    n_candidates = np.repeat(n_others, n_members)
    for chunk in slice_by_total_size(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(chunk.start, chunk.stop), n_candidates[chunk])
        right = ranges(candidate_offsets[chunk], n_candidates[chunk])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_edges(roots, node_indices[left[is_match]], node_indices[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(column.value_lengths().to_numpy() for column in batch.columns)
        for chunk in slice_by_total_size(sizes, _PAIRS_PER_BATCH):
            yield _build_spanning_forest(batch[chunk], max_distance)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    n_segments: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to the output of ``fingerprints``; see ``find_near_duplicates``.

    ``n_segments`` and ``tile_size`` affect only performance. With three segments, each fingerprint is
    compared with about one in 60,000 of the others; use two for more than ten billion documents.
    """
    member = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash").alias(
        "member"
    )
    salted = materialize(
        with_salt(
            fingerprints_df.select(member, col("fingerprint").alias("node")), "member"
        ),
        "fingerprints",
    )
    nodes = materialize(
        salted.groupBy("node").agg(F.min("member").alias("first_member"), salts()),
        "fingerprint-nodes",
    )
    tile_pairs = _build_tile_pairs(
        nodes, HammingIndex(max_distance, n_segments), tile_size
    )
    edges = tile_pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "node long, other long",
    )
    # A retried task may emit a different spanning forest. Materialize so that no shuffle mixes two attempts' output.
    edges = materialize(edges, "fingerprint-links")
    return join_salted(
        salted, with_component_leaders(nodes, edges), ["node"]
    ).selectExpr(
        "member.doc_id",
        "member.text_hash",
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        "member = leader AS kept",
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    smallest id in the component) and ``kept`` (true for the document with that id). Null and empty texts
    have fingerprint 0 and are grouped normally. Null ids sort last, and ``text_hash`` breaks ties between
    equal ids. Texts are never truncated. Duplicate rows get identical results, and extra columns are
    ignored regardless of name. Empty input produces empty output.
    ``n_segments`` affects only performance; see ``group_fingerprints``.
    """
    return group_fingerprints(
        fingerprints(documents, shingle_words), max_distance, n_segments
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int = 3,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns, even if that row is duplicated."""
    components = find_near_duplicates(
        documents, shingle_words, max_distance, n_segments
    )
    row_counts = components.groupBy("doc_id", "text_hash", "kept").agg(
        count("*").alias("n_rows")
    )
    duplicate_keys = materialize(
        row_counts.where("NOT kept OR n_rows > 1"), "surplus-documents"
    )
    representatives = semi_join_documents(documents, duplicate_keys.where("kept"))
    representatives = (
        representatives.groupBy(*document_key_columns())
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )
    return anti_join_documents(documents, duplicate_keys).union(representatives)
