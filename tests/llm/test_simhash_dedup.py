"""Tests for SimHash fingerprints and near-duplicate groups against a reference SimHash and all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from motecast.llm import plans
from motecast.llm.simhash_dedup import (
    drop_near_duplicates,
    fingerprints,
    group_fingerprints,
    find_near_duplicates,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def components(simhashes: dict[int, int], max_distance: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]
    return find_connected_components(simhashes, edges)


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        "One",
        "a b c",
        "a b c d",
        "a b c d e",
        " ÄÖ Straße\N{NO-BREAK SPACE}X\x1cy\x85z İ ",
        "la " * 9 + "di da",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = fingerprints(make_documents_df(*rows)).drop("text_hash")
    assert_same_rows(
        actual, [(row[0], to_signed_int64(simhash(row[1]))) for row in rows]
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "tile_size"),
    [(4, 3, 16), (3, 2, 4096), (1, 4, 4096)],
)
def test_indexed_grouping_matches_all_pairs_comparison(
    spark, max_distance, n_segments, tile_size
):
    rng = random.Random(n_segments)

    def flip_bits(bits: int, n: int, positions=range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, n))

    bases = [rng.getrandbits(64) for _ in range(400)]
    values = [
        *bases,
        *(flip_bits(base, max_distance + n % 2) for n, base in enumerate(bases)),
        0,
        1,
        2**64 - 1,
    ]
    values += [bases[0]] * 100 + [
        flip_bits(bases[1], 8, range(30, 64)) for _ in range(200)
    ]
    simhashes = dict(zip(rng.sample(range(-50, 5000), len(values)), values))
    rows = [
        {"doc_id": n, "text_hash": 0, "fingerprint": to_signed_int64(bits)}
        for n, bits in simhashes.items()
    ]
    fingerprints_df = make_df(
        "doc_id bigint, text_hash bigint, fingerprint bigint", rows
    )
    actual = group_fingerprints(
        fingerprints_df, max_distance, n_segments, tile_size
    ).select("doc_id", "component_id", "kept")
    assert_same_rows(
        actual,
        [
            (n, root, n == root)
            for n, root in components(simhashes, max_distance).items()
        ],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    original = generate_text("original", 3000)
    duplicates = [
        (3, original),
        (2, f"{original} more"),
        (4, original.upper()),
        (None, original),
    ]
    documents = make_documents_df(*duplicates, *make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (2, 9001, 9004, 9005, 9006, 9007, 9007, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df()).isEmpty()


def test_plan_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    simhashes = {
        row.doc_id: simhash(row.text)
        for row in plans.read_corpus_table(spark, data_dir, "documents").collect()
    }
    expected = [
        (n, f"{simhashes[n]:016x}", root)
        for n, root in components(simhashes, 4).items()
    ]
    assert_same_rows(plans.near_duplicate_groups(spark, data_dir), expected)
