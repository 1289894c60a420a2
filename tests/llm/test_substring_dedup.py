"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import duckdb
import numpy as np
import pytest

from motecast.llm import plans, plans_sql
from motecast.llm.substring_dedup import (
    _unique_rows,
    choose_block_bytes,
    find_longest_repeats,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(tuple(words[i : i + window]), (doc_id, i)) for i in starts]

    documents = [(row[0], (row[1] or "").encode().split()) for row in rows]
    first_seen = {}
    results = []
    for document in documents:
        for ngram, position in get_ngrams(*document):
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, words in documents:
        starts = [
            position[1]
            for ngram, position in get_ngrams(doc_id, words)
            if first_seen[ngram] < position
        ]
        removed_indices = {start + n for start in starts for n in range(window)}
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (doc_id, len(words), len(removed_indices), deduplicated_text.decode())
        )
    return results


def test_matches_brute_force_on_known_duplicates_and_edge_cases(spark):
    shared_text = generate_text("shared", 60)
    short_text = generate_text("short", 19)
    rows = [
        (5, f"{generate_text(5, 30)} {shared_text} {generate_text(55, 30)}"),
        (-3, shared_text.replace(" ", "\n\t", 7)),
        (6, f"{short_text} {generate_text(6, 25)} {short_text}"),
        (7, "la " * 45),
        (8, shared_text.upper()),
        (9, shared_text.replace(" ", "\N{NO-BREAK SPACE}", 1)),
        (
            10,
            " ".join([*shared_text.split()[:25], "changed", *shared_text.split()[26:]]),
        ),
        (11, generate_text("no id", 40)),
        *[
            (
                100 + n,
                f"{generate_text(n, n)} {' '.join(shared_text.split()[n : n + 20])}",
            )
            for n in range(30)
        ],
        *make_edge_case_rows(),
    ]
    actual = remove_repeated_passages(make_documents_df(*rows).repartition(3)).toArrow()
    assert_same_rows(actual.drop("kept_spans"), brute_force_substring_dedup(rows, 20))
    spans = {
        row["doc_id"]: [tuple(span.values()) for span in row["kept_spans"]]
        for row in actual.to_pylist()
    }
    assert (spans[5], spans[7], spans[10], spans[9001]) == (
        [(0, 30), (90, 120)],
        [(0, 1)],
        [(25, 26)],
        [],
    )


@pytest.mark.parametrize(("window", "seed_window"), [(11, 3), (1, 5)])
def test_matches_brute_force_on_highly_repetitive_two_word_vocabulary(
    spark, window, seed_window
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(60)
    ]
    actual_df = remove_repeated_passages(
        make_documents_df(*rows), window, seed_window, block_bytes=50
    )
    assert_same_rows(
        actual_df.drop("kept_spans"), brute_force_substring_dedup(rows, window)
    )


def test_window_doubles_until_no_repeats_remain(spark):
    rows = [
        (n, f"{generate_text(n, 9)} {generate_text(('common', n // 2), length)}")
        for n, length in enumerate([4, 4, 9, 9, 25, 25])
    ]
    actual_df = find_longest_repeats(make_documents_df(*rows)).drop("text_hash")
    assert_same_rows(actual_df, [(2, 5), (3, 5), (4, 20), (5, 20)])


def test_hashes_with_same_first_half_remain_distinct():
    unique_hashes, inverse_indices = _unique_rows(
        np.array([[7, 2], [7, 1], [3, 9], [7, 2]], np.uint64)
    )
    assert (unique_hashes.tolist(), inverse_indices.tolist()) == (
        [[3, 9], [7, 1], [7, 2]],
        [2, 1, 0, 2],
    )


def test_handles_empty_input_and_input_without_repeats(spark):
    assert remove_repeated_passages(make_documents_df()).isEmpty()
    assert find_repeated_passages(
        make_documents_df((1, generate_text(1, 50)))
    ).isEmpty()


def test_plan_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(sample_data / "sf0.001" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(plans_sql.REPEATED_PASSAGE_REMOVAL).to_arrow_table()
    actual_df = plans.repeated_passage_removal(spark, str(sample_data / "sf0.001"))
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_block_size_scales_with_corpus_up_to_task_memory_limit():
    assert [
        choose_block_bytes(n_bytes) >> 20
        for n_bytes in (0, 30 * 10**9, 10**12, 10**14, 10**16)
    ] == [2, 2, 7, 64, 64]
