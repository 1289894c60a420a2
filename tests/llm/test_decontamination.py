"""Tests for benchmark decontamination, checked against a brute-force comparison of every window with every item."""

import math
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
import xxhash

from motecast.llm import decontamination, plans
from motecast.llm.decontamination import (
    FULL_WEIGHT,
    MatchSettings,
    find_benchmark_matches,
    detect_contamination,
    decontaminate,
)
from motecast.llm.frames import materialize
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

PROMPT = generate_text("prompt", 30, "lo")
BENCHMARK_ITEMS = [
    (1, generate_text(1, 14, "lo")),
    (2, generate_text(2, 80, "zü")),
    (3, "name three rivers"),
    (4, "tick tock " * 8),
    *[
        (10 + n, f"{PROMPT} {generate_text(('question', n), 5, 'lo')}")
        for n in range(8)
    ],
    *[(None, generate_text("unnamed", 20, "lo"))] * 2,
    (20, None),
    (21, " ?! "),
]
SHORT = BENCHMARK_ITEMS[0][1].split()
LONG = BENCHMARK_ITEMS[1][1].split()
ROWS = [
    (
        1,
        f"{generate_text(1, 50)} {BENCHMARK_ITEMS[0][1]}%%% {generate_text(11, 50)} {BENCHMARK_ITEMS[0][1]}",
    ),
    (2, BENCHMARK_ITEMS[0][1].upper().replace(" ", ",\n")),
    (3, " ".join([generate_text(3, 20), *LONG[:40], "edited", *LONG[41:]])),
    (4, " ".join([*LONG[:40], generate_text(4, 60)])),
    (5, " ".join(LONG[4:-4])),
    (6, f"{generate_text(6, 20)} {PROMPT} {generate_text(66, 20)}"),
    (7, f"Name three rivers! {BENCHMARK_ITEMS[5][1]} {BENCHMARK_ITEMS[12][1]}"),
    (8, f"name three mountains {'tick tock ' * 4} {generate_text(8, 20)}"),
    (9, "tock tick " * 30),
    (
        10,
        " ".join(
            [
                generate_text(10, 9),
                *SHORT[:7],
                "edited",
                *SHORT[8:],
                generate_text(11, 9),
            ]
        ),
    ),
    (11, " ".join([*SHORT[:5], "edited", "twice", *SHORT[7:]])),
    *[(None, BENCHMARK_ITEMS[0][1])] * 2,
]


def make_benchmark_df(items):
    return add_conflicting_columns(
        make_df(
            "item_id bigint, text string",
            [{"item_id": item_id, "text": text} for item_id, text in items],
        )
    )


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def plans_written(monkeypatch) -> list[str]:
    """Capture the query plan of every intermediate table that the search materializes."""
    query_plans = []

    def materialize_spy(df, purpose):
        query_plans.append(get_query_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    return query_plans


def brute_force_matches(rows, items) -> list[tuple]:
    def count_shingles(words, width):
        return Counter(
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    def sum_weights(counts):
        return sum(
            n * math.ceil(FULL_WEIGHT / (1 + math.log(item_freq[shingle] or 1)))
            for shingle, n in counts.items()
        )

    def score_single_substitution(window, item):
        if len(window) < len(item) or sum(a != b for a, b in zip(window, item)) != 1:
            return 0
        pairs = [
            (tuple(item[i : i + 5]), window[i : i + 5])
            for i in range(max(len(item) - 4, 1))
        ]
        total = sum(sum_weights({shingle: 1}) for shingle, _ in pairs)
        overlap = sum(
            sum_weights({shingle: 1})
            * sum(a == b for a, b in zip(shingle, other))
            / len(shingle)
            for shingle, other in pairs
        )
        return overlap / (2 * total - overlap)

    item_words = {
        item_id: words
        for item_id, text in items
        if (words := re.findall(r"\w+", (text or "").lower()))
    }
    item_freq = Counter(
        shingle
        for words in item_words.values()
        for shingle in count_shingles(words, min(5, len(words)))
    )
    matches = []
    for doc_id, text in set(rows):
        words = re.findall(r"\w+", text.lower())
        for item_id, item in item_words.items():
            item_shingles, starts = count_shingles(item, min(5, len(item))), range(
                max(len(words) - len(item), 0) + 1
            )
            windows = [
                count_shingles(words[i : i + len(item)], min(5, len(item)))
                for i in starts
            ]
            scores = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            scores = [
                max(score, score_single_substitution(words[i : i + len(item)], item))
                for i, score in enumerate(scores)
            ]
            if max(scores) >= 0.8:
                matches.append(
                    (doc_id, item_id, scores.index(max(scores)), len(item), max(scores))
                )
    return matches


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(n_segments=6, max_broadcast_rows=0)]
)
def test_matches_equal_brute_force_with_and_without_broadcasts(spark, settings):
    expected = brute_force_matches(ROWS, BENCHMARK_ITEMS)
    assert {row[0] for row in expected} == {1, 2, 3, 5, 7, 9, 10, None}
    actual_df = find_benchmark_matches(
        make_documents_df(*ROWS), make_benchmark_df(BENCHMARK_ITEMS), settings
    )
    assert_same_rows(actual_df.drop("text_hash", "distance"), expected)


def test_hamming_radius_limits_candidate_windows(spark):
    item_words, doc_words = (
        {row_id: re.findall(r"\w+", (text or "").lower()) for row_id, text in rows}
        for rows in (BENCHMARK_ITEMS, ROWS)
    )
    item_freq = Counter(word for words in item_words.values() for word in set(words))

    def compute_simhash(words: list[str]) -> list[bool]:
        weights = [
            math.ceil(FULL_WEIGHT / (1 + math.log(item_freq[word] or 1)))
            for word in words
        ]
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
        return [
            2 * sum(w * (h >> bit & 1) for w, h in zip(weights, hashes)) > sum(weights)
            for bit in range(64)
        ]

    matches = brute_force_matches(ROWS, BENCHMARK_ITEMS)
    expected = [
        m
        for m in matches
        if compute_simhash(doc_words[m[0]][m[2] : m[2] + m[3]])
        == compute_simhash(item_words[m[1]])
    ]
    assert (
        {match for match in matches if match[-1] == 1} <= set(expected) < set(matches)
    )
    actual_df = find_benchmark_matches(
        make_documents_df(*ROWS),
        make_benchmark_df(BENCHMARK_ITEMS),
        MatchSettings(radius=0),
    )
    assert_same_rows(actual_df.drop("text_hash", "distance"), expected)


def test_keeps_edge_case_rows_and_detects_contamination_at_end_of_long_text(spark):
    contaminated_rows = [
        (9004, f"{generate_text('haystack', 100_000)} {BENCHMARK_ITEMS[0][1]}"),
        (None, BENCHMARK_ITEMS[1][1]),
    ]
    assert_same_rows(
        decontaminate(
            make_documents_df(*contaminated_rows, *make_edge_case_rows()),
            make_benchmark_df(BENCHMARK_ITEMS),
        ),
        make_documents_df(*make_edge_case_rows()),
    )


def test_counts_items_breaks_ties_by_smallest_id_and_avoids_python_udfs(
    spark, plans_written
):
    rows = [
        (1, f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]} name three rivers"),
        (2, generate_text(2, 30)),
    ]
    actual_df = detect_contamination(
        make_documents_df(*rows), make_benchmark_df(BENCHMARK_ITEMS)
    )
    assert_same_rows(actual_df, [(1, True, 3, 1, 1.0), (2, False, 0, None, 0.0)])
    assert len(plans_written) > 3
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        "".join([*plans_written, get_query_plan(actual_df)]),
    )


def test_detects_single_word_substitutions_without_false_positives(spark, sample_data):
    benchmark_df = plans.read_corpus_table(
        spark, str(sample_data / "sf0.1"), "benchmark"
    )
    rows = []
    for n, item in enumerate(benchmark_df.collect(), 1):
        words = item.text.split()
        prefix = words[: len(words) // 2]
        suffix = words[len(words) // 2 + 1 :]
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(n, 40),
                        *prefix,
                        "edited",
                        *suffix,
                        generate_text(-n, 40),
                    ]
                ),
            )
        )
        rows.append((-n, " ".join([*suffix, generate_text(n, 40), *prefix])))
    flagged_ids = [
        row.doc_id
        for row in find_benchmark_matches(
            make_documents_df(*rows), benchmark_df
        ).collect()
    ]
    assert min(flagged_ids) > 0 and len(set(flagged_ids)) >= 0.97 * len(rows) / 2


def test_empty_tables(spark):
    assert_same_rows(
        detect_contamination(make_documents_df(ROWS[0]), make_benchmark_df([])),
        [(1, False, 0, None, 0.0)],
    )
    assert detect_contamination(
        make_documents_df(), make_benchmark_df(BENCHMARK_ITEMS)
    ).isEmpty()


def test_plan_flags_only_documents_containing_a_benchmark_item(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents, items = (
        plans.read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (row.doc_id, any(item.text in row.text for item in items)) for row in documents
    ]
    assert_same_rows(
        plans.benchmark_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
