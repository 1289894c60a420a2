"""Tests for source mixing against a sequential Sainte-Lague block allocation."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, when

from motecast.llm import plans
from motecast.llm.mixing import (
    MixSettings,
    build_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

SETTINGS = MixSettings(budget=1.5, max_repeats=2, block_words=10, blocks_per_shard=40)
SOURCE_SIZES = {
    "Z": 100,
    "a": 1000,
    "b": 1000,
    "é": 200,
    "Ａ": 1000,
    "\U0001f600": 300,
    None: 400,
}
ROWS = [
    (1000 * k + n, generate_text(n, 25), "ka", name)
    for k, name in enumerate(SOURCE_SIZES)
    for n in range(SOURCE_SIZES[name] // 25)
]


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            capped := [
                name
                for name, weight in uncapped_weights.items()
                if weight * rate > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * rate for name, weight in uncapped_weights.items()
            }
        for name in capped:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def assert_near_targets(documents, slack: float) -> None:
    sizes = Counter()
    sampled_words = Counter()
    rows = documents.collect()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert all(
        0 <= row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        for row in rows
    )
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert dict(sampled_words) == pytest.approx(targets, abs=slack)
    assert (
        max(
            Counter(
                row.source for row in rows if row.taken % max(row.size, 1)
            ).values(),
            default=0,
        )
        <= 2
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(make_documents_df(*ROWS), build_cyclic_weights([5, 2, 1]), SETTINGS)


def allocate_blocks_sainte_lague(targets: dict, block_words: int) -> list[tuple]:
    """Return the source and word count of each block, in allocation order."""
    block_counts, blocks = Counter(), []
    remaining_words = {
        name: round(targets[name])
        for name in sorted(targets, key=lambda name: name or "")
    }
    while candidates := [name for name in remaining_words if remaining_words[name] > 0]:
        source = max(
            candidates, key=lambda name: targets[name] / (2 * block_counts[name] + 1)
        )
        blocks.append((source, min(block_words, remaining_words[source])))
        block_counts[source] += 1
        remaining_words[source] -= block_words
    return blocks


def test_quotas_match_sainte_lague_allocation(mix):
    n_blocks, n_words = Counter(), Counter()
    for block, (source, size) in enumerate(
        allocate_blocks_sainte_lague(compute_expected_targets(SOURCE_SIZES), 10)
    ):
        n_blocks[block // 40, source] += 1
        n_words[block // 40, source] += size
    assert_same_rows(
        mix.quotas, [(*key, n_blocks[key], n_words[key]) for key in n_blocks]
    )
    assert_near_targets(mix.documents, slack=1)


@pytest.mark.parametrize(
    "n_words",
    ["200", "1 + 200000 DIV (1 + id * 7919 % 30000)"],
    ids=["equal", "skewed"],
)
def test_meets_targets_for_30k_sources_much_smaller_than_a_block(spark, n_words):
    text_expr = f"repeat('w ', int({n_words})) AS text"
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", text_expr, "string(id) AS source"
    )
    mixed_df = plan_mix(
        documents, build_cyclic_weights([5, 2, 1]), plans.MIX_SETTINGS
    ).documents
    assert_near_targets(mixed_df, slack=1)
    assert mixed_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1.5, abs=0.002
    )


def test_mix_documents_respects_weights_across_many_single_document_sources(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', 200) AS text", "string(1000 + id) AS source"
    )
    mixed_df = mix_documents(
        documents, build_cyclic_weights([5, 2, 1]), plans.MIX_SETTINGS
    )
    n_copies = dict(mixed_df.groupBy(expr("doc_id % 3")).count().collect())
    assert n_copies == pytest.approx({0: 2000, 1: 1667, 2: 833}, rel=0.05)


def test_excerpts_fill_every_block_and_sum_to_sampled_word_counts(mix):
    excerpts = mix.excerpts.collect()
    blocks = allocate_blocks_sainte_lague(compute_expected_targets(SOURCE_SIZES), 10)
    expected_positions = [
        (block, offset)
        for block, (_, size) in enumerate(blocks)
        for offset in range(size)
    ]
    assert (
        sorted((e.block, e.offset + n) for e in excerpts for n in range(e.n_words))
        == expected_positions
    )
    usage_counts = Counter(
        (e.doc_id, e.first_word + n) for e in excerpts for n in range(e.n_words)
    )
    assert max(usage_counts.values()) == 2 and {
        word for _, word in usage_counts
    } == set(range(25))
    sampled_words = Counter(doc_id for doc_id, _ in usage_counts.elements())
    assert_same_rows(
        mix.documents.select("doc_id", "taken"),
        [(row[0], sampled_words[row[0]]) for row in ROWS],
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(mix):
    def run_reordered(settings):
        reordered_df = make_documents_df(*ROWS[::-1]).repartition(5)
        return rows_of(
            plan_mix(reordered_df, build_cyclic_weights([5, 2, 1]), settings).documents
        )

    assert (
        run_reordered(SETTINGS)
        == rows_of(mix.documents)
        != run_reordered(replace(SETTINGS, seed=1))
    )


def test_physical_plan_has_no_python_udfs_or_cross_joins(mix, capsys):
    mix.documents.explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_handles_edge_case_rows_and_tiny_or_empty_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "just three words", "ka", "tiny"),
        (2, None, "ka", "wordless"),
    ]
    documents = plan_mix(
        make_documents_df(*rows), build_cyclic_weights([5, 2, 1]), plans.MIX_SETTINGS
    ).documents
    assert documents.count() == len(rows)
    assert_near_targets(documents, slack=1)


def test_mix_documents_excludes_unweighted_source_and_caps_repeats(spark):
    rows = (
        (1, "a b", "ka", "in"),
        (None, "c", "ka", "in"),
        (2, "d e", "ka", "out"),
        (3, None, "ka", "in"),
    )
    documents = make_documents_df(*rows)
    mixed_df = mix_documents(
        documents, when(col("source") == "in", 1), MixSettings(budget=9, max_repeats=3)
    )
    assert mixed_df.dtypes == documents.dtypes
    assert_same_rows(mixed_df.select("doc_id", "text"), [(1, "a b"), (None, "c")] * 3)


def test_upsamples_each_duplicate_row(spark):
    mixed_df = mix_documents(
        make_documents_df(*[(1, "a b", "ka", "s")] * 3),
        lit(1),
        MixSettings(budget=2, max_repeats=2),
    )
    assert_same_rows(mixed_df.select("doc_id"), [(1,)] * 6)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    documents = plan_mix(make_documents_df(*rows), lit(1)).documents
    assert_same_rows(documents.select("target", "taken"), [(0.0, 0)] * len(rows))


def test_plan_meets_targets_on_sample_data(spark, sample_data):
    assert_near_targets(plans.source_mix(spark, str(sample_data / "sf0.01")), slack=1)
