"""Tests for the skew-resistant DataFrame helpers and connected components, checked against naive implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motecast import filesystem
from motecast.llm import frames
from motecast.llm.components import find_component_roots, union_edges
from motecast.llm.learning import collect_labelled_sample
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import make_documents_df, generate_text


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 101) AS key", "id % 7 AS size"
    )


def test_group_aggregates_match_window_and_salting_spreads_hot_key(skewed):
    actual_df = frames.with_group_aggregates(
        skewed, ["key"], "id", F.sum("size").alias("total")
    ).select("id", "total")
    assert_same_rows(
        actual_df, skewed.selectExpr("id", "sum(size) OVER (PARTITION BY key)")
    )
    salt_counts = (
        frames.with_salt(skewed, "id")
        .where("key = 0")
        .groupBy("salt")
        .count()
        .collect()
    )
    assert len(salt_counts) == 8 and max(row["count"] for row in salt_counts) < 250


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(100).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        frames.join_lookup_table(skewed, lookup_df, ["key"], how, max_rows=0),
        skewed.join(lookup_df, "key", how),
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_hashed_keys_df(start: int, stop: int):
        return spark.range(start, stop).selectExpr("id", "xxhash64(id) AS key")

    filtered_df = frames.apply_bloom_filter(
        make_hashed_keys_df(-1_000_000, 1000), make_hashed_keys_df(0, 5_000_000), "key"
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert n_true_positives == 1000 and n_false_positives < 1_000_000 / 60


def test_cumulative_offsets_match_running_total(skewed):
    actual_df = frames.with_cumulative_offsets(
        skewed, ["key"], ["id"], col("size"), "before"
    ).select("id", "before")
    assert_same_rows(
        actual_df,
        skewed.selectExpr("id", "sum(size) OVER (PARTITION BY key ORDER BY id) - size"),
    )


def test_materialize_writes_to_checkpoint_dir(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in frames.materialize(skewed, "numbers").inputFiles()
    )


def test_working_tables_deletes_only_its_own_tables_on_close(spark, skewed):
    with frames.working_tables() as tables:
        inner_df = frames.materialize(skewed, "inner")
    outer_df = frames.materialize(inner_df, "outer")
    inner_files = inner_df.inputFiles()
    tables.close()
    assert inner_files and not any(
        filesystem.exists(spark, file) for file in inner_files
    )
    assert outer_df.count() == 3000


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((500, n) for n in range(300, 500)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = find_connected_components(range(501), edges)
    edges_df = make_df(
        "node bigint, other bigint",
        [{"node": a - 200, "other": b - 200} for a, b in edges * 2],
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [(n - 200, root - 200) for n, root in expected.items() if n != root],
    )

    roots = np.arange(501)
    for edge_batch in np.array_split(np.array(edges), 3):
        union_edges(roots, *edge_batch.T)
    assert roots.tolist() == list(expected.values())


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(*[(n, generate_text(n, 10)) for n in range(1000)])
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label")
    sample = collect_labelled_sample(documents_df, labels_df, 60, 1 << 20, seed=1)
    assert len(sample) == 60 and 20 <= sum(sample["label"].to_pylist()) <= 40
    capped_sample = collect_labelled_sample(
        documents_df.repartition(5), labels_df, 60, 2000, seed=1
    )
    assert (
        1900 < len("".join(capped_sample["text"].to_pylist())) <= 2000
        and capped_sample == sample[: len(capped_sample)]
    )


def test_training_sample_includes_every_class_regardless_of_text_length(spark):
    rows = [
        *[(n, generate_text(n, 10), "short") for n in range(200)],
        (300, "y" * 9000, "short"),
        (301, "", "long"),
    ]
    documents_df = make_documents_df(
        *rows, (302, "x" * 50_000, "long"), (303, "x" * 90_000, "long")
    )

    def sample_doc_ids(max_bytes: int) -> set[int]:
        labels_df = documents_df.selectExpr("doc_id", "lang AS label")
        return set(
            collect_labelled_sample(documents_df, labels_df, 300, max_bytes, seed=1)[
                "doc_id"
            ].to_pylist()
        )

    assert sample_doc_ids(1 << 20) == {*range(200), 300, 302, 303}
    assert len(capped_ids := sample_doc_ids(60_000)) > 150 and capped_ids - set(
        range(200)
    ) == {302}
    assert len(minimal_ids := sample_doc_ids(1000)) == 2 and 302 in minimal_ids
