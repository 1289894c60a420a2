"""Tests for the quality classifier on unseen text and for hierarchical shrinkage of per-site quality rates."""

import random
import re
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from motecast.llm import plans
from motecast.llm.quality import classify_quality, shrink_by_site
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

SITE_COLUMNS = {"host": "source", "path": "lang"}


def run_quality_classifier(documents, labels):
    return classify_quality(
        documents, labels, **{level: col(name) for level, name in SITE_COLUMNS.items()}
    )


def make_labels_df(*rows):
    return add_conflicting_columns(
        make_df(
            "doc_id bigint, quality int",
            [{"doc_id": n, "quality": label} for n, label in rows],
        )
    )


def run_site_shrinkage(rows: list[tuple]) -> list:
    records = [
        dict(zip(("doc_id", "host", "path", "evidence"), (n, *row)))
        for n, row in enumerate(rows)
    ]
    evidence_df = make_df(
        "doc_id bigint, host string, path string, evidence double", records
    )
    return shrink_by_site(evidence_df, 0.5).orderBy("doc_id").collect()


def test_neutral_document_falls_back_to_path_then_host_then_corpus_prior(spark):
    counts = {
        ("good", "news"): (95, 5),
        ("good", "blog"): (90, 10),
        ("good", "forum"): (20, 30),
        ("thin", "x"): (0, 1),
    }
    counts |= {("spam", "a"): (5, 95), ("spam", "b"): (10, 90), (None, None): (30, 20)}
    query_sites = [
        ("good", "news"),
        ("good", "new"),
        ("unknown", ""),
        ("thin", "x"),
        ("spam", "new"),
        ("good", "forum"),
    ]
    rows = [(*site, 0.0) for site in query_sites]
    rows += [
        (*site, evidence)
        for site, (n_good, n_bad) in counts.items()
        for evidence in [9.0] * n_good + [-9.0] * n_bad
    ]
    actual = run_site_shrinkage(rows)
    news, new_path, unknown, sparse, spam, forum = (row.score for row in actual[:6])
    assert news > new_path > 0.7 > unknown > sparse > spam and forum < 0.5
    assert unknown == pytest.approx(0.5, abs=0.01)
    assert all((row.score > 0.5) == (row.evidence > 0) for row in actual[6:])


def test_partial_pooling_outperforms_host_and_global_means_for_sparse_hosts(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(3, 3, 400)
    outcomes = rng.random((400, 7)) < rates[:, None]
    actual = run_site_shrinkage(
        [
            (f"h{host}", "", 20.0 if is_good else -20.0)
            for (host, _), is_good in np.ndenumerate(outcomes)
        ]
    )
    leave_one_out_counts = outcomes[:, 1:].sum(axis=1)
    pooled_rates = np.array([row.host_rate for row in actual[::7]])
    assert pooled_rates == pytest.approx((leave_one_out_counts + 3) / 12, abs=0.06)
    assert np.std(pooled_rates - rates) < 0.8 * min(
        np.std(leave_one_out_counts / 6 - rates), np.std(rates)
    )


def test_posteriors_match_numpy_reference(spark):
    rng = np.random.default_rng(1)
    host = rng.zipf(1.5, 600) % 20
    path = 3 * host + rng.integers(3, size=600)
    evidence = (
        rng.normal(0, 1.5, 20)[host]
        + rng.normal(0, 1, 60)[path]
        + rng.normal(0, 2, 600)
    )
    p_good = 1 / (1 + np.exp(-evidence))
    not_self = ~np.eye(600, dtype=bool)
    all_docs, same_host, same_path = (
        keys[:, None] == keys for keys in (0 * host, host, path)
    )

    def group_mean(group: np.ndarray) -> np.ndarray:
        return group @ p_good / group.sum(axis=1)

    within_var = ((p_good - group_mean(same_path)) ** 2).sum() / (600 - len(set(path)))

    def posterior(
        group: np.ndarray, parent: np.ndarray, parent_rate: np.ndarray
    ) -> np.ndarray:
        sibling_share = 1 - group.sum(axis=1) / parent.sum(axis=1)
        between_var = (
            (group_mean(group) - group_mean(parent)) ** 2
            - within_var * sibling_share / group.sum(axis=1)
        ).sum() / sibling_share.sum()
        return (
            (group & not_self) @ p_good + within_var / between_var * parent_rate
        ) / (group.sum(axis=1) - 1 + within_var / between_var)

    host_rate = posterior(same_host, all_docs, (p_good.sum() + 0.5) / 601)
    prior = posterior(same_path, same_host, host_rate)
    odds = prior / (1 - prior) * np.exp(evidence)
    actual = run_site_shrinkage(
        [
            (f"h{h}", f"p{p % 3}", float(value))
            for h, p, value in zip(host, path, evidence)
        ]
    )
    assert np.array([row[2:] for row in actual]) == pytest.approx(
        np.column_stack([host_rate, prior, odds / (1 + odds)])
    )


def test_trains_on_only_very_long_documents(spark):
    def make_text(n: int) -> str:
        # Synthetic text, deliberately corrupted for the negative examples.
        return generate_text(n, 90_000) if n % 2 else generate_text(n, 90_000).upper()

    documents = make_documents_df(*[(n, make_text(n)) for n in range(10)])
    labels = make_labels_df(*[(n, n % 2) for n in range(8)])
    assert_same_rows(
        run_quality_classifier(documents, labels).select("doc_id", "keep"),
        [(n, n % 2 == 1) for n in range(10)],
    )


def test_rejects_low_quality_text_and_handles_edge_case_rows(spark):
    def make_text(n: int) -> str:
        # Synthetic text, deliberately corrupted for the negative examples.
        clean_text = generate_text(n, 20 + n % 50)
        return {
            0: clean_text.upper().replace(" ", "!! "),
            1: clean_text.replace(" ", " | "),
            2: "buy " * n,
        }.get(n % 8, clean_text)

    labels = make_labels_df(
        *[(n, int(n % 8 > 2)) for n in range(10, 170)],
        (None, 1),
        (11, None),
        (12, 1),
        (9001, 1),
    )
    rows = [(n, make_text(n), "ka", f"s{n % 5}") for n in range(10, 250)]
    actual = run_quality_classifier(
        make_documents_df(*rows, *make_edge_case_rows()), labels
    ).collect()
    assert len(actual) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in actual
    )
    keep_by_id = {row.doc_id: row.keep for row in actual}
    assert [keep_by_id[n] for n in range(10, 250)] == [
        n % 8 > 2 for n in range(10, 250)
    ]
    assert [keep_by_id[n] for n in (9001, 9002, 9003, 9007)] == [
        False,
        False,
        False,
        True,
    ]


def test_handles_empty_tables(spark):
    assert_same_rows(
        run_quality_classifier(make_documents_df((1, "a")), make_labels_df()).select(
            "evidence", "score"
        ),
        [(0.0, 0.5)],
    )
    assert run_quality_classifier(make_documents_df(), make_labels_df((1, 1))).isEmpty()


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents, labels = (
        plans.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    held_out_df = run_quality_classifier(
        documents, labels.where("doc_id % 3 > 0")
    ).join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_plan_rejects_scrambled_copies_of_high_quality_documents(
    spark, sample_data, tmp_path
):
    rng = random.Random(0)
    data_dir = str(sample_data / "sf0.01")
    documents, labels = (
        plans.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    vowels = "aeiou"
    consonants = "bcdfghjklmnpqrstvwxyz"
    # Deliberately corrupt the text in three ways: random letters, ROT13 and pronounceable gibberish.
    scramblers = [
        lambda match: rng.choice(ascii_lowercase),
        lambda match: ascii_lowercase[ascii_lowercase.index(match[0]) - 13],
        lambda match: rng.choice(vowels if match[0] in vowels else consonants),
    ]
    high_quality_rows = (
        documents.join(labels.where("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .collect()[:100]
    )
    rows = [
        (
            -1 - 3 * row.doc_id - i,
            re.sub("[a-z]", scrambler, row.text),
            row.lang,
            row.source,
        )
        for row in high_quality_rows
        for i, scrambler in enumerate(scramblers)
    ]
    documents.unionByName(make_documents_df(*rows), True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scrambled_df = plans.document_quality(spark, str(tmp_path)).where("doc_id < 0")
    keep_rates = dict(
        scrambled_df.groupBy(expr("doc_id % 3")).agg(expr("avg(int(keep))")).collect()
    )
    assert len(keep_rates) == 3 and max(keep_rates.values()) <= 0.1
