"""Tests for the language ID CRF: inference against brute-force enumeration, and accuracy on unseen text."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from motecast.llm import plans
from motecast.llm.crf import CrfSettings, LanguageCrf, forward_backward
from motecast.llm.language_id import (
    LanguageSettings,
    fit_language_id_model,
    identify_languages,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    # The word "ok" is equally common in all three languages.
    languages = [*SYLLABLES] * 15
    rows = [
        (n, " ok ".join(generate_text((n, k), 9, lang) for k in range(8)), lang)
        for n, lang in enumerate(languages)
    ]
    return fit_language_id_model(make_documents_df(*rows, *make_edge_case_rows()))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    for words in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(words))]
        weights = np.exp(
            [
                scores[words, path].sum()
                + sum(transitions[edge] for edge in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[words, path] += probability
            for edge in pairwise(path):
                counts[edge] += probability
    actual = forward_backward(scores, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(counts)


def test_labels_code_switched_spans_and_disambiguates_words_by_context(model):
    parts = [
        f"{generate_text('a', n, lang)} ok, {generate_text('b', n, lang)}"
        for lang, n in [("ka", 4), ("zü", 12), ("lo", 3)]
    ]
    row = identify_languages(make_documents_df((1, "\n".join(parts))), model).first()
    assert [tuple(span) for span in row.spans] == [
        ("ka", 0, 9),
        ("zü", 9, 25),
        ("lo", 34, 7),
    ]
    assert (row.lang_pred, row.score) == ("zü", pytest.approx(25 / 41, abs=0.02))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows(model):
    rows = identify_languages(
        make_documents_df((1, "\N{COMBINING ACUTE ACCENT}"), *make_edge_case_rows()),
        model,
    ).collect()
    assert [row.lang_pred for row in rows if row.doc_id != 9005] == [
        *["und"] * 4,
        "ka",
        "und",
        *["ka"] * 4,
        "und",
    ]
    for row in rows:
        assert (
            row.score == 0
            if row.lang_pred == "und"
            else round(1 / 3, 9) <= row.score <= 1
        )


def test_handles_empty_training_and_inference_data(spark, model):
    single_doc_df = make_documents_df((1, "text"))
    assert_same_rows(
        identify_languages(single_doc_df, fit_language_id_model(make_documents_df())),
        [(1, "und", 0.0, [])],
    )
    assert (
        identify_languages(
            single_doc_df, fit_language_id_model(make_documents_df((1, "42", "ka")))
        ).first()[1]
        == "ka"
    )
    assert identify_languages(make_documents_df(), model).isEmpty()


def test_breaks_ties_by_language_name(spark):
    untrained_model = LanguageCrf(
        ["ka", "lo"], [pa.array([], pa.string())] * 2, CrfSettings()
    )
    assert identify_languages(
        make_documents_df((1, "some words")), untrained_model
    ).first()[1:3] == ("ka", 0.5)


def test_trains_on_only_very_long_documents(spark):
    rows = [
        (n, generate_text(n, 35_000, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    test_df = make_documents_df(
        *[(n, generate_text("unseen", 30, lang)) for n, lang in enumerate(SYLLABLES)]
    )
    actual = identify_languages(
        test_df, fit_language_id_model(make_documents_df(*rows))
    ).where("score > 0.9")
    assert_same_rows(actual.select("doc_id", "lang_pred"), list(enumerate(SYLLABLES)))


def test_scales_to_300_languages_and_enforces_max_languages(spark):
    # Each language uses its own set of three CJK ideographs.
    def make_text(language: int, seed: int) -> str:
        words = (
            0x4E00
            + 3 * language
            + np.random.default_rng([language, seed]).integers(3, size=(30, 3))
        )
        return " ".join("".join(map(chr, word)) for word in words)

    train_df = make_documents_df(*[(n, make_text(n, 0), f"l{n}") for n in range(300)])
    model = fit_language_id_model(
        train_df,
        LanguageSettings(CrfSettings(table_rows=1 << 14, min_steps=1), sample_rows=100),
    )
    actual = identify_languages(
        make_documents_df(*[(n, make_text(n, 1)) for n in range(300)]), model
    )
    assert_same_rows(
        actual.select("doc_id", "lang_pred"), [(n, f"l{n}") for n in range(300)]
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_id_model(train_df, LanguageSettings(max_languages=299))


def test_plan_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    joined_df = plans.document_languages(spark, data_dir).join(
        plans.read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    n_held_out, accuracy = (
        joined_df.where("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert 200 < n_held_out < 300 and accuracy > 0.97
