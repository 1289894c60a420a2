"""Tests for the license scan against brute-force template matching. All documents and edits are synthetic."""

import random
import re
from collections import Counter
from math import ceil, log

import pytest
from pyspark.sql import DataFrameWriter

from motecast.llm import plans, plans_sql
from motecast.llm.license_scan import ScanSettings, scan_licenses
from motecast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_corpus_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

MIT = next(
    template.text for template in DEFAULT_TEMPLATES if "sublicense" in template.words
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_matches(rows: list[tuple], drift: int = 6) -> list[tuple]:
    doc_freqs = Counter(word for row in rows for word in set(tokenize(row[1])))
    matches = []

    def occurs_near(words: list[str], phrase: list[str], pos: int, window: int) -> bool:
        return any(
            words[start : start + len(phrase)] == phrase
            for start in range(max(pos - window, 0), pos + window + 1)
        )

    for doc_id, words in (
        (doc_id, tokenize(text)) for doc_id, text in {row[:2] for row in rows}
    ):
        for template_id, template in enumerate(DEFAULT_TEMPLATES):
            idfs = [
                round(1000 * (1 + log((1 + len(rows)) / (1 + doc_freqs[word]))))
                for word in template.words
            ]
            offset, first_phrase = template.key_phrases[0]
            for origin in (
                i - offset
                for i, w in enumerate(words)
                if w == first_phrase[0] and occurs_near(words, first_phrase, i, 0)
            ):
                matched_idf = sum(
                    idfs[i]
                    for i, w in enumerate(template.words)
                    if occurs_near(words, [w], origin + i, drift)
                )
                has_key_phrases = all(
                    occurs_near(words, phrase, origin + i, drift)
                    for i, phrase in template.key_phrases
                )
                if has_key_phrases and matched_idf >= ceil(0.8 * sum(idfs)):
                    matches.append(
                        (doc_id, template_id, origin + offset, matched_idf / sum(idfs))
                    )
    return matches


def perturb_template(template: LicenseTemplate, rng: random.Random) -> str:
    words = list(template.words)
    for _ in range(rng.choice([0, 1, 2, 4, 8])):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng.random(), rng.randint(0, 4)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize("anchor_share", [0.0, 0.4, 1.0])
def test_indexed_scan_matches_brute_force(spark, anchor_share):
    rng = random.Random(1)

    def make_document() -> str:
        parts = [
            (
                generate_text(rng.random(), rng.choice([0, 3, 30])),
                perturb_template(rng.choice(DEFAULT_TEMPLATES[-16:]), rng),
            )
            for _ in "ab"
        ]
        return " ".join(text for part in parts for text in part)

    rows = [(n, make_document()) for n in range(400)] + [
        *make_edge_case_rows(),
        *[(None, "CC by cc BY")] * 2,
    ]
    scan = scan_licenses(
        make_documents_df(*rows), settings=ScanSettings(anchor_share=anchor_share)
    )
    expected = brute_force_matches(rows)
    assert sum(coverage < 1 for *_, coverage in expected) > 50
    matches = scan.matches.select(
        "doc_id", "template", "first_word", "coverage"
    ).collect()
    assert Counter(map(tuple, matches)) == Counter(expected)
    assert_same_rows(
        scan.summary().select("doc_id", "n_words"),
        [(row[0], len(tokenize(row[1]))) for row in rows],
    )


def test_distinguishes_notices_from_mentions_and_near_misses(spark):
    cases = [
        ("/* " + MIT.upper().replace(" ", "\n * "), ["mit"]),
        (
            generate_text(1, 90_000)
            + MIT.replace("this software", "the Quux 2000 toolkit"),
            ["mit"],
        ),
        (MIT.replace("without restriction", "with one restriction"), []),
        (" ".join(sorted(tokenize(MIT))), []),
        (
            "Permission is hereby granted, free of charge, to park here without restriction.",
            [],
        ),
        ("See the GNU Lesser General Public License.", ["lgpl"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd"]),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["all-rights-reserved", "cc-by", "cc-by-nc"],
        ),
        ("Is the MIT_license any good?", ["mit"]),
        ("submit license, MIT licenses, ém\u00a0mit license, MİT license", []),
    ]
    scan = scan_licenses(
        make_documents_df(*[(n, text) for n, (text, _) in enumerate(cases)])
    )
    rows = scan.summary().orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [labels for _, labels in cases]
    assert [rows[n].score for n in (0, 2, 8)] == [1, 0, 0.5] and 0.8 < rows[1].score < 1
    assert_same_rows(
        scan.matches.where("doc_id = 8").select("first_word", "excerpt"),
        [(2, "mit license")],
    )


def test_handles_empty_inputs_and_requires_key_phrases(spark):
    assert scan_licenses(make_documents_df()).summary().isEmpty()
    assert (
        scan_licenses(make_documents_df((1, "MIT License")), [])
        .summary()
        .first()
        .labels
        == []
    )
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("none", "no phrase is marked")


def test_plan_matches_reference_sql_and_uses_no_python_udfs(
    spark, sample_data, monkeypatch, capsys
):
    def explain_and_write(
        writer, *args, original_parquet=DataFrameWriter.parquet, **kwargs
    ):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    actual = plans.document_licenses(spark, str(sample_data / "sf0.01"))
    actual.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )
    expected = run_corpus_sql(
        plans_sql.COMMON_LICENSE_NAMES, sample_data / "sf0.01", "documents"
    )
    assert_same_rows(actual.select(*expected.column_names), expected)
    base_matches = actual.where("n_base > 0").collect()
    assert base_matches and all(
        set(row.base_labels.split(",")) <= set(row.labels.split(",")) and row.score
        for row in base_matches
    )
