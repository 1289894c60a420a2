"""Word-level language identification, which labels code-switched text as per-language spans."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from motecast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    segment_sum,
)
from motecast.llm.crf import CrfSettings, LanguageCrf, train_crf
from motecast.llm.documents import map_texts
from motecast.llm.learning import count_class_sizes, collect_labelled_sample
from motecast.llm.words import MAX_SLICE_BYTES, tokenize_letters, iter_text_slices

UNDETERMINED = "und"

# Forward-backward stores several values per word and language, so the batch size shrinks as languages are added.
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identification model.

    The weights are fitted on a sample of at most ``sample_rows`` documents and ``sample_bytes`` of text.

    The lexicons are built from all training documents. A word is included if it occurs at least
    ``lexicon_min_count`` times and its relative frequency in the language is at least
    ``1 / lexicon_words``, which caps each lexicon at ``lexicon_words`` entries.

    The model uses half a megabyte per language. ``max_languages`` is roughly the number of languages
    with any text on the web; more distinct ``lang`` values suggest the wrong column and are rejected.
    """

    crf: CrfSettings = CrfSettings()
    sample_rows: int = 2000
    sample_bytes: int = 2 << 20
    lexicon_words: int = 20_000
    lexicon_min_count: int = 5
    max_languages: int = 2048


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for text_slice in iter_text_slices(texts):
                words = tokenize_letters(texts[text_slice])
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": words.vocabulary,
                        "n": counts,
                    }
                )


def _build_lexicons(
    labelled_df: DataFrame, languages: list[str], settings: LanguageSettings
) -> list[pa.Array]:
    texts = labelled_df.select("label", make_valid_utf8("text").alias("text"))
    word_counts = texts.mapInArrow(_count_words, "lang string, word string, n long")
    word_counts = (
        word_counts.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= settings.lexicon_min_count)
    )
    # Safe to broadcast: one row per language, and the number of languages has already been validated.
    language_totals = broadcast(
        word_counts.groupBy("lang").agg(F.sum("n").alias("total"))
    )
    frequent_words = (
        word_counts.join(language_totals, "lang")
        .where(col("n") * settings.lexicon_words >= col("total"))
        .toArrow()
    )
    return [
        frequent_words["word"]
        .filter(pc.equal(frequent_words["lang"], language))
        .combine_chunks()
        for language in languages
    ]


def fit_language_id_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageCrf:
    """Train a model on texts of any length, using ``lang`` as the label. Rows with a null ``lang`` or text are skipped."""
    labelled_df = documents.selectExpr("text", "lang AS label").dropna()
    languages = sorted(
        row.label
        for row in count_class_sizes(labelled_df)
        .limit(settings.max_languages + 1)
        .collect()
    )
    if len(languages) > settings.max_languages:
        raise ValueError(
            f"lang has more than max_languages = {settings.max_languages} different values"
        )
    model = LanguageCrf(
        languages, _build_lexicons(labelled_df, languages, settings), settings.crf
    )
    sample_limits = settings.sample_rows, settings.sample_bytes
    sample = collect_labelled_sample(
        documents,
        documents.selectExpr("doc_id", "lang AS label"),
        *sample_limits,
        settings.crf.seed,
    )
    labels = pc.index_in(sample["label"], pa.array(languages, pa.string())).to_numpy()
    train_crf(model, sample["text"].combine_chunks(), labels)
    return model


def _predict_languages(model: LanguageCrf, texts: pa.Array) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    language_names = pa.array([*model.languages, UNDETERMINED])
    words = tokenize_letters(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    probabilities = model.probabilities(words)
    text_ids = sizes_to_segment_ids(words.sizes)
    word_positions = ranges(0, words.sizes)
    language_scores = (
        segment_sum(text_ids, probabilities, len(texts))
        / np.maximum(words.sizes, 1)[:, None]
    )
    text_labels = np.where(
        words.sizes > 0, language_scores.argmax(axis=1), len(model.languages)
    )

    word_labels = probabilities.argmax(axis=1)
    span_starts = np.flatnonzero(
        (word_positions == 0) | (np.diff(word_labels, prepend=0) != 0)
    )
    spans = pa.StructArray.from_arrays(
        [
            language_names.take(word_labels[span_starts]),
            word_positions[span_starts],
            np.diff(span_starts, append=len(word_labels)),
        ],
        ["lang", "first_word", "n_words"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids[span_starts], minlength=len(texts))),
        spans,
    )
    return [
        language_names.take(text_labels),
        language_scores.max(axis=1).round(9),
        spans_by_text,
    ]


def identify_languages(documents: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row, based only on its full text.

    ``lang_pred`` is the language with the highest expected fraction of the words, with ties broken
    alphabetically, and ``score`` is that fraction. ``spans`` are the runs of consecutive words with
    the same most likely language, where a word is a sequence of letters.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Duplicate rows get identical results, and empty input produces empty output.
    """
    max_batch_bytes = min(
        MAX_SLICE_BYTES, _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 1)
    )
    return map_texts(
        documents,
        ["doc_id"],
        partial(_predict_languages, model),
        _RESULT_SCHEMA,
        max_batch_bytes,
    )
