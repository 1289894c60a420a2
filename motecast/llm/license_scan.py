"""Detect licence notices with a positional inverted index of rare words, using only DataFrame operations.

1. A single pass over the corpus computes the document frequency, and hence the IDF, of each template word.
   It also prefilters the texts, keeping those that contain every key phrase word of at least one template.
2. Each template's highest-IDF words are its *anchors*. The index stores each with its position in the template.
3. The words of the prefiltered texts are looked up in the index. Each posting implies an *origin*, the
   position where the template would start, and postings with nearby origins are intersected.
4. Candidates with enough matching anchors are verified against the surrounding words: every key phrase
   must be present, and the matched words must cover most of the template's total IDF.

Each step prunes only candidates that would fail verification, so the index introduces no false negatives.
Full texts are never shuffled, only postings and the short context around each candidate.
"""

import json
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    forall,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from motecast.llm.documents import document_key_columns
from motecast.llm.frames import materialize
from motecast.llm.license_templates import (
    DEFAULT_TEMPLATES,
    LICENSE_WORD_PATTERN,
    LicenseTemplate,
)
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns

# Store IDFs as fixed-point integers (thousandths) so that their sums are exact.
_IDF_SCALE = 1000

_POSTINGS_SCHEMA = (
    "word string, template int, place int, idf bigint, is_lead boolean, n_words int"
)
_TEMPLATES_SCHEMA = (
    "template int, label string, confidence double, wording array<string>, idfs array<bigint>, total bigint, "
    "needed bigint, anchors_needed bigint, key_phrases array<struct<place int, words array<string>>>"
)


@dataclass(frozen=True)
class ScanSettings:
    """A match must cover ``min_coverage`` of its template's IDF. Words may be offset by up to ``drift`` positions.

    A template's anchors are the fewest words that cover ``anchor_share`` of its IDF. This only affects performance.
    """

    min_coverage: float = 0.8
    drift: int = 6
    anchor_share: float = 0.4

    def __post_init__(self) -> None:
        if not 0 < self.min_coverage <= 1 or self.drift < 0:
            raise ValueError(
                "the coverage must be above 0 and at most 1, and the drift must not be negative"
            )


@dataclass(frozen=True)
class LicenseScanResult:
    """The output of a licence scan.

    - ``documents``: one row per input row, with ``doc_id``, ``text_hash`` and ``n_words``.
    - ``matches``: one row per distinct document, template and position, with ``doc_id``, ``text_hash``,
      the ``template`` index, its ``label``, ``first_word`` (the zero-based position of its first key
      phrase), ``coverage``, ``score`` (coverage times the template's confidence) and ``excerpt``.
    """

    documents: DataFrame
    matches: DataFrame

    def summary(self, *aggregates: Column) -> DataFrame:
        """Return ``documents`` with sorted distinct ``labels``, the maximum ``score`` (or 0), and ``aggregates``.

        ``aggregates`` are computed over each document's matches and are null for documents with no match.
        """
        key = struct("doc_id", "text_hash").alias("document")
        default_aggregates = sort_array(collect_set("label")).alias("labels"), F.max(
            "score"
        ).alias("score")
        by_document = self.matches.groupBy(key).agg(*default_aggregates, *aggregates)
        joined = self.documents.select("*", key).join(by_document, "document", "left")
        return with_columns(
            joined, labels="coalesce(labels, array())", score="coalesce(score, 0D)"
        ).drop("document")


def _tokenize_words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(LICENSE_WORD_PATTERN), 0).alias("words")


def _profile_documents(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Return each document's ``n_words``, its vocabulary words (``known``), and its ``text`` if it passes the prefilter."""
    # lower() is several times faster than translate(), and preserves word boundaries and all ASCII word matches.
    fast_tokens = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(LICENSE_WORD_PATTERN), 0
    ).alias("words")
    tokenized = documents.select(
        *document_key_columns(),
        "text",
        fast_tokens if "".join(vocabulary).isascii() else _tokenize_words(),
    )
    known_words = array_intersect("words", lit(vocabulary).cast("array<string>")).alias(
        "known"
    )
    profiles = tokenized.select(
        "doc_id",
        "text_hash",
        "text",
        size("words").cast("long").alias("n_words"),
        known_words,
    )
    required_words = [
        [word for _, phrase in template.key_phrases for word in phrase]
        for template in templates
    ]
    passes_prefilter = exists(
        lit(required_words).cast("array<array<string>>"),
        lambda words: forall(words, lambda word: array_contains("known", word)),
    )
    return materialize(
        profiles.withColumn("text", when(passes_prefilter, col("text"))), "word-counts"
    )


def _compute_idfs(profiles: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Compute the corpus-wide IDF of each template word. Collects one count per word to the driver."""
    doc_freqs = dict(
        profiles.selectExpr("explode(known) AS word").groupBy("word").count().collect()
    )
    n_documents = profiles.count()
    return {
        word: round(
            _IDF_SCALE * (1 + log((1 + n_documents) / (1 + doc_freqs.get(word, 0))))
        )
        for word in vocabulary
    }


def _select_anchors(
    template: LicenseTemplate, idfs: Sequence[int], anchor_share: float
) -> list[int]:
    """Return a template's anchor positions, lead anchor first.

    The *lead* anchor is the rarest word of the first key phrase, because every match must contain it.
    """
    start, phrase = template.key_phrases[0]
    rarest_first = sorted(range(len(idfs)), key=lambda pos: -idfs[pos])
    anchors = [next(pos for pos in rarest_first if start <= pos < start + len(phrase))]
    for pos in rarest_first:
        if pos != anchors[0] and sum(
            idfs[anchor] for anchor in anchors
        ) < anchor_share * sum(idfs):
            anchors.append(pos)
    return anchors


def _create_broadcast_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Embed ``rows`` in the query plan with a broadcast hint. The row count depends only on the templates."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))


def _build_inverted_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    idf_by_word: Mapping[str, int],
    settings: ScanSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the anchor postings and the per-template metadata used for verification."""
    postings, template_rows = [], []
    for template_id, template in enumerate(templates):
        idfs = [idf_by_word[word] for word in template.words]
        anchors, required_idf = _select_anchors(
            template, idfs, settings.anchor_share
        ), ceil(settings.min_coverage * sum(idfs))
        for pos in anchors:
            posting = {
                "word": template.words[pos],
                "place": pos,
                "idf": idfs[pos],
                "is_lead": pos == anchors[0],
            }
            postings.append({"template": template_id, "n_words": len(idfs), **posting})
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "confidence": template.confidence,
                "wording": template.words,
                "idfs": idfs,
                "total": sum(idfs),
                "needed": required_idf,
                # Minimum IDF the anchors must contribute even if every non-anchor word matches.
                "anchors_needed": required_idf
                - sum(idf for pos, idf in enumerate(idfs) if pos not in anchors),
                "key_phrases": [
                    {"place": pos, "words": words}
                    for pos, words in template.key_phrases
                ],
            }
        )
    return _create_broadcast_table(
        spark, postings, _POSTINGS_SCHEMA
    ), _create_broadcast_table(spark, template_rows, _TEMPLATES_SCHEMA)


def _find_candidate_matches(
    prefiltered: DataFrame, postings: DataFrame, drift: int
) -> DataFrame:
    """Return each lead anchor hit with its context words (``around``) and the total IDF of the anchors aligned with it.

    The implied template start is at position ``origin`` in the document and at offset ``shift`` in the context.
    """
    tokenized = prefiltered.select(
        struct("doc_id", "text_hash").alias("document"), _tokenize_words()
    )
    # With an inner explode, the optimizer would add a filter that tokenizes each text a second time.
    hits = tokenized.selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    ).join(postings, "word")
    aligned = with_columns(
        hits, origin="position - place", shift=f"least(position - place, {drift})"
    )
    context_expr = f"IF(is_lead, slice(words, origin - shift + 1, shift + n_words + {drift}), NULL) AS around"
    projected = aligned.selectExpr(
        "document",
        "template",
        "origin",
        "shift",
        "struct(place, idf) AS anchor",
        context_expr,
    )
    window_spec = f"PARTITION BY document, template ORDER BY origin RANGE BETWEEN {drift} PRECEDING AND {drift} FOLLOWING"
    lead_hits = with_columns(
        projected.distinct(), anchors=f"collect_set(anchor) OVER ({window_spec})"
    ).where("around IS NOT NULL")
    return with_columns(
        lead_hits,
        anchors_found="aggregate(anchors, 0L, (total, anchor) -> total + anchor.idf)",
    )


def _verify_candidates(candidates: DataFrame, drift: int) -> DataFrame:
    """Keep candidates with the first key phrase exactly aligned, the rest within ``drift``, and enough IDF coverage."""

    def build_phrase_predicate(phrase: str, offset: str) -> str:
        start = f"shift + {phrase}.place + {offset}"
        return f"({start} >= 0 AND slice(around, greatest({start}, 0) + 1, size({phrase}.words)) = {phrase}.words)"

    offsets = f"sequence({-drift}, {drift})"
    has_phrases = f"forall(key_phrases, phrase -> exists({offsets}, step -> {build_phrase_predicate('phrase', 'step')}))"
    has_word = f"exists({offsets}, step -> get(around, shift + at + step) <=> word)"
    matched_idf = f"aggregate(transform(wording, (word, at) -> IF({has_word}, idfs[at], 0L)), 0L, (a, b) -> a + b)"
    phrase_matches = candidates.where(
        f"anchors_found >= anchors_needed AND {build_phrase_predicate('key_phrases[0]', '0')} AND {has_phrases}"
    )
    return with_pushdown_barrier(phrase_matches, "found", matched_idf).where(
        "found >= needed"
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> LicenseScanResult:
    """Find all matches of ``templates`` in each document's text.

    Matching ignores ASCII case, ASCII punctuation and whitespace, so notices in code comments are
    also found. Overlapping matches are all returned: a notice that names its licence matches both
    the notice and the name template. Null and empty texts have no words, and long texts are scanned
    in full. A null id is treated as a regular id. Duplicate rows each count towards the IDF and share
    their matches. Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    profiles = _profile_documents(documents, templates, vocabulary)
    postings, template_metadata = _build_inverted_index(
        documents.sparkSession, templates, _compute_idfs(profiles, vocabulary), settings
    )
    candidates = _find_candidate_matches(
        profiles.where("text IS NOT NULL"), postings, settings.drift
    ).join(template_metadata, "template")
    matches = _verify_candidates(candidates, settings.drift).selectExpr(
        "document.*",
        "template",
        "label",
        "bigint(origin + key_phrases[0].place) AS first_word",
        "found / total AS coverage",
        "confidence * found / total AS score",
        "array_join(slice(around, greatest(shift, 0) + 1, size(wording) + least(shift, 0)), ' ') AS excerpt",
    )
    return LicenseScanResult(
        profiles.drop("known", "text"), materialize(matches, "license-matches")
    )
