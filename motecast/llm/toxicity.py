"""Filter toxic documents using a convolutional text classifier with per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
)

from motecast.llm.documents import anti_join_documents, document_key_columns, map_texts
from motecast.llm.frames import broadcast_if_small, materialize
from motecast.llm.learning import collect_labelled_sample
from motecast.llm.text_cnn import CnnSettings, TextCnn, fit_text_cnn
from motecast.llm.words import iter_text_slices

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and threshold calibration settings.

    The model is trained on at most ``sample_rows`` labelled documents and ``sample_bytes`` of text.

    ``inertia`` regularizes each language's threshold towards ``default_threshold``: moving it by a
    distance d must avoid ``inertia * d`` errors. When counting errors, documents in the training
    sample are split into ``calibration_folds`` folds and scored out-of-fold.
    """

    network: CnnSettings = CnnSettings()
    sample_rows: int = 3000
    sample_bytes: int = 8 << 20
    default_threshold: float = 0.7
    inertia: float = 5.0
    calibration_folds: int = 2

    def __post_init__(self) -> None:
        if self.calibration_folds < 2:
            raise ValueError("calibration takes at least two folds")


def _resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one row per ``doc_id``, resolving conflicts as toxic."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    )


def _fit_classifier(sample: pa.Table, settings: ToxicitySettings) -> TextCnn:
    return fit_text_cnn(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings.network
    )


def cross_fit_scores(
    scores: DataFrame, sample: pa.Table, settings: ToxicitySettings
) -> DataFrame:
    """Replace the scores of the training ``sample``, which are too optimistic for calibration, with out-of-fold scores."""
    # Assign folds by text hash so that duplicates can't leak between the training and held-out data.
    folds = sample["text_hash"].to_numpy() % settings.calibration_folds
    oof_scores = np.zeros(len(sample))
    for fold in np.unique(folds):
        model = _fit_classifier(sample.filter(folds != fold), settings)
        texts = sample["text"].filter(folds == fold).combine_chunks()
        oof_scores[folds == fold] = np.concatenate(
            [model.scores(texts[batch]) for batch in iter_text_slices(texts)]
        )
    oof_lookup = pa.table(
        {
            "doc_id": sample["doc_id"],
            "text_hash": sample["text_hash"],
            "left_out": oof_scores,
        }
    )
    oof_lookup = scores.sparkSession.createDataFrame(
        oof_lookup, "doc_id long, text_hash long, left_out double"
    ).distinct()
    joined = scores.join(broadcast(oof_lookup), ["doc_id", "text_hash"], "left")
    return joined.withColumn("score", coalesce("left_out", "score")).drop("left_out")


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """For each labelled ``lang``, select the ``threshold`` that minimizes errors on all its labelled documents.

    ``scores`` has ``doc_id``, ``lang`` and ``score``, and is aggregated into a 100-bin histogram per
    language. Distance from the default threshold is penalized; remaining ties go to the lower threshold.
    """
    labelled = scores.select("doc_id", "lang", "score").join(
        _resolve_binary_labels(labels), "doc_id"
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("level"), "label"
    ).count()
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors = candidates.groupBy(
        "lang", (col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(expr("sum(if(int(level >= step) = label, 0, count)) AS n_errors"))
    cost = col("n_errors") + settings.inertia * F.abs(
        col("threshold") - settings.default_threshold
    )
    ranked = errors.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(cost, "threshold"))
    )
    return ranked.where("rank = 1").select("lang", "threshold")


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Score each document and reject it if the score is at or above its language's threshold.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``score``, ``threshold`` and ``rejected``.

    The score, from 0 to 1, depends only on the text; ``lang`` only selects the threshold. Null and
    empty texts are scored as having no words. A null ``lang`` is treated as its own language, and
    languages without labels use the default threshold. Null labels are ignored; with no labels,
    every score is 0.5. Long texts are not truncated for training or scoring. Duplicate rows get
    identical results. Extra columns are ignored regardless of name. Empty input yields empty output.
    """
    sample_limits = settings.sample_rows, settings.sample_bytes
    sample = collect_labelled_sample(
        documents, _resolve_binary_labels(labels), *sample_limits, settings.network.seed
    )
    model = _fit_classifier(sample, settings)
    scores = map_texts(
        documents,
        [*document_key_columns(), "lang"],
        lambda texts: [model.scores(texts)],
        "score double",
    )
    scores = materialize(scores, "toxicity-scores")
    thresholds = calibrate_thresholds(
        cross_fit_scores(scores, sample, settings), labels, settings
    )
    thresholds = materialize(thresholds, "toxicity-thresholds")
    joined = scores.join(
        broadcast_if_small(thresholds),
        scores["lang"].eqNullSafe(thresholds["lang"]),
        "left",
    )
    threshold = coalesce("threshold", lit(settings.default_threshold))
    is_rejected = col("score") >= threshold
    return joined.select(
        "doc_id",
        "text_hash",
        "score",
        threshold.alias("threshold"),
        is_rejected.alias("rejected"),
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Filter out the documents that ``classify_toxicity`` rejects, preserving all columns."""
    return anti_join_documents(
        documents, classify_toxicity(documents, labels, settings).where("rejected")
    )
