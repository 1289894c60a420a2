"""Document quality scoring with a hierarchical empirical Bayes model.

Each host's rate of good documents is drawn around the global rate, each path's rate is drawn around
its host's rate, and a document is good with its path's rate as the probability. A classifier supplies
per-document evidence. Its probabilities are aggregated by path and host over the corpus to estimate
the between-group variance, which controls how far a sparse site is shrunk towards its parent. A
document's prior is the leave-one-out posterior of its path, which is then updated with its own evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from motecast.llm.documents import document_key_columns, map_texts
from motecast.llm.frames import (
    join_salted,
    materialize,
    with_salt,
    salts,
    with_group_aggregates,
)
from motecast.llm.learning import count_class_sizes, collect_labelled_sample
from motecast.llm.quality_model import fit_quality_model

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)


@dataclass(frozen=True)
class QualitySettings:
    """Scoring settings. The training sample is capped at ``sample_rows`` documents and ``sample_bytes`` of text."""

    sample_rows: int = 3000
    sample_bytes: int = 8 << 20
    min_score: float = 0.5
    seed: int = 0


def _estimate_prior_strength(
    groups: DataFrame,
    count_col: str,
    good_col: str,
    parent_rate: str,
    parent_count: str,
    within_variance: float,
) -> float:
    """Estimate the weight of the parent rate, as a pseudo-count of documents, by the method of moments.

    Group rates deviate from the parent rate through sampling noise (``within_variance`` per document) and
    true between-group variance. Each group contributes to its parent, so both terms are corrected for its share.
    """
    correction = f"(1 - {count_col} / ({parent_count}))"
    excess_variation, effective_count = groups.selectExpr(
        f"sum({count_col} * pow({good_col} / {count_col} - {parent_rate}, 2) - {within_variance}D * {correction})",
        f"sum({count_col} * {correction})",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return (
        min(
            max(within_variance * effective_count / excess_variation, min_strength),
            max_strength,
        )
        if effective_count and excess_variation > 0
        else max_strength
    )


def shrink_by_site(
    evidence: DataFrame, base_rate: float, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``host_rate``, ``prior`` and ``score`` from ``host``, ``path`` and the log-likelihood ratio ``evidence``.

    ``base_rate`` is the prior probability that a document is good.
    """
    good_prob = expr(
        f"1 / (1 + exp(-evidence - {log(base_rate / (1 - base_rate))}D)) AS good"
    )
    site_keys = struct("host").alias("host_key"), struct("path").alias("path_key")
    salted = with_salt(
        evidence.select(*keep_cols, "evidence", *site_keys, good_prob), *keep_cols
    )
    path_aggs = [
        count("*").alias("path_n"),
        F.sum("good").alias("path_good"),
        expr("sum(good * good) AS squares"),
    ]
    path_stats = materialize(
        salted.groupBy("host_key", "path_key").agg(*path_aggs, salts()), "path-sums"
    )
    host_aggs = F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")

    n_docs, total_good, within_sum_squares, n_paths = (
        value or 0
        for value in path_stats.selectExpr(
            "sum(path_n)",
            "sum(path_good)",
            "sum(squares - path_good * path_good / path_n)",
            "count(*)",
        ).first()
    )
    global_rate = (total_good + base_rate) / (n_docs + 1)
    within_variance = (
        max(within_sum_squares, 0) / (n_docs - n_paths)
        if n_docs > n_paths
        else global_rate * (1 - global_rate)
    )
    host_stats, path_stats = path_stats.groupBy("host_key").agg(
        *host_aggs
    ), with_group_aggregates(path_stats, ["host_key"], "path_key", *host_aggs)
    host_strength = _estimate_prior_strength(
        host_stats,
        "host_n",
        "host_good",
        f"{total_good / max(n_docs, 1)}D",
        f"{n_docs}D",
        within_variance,
    )
    path_strength = _estimate_prior_strength(
        path_stats,
        "path_n",
        "path_good",
        "host_good / host_n",
        "host_n",
        within_variance,
    )

    def leave_one_out_posterior(
        level: str, parent_rate: str, strength: float
    ) -> Column:
        return expr(
            f"({level}_good - good + {strength}D * {parent_rate}) / ({level}_n - 1 + {strength}D)"
        )

    return (
        join_salted(salted, path_stats, ["host_key", "path_key"])
        .withColumn(
            "host_rate",
            leave_one_out_posterior("host", f"{global_rate}D", host_strength),
        )
        .withColumn(
            "prior", leave_one_out_posterior("path", "host_rate", path_strength)
        )
        .withColumn("prior", expr("least(greatest(prior, 1e-9), 1 - 1e-9)"))
        .selectExpr(
            *keep_cols,
            "evidence",
            "host_rate",
            "prior",
            "prior / (prior + (1 - prior) * exp(-evidence)) AS score",
        )
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score the quality of each document and flag the ones to keep.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``evidence``, ``host_rate``, ``prior``,
    ``score`` (the probability that the document is good) and ``keep`` (``score`` is at least ``min_score``).

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null labels are ignored. Unless both
    classes are present, the evidence is zero and every score is the base rate. Good labels must cover
    every language to be kept, because other languages are scored as gibberish. ``host`` and ``path`` are
    expressions over ``documents``, such as ``urls.extract_host`` and ``urls.extract_section``; null is
    treated as a regular value.

    Null and empty texts are scored as having no words and are never kept. Texts are not truncated for
    training or scoring. Duplicate rows are each counted and get identical results. Extra columns are
    ignored regardless of name. Empty input produces empty output.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("boolean").cast("int").alias("label")
    ).dropna()
    class_sizes = dict(count_class_sizes(valid_labels).collect())
    sample = collect_labelled_sample(
        documents,
        valid_labels,
        settings.sample_rows,
        settings.sample_bytes,
        settings.seed,
    )
    model = fit_quality_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings.seed
    )

    has_words = coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_words")
    metadata_cols = [
        *document_key_columns(),
        has_words,
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    ]
    if model is None:
        evidence = documents.select(*metadata_cols, lit(0.0).alias("evidence"))
    else:
        evidence = map_texts(
            documents,
            metadata_cols,
            lambda texts: [model.evidence(texts)],
            "evidence double",
        )
    base_rate = (class_sizes.get(1, 0) + 1) / (sum(class_sizes.values()) + 2)
    scored = shrink_by_site(
        materialize(evidence, "quality-evidence"),
        base_rate,
        ["doc_id", "text_hash", "has_words"],
    )
    return scored.withColumn(
        "keep", col("has_words") & (col("score") >= settings.min_score)
    ).drop("has_words")
