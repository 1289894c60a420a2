"""Shared classifier training utilities: bounded stratified sampling and an Adagrad optimizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from motecast.llm.frames import broadcast_if_small, materialize


def count_class_sizes(labels: DataFrame) -> DataFrame:
    """Return the row count of each ``label`` as ``class_size``."""
    return labels.groupBy("label").agg(count("*").alias("class_size"))


def _select_stratified_candidates(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Select up to ``max_rows`` labelled texts, but at least one per class. Ordering by ``rank`` interleaves classes."""
    doc_sizes = documents.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "octet_length(text) AS size"
    )
    labelled = (
        doc_sizes.where("size > 0")
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .distinct()
    )
    labelled = materialize(
        labelled.withColumn("lot", xxhash64(lit(seed), "doc_id")), "labelled-texts"
    )
    sort_key = struct("lot", "text_hash")
    class_stats = labelled.groupBy("label").agg(
        count("*").alias("class_size"), F.min(sort_key).alias("first_ticket")
    )
    # Approximate each row's rank in a random permutation of its class.
    rank = when(sort_key == col("first_ticket"), -1).otherwise(
        col("class_size") * (col("lot") / 2.0**64 + 0.5)
    )
    ranked = labelled.join(broadcast_if_small(class_stats), "label").withColumn(
        "rank", rank
    )
    candidates = ranked.select("rank", "doc_id", "text_hash", "label", "size")
    return candidates.orderBy(*candidates.columns).limit(
        max(max_rows, class_stats.count())
    )


def _select_within_byte_budget(
    sizes: np.ndarray, class_ids: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return a mask that selects one candidate per class (the shortest if necessary), then greedily fills the budget.

    As in fair queuing, each text is moved back in the queue by its size divided by the per-candidate byte budget.
    Texts of any length can therefore be selected, but one huge text cannot displace thousands of small ones.
    """
    size_order = np.argsort(sizes, kind="stable")
    is_selected = np.zeros(len(sizes), bool)
    queue = np.argsort(
        np.arange(len(sizes)) + sizes * len(sizes) // max_bytes, kind="stable"
    )
    first_per_class = queue[np.unique(class_ids[queue], return_index=True)[1]]
    if sizes[first_per_class].sum() > max_bytes:
        first_per_class = size_order[
            np.unique(class_ids[size_order], return_index=True)[1]
        ]
    is_selected[first_per_class], remaining_bytes = (
        True,
        max_bytes - sizes[first_per_class].sum(),
    )
    for candidate in queue[~is_selected[queue]]:
        if sizes[candidate] <= remaining_bytes:
            is_selected[candidate], remaining_bytes = (
                True,
                remaining_bytes - sizes[candidate],
            )
    return is_selected


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect a stratified sample of at most ``max_rows`` texts and ``max_bytes`` bytes to the driver.

    ``labels`` has ``doc_id`` and ``label``; the result has ``doc_id``, ``text_hash``, ``text`` and ``label``.
    Classes are balanced as far as their sizes allow, and each gets at least one text even if that exceeds
    a limit. Texts may be of any length and are never truncated. The sample and its order depend only on
    the input rows and the seed. Rows with a missing id, label or text are skipped.
    """
    candidates = _select_stratified_candidates(documents, labels, max_rows, seed)
    candidate_table = candidates.toArrow()
    class_ids = (
        candidate_table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    selected = candidate_table.filter(
        _select_within_byte_budget(
            candidate_table["size"].to_numpy().astype(np.int64), class_ids, max_bytes
        )
    )
    selected_df = broadcast(
        documents.sparkSession.createDataFrame(selected, candidates.schema)
    )
    texts = documents.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text").join(
        selected_df, ["doc_id", "text_hash"]
    )
    sample = texts.distinct().withColumn("text", make_valid_utf8("text")).toArrow()
    return sample.sort_by(
        [(name, "ascending") for name in candidates.columns]
    ).drop_columns(["rank", "size"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_balanced_weights(targets: np.ndarray) -> np.ndarray:
    """Return sample weights that balance classes 0 and 1, so that a fitted logit is a log-likelihood ratio."""
    return len(targets) / (2 * np.bincount(targets, minlength=2)[targets])


class Adagrad:
    """Adagrad optimizer that updates one array in place. Sparse row updates make it suitable for hashed features."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ) -> None:
        self.weights, self.rate = weights, learning_rate
        self.squares = np.full_like(weights, epsilon)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent step to ``rows`` (all by default). Row indices must be unique."""
        self.squares[rows] += gradient**2
        self.weights[rows] -= self.rate * gradient / np.sqrt(self.squares[rows])
