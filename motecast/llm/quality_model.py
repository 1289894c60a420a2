"""A logistic regression classifier for text quality, using text shape and spelling features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motecast.llm.arrays import chain, sizes_to_segment_ids, splitmix64, segment_sum
from motecast.llm.learning import compute_balanced_weights, sigmoid
from motecast.llm.spelling import (
    fit_spelling_model,
    corrupt_text,
    compute_spelling_features,
)
from motecast.llm.words import TokenizedTexts, tokenize_whitespace, iter_text_slices

# Each pattern yields one feature: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = (
    r"^[^\pL]+$",
    r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    r"\pN",
    r"""[^\pL\pM\pN.,;:'"()?!’“”«»-]""",
    r"[^\pL\pM\pN]{2}",
    r"\.$",
    r"^.{1,3}$",
    r"^.{20}",
)
_KNOT_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)
_NEWTON_STEPS = 25

_BAD, _GOOD, _GARBLED = range(3)


def extract_shape_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute per-text features: word count, mean word and line lengths, word shape fractions and repetition rates."""
    text_ids = sizes_to_segment_ids(words.sizes)
    n_words = np.maximum(words.sizes, 1)

    def word_fraction(segment_ids: np.ndarray) -> np.ndarray:
        return np.bincount(segment_ids, minlength=len(texts)) / n_words

    def duplicate_fraction(hashes: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            segment_ids << 40 | (hashes >> np.uint64(24)).astype(np.int64)
        )
        return word_fraction(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40)

    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in _WORD_SHAPE_PATTERNS
    )
    n_chars = segment_sum(
        text_ids,
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes, None],
        len(texts),
    )[:, 0]
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    word_hashes = splitmix64(words.codes.astype(np.uint64))
    is_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = chain(chain(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:])
    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    return np.column_stack(
        [
            *np.log1p([words.sizes, n_chars / n_words, words.sizes / n_lines]),
            *(word_fraction(text_ids[mask[words.codes]]) for mask in shape_masks),
            duplicate_fraction(word_hashes, text_ids),
            duplicate_fraction(
                trigram_hashes[is_same_text], text_ids[2:][is_same_text]
            ),
            word_fraction(text_ids[1:][is_adjacent_repeat]),
        ]
    )


def _extract_features(texts: pa.Array, spelling_model: np.ndarray) -> np.ndarray:
    words = tokenize_whitespace(texts)
    return np.hstack(
        [
            extract_shape_features(texts, words),
            compute_spelling_features(words, spelling_model),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on a linear spline of each feature, with breakpoints at ``knots`` and constant extrapolation."""

    spelling: np.ndarray
    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and one piecewise-linear basis column per feature and knot interval."""
        low = self.knots[:-1, None]
        high = self.knots[1:, None]
        return np.hstack(
            [
                np.ones((len(features), 1)),
                *((np.clip(features, low, high) - low) / self.scales),
            ]
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of good versus bad for each text, without truncating it."""
        return (
            self.design(_extract_features(texts, self.spelling)) * self.weights
        ).sum(axis=1)


def _cross_fit_features(
    texts: pa.Array, classes: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cross-fit the spelling model on two folds, returning the averaged model and each text's out-of-fold features."""
    spelling_models = []
    features = []
    row_indices = []
    for fold in range(2):
        good_texts, *negative_sets = (
            texts.filter((folds != fold) & (classes == label))
            for label in (_GOOD, _BAD, _GARBLED)
        )
        spelling_models.append(fit_spelling_model(good_texts, negative_sets))
        held_out = texts.filter(folds == fold)
        features += [
            _extract_features(held_out[chunk], spelling_models[-1])
            for chunk in iter_text_slices(held_out)
        ]
        row_indices.append(np.flatnonzero(folds == fold))
    return (
        np.mean(spelling_models, axis=0),
        np.vstack(features)[np.argsort(np.concatenate(row_indices))],
    )


def fit_quality_model(
    texts: pa.Array, targets: np.ndarray, seed: int = 0, penalty: float = 1.0
) -> QualityModel | None:
    """Fit on untruncated texts by Newton's method with a ridge penalty. Return None unless both classes are present.

    A corrupted copy of every second good text is added as a synthetic negative example.
    """
    if not 0 < targets.sum() < len(targets):
        return None
    rng = np.random.default_rng(seed)
    source_indices = np.flatnonzero(targets)[::2]
    corrupted = pa.array(
        [corrupt_text(texts[i].as_py(), rng) for i in source_indices], texts.type
    )
    classes = np.concatenate([targets, np.full(len(corrupted), _GARBLED)])
    folds = np.argsort(np.argsort(classes, kind="stable")) % 2
    spelling_model, features = _cross_fit_features(
        pa.concat_arrays([texts, corrupted]), classes, folds
    )

    knots = np.quantile(features, [0, *_KNOT_QUANTILES, 1], axis=0)
    scales = np.maximum(features.std(axis=0), 0.01)
    model = QualityModel(spelling_model, knots, scales, np.zeros(1 + knots[1:].size))
    design = model.design(features)
    sample_weights = compute_balanced_weights(targets)
    weights = model.weights
    sample_weights = np.concatenate([sample_weights, sample_weights[source_indices]])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (
            design.T * sample_weights * probs * (1 - probs)
        ) @ design + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (probs - (classes == _GOOD)))
            + penalty * weights,
        )
    return model
