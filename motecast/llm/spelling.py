"""Spelling features for text quality, based on naive Bayes weights of hashed words and character trigrams.

Labelled low-quality data rarely includes pure gibberish, so good texts are also contrasted with
corrupted copies of themselves, which have the same shape and differ only in their letters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motecast.llm.arrays import sizes_to_segment_ids, splitmix64, segment_sum
from motecast.llm.words import (
    TokenizedTexts,
    hash_strings,
    tokenize_whitespace,
    iter_text_slices,
)

_NUM_HASH_BUCKETS = 1 << 19
_CODE_POINT_BITS = np.uint64(21)

# Pseudo-count of neutral n-grams added to every text, which shrinks the features of very short texts towards zero.
_SMOOTHING_NGRAMS = 4


def _hash_ngrams(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (vocabulary indices, hash buckets), first for whole words and then for character trigrams."""
    lowercased = pc.utf8_lower(vocabulary)
    joined = f" {' '.join(lowercased.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    trigrams = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]
    hashed = [
        (
            np.arange(len(lowercased)),
            hash_strings(pc.utf8_trim(lowercased, ".,;:!?\"'()")),
        ),
        (
            sizes_to_segment_ids(pc.utf8_length(lowercased).to_numpy()),
            splitmix64(trigrams[code_points[1:-1] != ord(" ")]),
        ),
    ]
    return [
        (word_ids, (hashes % np.uint64(_NUM_HASH_BUCKETS)).astype(np.int64))
        for word_ids, hashes in hashed
    ]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(_NUM_HASH_BUCKETS)
    for chunk in iter_text_slices(texts):
        words = tokenize_whitespace(texts[chunk])
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        for word_ids, buckets in _hash_ngrams(words.vocabulary):
            counts += np.bincount(buckets, word_counts[word_ids], _NUM_HASH_BUCKETS)
    return counts


def fit_spelling_model(
    good_texts: pa.Array, negative_sets: Sequence[pa.Array]
) -> np.ndarray:
    """Return, per hash bucket, a flag for being unseen in good texts and the log odds of good versus each negative set."""
    good_counts = _count_ngrams(good_texts)
    columns = [good_counts == 0]
    for negative_counts in map(_count_ngrams, negative_sets):
        n_good = max(good_counts.sum(), 1)
        n_negative = max(negative_counts.sum(), 1)
        smoothing = 1 / min(n_good, n_negative)
        columns.append(
            np.log(
                (good_counts / n_good + smoothing)
                / (negative_counts / n_negative + smoothing)
            )
        )
    return np.stack(columns, axis=1, dtype=np.float32)


def compute_spelling_features(
    words: TokenizedTexts, spelling_model: np.ndarray
) -> np.ndarray:
    """Return the smoothed mean of each model column over each text's words and over its character trigrams."""
    text_ids = sizes_to_segment_ids(words.sizes)
    means = []
    for word_ids, buckets in _hash_ngrams(words.vocabulary):
        word_sums = segment_sum(
            word_ids,
            np.column_stack(
                [spelling_model[buckets], np.ones(len(buckets), np.float32)]
            ),
            len(words.vocabulary),
        )
        text_sums = segment_sum(text_ids, word_sums[words.codes], len(words.sizes))
        means.append(text_sums[:, :-1] / (text_sums[:, -1:] + _SMOOTHING_NGRAMS))
    return np.hstack(means)


def corrupt_text(text: str, rng: np.random.Generator) -> str:
    """Corrupt the text's non-uppercase letters by random replacement, a substitution cipher or shuffling."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    alphabet = np.array(
        [
            p
            for p in np.unique(code_points)
            if chr(p).isalpha() and not chr(p).isupper()
        ],
        np.uint32,
    )
    positions = np.flatnonzero(np.isin(code_points, alphabet))
    match rng.integers(3):
        case 0:
            code_points[positions] = rng.choice(alphabet, len(positions))
        case 1:
            code_points[positions] = rng.permutation(alphabet)[
                np.searchsorted(alphabet, code_points[positions])
            ]
        case _:
            code_points[positions] = rng.permutation(code_points[positions])
    return code_points.tobytes().decode("utf-32-le")
