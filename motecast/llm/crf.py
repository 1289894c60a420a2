"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of learnt weights for its hashed prefixes,
suffixes and character n-grams, and for the lexicons that contain it. Learnt transition weights
score each pair of consecutive languages. Forward-backward computes each word's marginal
probabilities given the whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motecast.llm.arrays import (
    chain,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    splitmix64,
    segment_sum,
)
from motecast.llm.learning import Adagrad
from motecast.llm.words import TokenizedTexts, hash_strings, tokenize_letters

_MAX_SEQUENCE_WORDS = 64
_SEQUENCES_PER_BATCH = 32


@dataclass(frozen=True)
class CrfSettings:
    """Feature and training settings. Training texts switch language every ``mean_run_words`` words on average."""

    table_rows: int = 1 << 17
    ngram_letters: int = 3
    affix_letters: int = 4
    mean_run_words: int = 16
    epochs: int = 2
    min_steps: int = 100
    learning_rate: float = 0.2
    seed: int = 0


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for concatenated sequences.

    Words are packed in time-major order, longest sequence first, so each step is vectorised across sequences.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    offsets = sizes_to_offsets(batch_sizes)
    packed_idx = offsets[ranges(0, lengths)] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    bounds = offsets.tolist()

    def iter_step_slices(timesteps: range) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current words for each timestep."""
        for t in timesteps:
            yield slice(
                bounds[t - 1], bounds[t - 1] + bounds[t + 1] - bounds[t]
            ), slice(bounds[t], bounds[t + 1])

    # Both messages include the word's own emission; ``prior`` is the forward message without it.
    forward = emissions.copy()
    backward = emissions
    prior = np.ones(scores.shape)
    for prev, curr in iter_step_slices(range(1, len(batch_sizes))):
        np.dot(forward[prev], exp_transitions, out=prior[curr])
        message = forward[curr]
        message *= prior[curr]
        message /= message.dot(ones)
    for prev, curr in iter_step_slices(range(len(batch_sizes) - 1, 0, -1)):
        message = backward[prev]
        message *= backward[curr].dot(exp_transitions.T)
        message /= message.dot(ones)

    backward /= (prior * backward).dot(ones)
    predecessors = ranges(offsets[:-2], batch_sizes[1:])
    expected_counts = exp_transitions * (
        forward[predecessors].T @ backward[len(scores) - len(predecessors) :]
    )
    return (prior * backward)[packed_idx], expected_counts


class LanguageCrf:
    """A CRF over ``languages``. ``lexicons`` holds each language's frequent words, in the same order."""

    def __init__(
        self, languages: list[str], lexicons: list[pa.Array], settings: CrfSettings
    ) -> None:
        self.languages = languages
        self.settings = settings
        # Merge the lexicons into one sorted array, so each word needs one lookup regardless of the number of languages.
        hashes = np.concatenate([np.zeros(0, np.uint64), *map(hash_strings, lexicons)])
        order = np.argsort(hashes, kind="stable")
        self.listed_words = hashes[order]
        self.listed_in = sizes_to_segment_ids(np.array(list(map(len, lexicons)), int))[
            order
        ]
        # One row per hashed character feature, then one per lexicon.
        self.weights = np.zeros(
            (settings.table_rows + len(languages), len(languages)), np.float32
        )
        self.transitions = np.zeros((len(languages), len(languages)))

    def features(self, vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return word indices and the rows of ``weights`` they activate, as one pair of arrays per feature type."""
        lengths = pc.utf8_length(vocabulary).to_numpy()
        codepoints = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        char_to_word = sizes_to_segment_ids(lengths)
        offsets = sizes_to_offsets(lengths)
        ngrams = splitmix64(codepoints.astype(np.uint64))
        hashed_features = []
        for n in range(
            1, max(self.settings.ngram_letters, self.settings.affix_letters) + 1
        ):
            if n <= self.settings.ngram_letters:
                within_word = char_to_word[: len(ngrams)] == char_to_word[n - 1 :]
                hashed_features.append(
                    (char_to_word[n - 1 :][within_word], ngrams[within_word])
                )
            if n <= self.settings.affix_letters:
                long_enough = np.flatnonzero(lengths >= n)
                hashed_features.append(
                    (long_enough, chain(ngrams[offsets[long_enough]], np.uint64(1)))
                )
                hashed_features.append(
                    (
                        long_enough,
                        chain(ngrams[offsets[long_enough + 1] - n], np.uint64(2)),
                    )
                )
            ngrams = chain(ngrams[:-1], codepoints[n:])
        n_rows = self.settings.table_rows
        features = [
            (word_ids, (hashes % np.uint64(n_rows)).astype(np.int64))
            for word_ids, hashes in hashed_features
        ]
        word_hashes = hash_strings(vocabulary)
        starts, ends = (
            np.searchsorted(self.listed_words, word_hashes, side)
            for side in ("left", "right")
        )
        return [
            *features,
            (
                sizes_to_segment_ids(ends - starts),
                n_rows + self.listed_in[ranges(starts, ends - starts)],
            ),
        ]

    def word_scores(
        self, features: list[tuple[np.ndarray, np.ndarray]], n_words: int
    ) -> np.ndarray:
        """Return each word's emission score for each language, ignoring context."""
        return sum(
            segment_sum(word_ids, self.weights.take(rows, axis=0), n_words)
            for word_ids, rows in features
        )

    def probabilities(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language for each token."""
        scores = self.word_scores(
            self.features(tokens.vocabulary), len(tokens.vocabulary)
        )
        return forward_backward(
            scores.take(tokens.codes, axis=0), tokens.sizes, self.transitions
        )[0]


def _simulate_code_switching(
    tokens: TokenizedTexts, settings: CrfSettings, rng: np.random.Generator
) -> np.ndarray:
    """Split each text into runs of random length, shuffle all runs and return the resulting token indices."""
    is_run_start = (ranges(0, tokens.sizes) == 0) | (
        rng.random(len(tokens.codes)) * settings.mean_run_words < 1
    )
    starts = np.flatnonzero(is_run_start)
    order = rng.permutation(len(starts))
    return ranges(starts[order], np.diff(starts, append=len(tokens.codes))[order])


def train_crf(model: LanguageCrf, texts: pa.Array, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood on synthetic code-switched sequences built from labelled texts."""
    settings = model.settings
    tokens = tokenize_letters(texts)
    token_labels = np.repeat(labels, tokens.sizes)
    one_hot = np.eye(len(model.languages))
    rng = np.random.default_rng(settings.seed)
    batch_size = _MAX_SEQUENCE_WORDS * _SEQUENCES_PER_BATCH
    batch_starts = range(0, len(tokens.codes), batch_size)
    weight_optimizer = Adagrad(model.weights, settings.learning_rate, 1.0)
    transition_optimizer = Adagrad(model.transitions, 2 * settings.learning_rate, 1.0)
    for _ in range(
        max(settings.epochs, settings.min_steps // max(len(batch_starts), 1))
    ):
        shuffled_idx = _simulate_code_switching(tokens, settings, rng)
        for start in batch_starts:
            batch = shuffled_idx[start : start + batch_size]
            codes, token_to_word = np.unique(tokens.codes[batch], return_inverse=True)
            features = model.features(tokens.vocabulary.take(codes))
            lengths = np.bincount(np.arange(len(batch)) // _MAX_SEQUENCE_WORDS)
            scores = model.word_scores(features, len(codes))[token_to_word]
            probabilities, expected_counts = forward_backward(
                scores, lengths, model.transitions
            )

            targets = one_hot[token_labels[batch]]
            successors = np.flatnonzero(np.arange(len(batch)) % _MAX_SEQUENCE_WORDS)
            transition_optimizer.step(
                expected_counts - targets[successors - 1].T @ targets[successors]
            )
            word_gradients = segment_sum(
                token_to_word, probabilities - targets, len(codes)
            )
            word_ids, active_rows = map(np.concatenate, zip(*features))
            rows, row_idx = np.unique(active_rows, return_inverse=True)
            weight_optimizer.step(
                segment_sum(row_idx, word_gradients[word_ids], len(rows)), rows
            )
