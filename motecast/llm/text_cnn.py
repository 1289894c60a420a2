"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word's embedding is the sum of two rows of a hashed embedding table, one for the word and one for
its stem. Filters of several widths are convolved over the full text, max-pooled, and fed to a
logistic output layer. Max pooling lets three words in ten thousand determine the score.

Max pooling cannot distinguish one ambiguous word from many, so additional filters keep their
second-largest response, as in k-max pooling (Kalchbrenner, Grefenstette and Blunsom, 2014).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motecast.llm.arrays import sizes_to_offsets, ranges, segment_sum
from motecast.llm.learning import Adagrad, compute_balanced_weights, sigmoid
from motecast.llm.words import TokenizedTexts, hash_strings, tokenize_letters

_POSITIONS_PER_BATCH = 1 << 14
_PADDING_INDEX = 0


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters.

    A word or stem needs a document frequency of at least ``min_texts`` to get an embedding.
    The ``repeat_filters`` have width one and keep their second-largest response.
    """

    table_rows: int = 1 << 18
    dimensions: int = 16
    stem_letters: int = 5
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    repeat_filters: int = 16
    min_texts: int = 3
    epochs: int = 8
    batch_size: int = 16
    learning_rate: float = 0.1
    seed: int = 0


def _hash_words_and_stems(words: TokenizedTexts, settings: CnnSettings) -> np.ndarray:
    """Return the word hash and stem hash of each vocabulary entry."""
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, settings.stem_letters)
    return np.stack([hash_strings(words.vocabulary, 1), hash_strings(stems, 2)], axis=1)


def _second_max_pool(
    responses: np.ndarray, starts: np.ndarray, segment_max: np.ndarray
) -> np.ndarray:
    """Return the second-largest response per filter and segment, which equals ``segment_max`` on a tie."""
    is_max = responses == np.repeat(
        segment_max, np.diff(starts, append=responses.shape[1]), axis=1
    )
    next_largest = np.maximum.reduceat(
        np.where(is_max, -np.inf, responses), starts, axis=1
    )
    return np.where(
        np.add.reduceat(is_max, starts, axis=1, dtype=np.int32) > 1,
        segment_max,
        next_largest,
    )


class TextCnn:
    """A text CNN whose embedding rows are each tagged with the full hash of their word or stem.

    Any other word that hashes to the same row is treated as padding. Without the tags, a long clean
    text would almost certainly contain a word that collides with an offensive one.
    """

    def __init__(self, settings: CnnSettings) -> None:
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.table = np.zeros((settings.table_rows, settings.dimensions), np.float32)
        self.tags = np.zeros(settings.table_rows, np.uint64)
        # All filters are stored at the maximum width; the mask zeroes the unused weights of narrower ones.
        # A width of at least two guarantees a second window, even for an empty text.
        self.reach = max(2, *settings.widths)
        widths = np.array(
            [
                *np.repeat(settings.widths, settings.filters_per_width),
                *[1] * settings.repeat_filters,
            ]
        )
        self.repeats = slice(len(widths) - settings.repeat_filters, None)
        self.mask = np.repeat(
            np.arange(self.reach) < widths[:, None], settings.dimensions, axis=1
        )
        self.filters = (rng.normal(0, 0.1, self.mask.shape) * self.mask).astype(
            np.float32
        )
        self.filters[:, 0] += 1
        self.filter_bias = np.zeros(len(widths))
        self.output = np.zeros(len(widths))
        self.output_bias = np.zeros(1)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the embedding row of each hash, or the padding index if the row's tag doesn't match."""
        rows = self.homes(hashes)
        return np.where(self.tags[rows] == hashes, rows, _PADDING_INDEX)

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its candidate embedding row, without checking tags."""
        return (hashes % np.uint64(len(self.table) - 1)).astype(np.int64) + 1

    def lay_out(
        self, codes: np.ndarray, sizes: np.ndarray, pad_code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate texts with padding so that no window spans two. Returns the windows and per-text offsets."""
        offsets = sizes_to_offsets(sizes + self.reach)
        padded = np.full(offsets[-1] + self.reach - 1, pad_code)
        padded[ranges(offsets[:-1] + self.reach - 1, sizes)] = codes
        return np.lib.stride_tricks.sliding_window_view(padded, self.reach), offsets

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's activations and logit from its pooled responses."""
        activations = np.tanh(pooled + self.filter_bias)
        return activations, (activations * self.output).sum(axis=1) + self.output_bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each full text, assuming balanced class priors."""
        words = tokenize_letters(texts)
        rows = np.vstack(
            [
                self.rows_of(_hash_words_and_stems(words, self.settings)),
                [_PADDING_INDEX, _PADDING_INDEX],
            ]
        )
        embeddings = self.table[rows[:, 0]] + self.table[rows[:, 1]]
        windows, offsets = self.lay_out(words.codes, words.sizes, len(rows) - 1)
        pooled = np.full((len(self.filters), len(texts)), -np.inf)
        repeat_slice = self.repeats
        second_max = pooled[self.repeats].copy()
        for start in range(0, len(windows), _POSITIONS_PER_BATCH):
            batch = windows[start : start + _POSITIONS_PER_BATCH]
            responses = (
                self.filters @ embeddings.take(batch, axis=0).reshape(len(batch), -1).T
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(batch)),
            )
            starts = np.maximum(offsets[text_slice] - start, 0)
            batch_max = np.maximum.reduceat(responses, starts, axis=1)
            batch_second_max = _second_max_pool(
                responses[repeat_slice], starts, batch_max[repeat_slice]
            )
            smaller_max = np.minimum(
                pooled[repeat_slice, text_slice], batch_max[repeat_slice]
            )
            second_max[:, text_slice] = np.maximum.reduce(
                [second_max[:, text_slice], batch_second_max, smaller_max]
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], batch_max)
        pooled[repeat_slice] = second_max
        return sigmoid(self.head(np.ascontiguousarray(pooled.T))[1])

    def strongest_windows(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Given the embedding ``rows`` of each text's words, return those in the window that pooling selects per filter."""
        rows = np.vstack([rows, [_PADDING_INDEX, _PADDING_INDEX]])
        embeddings = self.table[rows[:, 0]] + self.table[rows[:, 1]]
        windows, offsets = self.lay_out(np.arange(len(rows) - 1), sizes, len(rows) - 1)
        responses = (
            self.filters @ embeddings.take(windows, axis=0).reshape(len(windows), -1).T
        )
        argmax_indices = []
        for start, stop in pairwise(offsets):
            repeat_responses = responses[self.repeats, start:stop]
            repeat_responses[
                np.arange(len(repeat_responses)), repeat_responses.argmax(axis=1)
            ] = -np.inf
            argmax_indices.append(start + responses[:, start:stop].argmax(axis=1))
        return rows[windows[np.array(argmax_indices)]]

    def pool(self, window_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings of the windows from ``strongest_windows`` and the filter responses to them."""
        embeddings = (
            self.table[window_rows]
            .sum(axis=3)
            .reshape(len(window_rows), *self.filters.shape)
        )
        return embeddings, (embeddings * self.filters).sum(axis=2)

    def gradients(
        self, window_rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> dict[str, tuple]:
        """Compute the weighted log loss gradient per parameter. The table's is sparse and includes its row indices."""
        embeddings, pooled = self.pool(window_rows)
        activations, logits = self.head(pooled)
        grad_logits = weights * (sigmoid(logits) - targets)
        grad_pooled = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_embeddings = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, self.settings.dimensions
        )
        rows, inverse = np.unique(window_rows.ravel(), return_inverse=True)
        grad_rows = segment_sum(
            inverse, np.repeat(grad_embeddings, window_rows.shape[3], axis=0), len(rows)
        )
        return {
            "table": (grad_rows[rows != _PADDING_INDEX], rows[rows != _PADDING_INDEX]),
            "filters": (
                (grad_pooled[:, :, None] * embeddings).sum(axis=0) * self.mask,
            ),
            "filter_bias": (grad_pooled.sum(axis=0),),
            "output": (grad_logits @ activations,),
            "output_bias": (grad_logits.sum(keepdims=True),),
        }


def _init_embedding_table(
    model: TextCnn, words: TokenizedTexts, hashes: np.ndarray, targets: np.ndarray
) -> None:
    """Assign embedding rows to features and initialize dimension 0 to each feature's association with class 1.

    Max pooling backpropagates to only one window per filter, so with random initialization
    training would be very slow to find the few informative words.
    """
    features, feature_indices = np.unique(hashes, return_inverse=True)
    doc_freq, n_positive = np.zeros((2, len(features)))
    for codes, target in zip(
        np.split(words.codes, sizes_to_offsets(words.sizes)[1:-1]), targets
    ):
        doc_features = np.unique(feature_indices.reshape(hashes.shape)[codes])
        doc_freq[doc_features] += 1
        n_positive[doc_features] += target
    # Wilson score lower bound, at z standard errors, on the positive rate of texts containing the feature.
    z = 3.0
    lower_bound = (
        n_positive
        + z**2 / 2
        - z * np.sqrt(n_positive * (1 - n_positive / doc_freq) + z**2 / 4)
    ) / (doc_freq + z**2)
    association = np.maximum(lower_bound - targets.mean(), 0) / (1 - targets.mean())

    candidates = np.lexsort((-doc_freq, -association))
    candidates = candidates[doc_freq[candidates] >= model.settings.min_texts]
    rows, first_indices = np.unique(
        model.homes(features[candidates]), return_index=True
    )
    model.tags[rows] = features[candidates[first_indices]]
    model.table[rows] = np.random.default_rng(model.settings.seed).normal(
        0, 0.02, model.table[rows].shape
    )
    model.table[rows, 0] = 4 * association[candidates[first_indices]]


def fit_text_cnn(
    texts: pa.Array, targets: np.ndarray, settings: CnnSettings = CnnSettings()
) -> TextCnn:
    """Train on full texts with 0/1 targets. If either class is missing, the model predicts a constant score."""
    model = TextCnn(settings)
    if not 0 < targets.sum() < len(targets):
        model.output_bias[:] = np.log(
            (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        )
        return model
    words = tokenize_letters(texts)
    hashes = _hash_words_and_stems(words, settings)
    offsets = sizes_to_offsets(words.sizes)
    # Tokenization allocates ten times the size of the texts, which Arrow's memory pool would otherwise never release.
    pa.default_memory_pool().release_unused()
    _init_embedding_table(model, words, hashes, targets)
    rows = model.rows_of(hashes)
    weights = compute_balanced_weights(targets) / settings.batch_size
    rng = np.random.default_rng(settings.seed)

    def make_batches() -> list[np.ndarray]:
        return np.array_split(
            rng.permutation(len(targets)), -(-len(targets) // settings.batch_size)
        )

    def select_windows(batch: np.ndarray) -> np.ndarray:
        sizes = words.sizes[batch]
        return model.strongest_windows(
            rows[words.codes[ranges(offsets[batch], sizes)]], sizes
        )

    # Initialize the biases to centre each filter's response between the two classes.
    model.filter_bias -= (
        sum(
            weights[batch] @ model.pool(select_windows(batch))[1]
            for batch in make_batches()
        )
        / weights.sum()
    )
    optimizers = {
        name: Adagrad(getattr(model, name), settings.learning_rate, damping)
        for name, damping in {
            "table": 4,
            "filters": 0.1,
            "filter_bias": 0.1,
            "output": 0.1,
            "output_bias": 0.1,
        }.items()
    }
    for _ in range(settings.epochs):
        for batch in make_batches():
            for name, gradient in model.gradients(
                select_windows(batch), targets[batch], weights[batch]
            ).items():
                optimizers[name].step(*gradient)
    return model
