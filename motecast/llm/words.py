"""Tokenize batches of texts within a task. Work that depends only on the token is done once per batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from motecast.llm.arrays import slice_by_total_size, sizes_to_offsets, ranges

MAX_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated tokens of a batch of texts, as ``codes`` into ``vocabulary``. Text i has ``sizes[i]`` tokens."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the given token spans, each joined by single spaces."""
        tokens = self.vocabulary.take(self.codes[ranges(starts, sizes)]).cast(
            pa.string()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), tokens), " "
        )


def iter_text_slices(
    texts: pa.Array, n_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split texts into slices whose tokens fit comfortably in memory. An oversized text gets its own slice."""
    return slice_by_total_size(pc.binary_length(texts).to_numpy(), n_bytes)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalisation."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
    encoded = token_lists.values.filter(is_non_empty).dictionary_encode()
    sizes = np.diff(sizes_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), sizes)


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and combining marks, for use as classifier input."""
    return tokenize_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )
