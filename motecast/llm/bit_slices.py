"""Exact cross-products of integer columns, using bitwise AND and popcount on their bit planes.

A column shifted to a minimum of zero is the sum of its bit planes, weighted by powers of two.
Packed across rows, a plane takes one word per 64 rows. The dot product of two columns is then
the sum, over all pairs of their planes, of the popcount of their AND times both weights.

Each column uses only as many planes as its range requires, so the few embedding dimensions
with a much wider range than the rest add little work.
"""

import numpy as np

_WORD_BITS = 64

# Number of words to AND at a time, chosen so that a tile fits in the CPU cache.
_TILE_WORDS = 1 << 15


def pack_bit_planes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack an unsigned (column, row) array into bit planes, ordered by column; also return each plane's bit position."""
    padded = np.pad(columns, ((0, 0), (0, -columns.shape[1] % _WORD_BITS)))
    planes, bit_positions = [], []
    for column in padded:
        downcast = column.astype(np.min_scalar_type(column.max()))
        bit_positions.append(
            np.arange(max(int(downcast.max()).bit_length(), 1), dtype=np.uint8)
        )
        planes.append(
            np.packbits(
                (downcast >> bit_positions[-1][:, None]).astype(np.uint8) & 1, axis=1
            )
        )
    return np.concatenate(planes).view(np.uint64), np.concatenate(bit_positions)


def _count_common_bits(left_planes: np.ndarray, right_planes: np.ndarray) -> np.ndarray:
    """Return the popcount of the bitwise AND for every pair of left and right planes."""
    n_words = right_planes.shape[1]
    counts = np.empty(
        (len(left_planes), len(right_planes)), np.min_scalar_type(n_words * _WORD_BITS)
    )
    tile_size = max(_TILE_WORDS // n_words, 1)
    for start in range(0, len(right_planes), tile_size):
        for plane, tile_counts in zip(
            left_planes, counts[:, start : start + tile_size]
        ):
            np.bitwise_count(plane & right_planes[start : start + tile_size]).sum(
                axis=1, dtype=counts.dtype, out=tile_counts
            )
    return counts


def _compute_cross_products(
    planes: np.ndarray, bit_positions: np.ndarray, dtype: type
) -> np.ndarray:
    """Compute the cross-products of all column pairs as integers of type ``dtype``."""
    starts = np.flatnonzero(bit_positions == 0)
    powers = 1 << bit_positions.astype(dtype)
    products = np.empty((len(starts), len(starts)), dtype)
    for column, (start, stop) in enumerate(
        zip(starts, [*starts[1:], len(bit_positions)])
    ):
        counts = _count_common_bits(planes[start:stop], planes[start:]).astype(dtype)
        weighted = powers[start:stop] @ counts * powers[start:]
        products[column, column:] = products[column:, column] = np.add.reduceat(
            weighted, starts[column:] - start
        )
    return products


def compute_moments(rows: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X`` as Python integers, where X is ``rows`` with a leading column of ones.

    The result is exact for any 64-bit input and additive across partitions. Its first row holds the
    row count and the column sums.
    """
    column_mins = rows.min(axis=0)
    max_abs = max(-int(rows.min(initial=0)), int(rows.max(initial=1)))
    # A shifted entry is at most 2 * max_abs, so the four terms below total at most (4 + 2 + 2 + 1) * max_abs**2 per row.
    dtype = np.int64 if 9 * len(rows) * max_abs * max_abs < 1 << 63 else object
    # A difference that overflows the signed type is still correct when reinterpreted as unsigned.
    shifted = np.ones((rows.shape[1] + 1, len(rows)), np.uint64)
    shifted[1:] = (rows - column_mins).T.view(np.uint64)
    products = _compute_cross_products(*pack_bit_planes(shifted), dtype)
    shifts = np.array([0, *column_mins.tolist()], dtype)
    cross_terms = np.outer(products[0], shifts)
    return (
        products + cross_terms + cross_terms.T + len(rows) * np.outer(shifts, shifts)
    ).astype(object)
