"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012), implemented as SQL expressions.

A fingerprint is split into segments and indexed in one *slot* (hash bucket) per segment, keyed by
the segment's index and bits. Segment i is searched within Hamming distance ``radii[i]``, and the
values ``radii[i] + 1`` sum to ``radius + 1``. Two fingerprints that exceed the search radius in
every segment therefore differ in more than ``radius`` bits, so there are no false negatives.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import expr

FINGERPRINT_BITS = 64
_SLOT_BITS = 32


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(width), n)
    ]


@dataclass(frozen=True)
class HammingIndex:
    """An index for finding fingerprints within Hamming distance ``radius``.

    Fewer segments mean more probes but fewer candidates per slot.
    """

    radius: int
    n_segments: int

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.n_segments <= FINGERPRINT_BITS:
            raise ValueError(
                "the radius must not be negative, and there must be 2 to 64 segments"
            )

    def slots(self, fingerprint_col: str) -> Column:
        """Return an array column of the slots in which a fingerprint is indexed, one per segment."""
        widths = _split_evenly(FINGERPRINT_BITS, self.n_segments)
        slot_exprs = [
            f"{i << _SLOT_BITS}L | (shiftrightunsigned({fingerprint_col}, {sum(widths[:i])}) & {(1 << width) - 1}L)"
            for i, width in enumerate(widths)
        ]
        return expr(f"array({', '.join(slot_exprs)})")

    def probes(self, slot_col: str) -> Column:
        """Return an array column of the slots to probe: all those in the Hamming ball around the given slot."""
        segment_specs = zip(
            _split_evenly(FINGERPRINT_BITS, self.n_segments),
            _split_evenly(self.radius + 1, self.n_segments),
        )
        mask_arrays = [
            f"array({', '.join(f'{mask}L' for mask in _hamming_ball_masks(width, threshold - 1))})"
            for width, threshold in segment_specs
        ]
        segment_masks = f"CAST(array({', '.join(mask_arrays)}) AS array<array<bigint>>)[int(shiftright({slot_col}, {_SLOT_BITS}))]"
        return expr(f"transform({segment_masks}, mask -> {slot_col} ^ mask)")
