"""SQL expressions for integer bitmasks of up to 31 flags."""

from collections.abc import Iterable


def pack_bitmask(conditions: Iterable[str]) -> str:
    """Pack boolean conditions into an integer bitmask, with the first in the least significant bit."""
    return " + ".join(
        f"IF({condition}, {1 << position}, 0)"
        for position, condition in enumerate(conditions)
    )


def has_bit(bitmask: str, position: int) -> str:
    """Check whether the bit at ``position`` is set in a bitmask built by ``pack_bitmask``."""
    return f"getbit({bitmask}, {position}) = 1"
