"""Test helper for measuring the memory usage of NumPy code."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory allocated by ``func`` in bytes, excluding earlier allocations."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
