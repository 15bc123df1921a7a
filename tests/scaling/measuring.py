"""Memory profiling helper for the scaling tests."""

import tracemalloc
from collections.abc import Iterable


def measure_peak_bytes(batches: Iterable) -> int:
    """Return the peak bytes allocated by Python and NumPy while consuming and discarding the batches."""
    tracemalloc.start()
    try:
        for _ in batches:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
