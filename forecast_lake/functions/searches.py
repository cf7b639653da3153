"""Search algorithms for sequences with expensive lookups."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Callable

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_first_missing(exists: Callable[[int], bool], start: int = 0) -> int:
    """Find the first number past a contiguous range from ``start`` by exponential search, in O(log n) probes."""
    step = 1
    while exists(start + step - 1):
        start, step = start + step, 2 * step
    return start + bisect_left(
        range(start, start + step - 1), True, key=lambda number: not exists(number)
    )
