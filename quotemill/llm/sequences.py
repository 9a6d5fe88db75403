"""Array utilities for hashing and slicing the words or bytes of a single text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash per window of ``width`` items, or an empty array if no window fits."""
    num_windows = len(hashes) - width + 1
    if num_windows <= 0:
        return hashes[:0]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _HASH_BASE_INVERSE, np.uint64
    ).cumprod()


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def slices_outside_spans(items: Sequence, spans: list[Span]) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after the sorted, disjoint ``spans``."""
    bounds = [0, *(bound for span in spans for bound in span), len(items)]
    return [items[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
