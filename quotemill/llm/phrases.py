"""Content-defined chunking of text into phrases that preserve the bytewise order of suffixes.

Among every ``spacing`` consecutive positions, the one with the minimum n-gram hash is an *anchor*
(winnowing; Schleimer, Wilkerson and Aiken, 2003). An anchor's *phrase* is just long enough to
determine the position of the next anchor. This gives two properties:

- Equal phrases are followed by anchors at equal distances, so comparing two suffixes phrase by
  phrase gives the same order as comparing them byte by byte.
- A window is assigned to the anchor selected from its first ``spacing`` positions. Equal windows
  have that anchor at the same offset and contain its entire phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotemill.llm.sequences import hash_items

SEGMENT_FIELDS = "text_id long, offset int, body binary, anchors array<int>, first_windows array<int>, depth int"

_MAX_SPACING = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PhraseChunker:
    """Splits texts into phrases for detecting repeated substrings of ``window`` bytes."""

    window: int

    def __post_init__(self):
        if self.window < 3:
            raise ValueError("a repeat must be at least 3 bytes long")

    @property
    def spacing(self) -> int:
        """The maximum distance between consecutive anchors."""
        return min(_MAX_SPACING, self.window // 3)

    @property
    def gram(self) -> int:
        """The number of bytes hashed at each position."""
        return min(8, self.spacing)

    @property
    def length(self) -> int:
        """The phrase length in bytes; phrases at the end of a text may be shorter."""
        return self.spacing + self.gram

    def anchors(self, body: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions and the start of each anchor's first window.

        ``body`` must be at least ``window`` bytes long.
        """
        ngram_count = len(body) - self.gram + 1
        ngrams = np.ndarray(ngram_count, "<u8", body + bytes(8), strides=1) << (
            64 - 8 * self.gram
        )
        minima = (ngrams * _HASH_MULTIPLIER & ~_LOW_32_MASK) | np.arange(
            ngram_count, dtype=np.uint64
        )
        span = 1
        while step := min(span, self.spacing - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        window_starts = np.concatenate(
            ([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        )
        return (minima[window_starts] & _LOW_32_MASK).view(np.int64), window_starts

    def phrases(self, body: bytes, anchors: list[int]) -> Iterator[bytes]:
        """Yield the phrase at each anchor."""
        length = self.length
        return (body[anchor : anchor + length] for anchor in anchors)

    def phrase_hashes(self, body: bytes) -> np.ndarray:
        """Return the hash of each phrase in a text."""
        return hash_items(self.phrases(body, self.anchors(body)[0].tolist()))

    def stretches(
        self, text_id: int, body: bytes, candidate_indices: list[int]
    ) -> Iterator[tuple]:
        """Yield the segments that may contain a repeated window, as rows of ``SEGMENT_FIELDS``.

        ``candidate_indices`` identifies the phrases that may be duplicates. A repeat cannot contain
        a unique phrase and suffix comparisons never continue past one, so each run of candidates is
        an independent segment, terminated by the unique phrase that follows it. ``depth`` is the
        number of phrases needed to cover any window in the segment.
        """
        anchors, window_starts = self.anchors(body)
        for run in np.split(
            candidate_indices, np.flatnonzero(np.diff(candidate_indices) > 1) + 1
        ):
            start_idx, end_idx = run[0], run[-1] + 1
            offset = int(window_starts[start_idx])
            end = (
                anchors[end_idx] + self.length if end_idx < len(anchors) else len(body)
            )
            if len(segment := body[offset:end]) >= self.window:
                local_anchors = anchors[start_idx : end_idx + 1] - offset
                local_starts = window_starts[start_idx : end_idx + 1] - offset
                depths = local_anchors.searchsorted(
                    local_anchors + self.window - self.length
                ) - np.arange(len(local_anchors))
                yield text_id, offset, segment, local_anchors.tolist(), local_starts.tolist(), int(
                    depths.max()
                ) + 1
