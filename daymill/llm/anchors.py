"""Content-defined suffix sampling for a sparse suffix array, so that identical strings get the same anchors.

A window is a substring of ``length`` bytes within one text. Its anchor is the position, among the first
``reach``, whose 8-byte n-gram has the lowest hash (a minimizer: Roberts et al., 2004). An anchor's phrase
is the ``reach + 8`` bytes starting there, which also determine the next anchor. Identical windows therefore
have their anchors at the same offset, followed by the same chain of overlapping phrases.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from daymill.llm.ragged import HASH_MULTIPLIER, Ragged, sliding_uint64, splitmix64

_NGRAM_SIZE = 8
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Ordered anchors for a batch of texts. Positions are offsets into the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    # The windows that selected the anchor start at consecutive positions from ``first_window``.
    first_window: np.ndarray
    windows: np.ndarray
    # Number of phrases in the anchor's chain that fit inside any window that could select it.
    phrases: np.ndarray


@dataclass(frozen=True)
class AnchorSampler:
    """Samples anchors for windows of ``length`` bytes, at a density of about eight per window."""

    length: int

    def __post_init__(self):
        if self.length < 2 * _NGRAM_SIZE:
            raise ValueError(f"repeats must be at least {2 * _NGRAM_SIZE} bytes long")

    @property
    def reach(self) -> int:
        return self.length // 4

    @property
    def phrase_bytes(self) -> int:
        return self.reach + _NGRAM_SIZE

    def anchors(self, texts: Ragged) -> Anchors:
        first, start = self._minimizers(texts.values)
        last = np.append(first[1:] - 1, len(texts.values))[: len(first)]
        text_idx = np.searchsorted(texts.offsets, start, "right") - 1
        text_start = texts.offsets[text_idx]
        text_end = texts.offsets[text_idx + 1]
        first = np.maximum(first, text_start)
        valid = (
            (first <= last)
            & (start + self.phrase_bytes <= text_end)
            & (text_end - text_start >= self.length)
        )
        text_idx = text_idx[valid]
        start = start[valid]
        first = first[valid]
        last = last[valid]
        text_end = text_end[valid]
        window_counts = np.maximum(
            np.minimum(last, text_end - self.length) - first + 1, 0
        )
        last_phrase = (
            np.minimum(start + self.length - self.reach + 1, text_end)
            - self.phrase_bytes
        )
        phrase_counts = np.searchsorted(start, last_phrase, "right") - np.arange(
            len(start)
        )
        return Anchors(text_idx, start, first, window_counts, phrase_counts)

    def phrase_names(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the phrase at each start offset."""
        words = sliding_uint64(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, self.reach, _NGRAM_SIZE), self.reach):
            hashes = splitmix64(hashes + words[starts + offset] + HASH_MULTIPLIER)
        return hashes.view(np.int64)

    def periodic_runs(self, data: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Return the first and last anchor of each run of identical phrases that is at least three windows long.

        Such a run repeats a short pattern, such as a line of dashes, and has an anchor in every period.
        """
        start, text_idx = anchors.start, anchors.text
        evenly_spaced = np.flatnonzero(
            (np.diff(start, 2) == 0) & (text_idx[2:] == text_idx[:-2])
        )
        matches_next = np.zeros(len(start) + 1, bool)
        matches_next[evenly_spaced] = self.phrase_names(
            data, start[evenly_spaced]
        ) == self.phrase_names(data, start[evenly_spaced + 1])
        runs = np.flatnonzero(np.diff(matches_next, prepend=False)).reshape(-1, 2)
        return runs[start[runs[:, 1]] - start[runs[:, 0]] >= 3 * self.length]

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the minimizer changes and each new minimizer's position (leftmost on ties)."""
        window_starts = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.int64)]
        previous = -1
        ngrams = sliding_uint64(data)
        for base in range(0, len(data) - self.reach + 1, _BLOCK_SIZE):
            block = ngrams[base : base + _BLOCK_SIZE + self.reach - 1]
            min_hashes = (block * HASH_MULTIPLIER & ~_POSITION_MASK) | np.arange(
                len(block), dtype=np.uint64
            )
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            positions = (min_hashes & _POSITION_MASK).view(np.int64)
            changes = np.flatnonzero(
                np.append(
                    positions[0] + base != previous, positions[1:] != positions[:-1]
                )
            )
            window_starts.append(changes + base)
            minimizers.append(positions[changes] + base)
            previous = positions[-1] + base
        return np.concatenate(window_starts), np.concatenate(minimizers)
