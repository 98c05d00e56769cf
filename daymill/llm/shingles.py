"""Word shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd

from daymill.llm.ragged import (
    HASH_MULTIPLIER,
    Ragged,
    sliding_uint64,
    is_space,
    lengths_to_offsets,
    positions_within_rows,
    splitmix64,
)

_MAX_MATRIX_CELLS = 4 << 20


def build_shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return each text's distinct word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words has none.
    """
    words = hash_words(texts)
    counts = np.maximum(words.lengths - shingle_words + 1, np.minimum(words.lengths, 1))
    starts = np.repeat(words.offsets[:-1], counts) + positions_within_rows(counts)
    # Zero-pad each text so that a short text's shingle does not read into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words), 0)
    starts += np.repeat(np.arange(len(counts)) * shingle_words, counts)
    hashes = padded[starts]
    for step in range(1, shingle_words):
        hashes = hashes * HASH_MULTIPLIER + padded[starts + step]
    hashes = splitmix64(hashes)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return Ragged(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_lsh_band_keys(
    shingle_sets: Ragged, n_bands: int, hashes_per_band: int
) -> np.ndarray:
    """Return each set's LSH keys, one per band of ``hashes_per_band`` MinHash values. Empty sets get zeros."""
    is_nonempty = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    values = shingle_sets.values.astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(1, n_bands * hashes_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.zeros((len(is_nonempty), n_bands), np.uint64)
    for band, band_multipliers in enumerate(
        multipliers.reshape(n_bands, hashes_per_band)
    ):
        key = np.full(len(starts), band + 1, np.uint64)
        for multiplier in band_multipliers:
            key = splitmix64(key) + np.minimum.reduceat(values * multiplier, starts)
        keys[is_nonempty, band] = key
    return keys.view(np.int64)


def cluster_by_jaccard(shingle_sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking sets with Jaccard >= ``threshold``."""
    labels = np.arange(len(shingle_sets.lengths))
    candidates, intersections = _count_intersections(shingle_sets, threshold)
    sizes = shingle_sets.lengths[candidates]
    unvisited = np.arange(len(candidates))
    while len(unvisited):
        root = candidates[unvisited[0]]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            overlap = intersections[node, unvisited].astype(np.int64)
            is_similar = (
                overlap * threshold.denominator
                >= (sizes[node] + sizes[unvisited] - overlap) * threshold.numerator
            )
            labels[candidates[unvisited[is_similar]]] = root
            frontier.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return labels


def _count_intersections(
    shingle_sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the candidate sets and their pairwise intersection sizes.

    A set with too many unshared shingles cannot reach the threshold and is pruned. Pruning may
    disqualify further sets, so texts that only share one passage rarely reach the matrix multiplication.
    """
    sizes = shingle_sets.lengths
    set_ids = shingle_sets.owners()
    shingle_ids = pd.factorize(shingle_sets.values)[0]
    while True:
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        shared_counts = np.bincount(set_ids[is_shared], minlength=len(sizes))
        keep_mask = (
            is_shared
            & (shared_counts * threshold.denominator >= sizes * threshold.numerator)[
                set_ids
            ]
        )
        set_ids = set_ids[keep_mask]
        shingle_ids = shingle_ids[keep_mask]
        if 10 * len(set_ids) >= 9 * len(keep_mask):
            break
    (set_ids, candidates), (shingle_ids, distinct_shingles) = pd.factorize(
        set_ids
    ), pd.factorize(shingle_ids)
    intersections = np.zeros((len(candidates), len(candidates)), np.int32)
    block_size = _MAX_MATRIX_CELLS // max(1, len(candidates))
    for start in range(0, len(distinct_shingles), block_size):
        in_block = (shingle_ids >= start) & (shingle_ids < start + block_size)
        incidence = np.zeros(
            (len(candidates), min(block_size, len(distinct_shingles) - start)),
            np.float32,
        )
        incidence[set_ids[in_block], shingle_ids[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return candidates, intersections


def hash_words(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each word in each text, ignoring ASCII case."""
    data = np.insert(texts.values, texts.offsets, 0x20)
    data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    word_bounds = np.flatnonzero(np.diff(is_space(data))) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    # A word's hash is the sum of the hashes of its eight-byte blocks, each salted with its position.
    block_counts = (ends - starts + 7) >> 3
    block_idx = positions_within_rows(block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * block_idx
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = sliding_uint64(data)[block_starts] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).view(np.uint64)
    hashes = Ragged(
        splitmix64(blocks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER),
        lengths_to_offsets(block_counts),
    ).sums()
    return Ragged(
        hashes, np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets)))
    )
