"""Vectorized byte-pair encoding (BPE) of pre-tokens, using rank-synchronous merges over ragged arrays."""

import numpy as np
import pandas as pd
import pyarrow as pa

from daymill.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    iter_text_batches,
    concat_ragged,
)

# Batch size, small enough for all arrays in a merge pass to fit in the CPU cache.
_MERGE_BYTES = 48 << 10
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Merge rules of a byte-level BPE model, with an optional end-of-word suffix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int64)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int64
        )
        # A pair's rank is its position in this index.
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._can_join = np.zeros((256, 256), bool)
        for last_char, first_char in {(left[-1], right[0]) for left, right in merges}:
            self._can_join[char_to_byte[last_char], char_to_byte[first_char]] = True

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Return the token ids of each pre-token after applying all merges."""
        return concat_ragged(
            [
                self._merge(batch)
                for _, batch in iter_text_batches(pre_tokens, _MERGE_BYTES)
            ],
            np.uint32,
        )

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply merges to all pre-tokens at once, merging each sequence's lowest-ranked pair on every pass.

        Sequences with no merges left are dropped from the working arrays. Pre-tokens are split into separate
        sequences between adjacent bytes that no merge can join, so long pre-tokens need far fewer passes.
        """
        data = pre_tokens.values
        last_positions = pre_tokens.offsets[1:][pre_tokens.lengths > 0] - 1
        # Each symbol is stored at the position of its last byte; ``active`` lists the positions still being merged.
        symbols = self._byte_ids[data]
        output_mask = np.ones(len(data), bool)
        symbols[last_positions] = self._last_byte_ids[data[last_positions]]
        is_last = ~self._can_join[data, np.roll(data, -1)]
        is_last[last_positions] = True

        def get_pair_ranks(indices: np.ndarray) -> np.ndarray:
            left = active[indices]
            right = active.take(indices + 1, mode="clip")
            pair_ranks = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
            return np.where(
                (pair_ranks < 0) | is_last[left], _NO_MERGE, pair_ranks
            ).astype(np.int32)

        active = np.arange(len(data))
        ranks = get_pair_ranks(active)
        lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        while len(active):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[active[merge_indices + 1]] = self._merged_ids[ranks[merge_indices]]
            output_mask[active[merge_indices]] = keep_mask[merge_indices] = False
            lengths = (lengths - np.diff(np.searchsorted(merge_indices, offsets)))[
                has_merge
            ]
            keep_indices = np.flatnonzero(keep_mask)
            active, ranks, new_symbol_indices = (
                active[keep_indices],
                ranks[keep_indices],
                np.searchsorted(keep_indices, merge_indices),
            )
            # Only the pairs on either side of a new symbol need their rank recomputed.
            stale_indices = np.concatenate([new_symbol_indices - 1, new_symbol_indices])
            ranks[stale_indices] = get_pair_ranks(stale_indices)
        return Ragged(
            symbols[output_mask].astype(np.uint32),
            lengths_to_offsets(output_mask)[pre_tokens.offsets],
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a placeholder starting at U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]
