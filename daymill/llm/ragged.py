"""Ragged NumPy arrays (flat values plus row offsets) as views over Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, allowing repeats. Arrow copies whole rows, which avoids a per-value index."""
        itemsize = self.values.itemsize
        data, offsets = encode_utf8(
            to_binary_array(
                Ragged(self.values.view(np.uint8), self.offsets * itemsize)
            ).take(indices)
        )
        return Ragged(data.view(self.values.dtype), offsets // itemsize)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ragged(parts: list[Ragged], dtype: type) -> Ragged:
    """Concatenate the rows of zero or more ragged arrays."""
    values = np.concatenate([np.zeros(0, dtype), *(part.values for part in parts)])
    return Ragged(
        values,
        lengths_to_offsets(
            np.concatenate([np.zeros(0, np.int64), *(part.lengths for part in parts)])
        ),
    )


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def encode_utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: Ragged) -> pa.Array:
    """Wrap rows of bytes in an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.offsets) - 1, buffers)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[slice, Ragged]]:
    """Yield (row slice, whole texts) batches of about ``batch_bytes`` bytes to bound memory usage."""
    data, offsets = encode_utf8(texts)
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // batch_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield slice(start, end), Ragged(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
