"""Executor-side NumPy helpers for text batches: word tokenization, hashing and ragged arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\v\f\r"
# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 2**19

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``SLICE_BYTES``, keeping values whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 64
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value."""
    width = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), len(matrix), buffers).cast(
        pa.binary()
    )


def to_matrix(binary_array: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_binary_array``. Requires at least one row."""
    return (
        to_bytes_and_offsets(binary_array)[0].view(dtype).reshape(len(binary_array), -1)
    )


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts, in order.

    ``starts`` and ``ends`` are each word's offsets in ``data``, the concatenated UTF-8 bytes. Text
    ``i`` begins at byte ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> "Words":
        data, text_starts = to_bytes_and_offsets(pc.ascii_lower(texts))
        in_word = (~build_byte_lookup(separators)).take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        sizes = (self.ends - self.starts).clip(0, prefix_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (sizes + 7) >> 3
        word_idx, chunk_idx = ragged_indices(n_chunks)
        excess_bits = 8 * np.maximum(8 * chunk_idx + 8 - sizes[word_idx], 0).astype(
            np.uint64
        )
        chunks = uint64_windows[self.starts[word_idx] + 8 * chunk_idx] << excess_bits
        chunk_hashes = mix64(
            mix64(chunks) + 64 * chunk_idx.astype(np.uint64) + excess_bits
        )
        return np.diff(
            np.cumsum(chunk_hashes)[counts_to_offsets(n_chunks)[1:] - 1],
            prepend=np.uint64(0),
        )

    def code_points(self, text_idx: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given text."""
        start, end = self.text_starts[text_idx : text_idx + 2]
        continuations = np.flatnonzero(self.data[start:end] >> 6 == 0b10)
        return (
            byte_offsets - start - np.searchsorted(continuations, byte_offsets - start)
        )


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each ``hashes[start:end]``, in O(1) per range."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes) + 1, base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_ROLLING_HASH_BASE)[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers(pow(_ROLLING_HASH_BASE, -1, 2**64))[starts]
    )
