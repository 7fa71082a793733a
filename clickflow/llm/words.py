"""Vectorized word splitting, word hashing and sliding-window hashing for batches of texts.

Words are delimited by ASCII whitespace: space and the characters from tab to carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from clickflow.llm.arrays import byte_view, combine_hashes, parent_indices

# Typical word length including the space. Used to size shuffles before word counts are known.
BYTES_PER_WORD = 6

# Words up to this length are hashed in 8-byte chunks. The few longer ones are hashed individually.
VECTORIZED_BYTES = 48
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans: word ``i`` is ``data[starts[i]:stops[i]]``; ``bounds`` has per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        data, text_bounds = byte_view(texts)
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = combine_hashes(
            lengths, uint64_view[self.starts] & BYTE_MASKS[lengths.clip(0, 8)]
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, VECTORIZED_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & BYTE_MASKS[remaining_bytes.clip(0, 8)]
            )
            hashes[pending_indices] = combine_hashes(hashes[pending_indices], chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.stops[i]]
            )
        return hashes


def compute_sliding_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values, ignoring text boundaries."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def compute_window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, flat position and hash of each window contained in a single text."""
    text_indices = parent_indices(bounds)
    positions = np.flatnonzero(
        np.arange(len(text_indices)) + window_size <= bounds[1:][text_indices]
    )
    return (
        text_indices[positions],
        positions,
        compute_sliding_hashes(hashes, window_size)[positions],
    )
