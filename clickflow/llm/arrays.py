"""NumPy helpers for hashing, ragged arrays and Arrow buffers.

A ragged array is stored flat with ``offsets``: item ``k`` is ``values[offsets[k]:offsets[k + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Limits on how much text a task processes at once. A single larger text gets its own batch.
BATCH_BYTES = 2 << 20
BATCH_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(left.view(np.uint64) * GOLDEN_RATIO_64 + right.view(np.uint64))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count of each element, and one index per distinct value."""
    order = np.argsort(values)
    offsets = find_run_offsets(values[order])
    run_lengths = np.diff(offsets).astype(np.int32)
    counts = np.empty(len(values), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts, order[offsets[:-1]]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode non-null texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of bounded size. A text larger than ``max_bytes`` gets its own slice."""
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop
