"""Pre-tokenize texts into pieces and call the expensive encoder once per distinct piece.

A piece is roughly one word. Words repeat often in natural text, so most of a batch is encoded with
a cache lookup and a single vectorized copy.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
    decode_strings,
)

# Returns the concatenated codes of all pieces and the number of codes per piece.
PieceEncoder = Callable[[list[str]], tuple[Sequence[int], Sequence[int]]]

CACHE_BYTES = 24 << 20


def mark_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a new piece.

    A piece starts at a space or newline that follows a visible ASCII character or precedes an ASCII
    letter, or at a comma or full stop after an ASCII letter. Words and numbers are never split.
    """
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data), bool)
    is_start[1:] = data[:-1] - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_start[:-1] |= is_letter[1:]
    is_start &= (data == ord(" ")) | (data == ord("\n"))
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return is_start


class PieceCache:
    """Cache of encoded pieces, limited to `CACHE_BYTES`."""

    def __init__(self, encode: PieceEncoder, dtype: type):
        self._encode = encode
        self._pieces = pa.array([], pa.binary())
        self._codes = np.zeros(0, dtype)
        self._bounds = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the concatenated codes with per-text offsets."""
        data, text_offsets = byte_view(texts)
        is_start = np.append(mark_piece_starts(data), True)
        # Don't split at a text's last byte, where the lookahead reads into the next text.
        is_start[text_offsets - 1] = False
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._entries(pieces.dictionary)
        starts = self._bounds[cache_indices]
        stops = self._bounds[cache_indices + 1]
        dictionary_indices = pieces.indices.to_numpy()
        lengths = (stops - starts)[dictionary_indices]
        codes = self._codes[concat_ranges(starts[dictionary_indices], lengths)]
        self._trim()
        return (
            codes,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        positions = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = distinct_pieces.take(misses)
            codes, lengths = self._encode(decode_strings(new_pieces))
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._bounds = np.append(
                self._bounds, len(self._codes) + lengths_to_offsets(lengths)[1:]
            )
            self._codes = np.append(self._codes, np.array(codes, self._codes.dtype))
        return cache_indices

    def _trim(self) -> None:
        """Evict the newest entries until the cache fits; frequent pieces tend to be added early."""
        while (
            self._pieces.nbytes + self._codes.nbytes + self._bounds.nbytes > CACHE_BYTES
        ):
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._bounds = (
                self._pieces[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._codes = self._codes[: self._bounds[-1]]
