"""Per-line features that separate prose from low-quality text in any space-delimited language."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickflow.llm import arrays
from clickflow.llm.words import Words, compute_window_hashes

# Bit flags for byte classes. All bytes of non-ASCII characters count as lowercase letters.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(6))
BYTE_CLASSES = np.where(np.arange(256) < 128, SYMBOL, LOWER).astype(np.uint8)
for _characters, _class in (
    (string.ascii_lowercase, LOWER),
    (string.ascii_uppercase, UPPER),
    (string.digits, DIGIT),
    (".?!", STOP),
    (",;:'\"()-", PAUSE),
    (string.whitespace, 0),
):
    BYTE_CLASSES[list(_characters.encode())] = _class

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
PHRASE_WORDS = 4

# Word count at which a line's ratios get a confidence weight of 0.5.
TRUSTED_WORDS = 8

N_RATIOS = 11
N_FEATURES = 2 * N_RATIOS + 5


class LineFeatures(NamedTuple):
    """``features`` and byte ``lengths`` of non-blank lines, with per-text offsets in ``bounds``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute `N_FEATURES` features per line, mostly the fraction of words with a given flag."""
    words = Words.of(texts)
    if not len(words.starts):
        return LineFeatures(
            np.zeros((0, N_FEATURES), np.float32), np.zeros(0, int), words.bounds
        )
    newlines_before = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    line_offsets = arrays.find_run_offsets(
        newlines_before, arrays.parent_indices(words.bounds)
    )
    first_word = line_offsets[:-1]
    last_word = line_offsets[1:] - 1
    n_words = np.diff(line_offsets)
    lengths = words.stops[last_word] - words.starts[first_word]

    byte_classes = BYTE_CLASSES[words.data]
    counts = [
        np.add.reduceat(flag, first_word, dtype=int)
        for flag in _compute_word_flags(words, byte_classes)
    ]
    ratios = np.array(counts) / n_words
    confidence = n_words / (n_words + TRUSTED_WORDS)
    features = np.vstack(
        [
            ratios,
            ratios * confidence,
            confidence,
            np.log(n_words) / 4,
            np.log(lengths / n_words) / 2,
            byte_classes[words.starts[first_word]] == UPPER,
            byte_classes[words.stops[last_word] - 1] == STOP,
        ]
    )
    return LineFeatures(
        features.T.astype(np.float32),
        lengths,
        np.searchsorted(first_word, words.bounds),
    )


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at text boundaries."""
    is_boundary = np.zeros((len(features) + 1, 1), bool)
    is_boundary[offsets] = True
    previous_features = np.roll(features, 1, axis=0) * ~is_boundary[:-1]
    next_features = np.roll(features, -1, axis=0) * ~is_boundary[1:]
    return np.hstack([features, previous_features, next_features])


def _compute_word_flags(words: Words, byte_classes: np.ndarray) -> list[np.ndarray]:
    word_classes = np.bitwise_or.reduceat(byte_classes, words.starts)
    has_letters = word_classes & (LOWER | UPPER) > 0
    lengths = words.stops - words.starts
    suffix_classes = (
        byte_classes[words.stops - 1]
        | byte_classes[np.maximum(words.stops - 2, words.starts)]
    )
    hashes = words.hashes()

    equals_previous = np.append(hashes == np.roll(hashes, 1), False)
    equals_previous[words.bounds] = False
    text_indices, positions, ngram_hashes = compute_window_hashes(
        hashes, words.bounds, PHRASE_WORDS
    )
    ngram_counts = np.zeros(len(hashes), int)
    ngram_counts[positions] = arrays.count_occurrences(
        arrays.combine_hashes(text_indices, ngram_hashes)
    )[0]
    return [
        word_classes & (LOWER | UPPER) == UPPER,
        word_classes & (LOWER | UPPER) == LOWER | UPPER,
        word_classes & DIGIT > 0,
        word_classes & SYMBOL > 0,
        ~has_letters,
        has_letters & (suffix_classes & (LOWER | UPPER | DIGIT) == 0),
        has_letters & (lengths <= SHORT_WORD_BYTES),
        lengths >= LONG_WORD_BYTES,
        equals_previous[:-1],
        ngram_counts > 1,
        ngram_counts > 3,
    ]
