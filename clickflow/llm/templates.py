"""Canonical tokenization, with optional typed placeholders for numbers, names and units.

Each token is encoded as a 64-bit hash of its case-folded text, with its kind in the lowest bits.
Punctuation and whitespace are dropped from the output forms.
"""

import re
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from clickflow.llm.pieces import PieceCache


class TokenKind(IntEnum):
    """The type of a token. A `BREAK` only prevents adjacent slots from being merged."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    BREAK = 4


KIND_BITS = 3
KIND_MASK = (1 << KIND_BITS) - 1

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()

# Units of length, mass, volume, time, currency and proportion. UNIT_NOUNS also match in the plural.
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound lb ton tonne milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_SYMBOLS = """
    mm cm km inch inches foot feet ft mg kg oz ml mph kph sec min hr yen usd eur gbp percent celsius
    fahrenheit % $ € £ ¥ °
""".split()

# Common sentence-initial words, which should not be treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all an and answer as at before but by calculate compute determine each every find for
    from given he her his how i if in it let of on question she since so solve suppose that the
    their then there these they this to we what when where which while who why with you
""".split()

# Gendered pronouns are normalized because they change when a name is substituted.
CANONICAL_PRONOUNS = {
    "she": "he",
    "her": "him",
    "his": "him",
    "hers": "him",
    "herself": "himself",
}

KNOWN_WORDS = {
    **{word: (word, TokenKind.WORD) for word in SENTENCE_OPENERS},
    **{
        word: (canonical, TokenKind.WORD)
        for word, canonical in CANONICAL_PRONOUNS.items()
    },
    **{word: (word, TokenKind.NUMBER) for word in NUMBER_WORDS},
    **{word: (word, TokenKind.UNIT) for word in UNIT_NOUNS + UNIT_SYMBOLS},
    **{word + "s": (word, TokenKind.UNIT) for word in UNIT_NOUNS},
    **{char: (char, TokenKind.BREAK) for char in ".,;:!?\n"},
}

# Matches a number, a single kana or ideograph, a run of other letters, a unit symbol, or a break.
IDEOGRAPHS = r"\u3040-\u30ff\u4e00-\u9fff"
TOKEN_PATTERN = re.compile(
    rf"\d+(?:[.,/:]\d+)*|[{IDEOGRAPHS}]|[^\W\d_{IDEOGRAPHS}]+|[%$€£¥°.,;:!?\n]"
)


class TokenizedForm(NamedTuple):
    """Ragged token arrays: the ``symbols`` to match on, and placeholder values or 0 in ``slots``."""

    symbols: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


def tokenize_canonical(text: str) -> list[tuple[str, TokenKind]]:
    """Return the case-folded text and kind of each token."""
    # Fast path: most inputs are a single plain word that needs no normalization or splitting.
    word = text.lstrip(" ")
    if word.isascii() and word.isalpha() and word.islower():
        return [KNOWN_WORDS.get(word) or (word, TokenKind.WORD)]
    tokens = []
    for token in TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text)):
        folded = token.casefold()
        kind = (
            TokenKind.NUMBER
            if token[0].isdigit()
            else TokenKind.NAME if token.istitle() else TokenKind.WORD
        )
        tokens.append(KNOWN_WORDS.get(folded) or (folded, kind))
    return tokens


def build_forms(texts: pa.Array) -> tuple[TokenizedForm, TokenizedForm]:
    """Tokenize texts into their verbatim and template forms.

    The template replaces each number, name and unit with one placeholder, even if it spans
    multiple words.
    """
    codes, bounds = _get_piece_cache().encode(texts)
    kinds = (codes & KIND_MASK).astype(np.uint8)
    values = codes >> KIND_BITS
    is_slot = kinds != TokenKind.WORD.value
    is_continuation = np.zeros(len(codes) + 1, bool)
    is_continuation[1:-1] = is_slot[1:] & (kinds[1:] == kinds[:-1])
    is_continuation[bounds] = False

    is_token = kinds != TokenKind.BREAK.value
    indices = np.flatnonzero(is_token)
    verbatim = TokenizedForm(
        values[indices],
        np.zeros(len(indices), np.uint64),
        np.searchsorted(indices, bounds),
    )
    indices = np.flatnonzero(is_token & ~is_continuation[1:])
    is_slot = is_slot[indices]
    values = values[indices]
    symbols = np.where(is_slot, kinds[indices], values)
    return verbatim, TokenizedForm(
        symbols, values * is_slot, np.searchsorted(indices, bounds)
    )


@cache
def _get_piece_cache() -> PieceCache:
    return PieceCache(_encode_pieces, np.uint64)


def _encode_pieces(pieces: list[str]) -> tuple[list[int], list[int]]:
    codes, lengths = [], []
    for piece in pieces:
        tokens = tokenize_canonical(piece)
        lengths.append(len(tokens))
        for text, kind in tokens:
            codes.append(xxhash.xxh3_64_intdigest(text) & ~KIND_MASK | kind)
    return codes, lengths
