"""Encode whole documents as token ids using a ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickflow.llm.arrays import lengths_to_offsets, decode_strings
from clickflow.llm.pieces import PieceCache

PIECES_PER_CALL = 256

# Covers every type of piece boundary. If a tokenizer merges across one, texts are encoded unsplit.
PROBE_TEXT = 'It\'s a test.  Of the, and in the.\n\nNew  \n line...\tx,"y". \xa0 é 1,000.5 a.b c.\nd '


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer definition and end-of-document token id, serialized to the executors.

    Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or
    padding. With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> "DocumentTokenizer":
        """Load the vocabulary file ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)

    @property
    def id_bits(self) -> int:
        """The minimum bit width that fits every token id."""
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        return max(1, self.end_id, *vocabulary.values()).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, bounds = _get_encoder(self.definition, self.specials_as_text).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _Encoder:
    def __init__(self, definition: str, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._cache = PieceCache(self._encode_each, np.uint32)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "  x  ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        piecewise_ids, _ = self._cache.encode(pa.array([probe]))
        self._may_cut = piecewise_ids.tolist() == self._encode_each([probe])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            return self._cache.encode(texts)
        ids, lengths = self._encode_each(decode_strings(texts))
        return np.array(ids, np.uint32), lengths_to_offsets(lengths)

    def _encode_each(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        ids, lengths = [], []
        for start in range(0, len(pieces), PIECES_PER_CALL):
            batch = pieces[start : start + PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return ids, lengths


# Reuse encoders and their piece caches across tasks in the same Python worker.
_get_encoder = lru_cache(maxsize=2)(_Encoder)
