"""The token shard format: blocks of fixed-width, bit-packed token ids with random access.

All numbers are little-endian. A shard contains, in order:

- blocks of ``block_ids`` ids, least significant bit first, the last block zero-padded to a
  multiple of 64 ids;
- the byte offset of each block and of the end of the last (uint64), and each block's CRC-32;
- the documents' end offsets in tokens (int64), then their ids (int64), then id validity (bool);
- the footer: the start of the offset table, the block and document counts, ``block_ids``, the
  bit width, and `MAGIC`.
"""

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
FOOTER = struct.Struct("<QQQII8s")
BLOCK_IDS = 1 << 15


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack each id into ``width`` bits (1 to 32), zero-padding to a multiple of 64 ids."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"The id {ids.max()} does not fit into {width} bits.")
    lanes = list(_iter_bit_offsets(width))
    padded = np.zeros(len(ids) + -len(ids) % 64, "<u8")
    padded[: len(ids)] = ids
    groups = padded.reshape(-1, len(lanes))
    words = np.zeros((len(groups), len(lanes) * width // 64), "<u8")
    for lane, (word, shift) in enumerate(lanes):
        words[:, word] |= groups[:, lane] << shift
        if shift + width > 64:
            words[:, word + 1] |= groups[:, lane] >> (64 - shift)
    return words.tobytes()


def unpack_bits(data: bytes, width: int) -> np.ndarray:
    """Unpack the output of `pack_bits` into uint32 ids, including the zero padding."""
    lanes = list(_iter_bit_offsets(width))
    words = np.frombuffer(data, "<u8").reshape(-1, len(lanes) * width // 64)
    groups = np.empty((len(words), len(lanes)), "<u4")
    for lane, (word, shift) in enumerate(lanes):
        bits = words[:, word] >> shift
        if shift + width > 64:
            bits |= words[:, word + 1] << (64 - shift)
        groups[:, lane] = bits & ((1 << width) - 1)
    return groups.ravel()


def _iter_bit_offsets(width: int) -> Iterator[tuple[int, int]]:
    """Yield the 64-bit word index and bit offset of each id in one cycle of the packing pattern."""
    return (divmod(bit, 64) for bit in range(0, math.lcm(width, 64), width))


class ShardWriter:
    """Writes documents to a shard, buffering less than one block of ids between calls."""

    def __init__(self, file: pa.NativeFile, width: int, block_ids: int = BLOCK_IDS):
        if block_ids <= 0 or block_ids % 64:
            raise ValueError("A block must hold a positive multiple of 64 ids.")
        self._file = file
        self._width = width
        self._block_ids = block_ids
        self._pending = np.zeros(0, np.uint32)
        self._offsets, self._checksums = [0], []
        self._ends = [np.zeros(0, np.int64)]
        self._doc_ids = []
        self.n_ids = self.n_docs = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray) -> None:
        """Append documents, given as a flat array of token ids and the document offsets into it."""
        self._doc_ids.append(doc_ids)
        self._ends.append(self.n_ids + doc_offsets[1:])
        self.n_ids += len(ids)
        self.n_docs += len(doc_ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index tables and the footer."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for values, dtype in (
            (self._offsets, "<u8"),
            (self._checksums, "<u4"),
            (np.concatenate(self._ends), "<i8"),
            (doc_ids.fill_null(0).to_numpy(), "<i8"),
            (doc_ids.is_valid().to_numpy(), "?"),
        ):
            self._file.write(np.asarray(values, dtype).tobytes())
        counts = (len(self._checksums), self.n_docs, self._block_ids, self._width)
        self._file.write(FOOTER.pack(self._offsets[-1], *counts, MAGIC))

    def _write_block(self) -> None:
        block = pack_bits(self._pending[: self._block_ids], self._width)
        self._pending = self._pending[self._block_ids :]
        self._file.write(block)
        self._offsets.append(self._offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random access to a shard. Document ``k`` has ``doc_ids[k]`` and starts at ``bounds[k]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(FOOTER.size, max(0, file.size() - FOOTER.size))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token shard.")
        index_start, n_blocks, n_docs, self._block_ids, self.width, _ = FOOTER.unpack(
            footer
        )
        file.seek(index_start)

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * np.dtype(dtype).itemsize), dtype)

        self._offsets = read_array("<u8", n_blocks + 1).tolist()
        self._checksums = read_array("<u4", n_blocks)
        self.bounds = np.append(0, read_array("<i8", n_docs))
        self.doc_ids = pa.array(
            read_array("<i8", n_docs), mask=~read_array("?", n_docs)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"The shard has {self.bounds[-1]} ids, not those at {start}:{stop}."
            )
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return unpack_bits(b"".join(blocks), self.width)[offset : offset + stop - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index in the shard."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def _block(self, index: int) -> bytes:
        start, stop = self._offsets[index : index + 2]
        block = self._file.read_at(stop - start, start)
        if zlib.crc32(block) != self._checksums[index]:
            raise ValueError(f"Block {index} of the token shard is damaged.")
        return block
