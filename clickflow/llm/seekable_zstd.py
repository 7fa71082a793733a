"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from clickflow.llm.arrays import lengths_to_offsets

# The magic numbers and layouts of the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<II")
TABLE_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Buffers records and flushes a frame at ``frame_bytes``. Records never span frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []
        self.written_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._write_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._write_frame()
        table = b"".join(self._entries) + TABLE_FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _write_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(TABLE_ENTRY.pack(len(compressed), len(self._frame)))
        self.written_bytes += len(compressed)
        self._frame.clear()


class FrameReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(0, file.size() - TABLE_FOOTER.size)
        footer = file.read_at(TABLE_FOOTER.size, footer_offset).ljust(TABLE_FOOTER.size)
        self.n_frames, flags, magic = TABLE_FOOTER.unpack(footer)
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain seek table.")
        table_bytes = self.n_frames * TABLE_ENTRY.size
        entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        )
        self._bounds = lengths_to_offsets(entries[::2]).tolist()

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, stop = self._bounds[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
