"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access by frame.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

from duelrank.errors import DuelrankError

# Magic numbers and struct layouts from version 0.1.0 of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class CorruptArchiveError(DuelrankError):
    """Raised when a bundle or one of its records fails an integrity check."""


class SeekableWriter:
    """Appends records to a file, flushing a frame once the buffer reaches ``frame_bytes``."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset. Records never span frames."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        footer_start = max(0, file.size() - footer_size)
        footer = file.read_at(footer_size, footer_start).ljust(footer_size)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * struct.calcsize(_ENTRY)
        if magic != _SEEKABLE_MAGIC or flags or table_size > footer_start:
            raise CorruptArchiveError("the bundle does not end in a seek table")
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_size, footer_start - table_size)
        )
        self._offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, frame_idx: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        start, stop = self._offsets[frame_idx : frame_idx + 2]
        try:
            return self._decompressor.decompress(
                self._file.read_at(stop - start, start)
            )
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"frame {frame_idx} is damaged: {error}"
            ) from error
