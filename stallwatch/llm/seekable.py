"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any zstd tool can decompress the whole file. The seek table also allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated or its content does not match its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class FrameWriter:
    """Appends compressed frames to a stream. Call `finish` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` and its checksum in a skippable frame, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                SKIPPABLE_MAGIC, xxhash.xxh64_digest(metadata) + metadata
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER,
            len(self._table) // struct.calcsize(_ENTRY),
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Reads and validates individual frames of a file written by `FrameWriter`."""

    def __init__(self, stream: BinaryIO, name: str):
        self._stream, self._name = stream, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        self._require(footer_start >= 0, "it has no seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, struct.calcsize(_FOOTER))
        )
        entries_size = num_frames * struct.calcsize(_ENTRY)
        self._require(
            (magic, flags) == (SEEKABLE_MAGIC, HAS_CHECKSUMS)
            and entries_size < footer_start,
            "it has no seek table",
        )
        self._entries = np.frombuffer(
            self._read(footer_start - entries_size, entries_size), "<u4"
        ).reshape(num_frames, 3)
        self._ends = np.cumsum(self._entries[:, 0], dtype=np.int64)
        table_start = footer_start - entries_size - struct.calcsize(_SKIPPABLE_HEADER)
        self._require(
            num_frames > 0 and self._ends[-1] == table_start,
            "its seek table does not fit its size",
        )

    def note(self) -> bytes:
        content = self._stored(len(self._entries) - 1)[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        self._require(
            content[:8] == xxhash.xxh64_digest(content[8:]),
            "its note fails the checksum",
        )
        return content[8:]

    def frame(self, index: int) -> bytes:
        _, size, checksum = self._entries[index].tolist()
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"{self._name} is corrupt: frame {index} cannot be decompressed"
            ) from error
        self._require(
            (len(content), _checksum(content)) == (size, checksum),
            f"frame {index} fails the checksum",
        )
        return content

    def _stored(self, index: int) -> bytes:
        size = int(self._entries[index, 0])
        return self._read(int(self._ends[index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _require(self, condition: bool, reason: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} is corrupt: {reason}")
