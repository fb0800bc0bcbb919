"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard
from xxhash import xxh64_intdigest

# Magic numbers, checksum flag and little-endian struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or inconsistent with its seek table or records."""


class SeekableWriter:
    """Appends frames to a stream. :meth:`finish` adds the seek table."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.bytes_written = 0

    def write_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return its index."""
        compressed = self._compressor.compress(content)
        self._stream.write(compressed)
        self._entries.append(
            struct.pack(
                _ENTRY_FORMAT, len(compressed), len(content), _checksum(content)
            )
        )
        self.bytes_written += len(compressed)
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Reads individual frames written by :class:`SeekableWriter`, using the seek table."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = stream.seek(0, io.SEEK_END) - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptBundleError(
                "the file does not end in a seek table with checksums"
            )
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        table = self._read(footer_offset - table_size, table_size)
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, table))
        self._offsets = list(
            accumulate(
                (compressed_size for compressed_size, _, _ in self._entries), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._entries)

    def read_frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after verifying its size and checksum."""
        compressed_size, content_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._offsets[index], compressed_size), content_size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"frame {index} cannot be unpacked") from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise CorruptBundleError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptBundleError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
