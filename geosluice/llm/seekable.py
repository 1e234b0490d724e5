"""Read and write the Zstandard seekable format: independent frames, then a seek table of sizes and checksums."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from geosluice.llm.arrays import lengths_to_offsets

# The format's magic numbers and the descriptor's checksum flag.
_SKIPPABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
# Entry: compressed size, uncompressed size, checksum. Footer: frame count, descriptor, magic number.
_ENTRY, _FOOTER = "<III", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or invalid, or a frame does not match its table entry."""


def write_frames(file: BinaryIO, frames: Iterable[bytes], level: int) -> None:
    """Compress and write each frame independently, then append the seek table."""
    compressor = zstandard.ZstdCompressor(level)
    seek_table = bytearray()
    for data in frames:
        compressed = compressor.compress(data)
        file.write(compressed)
        seek_table += struct.pack(_ENTRY, len(compressed), len(data), _checksum(data))
    seek_table += struct.pack(
        _FOOTER, len(seek_table) // _ENTRY_BYTES, _HAS_CHECKSUMS, _SEEKABLE
    )
    file.write(struct.pack("<II", _SKIPPABLE_FRAME, len(seek_table)) + seek_table)


class FrameReader:
    """Random access to an open file's frames by index. Reads only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER_BYTES
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_BYTES)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        seek_table = self._read(
            table_end - num_frames * _ENTRY_BYTES, num_frames * _ENTRY_BYTES
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(num_frames, 3)
        self._starts = lengths_to_offsets(self._entries[:, 0])[:-1]

    def __getitem__(self, frame_idx: int) -> bytes:
        compressed_size, uncompressed_size, checksum = self._entries[frame_idx].tolist()
        compressed = self._read(int(self._starts[frame_idx]), compressed_size)
        try:
            data = self._decompressor.stream_reader(compressed).read(uncompressed_size)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(data) != checksum:
            raise CorruptFileError(f"frame {frame_idx} does not match its checksum")
        return data

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
