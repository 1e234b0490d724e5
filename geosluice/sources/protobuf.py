"""Vectorized Protocol Buffers decoding: each NumPy call processes one field across many messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Message = dict[int, list[bytes]]

# Wire types: varint, length-delimited, and the two fixed-width types mapped to their size in bytes.
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


def parse_message(data: bytes) -> Message:
    """Map each field number to its raw bytes, so packed and unpacked repeated fields decode the same way."""
    fields: Message = {}
    offset, end = 0, len(data)
    while offset < end:
        tag, start = _read_varint(data, offset)
        if tag & 7 == _DELIMITED:
            size, start = _read_varint(data, start)
            offset = start + size
        elif tag & 7 == _VARINT:
            offset = _read_varint(data, start)[1]
        else:
            offset = start + _FIXED_BYTES[tag & 7]
        fields.setdefault(tag >> 3, []).append(data[start:offset])
    if offset > end:
        raise ValueError("a message is cut short")
    return fields


def parse_submessages(messages: Sequence[Message], field: int) -> list[Message]:
    """Parse a repeated message field across all ``messages``, preserving order."""
    return [
        parse_message(data) for message in messages for data in message.get(field, ())
    ]


def parse_submessage(message: Message, field: int) -> Message:
    """Parse an optional message field, returning an empty message if it is absent."""
    return parse_message(b"".join(message.get(field, ())))


def integer(message: Message, field: int, default: int = 0) -> int:
    """Read a signed 64-bit integer field, returning ``default`` if it is absent."""
    value = _read_varint(message[field][-1], 0)[0] if field in message else default
    return value - (1 << 64) if value >= 1 << 63 else value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := data[offset]) > 127:
        value |= (byte & 127) << shift
        shift += 7
        offset += 1
    return value | byte << shift, offset + 1


class RaggedArray(NamedTuple):
    """One list of integers per message, stored as flattened values and list offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def undelta(self) -> RaggedArray:
        """Decode zigzag-encoded deltas, resetting the cumulative sum for each list."""
        deltas = (self.values.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(
            self.values & 1
        )
        prefix_sums = np.concatenate(([0], np.cumsum(deltas)))
        start_sums = np.repeat(prefix_sums[self.offsets[:-1]], np.diff(self.offsets))
        return RaggedArray(prefix_sums[1:] - start_sums, self.offsets)

    def aligned_with(self, other: RaggedArray) -> np.ndarray:
        """Return one value per element of ``other``, filling with zeros where a message omits this field."""
        lengths = np.diff(self.offsets)
        other_lengths = np.diff(other.offsets)
        if np.any((lengths != other_lengths) & (lengths > 0)):
            raise ValueError("parallel lists differ in length")
        result = np.zeros(len(other.values), np.int64)
        result[np.repeat(lengths > 0, other_lengths)] = self.values
        return result


def decode_varints(messages: Sequence[Message], field: int) -> RaggedArray:
    """Decode the varints in one field across all messages."""
    payloads = [b"".join(message.get(field, ())) for message in messages]
    data = np.frombuffer(b"".join(payloads), np.uint8)
    varint_offsets = np.concatenate(([0], np.flatnonzero(data < 128) + 1))
    payload_offsets = np.cumsum([0, *map(len, payloads)])
    list_offsets = np.searchsorted(varint_offsets, payload_offsets)
    if varint_offsets[-1] != len(data) or np.any(
        varint_offsets[list_offsets] != payload_offsets
    ):
        raise ValueError("a number is cut short")
    shifts = 7 * (
        np.arange(len(data)) - np.repeat(varint_offsets[:-1], np.diff(varint_offsets))
    )
    shifted_bits = (data & 127).astype(np.int64) << shifts
    return RaggedArray(
        np.bitwise_or.reduceat(shifted_bits, varint_offsets[:-1]), list_offsets
    )
