"""Parse GeoPackage geometry blobs: a short header, an optional envelope, then ISO WKB."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosluice.functions.wkb import from_wkb

# Envelope sizes in bytes for the codes 0 to 7 in bits 1 to 3 of the flag byte.
_ENVELOPE_BYTES = (0, 32, 48, 48, 64, 0, 0, 0)
_HEADER_BYTES = 8


def _flags(blob: str) -> str:
    return f"try_cast(conv(hex(substr({blob}, 4, 1)), 16, 10) AS int)"


def blob_status(blob: str) -> str:
    """Return ``kept`` if the header indicates a non-empty geometry, otherwise the drop reason."""
    return f"""CASE WHEN {blob} IS NULL THEN 'null_blob'
        WHEN length({blob}) < {_HEADER_BYTES} THEN 'too_short'
        WHEN substr({blob}, 1, 2) != binary('GP') THEN 'bad_magic'
        WHEN bit_get({_flags(blob)}, 4) = 1 THEN 'flagged_empty'
        ELSE 'kept' END"""


def blob_srs_id(blob: str) -> str:
    """Return the signed spatial reference system id, or null if the blob has no valid header."""
    swapped = " || ".join(f"substr({blob}, {pos}, 1)" for pos in (8, 7, 6, 5))
    big_endian = f"if(bit_get({_flags(blob)}, 0) = 1, {swapped}, substr({blob}, 5, 4))"
    signed = (
        f"int(shiftright(shiftleft(bigint(conv(hex({big_endian}), 16, 10)), 32), 32))"
    )
    return f"if({blob_status(blob)} IN ('flagged_empty', 'kept'), {signed}, NULL)"


def parse_blob_shape(blob: str) -> Column:
    """Parse a ``kept`` blob into a shape, dropping M values; return null for malformed WKB."""
    envelope_size = f"array{_ENVELOPE_BYTES}[shiftright({_flags(blob)}, 1) & 7]"
    return from_wkb(F.expr(f"substr({blob}, {_HEADER_BYTES + 1} + {envelope_size})"))
