"""Parse and normalize timestamps from stores and files, independent of the session time zone."""

from __future__ import annotations

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)?\z"
)
_YEAR_10000_EPOCH = 253_402_300_800


def _iso_parts(text: str) -> list[str]:
    return [
        f"regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3)
    ]


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    _, _, offset = _iso_parts(text)
    with_offset = f"{text} || if({offset} = '', 'Z', '')"
    return f"if({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({with_offset} AS timestamp_ltz), NULL)"


def normalize_iso_text(text: str) -> str:
    """Normalize an ISO 8601 string, preserving its local time and offset; return null if invalid."""
    local_datetime, fraction, offset = _iso_parts(text)
    micros = f"coalesce('.' || nullif(rpad({fraction}, 6, '0'), '000000'), '')"
    normalized = f"{local_datetime} || {micros} || replace({offset}, 'Z', '+00:00')"
    return f"if({parse_iso_timestamp(text)} IS NULL, NULL, {normalized})"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a whole-second timestamp; null for 0, which stores use for unknown."""
    is_valid = f"{seconds} != 0 AND abs({seconds}) < {_YEAR_10000_EPOCH}"
    return f"if({is_valid}, timestamp_seconds(floor({seconds})), NULL)"


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate a timestamp to seconds, the precision common to all stores."""
    return f"date_trunc('second', {timestamp})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
