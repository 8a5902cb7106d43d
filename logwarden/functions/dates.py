"""Date and time expressions for timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format`` and ``timestampdiff`` convert naive timestamps through the session time zone, which
shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CSV_TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?Z?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval_to_micros(duration: str) -> str:
    """Convert an interval to microseconds."""
    return f"(({duration}) DIV {_MICROSECOND})"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return interval_to_micros(f"{end} - {start}")


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(f"unix_micros({timestamp})")


def year_month(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"


def timestamp_text(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, dropping fractional seconds."""
    return f"substring_index(string({timestamp}), '.', 1)"
