"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import is_full_match

_ISO_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(dt))


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with optional ``Thh:mm:ss``, fraction and zone as a timestamp, or return null if invalid.

    The time defaults to midnight and the zone to UTC. Offsets are applied manually, as casts reject any over 18 hours.
    """
    length = F.length(text)
    sign = F.substring(text, -6, 1)
    has_offset = (length > 10) & sign.isin("+", "-")
    with_utc_suffix = (
        F.when(length == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z"), text)
        .otherwise(
            F.concat(
                F.when(has_offset, F.left(text, length - 6)).otherwise(text), F.lit("Z")
            )
        )
    )
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_micros = F.when(
        has_offset, F.when(sign == "+", minutes).otherwise(-minutes) * 60_000_000
    ).otherwise(0)
    timestamp = F.timestamp_micros(
        F.unix_micros(with_utc_suffix.try_cast("timestamp")) - offset_micros
    )
    return F.when(is_full_match(text, _ISO_TIME), timestamp)


def normalize_date(text: Column) -> Column:
    """Normalize a year-month-day string (leading zeros optional) to ``YYYY-MM-DD``, or return null if invalid."""
    return F.when(
        is_full_match(text, r"(?!0000)\d{4}-\d\d?-\d\d?"),
        text.try_cast("date").cast("string"),
    )


def normalize_compact_date(text: Column) -> Column:
    """Normalize a ``YYYYMMDD`` string to ``YYYY-MM-DD``, or return null if it is not a valid date."""
    iso_date = F.regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return F.when(
        is_full_match(text, r"(?!0000)\d{8}"), iso_date.try_cast("date").cast("string")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + F.lit(hours) * 3_600_000_000)
