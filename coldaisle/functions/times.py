"""UTC dates, time buckets and strict ISO-8601 parsing."""

from __future__ import annotations

from datetime import timedelta

from coldaisle.functions.text import literal, matches

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CALENDAR_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Fast path: nearly every collector sends this format, and Spark casts it the same way in any session.
_COMMON_TIMESTAMP_PATTERN = (
    _CALENDAR_DATE
    + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)

# ISO-8601 basic and extended formats. The capture groups are year, date separator, month, day, hour,
# time separator, minute, second, fractional seconds (up to six digits), and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[Tt ]([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-5][0-9])(?:[.,]([0-9]{1,6})[0-9]*+)?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2}){0,2})?)?"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def time_bucket(instant: str, width: timedelta) -> str:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return f"((unix_micros({instant}) - pmod(unix_micros({instant}), {to_micros(width)})) div {to_micros(width)})"


def bucket_start(instant: str, width: timedelta) -> str:
    return f"timestamp_micros({time_bucket(instant, width)} * {to_micros(width)})"


def utc_date(instant: str) -> str:
    return (
        f"date_from_unix_date(CAST({time_bucket(instant, timedelta(days=1))} AS int))"
    )


def utc_hour(instant: str) -> str:
    return f"CAST(pmod({time_bucket(instant, timedelta(hours=1))}, 24) AS int)"


def as_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` date, or return null if it is invalid."""
    return f"IF({matches(text, _CALENDAR_DATE)}, try_cast({text} AS date), NULL)"


def as_instant(text: str) -> str:
    """Parse an ISO-8601 calendar date or timestamp, or return null if it is invalid. The offset defaults to UTC."""
    parts = f"split(regexp_replace({text}, {literal(_ISO_TIMESTAMP_PATTERN)}, '$1;$3;$4;0$5;0$7;0$8.$9;$10'), ';')"
    int_parts = ", ".join(f"CAST(part[{index}] AS int)" for index in range(5))
    timestamp = f"try_make_timestamp({int_parts}, CAST(part[5] AS decimal(16,6)), IF(part[6] = '', 'Z', part[6]))"
    return (
        f"CASE WHEN {matches(text, _COMMON_TIMESTAMP_PATTERN)} THEN try_cast({text} AS timestamp) "
        f"WHEN {matches(text, _ISO_TIMESTAMP_PATTERN)} THEN transform(array({parts}), part -> {timestamp})[0] END"
    )
