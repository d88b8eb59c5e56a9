"""Strict number parsing, percentages and unit conversion.

Spark's built-in casts accept strings such as ``1d``, ``NaN`` or ``yes``. These parsers return null for them.
"""

from __future__ import annotations

import sys

from coldaisle.functions.text import literal, matches

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?"

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
_NEXT_UNIT_THRESHOLD = 10240


def as_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer, or return null if it is malformed or overflows ``sql_type``."""
    return f"IF({matches(text, _INTEGER)}, try_cast({text} AS {sql_type}), NULL)"


def as_whole_number(text: str, sql_type: str = "int") -> str:
    """Parse like ``as_integer``, but also accept ``24.0``, which JSON does not distinguish from ``24``."""
    return as_integer(f"regexp_replace({text}, {literal(r'\.0*+\z')}, '')", sql_type)


def as_decimal(text: str, sql_type: str) -> str:
    """Parse a decimal, rounding half up to the type's scale. Return null if it is malformed or overflows."""
    return f"IF({matches(text, _DECIMAL)}, try_cast({text} AS {sql_type}), NULL)"


def as_double(text: str) -> str:
    """Parse a finite double, allowing surrounding whitespace."""
    value = f"try_cast({text} AS double)"
    is_number = matches(text, rf"\s*+{_DECIMAL}\s*+")
    return f"IF({is_number} AND abs({value}) <= {literal(sys.float_info.max)}, {value}, NULL)"


def as_flag(text: str) -> str:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def percent(part: str, total: str, sql_type: str = "decimal(18,1)") -> str:
    """Compute a decimal percentage, rounded half up to the type's scale. Return null if ``total`` is null or 0."""
    ratio = f"try_divide(100 * CAST({part} AS decimal(18,2)), CAST({total} AS decimal(18,2)))"
    return f"CAST({ratio} AS {sql_type})"


def truncated_percent(part: str, total: str) -> str:
    """Compute a percentage of two integers, truncated to an integer: 23 of 48 is 47."""
    return f"(100L * {part} div nullif({total}, 0))"


def gigabits(bits_per_second: str) -> str:
    """Convert bits per second to whole gigabits per second, rounding half up."""
    return (
        f"CAST(round(CAST({bits_per_second} AS decimal(20,0)) * 0.000000001) AS bigint)"
    )


def readable_size(size_bytes: str) -> str:
    """Format a byte count in the smallest 1024-based unit that keeps it below 10240: 8 GiB is ``8192 MB``."""
    amounts = [size_bytes] + [
        f"(({size_bytes} div {1024**power // 2} + 1) div 2)"
        for power in range(1, len(SIZE_UNITS))
    ]
    labels = [
        f"concat({amount}, ' {unit}')" for amount, unit in zip(amounts, SIZE_UNITS)
    ]
    cases = " ".join(
        f"WHEN {amount} < {_NEXT_UNIT_THRESHOLD} THEN {label}"
        for amount, label in zip(amounts, labels)
    )
    return f"CASE {cases} END"


def classify_severity(
    value: str, warning_threshold: float, critical_threshold: float
) -> str:
    """Classify a value as ``critical``, ``warning`` or ``normal``. Thresholds are inclusive; null is ``normal``."""
    return (
        f"CASE WHEN {value} >= {critical_threshold} THEN 'critical' "
        f"WHEN {value} >= {warning_threshold} THEN 'warning' ELSE 'normal' END"
    )
