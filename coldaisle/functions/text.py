"""SQL literals, trimming, pattern matching and key generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime

# The characters that have the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def literal(value: str | float | date | None) -> str:
    """Render a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            # Escape the dollar sign to prevent Spark's ${variable} substitution.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "\\u0024{")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value!r}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def string_array_literal(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def is_in(value: str, choices: Iterable[str | int | date]) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_lookup(
    value: str, mapping: Mapping[str, str | int], default: str = "NULL"
) -> str:
    """Look up a value in a small static mapping, falling back to the ``default`` expression."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {default} END"


def rank_of(value: str, ranking: Sequence[str]) -> str:
    """Return the 1-based position of a value in ``ranking``. Unlisted values tie for last."""
    return map_lookup(
        value,
        {name: rank for rank, name in enumerate(ranking, 1)},
        str(len(ranking) + 1),
    )


def first_matching_label(checks: Iterable[tuple[str | float, str]]) -> str:
    """Return the label of the first ``(label, condition)`` pair whose condition is true, or null if none is."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(label)}' for label, condition in checks)} END"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    return f"({text} RLIKE {literal(rf'\A(?:{pattern})\z')})"


def contains_ignore_case(text: str, term: str) -> str:
    """Check whether the string contains ``term``, ignoring case. ``_`` and ``%`` in the term are wildcards."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return f"({text} ILIKE {literal(pattern)})"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def blank_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def label_or_unknown(text: str) -> str:
    """Trim spaces from a display label, defaulting to ``Unknown`` if it is null or empty."""
    return f"coalesce(nullif(trim({text}), ''), 'Unknown')"


def caption(status: str) -> str:
    """Convert a status to title case: ``at_risk`` becomes ``At Risk``."""
    return f"initcap(replace({status}, '_', ' '))"


def split_list(text: str) -> str:
    """Split a semicolon-separated string into trimmed, non-blank items. Null yields an empty array."""
    return f"array_remove(transform(split(coalesce({text}, ''), ';'), item -> {trim_whitespace('item')}), '')"


def format_uuid(hex_digits: str) -> str:
    """Format 32 hex digits as a lowercase, hyphenated UUID."""
    return f"regexp_replace(lower({hex_digits}), '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})', '$1-$2-$3-$4-$5')"


def stable_uuid(text: str) -> str:
    """Derive a deterministic UUID from the MD5 of a natural key, so retries and replays produce the same id."""
    return format_uuid(f"md5({text})")


def stable_bucket(num_buckets: int, *parts: str) -> str:
    """Hash the values to a deterministic bucket number in ``[0, num_buckets)``."""
    return f"CAST(pmod(xxhash64({', '.join(parts)}), {num_buckets}) AS int)"


def composite_key(*parts: str) -> str:
    """Combine values into one string key. JSON encoding keeps nulls distinct and avoids delimiter collisions."""
    return f"to_json(array({', '.join(f'CAST({part} AS string)' for part in parts)}))"
