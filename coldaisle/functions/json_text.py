"""Parsing and editing of JSON objects stored as strings.

Objects are parsed into a ``map<string,string>``, which distinguishes a missing field from a null one and treats
``41.5`` and ``"41.5"`` as the same value.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from coldaisle.functions.text import string_array_literal, literal, is_in
from coldaisle.functions.times import ISO_FORMAT

_STRICT_PARSE_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_WRITE_OPTIONS = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {literal(ISO_FORMAT)})"


def parse_json_fields(text: str) -> str:
    """Parse an object's top-level fields into a map. Nested values remain JSON strings."""
    return f"from_json({text}, 'map<string,string>')"


def field_or_default(fields: str, name: str, default: str) -> str:
    """Return a field's value, or ``default`` if the field is missing. An explicit null stays null."""
    return f"IF(map_contains_key({fields}, {literal(name)}), {fields}[{literal(name)}], {default})"


def is_json(text: str) -> str:
    """Check whether the string is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string is parsed
    as the first element of an array whose only other element must be a sentinel: the string's own hash.
    """
    sentinel = f"CAST(xxhash64({text}) AS string)"
    items = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_PARSE_OPTIONS})"
    return f"(slice({items}, 2, 2) <=> array({sentinel}))"


def starts_with_bracket(text: str, bracket: str) -> str:
    """Check whether a JSON value starts with ``bracket``: ``{`` for an object or ``[`` for an array."""
    return f"({text} RLIKE {literal(rf'\A\s*+\Q{bracket}\E')})"


def probe_object_fields(text: str, names: Iterable[str]) -> str:
    """Return a struct in which each named field is non-null if it is a JSON object, not a string containing one."""
    return f"from_json({text}, {literal(', '.join(f'{name} struct<_:string>' for name in names))})"


def is_string(variant: str) -> str:
    return f"(schema_of_variant({variant}) <=> 'STRING')"


def to_compact_json(value: str) -> str:
    """Serialize a struct, array or map as compact JSON, keeping nulls and writing timestamps in UTC."""
    return f"to_json({value}, {_WRITE_OPTIONS})"


def append_raw_fields(text: str, **values: str) -> str:
    """Append fields whose values are already serialized as JSON to a compact, non-empty object."""
    new_fields = ", ".join(
        f"{literal(f',{json.dumps(name)}:')}, {value}" for name, value in values.items()
    )
    return f"concat(regexp_replace({text}, {literal(r'\}\z')}, ''), {new_fields}, '}}')"


def edit_json_object(
    text: str, drop: Iterable[str] = (), put: Mapping[str, object] | None = None
) -> str:
    """Remove the fields in ``drop`` and add or replace those in ``put``. Other values keep their types."""
    put = put or {}
    entries = (
        f"arrays_zip(map_entries({parse_json_fields(text)}), "
        f"coalesce(map_values(from_json({text}, 'map<string,variant>')), array()))"
    )
    name = "entry['0'].key"
    value = "entry['0'].value"
    variant = "entry['1']"
    retained_entries = f"filter({entries}, entry -> NOT {is_in(name, [*drop, *put])})"
    json_value = (
        f"IF({is_string(variant)}, to_json({variant}), coalesce({value}, 'null'))"
    )
    fields = f"transform({retained_entries}, entry -> concat(to_json(CAST({name} AS variant)), ':', {json_value}))"
    new_fields = string_array_literal(
        f"{json.dumps(key)}:{json.dumps(new_value)}" for key, new_value in put.items()
    )
    return f"concat('{{', array_join(concat({fields}, {new_fields}), ','), '}}')"
