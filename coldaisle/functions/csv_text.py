"""Parsing of CSV text stored in a column.

Each upload has its own header and is validated record by record, which Spark's file reader cannot do: it
applies a single schema by position and does not number records. Quoting follows RFC 4180. The quantifiers are
possessive, so matching runs in linear time and cannot overflow the stack on long cells.
"""

from __future__ import annotations

from coldaisle.functions.text import literal, matches, trim_whitespace

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'

BYTE_ORDER_MARK = chr(0xFEFF)


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return f"try_validate_utf8(CAST({content} AS string))"


def split_csv_records(text: str) -> str:
    """Split CSV text into raw records, skipping empty lines and any leading byte-order mark."""
    body = f"IF(startswith({text}, {literal(BYTE_ORDER_MARK)}), substring({text}, 2), {text})"
    return f"regexp_extract_all({body}, {literal(_RECORD)}, 0)"


def split_csv_cells(line: str) -> str:
    """Split a record into unquoted, untrimmed cells."""
    content, suffix = (
        f"regexp_extract(cell, {literal(_QUOTED_CELL)}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(cell, '"'), concat(replace({content}, '""', '"'), {suffix}), cell)"""
    raw_cells = f"regexp_extract_all(concat(',', {line}), {literal(f',({_CELL})')}, 1)"
    return f"""IF(contains({line}, '"'), transform({raw_cells}, cell -> {unquoted}), split({line}, ','))"""


def has_data(record: str) -> str:
    """Check whether any cell is non-blank. Parsing is skipped if the record has a lowercase letter or a digit."""
    return f"""({record} RLIKE '[a-z0-9]' OR {trim_whitespace(f"array_join({split_csv_cells(record)}, '')")} <> '')"""


def has_unclosed_quote(lines: str) -> str:
    """Check whether ``lines`` ends inside a quoted cell. Expects complete lines starting at a record boundary."""
    return f"NOT {matches(lines, rf'(?:{_CLOSED_CELL}[,\r\n])*+')}"


def first_record(text: str) -> str:
    """Extract the first record with its terminating character, or an empty string if it is unterminated."""
    return f"regexp_extract({text}, {literal(rf'\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+[\r\n]')}, 0)"


def cells_to_map(header: str, cells: str) -> str:
    """Map column names to cells. Extra cells are dropped, missing ones are null, and the last duplicate name wins."""
    names = f"array_distinct({header})"
    last_index = (
        f"CAST(size({header}) - array_position(reverse({header}), column_name) AS int)"
    )
    return (
        f"IF(size({names}) = size({header}) AND size({cells}) = size({header}), "
        f"map_from_arrays({header}, {cells}), "
        f"map_from_arrays({names}, transform({names}, column_name -> get({cells}, {last_index}))))"
    )
