"""Parses the text cells of uploaded rows into typed, validated columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldaisle.functions.addresses import as_mac, is_ip
from coldaisle.functions.numbers import as_decimal, as_flag, as_integer
from coldaisle.functions.text import (
    first_matching_label,
    literal,
    split_list,
    trim_whitespace,
)
from coldaisle.functions.times import as_date
from coldaisle.operators.relational import with_expensive_columns

# Maps each non-decimal cell kind to its SQL type and parser. Parsers return null for invalid input.
_CELL_TYPES = {
    "text": ("string", lambda text: text),
    "short": ("int", lambda text: f"CAST({as_integer(text, 'smallint')} AS int)"),
    "int": ("int", as_integer),
    "long": ("bigint", lambda text: as_integer(text, "bigint")),
    "date": ("date", as_date),
    "flag": ("boolean", as_flag),
    "mac": ("string", as_mac),
    "ip": ("string", lambda text: f"IF({is_ip(text)}, {text}, NULL)"),
    "ip list": (
        "array<string>",
        lambda text: f"get(filter(array({split_list(text)}), items -> forall(items, ip -> {is_ip('ip')})), 0)",
    ),
}


@dataclass(frozen=True)
class Cell:
    """The definition of an upload column. Blank cells become the ``default`` text if set, otherwise null.

    ``kind`` is text, short, int, long, date, flag, mac, ip, ip list or a SQL decimal type. ``limit`` is a SQL
    constraint on the value, such as ``> 0``, and may reference other columns. Null values satisfy the constraint.
    """

    name: str
    kind: str = "text"
    limit: str | None = None
    default: str | None = None
    is_required: bool = False

    @property
    def sql_type(self) -> str:
        return _CELL_TYPES[self.kind][0] if self.kind in _CELL_TYPES else self.kind

    def value(self, text: str) -> str:
        return (
            _CELL_TYPES[self.kind][1](text)
            if self.kind in _CELL_TYPES
            else as_decimal(text, self.kind)
        )

    def faults(self, text: str) -> list[tuple[str, str]]:
        checks = []
        if self.kind != "text":
            checks.append(
                (
                    f"{self.name} is not a valid {self.kind}",
                    f"{self.name} IS NULL AND {text} IS NOT NULL",
                )
            )
        if self.is_required:
            checks.append((f"{self.name} is required", f"{self.name} IS NULL"))
        if self.limit:
            checks.append(
                (f"{self.name} must be {self.limit}", f"NOT ({self.name} {self.limit})")
            )
        return checks


def required(name: str, kind: str = "text", limit: str | None = None) -> Cell:
    return Cell(name, kind, limit, is_required=True)


def choice(name: str, allowed_values: Sequence[str]) -> Cell:
    """Define a required cell restricted to ``allowed_values``."""
    return required(name, limit=f"IN ({', '.join(map(literal, allowed_values))})")


def optional_text_cells(*names: str) -> list[Cell]:
    """Define an optional text cell for each name."""
    return [Cell(name) for name in names]


def parse_cells(messages: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Parse the ``data`` map into one typed column per cell, and add ``error`` with the first failed validation."""
    trimmed_values = ", ".join(
        trim_whitespace(f"data[{literal(cell.name)}]") for cell in cells
    )
    text_exprs = {
        cell: f"IF(written[{i}] <> '', written[{i}], {literal(cell.default)})"
        for i, cell in enumerate(cells)
    }
    trimmed = with_expensive_columns(messages, written=f"array({trimmed_values})")
    typed = with_expensive_columns(
        trimmed, **{cell.name: cell.value(text) for cell, text in text_exprs.items()}
    )
    error_expr = first_matching_label(
        check for cell, text in text_exprs.items() for check in cell.faults(text)
    )
    return with_expensive_columns(typed, error=error_expr).drop("written")
