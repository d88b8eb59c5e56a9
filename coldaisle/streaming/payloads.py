"""Parse an event's free-form JSON payload into typed, validated columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldaisle.functions.json_text import field_or_default, parse_json_fields
from coldaisle.functions.numbers import as_double, as_flag, as_whole_number
from coldaisle.functions.text import first_matching_label, literal
from coldaisle.functions.times import as_instant
from coldaisle.operators.relational import extend, with_expensive_columns
from coldaisle.sinks.tables import Store

IS_VALID = "reject_reason IS NULL"

_FIELD_PARSERS = {
    "text": lambda raw_expr: raw_expr,
    "number": as_double,
    "integer": as_whole_number,
    "flag": as_flag,
    "instant": as_instant,
}


@dataclass(frozen=True)
class Field:
    """Schema of a payload field. ``kind`` is one of text, number, integer, flag, instant or list.

    ``default`` only applies when the field is absent, so a field with a default rejects an explicit null. ``limit``
    is a SQL predicate fragment that the value must satisfy, such as ``>= 0``.
    """

    name: str
    kind: str = "text"
    required: bool = False
    default: str | None = None
    limit: str | None = None

    @property
    def sent_or_default(self) -> str:
        return (
            field_or_default("sent", self.name, literal(self.default))
            if self.default
            else f"sent[{literal(self.name)}]"
        )

    def value(self, raw_expr: str) -> str:
        if self.kind == "list":
            # Parse as a variant, since the raw text cannot distinguish a JSON array from a string that looks like one.
            array_expr = f"try_variant_get(try_parse_json(payload), '$.{self.name}', 'array<string>')"
            return f"IF(map_contains_key(sent, '{self.name}'), {array_expr}, from_json({raw_expr}, 'array<string>'))"
        return _FIELD_PARSERS[self.kind](raw_expr)

    def faults(self, raw_expr: str) -> list[tuple[str, str]]:
        reject_rules = [
            (
                f"{self.name} is unreadable",
                f"{self.name} IS NULL AND {raw_expr} IS NOT NULL",
            )
        ]
        if self.required or self.default:
            reject_rules.append((f"{self.name} is missing", f"{self.name} IS NULL"))
        if self.limit:
            reject_rules.append(
                (f"{self.name} is out of range", f"NOT ({self.name} {self.limit})")
            )
        return reject_rules


def parse_payload(events: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, and a ``reject_reason`` for a missing event time or the first invalid field."""
    raw_exprs = {field: f"texts[{i}]" for i, field in enumerate(fields)}
    parsed_df = with_expensive_columns(events, sent=parse_json_fields("payload"))
    raw_df = with_expensive_columns(
        parsed_df,
        texts=f"array({', '.join(field.sent_or_default for field in fields)})",
    )
    typed_df = with_expensive_columns(
        raw_df, **{field.name: field.value(expr) for field, expr in raw_exprs.items()}
    )
    reject_rules = (
        rule for field, expr in raw_exprs.items() for rule in field.faults(expr)
    )
    reason_expr = first_matching_label(
        [("the envelope is unreadable", "observed_at IS NULL"), *reject_rules]
    )
    return with_expensive_columns(typed_df, reject_reason=reason_expr).drop(
        "sent", "texts"
    )


def reject_unknown_assets(
    validated_df: DataFrame, assets: DataFrame, join_key: str
) -> DataFrame:
    """Set ``reject_reason`` on rows whose ``join_key`` is not in the asset inventory."""
    joined_df = validated_df.join(
        assets.selectExpr(join_key, "true AS is_known"), join_key, "left"
    )
    return extend(
        joined_df, reject_reason=f"IF(is_known, reject_reason, '{join_key} is unknown')"
    ).drop("is_known")


def parse_samples(
    events: DataFrame, fields: Sequence[Field], assets: DataFrame, join_key: str
) -> DataFrame:
    """Parse events into validated asset samples. Only rejected rows keep their raw payload."""
    aliased_df = events.selectExpr(
        "*",
        f"asset_id AS {join_key}",
        "message_id AS event_id",
        "source_system AS source",
    )
    validated_df = reject_unknown_assets(
        parse_payload(aliased_df, fields), assets, join_key
    )
    return extend(validated_df, payload=f"IF({IS_VALID}, NULL, payload)").drop("labels")


class Quarantine:
    """Dead-letter table of invalid messages and their reject reasons, deduplicated by offset across redeliveries."""

    def __init__(self, store: Store, *columns: str, name: str = "quarantine"):
        self.table = store.delivery_log(name)
        self.columns = columns or (
            "message_id",
            "topic",
            "event_type",
            "asset_id",
            "site_id",
            "observed_at",
            "payload",
        )

    def rejects(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.where(f"NOT {IS_VALID}").selectExpr(
            "msg_offset", "reject_reason", *self.columns
        )

    def __call__(self, validated_df: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(
            self.rejects(validated_df), ["msg_offset"], "msg_offset", batch_id
        )
