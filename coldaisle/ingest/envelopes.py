"""Validation rules and outputs shared by all event ingestion channels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coldaisle.functions.text import blank_to_null, is_in, map_lookup, trim_whitespace
from coldaisle.functions.times import as_instant
from coldaisle.sinks.tables import Store
from coldaisle.sources.topics import (
    DEAD_LETTER_TOPIC,
    ENVELOPE_FIELDS,
    TOPICS,
    RecordSink,
    decode,
    encode,
    stream_topic_log,
)
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import Flow

# Default topic for each known source type, used when an event does not specify one.
DEFAULT_TOPICS = {
    "api": "application.metrics",
    "telemetry": "server.metrics",
    "snmp": "network.metrics",
    "log": "logs.system",
    "csv": "inventory.events",
    "json": "inventory.events",
}

ERROR_MESSAGES = {
    "INVALID_SIZE": "The body is empty or larger than 1 MiB.",
    "INVALID_JSON": "The body is not one well-formed JSON value.",
    "INVALID_SOURCE_TYPE": "The source type is not a known one.",
    "INVALID_PAYLOAD": "The body and its payload have to be JSON objects.",
    "MISSING_SOURCE_SYSTEM": "The event does not say which system sent it.",
    "TOPIC_NOT_ALLOWED": "Events cannot be published to that topic.",
    "INVALID_MESSAGE_ID": "The message id does not consist of 32 hex digits.",
    "INVALID_TIMESTAMP": "The observation time is not a real ISO-8601 date or time.",
    "UNREADABLE_FILE": "The file is not UTF-8 text, or not well-formed JSON.",
    "MISSING_HEADERS": "The CSV file has no header.",
    "EMPTY_FILE": "The file holds no records.",
    "INVALID_JSON_RECORD": "A record is not a JSON object.",
}
ERROR_MESSAGE = map_lookup("error_code", ERROR_MESSAGES)


def normalize_envelope_fields(raw_field: Callable[[str], str]) -> dict[str, str]:
    """Build expressions that normalize the sender-supplied envelope fields.

    ``raw_field(name)`` returns the expression for a field's raw value. The expressions read the ``source_type``
    and ``received_at`` columns. A null ``source_system`` or ``observed_at`` means the input was invalid.
    """

    def value_or_default(name: str, default: str) -> str:
        return trim_whitespace(f"coalesce(nullif({raw_field(name)}, ''), {default})")

    return {
        "source_system": blank_to_null(raw_field("source_system")),
        "topic": value_or_default("topic", map_lookup("source_type", DEFAULT_TOPICS)),
        "event_type": value_or_default("event_type", "concat(source_type, '.event')"),
        "asset_id": blank_to_null(raw_field("asset_id")),
        "site_id": blank_to_null(raw_field("site_id")),
        "observed_at": f"IF({raw_field('observed_at')} <> '', {as_instant(raw_field('observed_at'))}, received_at)",
        "is_simulated": f"(lower({raw_field('is_simulated')}) <=> 'true')",
    }


def is_invalid_topic(topic: str) -> str:
    return f"NOT {is_in(topic, TOPICS)}"


class Publisher:
    """Writes envelopes to the topic log and an optional ``sink``. The ``auditor`` stream consumes that log.

    In addition to the envelope fields, input rows have ``position``, ``supplied_id`` and ``error_code``
    columns. ``error_code`` is set only for dead letters.
    """

    def __init__(self, store: Store, sink: RecordSink | None = None):
        self.sink = sink
        self.topics = store.log("topics", partition_by=["topic"])
        self.audit = store.log("audit")

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        headers = "map('message_id', message_id, 'supplied_id', supplied_id, 'error_code', error_code) AS headers"
        self.topics.append(encode(envelopes, "position", headers), batch_id)
        if self.sink:
            sorted_messages = self.topics.added_by(batch_id).sortWithinPartitions(
                "position"
            )
            self.sink(sorted_messages.select("topic", "key", "value"), batch_id)

    def auditor(self) -> Flow:
        """Return the stream that writes the first envelope for each message id to the audit table."""
        self.topics.folder.create()
        messages = stream_topic_log(
            self.topics.folder.spark, self.topics.folder.uri, TOPICS
        )
        return deduplicate_stream(
            messages.selectExpr("*", "headers.message_id"),
            self._enter,
            order="position",
        )

    def _enter(self, messages: DataFrame, batch_id: int) -> None:
        audit_records = decode(
            messages, "position.position", "headers.error_code"
        ).selectExpr(
            *ENVELOPE_FIELDS,
            "position",
            "IF(error_code IS NULL, 'published', 'rejected') AS status",
            "IF(error_code IS NULL, received_at, NULL) AS published_at",
            "error_code",
            f"{ERROR_MESSAGE} AS error_message",
        )
        self.audit.append(audit_records, batch_id)

    def published(self, *extra_columns: str) -> DataFrame:
        return decode(
            self.topics.read().where("headers.error_code IS NULL"), *extra_columns
        )

    def dead_letters(self, *extra_columns: str) -> DataFrame:
        messages = self.topics.read().where(
            f"topic = '{DEAD_LETTER_TOPIC}' AND headers.error_code IS NOT NULL"
        )
        return decode(messages, *extra_columns, "headers.error_code")
