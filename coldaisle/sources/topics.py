"""Event topics and serialization of their JSON message envelope.

A topic log is a table of ``(topic, key, value)`` messages, the schema that Spark's Kafka connector reads and
writes, plus each message's arrival ``position`` and ``headers``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import to_compact_json, append_raw_fields
from coldaisle.functions.text import first_matching_label, literal, is_in, stable_uuid
from coldaisle.operators.relational import extend, with_expensive_columns
from coldaisle.sources.estate import READ_FILES_OF_ANY_AGE, Estate
from coldaisle.sources.schemas import SCHEMAS

SCHEMA_VERSION = "1.0"

# The allow-listed topics.
TOPICS = (
    "server.metrics",
    "vm.metrics",
    "network.metrics",
    "kubernetes.metrics",
    "application.metrics",
    "inventory.events",
    "topology.events",
    "alerts.events",
    "anomalies.events",
    "rca.events",
    "logs.system",
    "logs.application",
    "logs.network",
    "logs.security",
    "ai.findings",
    "ingestion.errors",
)
FINDING_TOPICS = ("anomalies.events", "ai.findings", "rca.events")
INVENTORY_ROW_TOPIC = "inventory.events"
DEAD_LETTER_TOPIC = "ingestion.errors"

EVENT_REJECTED = "ingestion.event_rejected"
FILE_REJECTED = "ingestion.file_rejected"
IS_REJECTION = f"(event_type = '{EVENT_REJECTED}')"
EVENT_STATUS = f"IF({IS_REJECTION}, 'rejected', 'published')"

_SCALAR_FIELDS = {
    "message_id": "string",
    "source_type": "string",
    "source_system": "string",
    "topic": "string",
    "event_type": "string",
    "asset_id": "string",
    "site_id": "string",
    "observed_at": "timestamp",
    "received_at": "timestamp",
    "is_simulated": "boolean",
}
ENVELOPE_FIELDS = {**_SCALAR_FIELDS, "labels": "string", "payload": "string"}

# Envelope sources, in tie-breaking order for equal arrival times.
CHANNELS = ("gateway", "feed", "analytics")
_POSITION_SCHEMA = (
    "struct<arrived_at timestamp, channel int, item_id bigint, record_number int>"
)

# Called with a batch's ``(topic, key, value)`` records and its batch ID. Called again if the batch is retried.
RecordSink = Callable[[DataFrame, int], None]


def arrival_position_expr(
    arrived_at: str, channel: str, item_id: str, record_number: str = "0"
) -> str:
    """Build a sort key that orders envelopes by arrival across all channels without a global sequence."""
    return f"CAST(struct({arrived_at}, {CHANNELS.index(channel)}, {item_id}, {record_number}) AS {_POSITION_SCHEMA})"


def encode(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Serialize envelopes as compact JSON messages, keyed by asset so that an asset's events share a partition."""
    scalar_json = to_compact_json(
        f"struct('{SCHEMA_VERSION}' AS schema_version, {', '.join(_SCALAR_FIELDS)})"
    )
    value_expr = append_raw_fields(scalar_json, labels="labels", payload="payload")
    return envelopes.selectExpr(
        "topic",
        "coalesce(asset_id, message_id) AS key",
        f"{value_expr} AS value",
        *keep,
    )


def decode(messages: DataFrame, *keep: str) -> DataFrame:
    """Deserialize envelopes from the string or binary ``value`` column of a topic log or Kafka source."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENVELOPE_FIELDS.items()
    )
    return with_expensive_columns(
        messages, envelope=parse_value_expr(schema)
    ).selectExpr(*keep, "envelope.*")


def parse_value_expr(schema: str) -> str:
    """Build an expression that parses a message's JSON ``value`` into a struct.

    Fields that cannot be parsed are null. Timestamps default to UTC.
    """
    return (
        f"from_json(CAST(value AS string), {literal(schema)}, map('timeZone', 'UTC'))"
    )


def stream_topic_log(
    spark: SparkSession,
    topic_log: str,
    topics: Sequence[str],
    position_type: str = _POSITION_SCHEMA,
    from_batch: int = 0,
) -> DataFrame:
    """Stream ``value`` and ``headers`` for ``topics`` from a topic log, with a ``position`` in delivery order."""
    schema = f"value string, position {position_type}, headers map<string,string>, batch bigint, topic string"
    messages = (
        spark.readStream.schema(schema)
        .options(**READ_FILES_OF_ANY_AGE)
        .parquet(topic_log)
    )
    filtered = messages.where(f"{is_in('topic', topics)} AND batch >= {from_batch}")
    return filtered.selectExpr(
        "value", "headers", "struct(batch, position) AS position"
    )


def subscribe(
    spark: SparkSession, topic_log: str, topics: Sequence[str], from_batch: int = 0
) -> DataFrame:
    """Stream the given topics from a topic log as topic events.

    Here ``msg_offset`` is a struct rather than a number; consumers only use it in comparisons.
    """
    return decode(
        stream_topic_log(spark, topic_log, topics, _POSITION_SCHEMA, from_batch),
        "position AS msg_offset",
    )


def with_broker_streams(estate: Estate, records: DataFrame | None) -> Estate:
    """Override the estate's three message streams with a stream of broker ``records``, if one is given.

    Records have ``topic``, ``key`` and ``value``. Server metric messages are distinguished from envelopes by their
    ``metrics`` field. A malformed inventory row message gets a ``reject_reason``. An envelope without a valid ID, type
    or observation time becomes a rejection event on its source topic, with a generated ID, a null ``observed_at`` and
    the raw record in its payload.
    """
    if records is None:
        return estate
    with_offsets = extend(
        records,
        msg_offset=_delivery_order_expr(records.columns),
        sent="make_valid_utf8(string(value))",
    )
    parsed = with_expensive_columns(
        with_offsets,
        rich=f"IF(topic = 'server.metrics', {parse_value_expr(SCHEMAS['server_metrics'])}, NULL)",
    )
    return estate.reopened(
        server_metrics=parsed.where("rich.metrics IS NOT NULL").selectExpr(
            "msg_offset", "rich.* EXCEPT (msg_offset)"
        ),
        topic_events=_parse_envelopes(parsed.where("rich.metrics IS NULL")),
        inventory_messages=_parse_row_messages(
            with_offsets.where(f"topic = '{INVENTORY_ROW_TOPIC}'")
        ),
    )


def _delivery_order_expr(columns: Sequence[str]) -> str:
    """Build a sort key that identifies a record and preserves the order within each partition.

    It uses ``offset`` and, if present, ``partition``. Brokers do not order records across partitions, so offsets from
    different partitions are never compared: the lower partition sorts first. Records without offsets are ordered only
    by micro-batch and then by ``timestamp``, if present.
    """
    if "offset" in columns:
        return f"struct(topic, {'partition' if 'partition' in columns else 0} AS partition, offset)"
    sent_at = "timestamp" if "timestamp" in columns else "0"
    return f"struct(current_timestamp() AS batch, {sent_at} AS sent_at, xxhash64(topic, key, value) AS record)"


def _parse_envelopes(records: DataFrame) -> DataFrame:
    events = decode(records, "msg_offset", "sent", "topic AS delivered_on")
    error_message_expr = (
        "'The message has no readable id, type or observation time.' AS error_message"
    )
    rejection_fields = {
        "message_id": stable_uuid("concat_ws(':', delivered_on, sent)"),
        "event_type": literal(EVENT_REJECTED),
        "observed_at": "NULL",
        "payload": to_compact_json(
            f"struct('UNREADABLE_MESSAGE' AS error_code, {error_message_expr}, sent AS input)"
        ),
    }
    is_malformed = "message_id IS NULL OR event_type IS NULL OR observed_at IS NULL"
    column_exprs = {
        name: f"IF({is_malformed}, {value}, {name})"
        for name, value in rejection_fields.items()
    }
    return extend(events, topic="delivered_on", **column_exprs).drop(
        "sent", "delivered_on"
    )


def _parse_row_messages(records: DataFrame) -> DataFrame:
    parsed = with_expensive_columns(
        records, message=parse_value_expr(SCHEMAS["inventory_messages"])
    )
    required_fields = (
        "message_id",
        "file_run_id",
        "entity_type",
        "received_at",
        "data",
    )
    reason_expr = first_matching_label(
        (f"{name} is unreadable", f"message.{name} IS NULL") for name in required_fields
    )
    return parsed.selectExpr(
        "msg_offset",
        "message.* EXCEPT (msg_offset)",
        f"{reason_expr} AS reject_reason",
        f"IF({reason_expr} IS NULL, NULL, sent) AS sent",
    )
