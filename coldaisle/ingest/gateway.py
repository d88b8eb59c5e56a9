"""Gateway event ingestion: converts each posted request into an envelope or a dead-letter record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import (
    field_or_default,
    parse_json_fields,
    is_json,
    to_compact_json,
    probe_object_fields,
    starts_with_bracket,
)
from coldaisle.functions.text import (
    first_matching_label,
    composite_key,
    literal,
    matches,
    is_in,
    stable_uuid,
    format_uuid,
)
from coldaisle.ingest.envelopes import (
    DEFAULT_TOPICS,
    ERROR_MESSAGE,
    Publisher,
    normalize_envelope_fields,
    is_invalid_topic,
)
from coldaisle.operators.relational import with_expensive_columns
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import (
    DEAD_LETTER_TOPIC,
    ENVELOPE_FIELDS,
    EVENT_REJECTED,
    RecordSink,
    arrival_position_expr,
)
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

MAX_BODY_BYTES = 1024 * 1024

_HAS_VALID_SIZE = f"(octet_length(body) BETWEEN 1 AND {MAX_BODY_BYTES}) IS TRUE"
_PAYLOAD_IS_NOT_OBJECT = (
    "CASE WHEN map_contains_key(sent, 'payload') THEN objects.payload IS NULL "
    "WHEN map_contains_key(sent, 'data') THEN objects.data IS NULL END"
)

# Checks are evaluated in order; the first matching condition sets the request's error code.
_REQUEST_CHECKS = (
    ("INVALID_SIZE", f"NOT {_HAS_VALID_SIZE}"),
    ("INVALID_JSON", "NOT is_json"),
    ("INVALID_SOURCE_TYPE", f"NOT {is_in('source_type', DEFAULT_TOPICS)}"),
    ("INVALID_PAYLOAD", "sent IS NULL"),
    ("MISSING_SOURCE_SYSTEM", "source_system IS NULL"),
    ("TOPIC_NOT_ALLOWED", is_invalid_topic("topic")),
    ("INVALID_PAYLOAD", _PAYLOAD_IS_NOT_OBJECT),
    ("INVALID_MESSAGE_ID", "sent.message_id <> '' AND supplied_id IS NULL"),
    ("INVALID_TIMESTAMP", "observed_at IS NULL"),
)


def build_request_envelopes(requests: DataFrame) -> DataFrame:
    """Build one envelope per request without a shuffle. Rejected requests get a dead-letter envelope.

    If the sender supplied no message ID, one is derived deterministically so that a replay produces the same ID.
    """
    derived_id = stable_uuid(
        composite_key("request_id", "unix_micros(received_at)", "xxhash64(body)")
    )
    error_fields = f"source_type AS requested_source_type, error_code, {ERROR_MESSAGE} AS error_message, body AS input"
    exprs_by_column = {
        "message_id": (f"coalesce(supplied_id, {derived_id})", derived_id),
        "topic": ("topic", literal(DEAD_LETTER_TOPIC)),
        "event_type": ("event_type", literal(EVENT_REJECTED)),
        "observed_at": ("observed_at", "received_at"),
        "is_simulated": ("is_simulated", "false"),
        "labels": ("IF(objects.labels IS NULL, '{}', sent.labels)", "'{}'"),
        "payload": (
            field_or_default(
                "sent", "payload", field_or_default("sent", "data", "'{}'")
            ),
            to_compact_json(f"struct({error_fields})"),
        ),
    }
    return _validate_requests(requests).selectExpr(
        "source_type",
        "asset_id",
        "site_id",
        "received_at",
        "supplied_id",
        "error_code",
        "coalesce(source_system, concat('unknown-', source_type)) AS source_system",
        f"{arrival_position_expr('received_at', 'gateway', 'request_id')} AS position",
        *(
            f"IF(error_code IS NULL, {if_accepted}, {if_rejected}) AS {name}"
            for name, (if_accepted, if_rejected) in exprs_by_column.items()
        ),
    )


def _validate_requests(requests: DataFrame) -> DataFrame:
    json_object = f"IF(is_json AND {starts_with_bracket('body', '{')}, body, NULL)"
    hex_digits = "replace(sent.message_id, '-', '')"
    parsed = with_expensive_columns(
        requests, is_json=f"IF({_HAS_VALID_SIZE}, {is_json('body')}, false)"
    )
    parsed = with_expensive_columns(
        parsed,
        sent=parse_json_fields(json_object),
        objects=probe_object_fields(json_object, ("payload", "data", "labels")),
    )
    parsed = with_expensive_columns(
        parsed,
        supplied_id=f"IF({matches(hex_digits, '[0-9a-fA-F]{32}')}, {format_uuid(hex_digits)}, NULL)",
        **normalize_envelope_fields(lambda name: f"sent.{name}"),
    )
    return with_expensive_columns(
        parsed, error_code=first_matching_label(_REQUEST_CHECKS)
    )


def _run_gateway(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    pace: Pace,
    sink: RecordSink | None = None,
) -> Publisher:
    store = Store(spark, store_dir)
    publisher = Publisher(store, sink)
    envelopes = build_request_envelopes(
        Estate(spark, data_dir).stream("gateway_requests", pace.files_per_batch)
    )
    consume("gateway", envelopes, publisher, store, pace, follower=publisher.auditor)
    return publisher


def gateway_event_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Validate, normalize, publish and audit posted events, and return the accepted ones."""
    accepted = _run_gateway(spark, data_dir, store_dir, pace, sink).published(
        "position.item_id AS request_id", "headers.supplied_id"
    )
    return accepted.selectExpr(
        *dict.fromkeys(["request_id", "message_id", "supplied_id", *ENVELOPE_FIELDS])
    )


def gateway_dead_letters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the gateway and return the requests sent to the dead-letter topic, each with its first validation error."""
    dead_letters = _run_gateway(spark, data_dir, store_dir, pace).dead_letters(
        "position.item_id AS request_id"
    )
    return dead_letters.selectExpr(
        "request_id",
        "error_code",
        "source_type",
        "source_system",
        "asset_id",
        "site_id",
        "topic",
        "event_type",
    )
