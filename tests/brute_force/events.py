"""Reference implementation of gateway request and feed file ingestion, using standard library parsers."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
import uuid
from datetime import UTC, datetime

from coldaisle.ingest.envelopes import DEFAULT_TOPICS
from coldaisle.ingest.feeds import FEEDS
from coldaisle.sources.topics import TOPICS

_INVALID_JSON = object()
_SENDER_FIELDS = (
    "source_system",
    "topic",
    "event_type",
    "asset_id",
    "site_id",
    "observed_at",
    "is_simulated",
)


def _parse_json(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return _INVALID_JSON


def _to_text(value) -> str:
    return (
        ""
        if value is None
        else (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    )


def _parse_timestamp(text: str) -> datetime | None:
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def _extract_sender_fields(
    message: dict, source_type: str, received_at: datetime
) -> dict:
    source_system, topic, event_type, asset_id, site_id, observed_at, is_simulated = (
        _to_text(message.get(name)) for name in _SENDER_FIELDS
    )
    values = (
        source_system.strip() or None,
        topic.strip() if topic else DEFAULT_TOPICS.get(source_type),
        event_type.strip() if event_type else f"{source_type}.event",
        asset_id.strip() or None,
        site_id.strip() or None,
        _parse_timestamp(observed_at) if observed_at else received_at,
        is_simulated.lower() == "true",
    )
    return dict(zip(_SENDER_FIELDS, values))


def _get_first_error(*checks: tuple[str, object]) -> str | None:
    return next((code for code, failed in checks if failed), None)


def screen_request(request: dict) -> dict:
    """Validate a request and return it with its envelope fields and its ``error_code``, if any."""
    has_valid_size = 0 < len((request["body"] or "").encode()) <= 2**20
    document = _parse_json(request["body"]) if has_valid_size else _INVALID_JSON
    message = document if isinstance(document, dict) else {}
    fields = _extract_sender_fields(
        message, request["source_type"], request["received_at"]
    )
    payload = next(
        (message[name] for name in ("payload", "data") if name in message), {}
    )
    raw_message_id = _to_text(message.get("message_id"))
    uuid_match = re.fullmatch("[0-9a-fA-F]{32}", raw_message_id.replace("-", ""))
    error_code = _get_first_error(
        ("INVALID_SIZE", not has_valid_size),
        ("INVALID_JSON", document is _INVALID_JSON),
        ("INVALID_SOURCE_TYPE", request["source_type"] not in DEFAULT_TOPICS),
        ("INVALID_PAYLOAD", message is not document),
        ("MISSING_SOURCE_SYSTEM", not fields["source_system"]),
        ("TOPIC_NOT_ALLOWED", fields["topic"] not in TOPICS),
        ("INVALID_PAYLOAD", not isinstance(payload, dict)),
        ("INVALID_MESSAGE_ID", raw_message_id and not uuid_match),
        ("INVALID_TIMESTAMP", not fields["observed_at"]),
    )
    labels = message.get("labels")
    json_fields = {
        "labels": json.dumps(labels if isinstance(labels, dict) else {}),
        "payload": json.dumps(payload),
    }
    supplied_id = uuid_match and str(uuid.UUID(uuid_match[0]))
    return {
        **request,
        **fields,
        **json_fields,
        "supplied_id": supplied_id,
        "error_code": error_code,
    }


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return [
        cells
        for cells in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if cells
    ]


def _parse_feed_records(file: dict) -> list | str:
    """Return the file's records, or a file-level error code."""
    try:
        if file["file_name"].endswith(".json"):
            document = _parse_json(file["content"].decode())
            return (
                "UNREADABLE_FILE"
                if document is _INVALID_JSON
                else document if isinstance(document, list) else [document]
            )
        rows = parse_csv_rows(file["content"])
    except UnicodeDecodeError:
        return "UNREADABLE_FILE"
    return (
        [dict(zip(rows[0], cells + [None] * len(rows[0]))) for cells in rows[1:]]
        if rows
        else "MISSING_HEADERS"
    )


def is_feed_file(file: dict) -> bool:
    return file["folder"] in FEEDS and file["file_name"].endswith((".csv", ".json"))


def read_feed_file(file: dict) -> tuple[list[dict], str | None]:
    """Return the envelopes published from a feed file and its error code, if any."""
    records = _parse_feed_records(file)
    folder = file["folder"]
    envelopes = []
    if isinstance(records, str) or not records:
        return [], records or "EMPTY_FILE"
    source_type, topic = FEEDS[folder]
    for record in records:
        if not isinstance(record, dict):
            return envelopes, "INVALID_JSON_RECORD"
        fallback_ids = filter(
            None,
            (
                _to_text(record.get(name))
                for name in ("server_id", "device_id", "pod_id")
            ),
        )
        defaults = (
            f"{folder}-file",
            topic,
            f"{folder}.record",
            next(fallback_ids, None),
            None,
            record.get("timestamp"),
        )
        fields = _extract_sender_fields(
            dict(zip(_SENDER_FIELDS, defaults)) | record,
            source_type,
            file["arrived_at"],
        )
        if error_code := _get_first_error(
            ("MISSING_SOURCE_SYSTEM", not fields["source_system"]),
            ("TOPIC_NOT_ALLOWED", fields["topic"] not in TOPICS),
            ("INVALID_TIMESTAMP", not fields["observed_at"]),
        ):
            return envelopes, error_code
        record_number = len(envelopes) + 1
        message_id = uuid.UUID(
            bytes=hashlib.sha256(file["content"]).digest()[:12]
            + record_number.to_bytes(4)
        )
        payload = {
            name: value
            for name, value in record.items()
            if name not in (*_SENDER_FIELDS, "timestamp")
        }
        envelopes.append(
            {
                "file_id": file["file_id"],
                "record_number": record_number,
                "message_id": str(message_id),
            }
            | {
                "source_type": source_type,
                **fields,
                "payload_fields": sorted(payload),
                "payload": json.dumps(payload),
            }
        )
    return envelopes, None


def _parse_collector_measures(payload: str) -> dict | None:
    optional_names = (
        "network_latency_ms",
        "packet_loss_percent",
        "bandwidth_utilization_percent",
    )
    names = (
        *(f"{resource}_utilization_percent" for resource in ("cpu", "memory", "disk")),
        "temperature_celsius",
        *optional_names,
    )
    raw_values = {
        **dict.fromkeys(optional_names, 0),
        "available": True,
        **json.loads(payload),
    }
    try:
        measures = {name: float(_to_text(raw_values[name])) for name in names}
        available = {"true": True, "false": False}[
            _to_text(raw_values["available"]).lower()
        ]
    except (KeyError, ValueError):
        return None
    if measures["network_latency_ms"] < 0 or any(
        not 0 <= measures[name] <= 100 for name in names if "percent" in name
    ):
        return None
    return {**{name: measures[name] for name in names[:5]}, "available": available}


def compute_expected_telemetry(
    requests: list[dict], files: list[dict], server_keys: set[str]
) -> list[dict]:
    """Return the samples expected in the telemetry table after ingesting both the gateway and feed channels."""
    arrivals = [
        (
            (request["received_at"], 0, request["request_id"], 0),
            "gateway",
            request["supplied_id"] or request["request_id"],
            request,
        )
        for request in map(screen_request, requests)
        if not request["error_code"]
    ] + [
        (
            (file["arrived_at"], 1, file["file_id"], record["record_number"]),
            "feed",
            record["message_id"],
            record,
        )
        for file in filter(is_feed_file, files)
        for record in read_feed_file(file)[0]
    ]
    seen_messages, samples_by_key = set(), {}
    for _, channel, message_key, envelope in sorted(
        arrivals, key=lambda arrival: arrival[0]
    ):
        server_key = envelope["asset_id"]
        observed_at = envelope["observed_at"]
        measures = envelope["topic"] == "server.metrics" and _parse_collector_measures(
            envelope["payload"]
        )
        if (
            measures
            and server_key in server_keys
            and (message_key, observed_at) not in seen_messages
        ):
            seen_messages.add((message_key, observed_at))
            sample_key = {"server_key": server_key, "observed_at": observed_at}
            sample = {
                **sample_key,
                "channel": channel,
                "source": envelope["source_system"],
                **measures,
            }
            samples_by_key.setdefault((server_key, observed_at), sample)
    return list(samples_by_key.values())
