"""Ingestion of CSV and JSON event files from the five feed folders.

A file's records are published in order up to the first invalid one. The task that reads a file, or a block of a
large file, only splits it into records. These are repartitioned for parallel validation, and a ``min`` aggregate
finds the first invalid record in each file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.csv_text import cells_to_map, split_csv_cells
from coldaisle.functions.json_text import (
    edit_json_object,
    field_or_default,
    parse_json_fields,
    is_string,
    to_compact_json,
)
from coldaisle.functions.text import (
    first_matching_label,
    composite_key,
    is_in,
    stable_uuid,
    map_lookup,
    format_uuid,
)
from coldaisle.ingest.envelopes import (
    ERROR_MESSAGE,
    Publisher,
    normalize_envelope_fields,
    is_invalid_topic,
)
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    with_expensive_columns,
    explode_and_repartition,
    union_by_name,
)
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.blocks import normalize_to_blocks
from coldaisle.sources.csv_blocks import parse_csv_blocks
from coldaisle.sources.estate import Estate
from coldaisle.sources.json_blocks import parse_json_blocks
from coldaisle.sources.landing import LandingZone
from coldaisle.sources.topics import (
    DEAD_LETTER_TOPIC,
    FILE_REJECTED,
    RecordSink,
    arrival_position_expr,
)
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

# Source type and default topic for each feed folder.
FEEDS = {
    "server": ("telemetry", "server.metrics"),
    "network": ("telemetry", "network.metrics"),
    "kubernetes": ("telemetry", "kubernetes.metrics"),
    "applications": ("api", "application.metrics"),
    "topology": ("api", "topology.events"),
}

_IS_CSV = "endswith(file_name, '.csv')"
IS_FEED_FILE = (
    f"{is_in('folder', FEEDS)} AND ({_IS_CSV} OR endswith(file_name, '.json'))"
)

# Defaults for envelope fields that are missing from a record. They do not apply to null or empty values.
_FIELD_DEFAULTS = {
    "source_system": "concat(folder, '-file')",
    "topic": map_lookup(
        "folder", {folder: topic for folder, (_, topic) in FEEDS.items()}
    ),
    "event_type": "concat(folder, '.record')",
    "asset_id": "coalesce(nullif(sent.server_id, ''), nullif(sent.device_id, ''), sent.pod_id)",
    "observed_at": "sent.timestamp",
}
_ENVELOPE_FIELDS = normalize_envelope_fields(
    lambda name: field_or_default("sent", name, _FIELD_DEFAULTS.get(name, "NULL"))
)
_NON_PAYLOAD_FIELDS = (*_ENVELOPE_FIELDS, "timestamp")

_FILE_CHECKS = (
    ("UNREADABLE_FILE", "items IS NULL"),
    ("MISSING_HEADERS", f"{_IS_CSV} AND header_record IS NULL"),
    ("EMPTY_FILE", "file_records = 0"),
)
_RECORD_CHECKS = (
    ("INVALID_JSON_RECORD", "record.payload IS NULL"),
    ("MISSING_SOURCE_SYSTEM", "record.source_system IS NULL"),
    ("TOPIC_NOT_ALLOWED", is_invalid_topic("record.topic")),
    ("INVALID_TIMESTAMP", "record.observed_at IS NULL"),
)
_FILE_COLUMNS = ("file_id", "arrived_at", "folder", "file_name")


@dataclass(frozen=True)
class ValidatedFeeds:
    """Validation result: the blocks of all ``files`` with their ``error_code``, and the ``records`` to publish."""

    files: DataFrame
    records: DataFrame

    def envelopes(self) -> DataFrame:
        return union_by_name(
            _build_record_envelopes(self.records),
            _build_dead_letter_envelopes(self.files),
        )


def validate_feed_files(files: DataFrame) -> ValidatedFeeds:
    parsed = materialize(_opened(files.where(IS_FEED_FILE)))
    records = materialize(
        _validate_records(
            explode_and_repartition(
                parsed.drop("content"), "file_id", "items", "item", "first_item"
            )
        )
    )
    first_errors = aggregate(
        records.where("fault IS NOT NULL"),
        ["file_id"],
        "min(struct(nth, fault)) AS stop",
    )
    first_errors = broadcast_if_small(
        materialize(first_errors), "24 + octet_length(stop.fault)"
    )
    outcomes = parsed.join(first_errors, "file_id", "left").selectExpr(
        *_FILE_COLUMNS,
        "sha256",
        "coalesce(file_fault, stop.fault) AS error_code",
        "coalesce(stop.nth, file_records, 0L) AS records_published",
        "block",
        "content",
    )
    return ValidatedFeeds(
        outcomes,
        records.join(first_errors, "file_id", "left").where(
            "stop IS NULL OR nth < stop.nth"
        ),
    )


def _opened(files: DataFrame) -> DataFrame:
    """Parse files into ``items``, an array of raw records.

    The array is null for an unreadable file, and an element is null for a JSON record that is not an object.
    """
    df = parse_json_blocks(
        parse_csv_blocks(normalize_to_blocks(files), _IS_CSV), f"NOT {_IS_CSV}"
    )
    json_objects = (
        "zip_with(from_json(listed, 'array<string>'), coalesce(from_json(listed, 'array<variant>'), array()), "
        f"(item, typed) -> IF(startswith(item, '{{') AND NOT {is_string('typed')}, item, NULL))"
    )
    df = with_expensive_columns(df, items=f"IF({_IS_CSV}, records, {json_objects})")
    return extend(
        df, file_records="IF(part.is_text, part.records, array_size(items))"
    ).selectExpr(
        *_FILE_COLUMNS,
        "sha256",
        "file_records",
        "block",
        "content",
        "items",
        "coalesce(part.records_before, 0) AS first_item",
        f"{split_csv_cells('header_record')} AS header",
        f"{first_matching_label(_FILE_CHECKS)} AS file_fault",
    )


def _validate_records(raw_records: DataFrame) -> DataFrame:
    """Normalize each raw record into a ``record`` struct and set ``fault`` to its error code, if any."""
    source_type = map_lookup(
        "folder", {folder: feed_type for folder, (feed_type, _) in FEEDS.items()}
    )
    df = extend(raw_records, received_at="arrived_at", source_type=source_type)
    df = with_expensive_columns(
        df, cells=f"IF({_IS_CSV}, {split_csv_cells('item')}, NULL)"
    )
    df = with_expensive_columns(
        df,
        sent=f"IF({_IS_CSV}, {cells_to_map('header', 'cells')}, {parse_json_fields('item')})",
    )
    csv_payload = to_compact_json(
        f"map_filter(sent, (name, value) -> NOT {is_in('name', _NON_PAYLOAD_FIELDS)})"
    )
    payload = f"IF({_IS_CSV}, {csv_payload}, {edit_json_object('item', drop=_NON_PAYLOAD_FIELDS)})"
    struct_fields = ", ".join(
        f"{value} AS {name}" for name, value in _ENVELOPE_FIELDS.items()
    )
    return with_expensive_columns(
        df, record=f"struct({struct_fields}, {payload} AS payload)"
    ).selectExpr(
        "file_id",
        "arrived_at",
        "sha256",
        "source_type",
        "nth",
        "record",
        f"{first_matching_label(_RECORD_CHECKS)} AS fault",
    )


def _build_record_envelopes(records: DataFrame) -> DataFrame:
    """Build an envelope per record. Message ids derive from the file checksum, so duplicate files get the same ids."""
    return records.selectExpr(
        f"""{format_uuid("format_string('%.24s%08x', sha256, nth + 1)")} AS message_id""",
        "source_type",
        "record.*",
        "arrived_at AS received_at",
        "'{}' AS labels",
        f"{arrival_position_expr('arrived_at', 'feed', 'file_id', 'nth + 1')} AS position",
    )


def _build_dead_letter_envelopes(files: DataFrame) -> DataFrame:
    """Build a dead-letter envelope for each rejected file."""
    return files.where("block = 0 AND error_code IS NOT NULL").selectExpr(
        f"{stable_uuid(composite_key('file_id', 'sha256'))} AS message_id",
        "'json' AS source_type",
        "concat(folder, '-file') AS source_system",
        f"'{DEAD_LETTER_TOPIC}' AS topic",
        f"'{FILE_REJECTED}' AS event_type",
        *(
            f"CAST(NULL AS string) AS {name}"
            for name in ("asset_id", "site_id", "supplied_id")
        ),
        "arrived_at AS observed_at",
        "arrived_at AS received_at",
        "false AS is_simulated",
        "'{}' AS labels",
        f"{to_compact_json(f'struct(file_name AS file, error_code, {ERROR_MESSAGE} AS error)')} AS payload",
        f"{arrival_position_expr('arrived_at', 'feed', 'file_id', 'records_published + 1')} AS position",
        "error_code",
    )


class FeedArchive:
    """Archives accepted files and quarantines rejected ones with a JSON error report. Source files stay in place."""

    def __init__(self, store: Store):
        self.archive = store.log("feed_archive")
        self.rejected = store.log("rejected_feed_files")
        self.reports = store.log("feed_error_reports", file_format="json")

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        rejected = files.where("error_code IS NOT NULL")
        reports = extend(
            rejected.where("block = 0").drop("block", "content"),
            error_message=ERROR_MESSAGE,
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.archive.append(files.where("error_code IS NULL"), batch_id),
            lambda: self.rejected.append(rejected, batch_id),
            lambda: self.reports.append(reports, batch_id),
        )

    def outcomes(self) -> DataFrame:
        return (
            union_by_name(self.archive.read(), self.rejected.read())
            .where("block = 0")
            .selectExpr(
                "file_id",
                "folder",
                "IF(error_code IS NULL, 'published', 'rejected') AS status",
                "error_code",
                "records_published",
            )
        )


def _run_feeds(
    estate: Estate,
    store: Store,
    landing_dir: str | None,
    pace: Pace,
    sink: RecordSink | None,
) -> None:
    def process_batch(files: DataFrame, batch_id: int) -> None:
        validated = validate_feed_files(files)
        run_concurrently(
            store.spark,
            lambda: Publisher(store, sink)(validated.envelopes(), batch_id),
            lambda: FeedArchive(store)(validated.files, batch_id),
        )

    landing = LandingZone(estate, store, landing_dir, FEEDS)
    files = landing.stream(pace.files_per_batch).where(IS_FEED_FILE)
    consume(
        "feeds",
        files,
        process_batch,
        store,
        pace,
        poll=landing.pick_up,
        follower=Publisher(store).auditor,
    )


def feed_file_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Publish records from the CSV and JSON feed files as events with deterministic message ids."""
    store = Store(spark, store_dir)
    _run_feeds(Estate(spark, data_dir), store, landing_dir, pace, sink)
    records = Publisher(store).published(
        "position.item_id AS file_id", "position.record_number"
    )
    return records.selectExpr(
        "* EXCEPT (received_at, labels, payload)",
        "sort_array(array_distinct(json_object_keys(payload))) AS payload_fields",
        "payload",
    )


def feed_file_outcomes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run feed ingestion and return each file's status, published record count and error code, if any."""
    store = Store(spark, store_dir)
    _run_feeds(Estate(spark, data_dir), store, landing_dir, pace, sink=None)
    return FeedArchive(store).outcomes()
