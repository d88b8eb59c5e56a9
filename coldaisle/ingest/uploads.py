"""Inventory CSV ingestion: files are routed by name, deduplicated, and accepted or rejected as a whole.

The task that reads a file, or one block of a large file, only splits it into records. The records are then
repartitioned across the cluster for parsing and validation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.csv_text import cells_to_map, split_csv_cells, has_data
from coldaisle.functions.json_text import to_compact_json
from coldaisle.functions.text import (
    string_array_literal,
    first_matching_label,
    rank_of,
    stable_uuid,
    map_lookup,
    trim_whitespace,
)
from coldaisle.inventory.entities import ENTITIES
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    with_expensive_columns,
    explode_and_repartition,
    union_by_name,
)
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import AppendOnlyTable, Store
from coldaisle.sources.blocks import normalize_to_blocks
from coldaisle.sources.csv_blocks import parse_csv_blocks
from coldaisle.sources.estate import Estate
from coldaisle.sources.landing import LandingZone
from coldaisle.sources.schemas import SCHEMAS
from coldaisle.sources.topics import (
    INVENTORY_ROW_TOPIC,
    SCHEMA_VERSION,
    stream_topic_log,
    parse_value_expr,
)
from coldaisle.streaming.runner import CATCH_UP, Consumer, Pace, consume

UPLOAD_FOLDER = "inventory"

_IS_UPLOAD = f"folder = '{UPLOAD_FOLDER}' AND endswith(file_name, '.csv')"

# The header is row 1.
_FIRST_DATA_ROW = 2
# Error reports are paginated: one JSON object per range of this many rows, omitting ranges without errors.
_ROWS_PER_REPORT = 10_000

_LOAD_ORDER = ("arrived_at", "load_order", "file_name", "file_id")
_RUN_KEY = ["entity_type", "sha256"]
_RUN_ID = stable_uuid("concat(entity_type, ':', sha256)")
_ENTITY_PREFIX = f"^({'|'.join(sorted(ENTITIES, key=len, reverse=True))})(_|[.]csv$)"
_EXPECTED_COLUMNS = "CASE entity_type {} END".format(
    " ".join(
        f"WHEN '{name}' THEN {string_array_literal(entity.columns)}"
        for name, entity in ENTITIES.items()
    )
)

# Checks are evaluated in order; the first matching condition sets the file's error code.
_FILE_CHECKS = {
    "UNSUPPORTED_FILE": (
        "entity_type = 'unsupported'",
        "The file name does not start with a known entity.",
    ),
    "INVALID_CSV": ("NOT is_text", "The file is not UTF-8 text."),
    "INVALID_HEADERS": (
        "size(missing_columns) + size(unexpected_columns) > 0",
        "The header does not have exactly the entity's columns.",
    ),
    "MALFORMED_ROW": (
        "is_malformed",
        "The row has more or fewer cells than the header.",
    ),
    "EMPTY_FILE": ("rows_received = 0", "The file has a header but no data."),
}
ERROR_MESSAGE = map_lookup(
    "error_code", {code: message for code, (_, message) in _FILE_CHECKS.items()}
)
_ERROR_CODE_EXPR = first_matching_label(
    (code, condition) for code, (condition, _) in _FILE_CHECKS.items()
)


@dataclass(frozen=True)
class ValidatedUploads:
    """Validation result: the blocks of all ``files`` with their ``status``, accepted ``rows`` and file ``errors``."""

    files: DataFrame
    rows: DataFrame
    errors: DataFrame


def consume_uploads(
    query_name: str,
    estate: Estate,
    consumer: Consumer,
    store: Store,
    landing_dir: str | None,
    pace: Pace,
) -> None:
    landing = LandingZone(estate, store, landing_dir, [UPLOAD_FOLDER])
    consume(
        query_name,
        landing.stream(pace.files_per_batch).where(_IS_UPLOAD),
        consumer,
        store,
        pace,
        poll=landing.pick_up,
    )


def validate_uploads(
    files: DataFrame, file_runs: AppendOnlyTable, batch_id: int
) -> ValidatedUploads:
    """Deduplicate and validate a batch of uploaded files.

    A duplicate matches the entity and checksum of an earlier file in this batch or ``file_runs``, and is never parsed.
    """
    entity_type_expr = f"coalesce(nullif(regexp_extract(lower(file_name), '{_ENTITY_PREFIX}'), ''), 'unsupported')"
    uploads = extend(
        normalize_to_blocks(files.where(_IS_UPLOAD)), entity_type=entity_type_expr
    )
    arrivals = uploads.selectExpr(
        *_RUN_KEY, "struct(arrived_at, file_name, file_id) AS arrival"
    )
    new_files = file_runs.unseen(arrivals, _RUN_KEY, "arrival", batch_id)
    new_files = broadcast_if_small(
        materialize(new_files.selectExpr("arrival.file_id", "true AS is_original"))
    )
    parsed_blocks = materialize(_opened(uploads.join(new_files, "file_id", "left")))

    readable_blocks = extend(parsed_blocks, is_malformed="true").where(
        f"{_ERROR_CODE_EXPR} = 'MALFORMED_ROW'"
    )
    readable_blocks = readable_blocks.selectExpr(
        *_LOAD_ORDER,
        *_RUN_KEY,
        "file_run_id",
        "header",
        "first_row",
        "end_row",
        "lines",
    )
    records = explode_and_repartition(
        readable_blocks, "file_id", "lines", "line", "first_row"
    )
    records = materialize(
        extend(
            records, cells=split_csv_cells("line.text"), row_number="line.number"
        ).drop("line")
    )
    malformed_rows = records.where("size(cells) <> size(header)")
    malformed_files = broadcast_if_small(
        materialize(
            malformed_rows.selectExpr("file_id", "true AS is_malformed").distinct()
        )
    )

    validated_blocks = extend(
        parsed_blocks.join(malformed_files, "file_id", "left"),
        error_code=f"IF(is_original, {_ERROR_CODE_EXPR}, NULL)",
    )
    is_published = "is_original AND error_code IS NULL"
    file_statuses = validated_blocks.selectExpr(
        "file_id",
        "arrived_at",
        "file_name",
        *_RUN_KEY,
        "file_run_id",
        f"CASE WHEN {is_published} THEN 'published' WHEN is_original THEN 'rejected' ELSE 'duplicate' END AS status",
        "error_code",
        "rows_received",
        f"IF({is_published}, rows_received, 0) AS rows_published",
        "block",
        "content",
    )
    valid_rows = records.where("nth < end_row").join(
        malformed_files, "file_id", "left_anti"
    )
    errors = _build_file_errors(validated_blocks.where("block = 0"), malformed_rows)
    return ValidatedUploads(
        file_statuses, extend(valid_rows, row_number=f"nth + {_FIRST_DATA_ROW}"), errors
    )


def _opened(blocks: DataFrame) -> DataFrame:
    """Parse each block into ``header`` and data ``lines``. Lines in [``first_row``, ``end_row``) are non-blank."""
    line_number = f"nth + coalesce(part.records_before, 0) + {_FIRST_DATA_ROW}"
    numbered_lines = f"transform(records, (text, nth) -> struct({line_number} AS number, text AS text))"
    parsed = with_expensive_columns(
        parse_csv_blocks(blocks, "is_original"),
        header=f"coalesce({split_csv_cells('header_record')}, array())",
        filled=f"filter({numbered_lines}, line -> {has_data('line.text')})",
        blank=f"filter({numbered_lines}, line -> NOT {has_data('line.text')})",
    )
    return extend(
        parsed,
        file_run_id=_RUN_ID,
        load_order=rank_of("entity_type", list(ENTITIES)),
        is_text="records IS NOT NULL",
        missing_columns=f"array_except({_EXPECTED_COLUMNS}, header)",
        unexpected_columns=f"filter(header, name -> NOT array_contains({_EXPECTED_COLUMNS}, name))",
        rows_received="coalesce(IF(records IS NULL, NULL, part.rows), array_size(filled), 0L)",
        first_row="coalesce(part.rows_before, 0)",
        end_row="coalesce(part.rows_before, 0) + array_size(filled)",
        lines="concat(filled, blank)",
    ).drop("part", "header_record", "records", "filled", "blank")


def _build_file_errors(
    validated_files: DataFrame, malformed_rows: DataFrame
) -> DataFrame:
    """Return one error per malformed row, or a single error for a header-level or file-level failure."""
    file_level_errors = validated_files.where(
        "error_code NOT IN ('MALFORMED_ROW', 'INVALID_HEADERS')"
    )
    errors = union_by_name(
        file_level_errors.drop("missing_columns", "unexpected_columns"),
        extend(
            validated_files.where("error_code = 'INVALID_HEADERS'"),
            row_number="1",
            cells="header",
        ),
        extend(malformed_rows, error_code="'MALFORMED_ROW'"),
    )
    return errors.selectExpr(
        "file_id",
        "file_name",
        "entity_type",
        "row_number",
        "error_code",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("missing_columns", "unexpected_columns")
        ),
        f"{ERROR_MESSAGE} AS error_message",
        "cells",
    )


def build_row_messages(validated: ValidatedUploads) -> DataFrame:
    """Build one message per accepted row. ``position`` is the load order: by arrival, then parents before children."""
    return validated.rows.selectExpr(
        "concat(sha256, ':', row_number) AS message_id",
        "file_run_id",
        "file_name",
        "entity_type",
        "row_number",
        "arrived_at AS received_at",
        f"transform_values({cells_to_map('header', 'cells')}, (name, cell) -> {trim_whitespace('cell')}) AS data",
        f"struct({', '.join(_LOAD_ORDER)}, row_number) AS position",
    )


def decode_rows(messages: DataFrame) -> DataFrame:
    """Deserialize the row messages in the ``value`` column for the inventory merge, keeping their ``position``."""
    parsed = with_expensive_columns(
        messages, message=parse_value_expr(SCHEMAS["inventory_messages"])
    )
    return parsed.selectExpr("message.*", "position").drop("msg_offset")


def subscribe_to_rows(spark: SparkSession, topic_log: str) -> DataFrame:
    """Stream the row messages that upload ingestion has published to its topic log."""
    position_schema = "struct<arrived_at timestamp, load_order int, file_name string, file_id bigint, row_number int>"
    return decode_rows(
        stream_topic_log(spark, topic_log, [INVENTORY_ROW_TOPIC], position_schema)
    )


class UploadIntake:
    """Validates uploads, records their outcomes and publishes accepted rows. Source files stay in the landing zone."""

    def __init__(self, store: Store):
        self.file_runs = store.log("file_runs")
        self.archive = store.log("upload_archive")
        self.rejected = store.log("rejected_uploads")
        self.errors = store.log("upload_errors")
        self.reports = store.log("upload_error_reports", file_format="json")
        self.topics = store.log("topics", partition_by=["topic"])

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        validated = self.judge(files, batch_id)
        run_concurrently(
            files.sparkSession,
            lambda: self.record(validated, batch_id),
            lambda: self.publish(validated, batch_id),
        )

    def judge(self, files: DataFrame, batch_id: int) -> ValidatedUploads:
        return validate_uploads(files, self.file_runs, batch_id)

    def record(self, validated: ValidatedUploads, batch_id: int) -> None:
        files = validated.files
        runs = files.where("block = 0").drop("block", "content")
        runs = runs.withColumn(
            "completed_at", runs.selectExpr("max(arrived_at)").scalar()
        )
        file_columns = ["file_id", "file_name", "entity_type"]
        error_struct = (
            f"struct({', '.join(validated.errors.drop(*file_columns).columns)})"
        )
        page_expr = f"coalesce(row_number, 0) DIV {_ROWS_PER_REPORT} AS page"
        reports = aggregate(
            validated.errors,
            [*file_columns, page_expr],
            f"sort_array(collect_list({error_struct})) AS errors",
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.file_runs.append(
                runs.where("status <> 'duplicate'"), batch_id
            ),
            lambda: self.archive.append(files.where("status <> 'rejected'"), batch_id),
            lambda: self.rejected.append(files.where("status = 'rejected'"), batch_id),
            lambda: self.errors.append(validated.errors.drop("entity_type"), batch_id),
            lambda: self.reports.append(reports, batch_id),
        )

    def publish(self, validated: ValidatedUploads, batch_id: int) -> None:
        fields = "message_id, file_run_id, file_name, entity_type, row_number, received_at, false AS is_simulated, data"
        value_expr = to_compact_json(
            f"struct('{SCHEMA_VERSION}' AS schema_version, {fields})"
        )
        range_partitioned = replace(
            validated,
            rows=validated.rows.repartitionByRange(*_LOAD_ORDER, "row_number"),
        )
        messages = build_row_messages(range_partitioned).selectExpr(
            f"'{INVENTORY_ROW_TOPIC}' AS topic",
            "file_run_id AS key",
            f"{value_expr} AS value",
            "position",
        )
        self.topics.append(messages.sortWithinPartitions("topic", "position"), batch_id)


def _run_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    landing_dir: str | None,
    pace: Pace,
) -> UploadIntake:
    store = Store(spark, store_dir)
    intake = UploadIntake(store)
    consume_uploads(
        "uploads", Estate(spark, data_dir), intake, store, landing_dir, pace
    )
    return intake


def inventory_file_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest inventory CSV uploads and return each file's status: published, rejected or duplicate."""
    intake = _run_intake(spark, data_dir, store_dir, landing_dir, pace)
    return (
        union_by_name(intake.archive.read(), intake.rejected.read())
        .where("block = 0")
        .selectExpr(
            "file_id", "entity_type", "sha256", "status", "error_code", "rows_published"
        )
    )


def inventory_row_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest uploads and return the published row messages, with cells in the entity's column order."""
    published = _run_intake(spark, data_dir, store_dir, landing_dir, pace).topics.read()
    return decode_rows(published).selectExpr(
        "message_id",
        "position.file_id",
        "entity_type",
        "row_number",
        f"transform({_EXPECTED_COLUMNS}, name -> data[name]) AS cells",
    )


def inventory_file_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest uploads and return the validation errors of each rejected file, with row numbers and column names."""
    return (
        _run_intake(spark, data_dir, store_dir, landing_dir, pace)
        .errors.read()
        .drop("cells")
    )
