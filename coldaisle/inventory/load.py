"""Load CSV uploads directly into the inventory, without an intermediate topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.ingest.uploads import (
    ERROR_MESSAGE,
    UploadIntake,
    consume_uploads,
    build_row_messages,
)
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    extend,
    coalesce_zero_exprs,
    union_by_name,
)
from coldaisle.session import run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.streaming.runner import CATCH_UP, Pace


def load_uploads(
    estate: Estate, store: Store, landing_dir: str | None = None, pace: Pace = CATCH_UP
) -> InventoryMerge:
    """Load every upload that this store has not yet processed. An interrupted load resumes with the same files."""
    intake = UploadIntake(store)
    merge = InventoryMerge(store, estate)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        validated = intake.judge(files, batch_id)
        # Duplicates of earlier files publish no messages, so a message id repeats only if a file id repeats in the batch.
        messages = extend(build_row_messages(validated), is_new="true")
        delivery_counts = aggregate(
            validated.files.where("block = 0"), ["file_id"], "count(*) AS times"
        )
        may_repeat = not delivery_counts.where("times > 1").isEmpty()
        run_concurrently(
            store.spark,
            lambda: intake.record(validated, batch_id),
            lambda: merge(messages, batch_id, may_repeat),
        )

    consume_uploads("csv_load", estate, process_batch, store, landing_dir, pace)
    return merge


def inventory_csv_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load inventory CSV files into the current-state tables and return row counts by outcome for each entity."""
    merge = load_uploads(
        Estate(spark, data_dir), Store(spark, store_dir), landing_dir, pace
    )
    entity_counts = [
        merge.table(entity).selectExpr(
            f"'{entity.name}' AS entity_type",
            "count(*) AS stored",
            "count(created_at) AS inserted",
        )
        for entity in merge.entities
    ]
    return aggregate(
        union_by_name(*entity_counts, merge.run_progress.read()),
        ["entity_type"],
        "coalesce(sum(rows_published), 0) AS rows_published",
        "sum(inserted) AS rows_inserted",
        "coalesce(sum(rows_processed), 0) - sum(inserted) AS rows_updated",
        "coalesce(sum(rows_rejected), 0) AS rows_rejected",
        "sum(stored) AS entity_count",
    )


def file_run_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Load inventory CSV files and return each distinct file's status and any rejection reason, newest first.

    Jobs never read the system clock, so ``completed_at`` is the latest arrival time in the batch that processed the file.
    """
    store = Store(spark, store_dir)
    merge = load_uploads(Estate(spark, data_dir), store, landing_dir, pace)
    merge_progress = merge.run_progress.read().selectExpr(
        "file_run_id", "status AS merge_status", "rows_processed", "rows_rejected"
    )
    first_errors = aggregate(
        merge.rejected_rows.read(),
        ["file_run_id"],
        "min(struct(row_number, error_message)) AS first",
    )
    merge_error_expr = "concat('Rows rejected: ', rows_rejected, '. In row ', first.row_number, ', ', first.error_message, '.')"
    runs = (
        UploadIntake(store)
        .file_runs.read()
        .join(merge_progress, "file_run_id", "left")
        .join(first_errors, "file_run_id", "left")
    )
    summary = runs.selectExpr(
        "file_run_id",
        "file_id",
        "file_name",
        "entity_type",
        "arrived_at AS received_at",
        "completed_at",
        "coalesce(merge_status, status) AS status",
        "error_code",
        "rows_received",
        "rows_published",
        *coalesce_zero_exprs("rows_processed", "rows_rejected"),
        f"coalesce({ERROR_MESSAGE}, {merge_error_expr}) AS error_summary",
    )
    return number_rows(
        summary, [F.desc("received_at"), "file_name", "file_id"], "list_position"
    )
