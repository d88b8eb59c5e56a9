"""Date-partitioned storage and retention for server telemetry."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal
from coldaisle.functions.times import utc_date
from coldaisle.operators.dedupe import last_per_key
from coldaisle.operators.relational import (
    aggregate,
    extend,
    union_by_name,
    with_child_counts,
)
from coldaisle.plans.samples import SAMPLE_KEY
from coldaisle.plans.scope import DEFAULT_AS_OF, to_utc
from coldaisle.sinks.tables import DatePartitionedTable, Store
from coldaisle.sources.estate import Estate

RETENTION_DAYS = 30

_COUNT_AGGREGATES = (
    "count(*) AS samples_before",
    "count(DISTINCT server_key) AS servers_before",
)


def apply_retention(
    table: DatePartitionedTable, as_of: datetime, days: int = RETENTION_DAYS
) -> list[str]:
    """Expire partitions that ended at least ``days`` days before ``as_of`` and return the paths left to clean up."""
    return table.expire(to_utc(as_of - timedelta(days=days)).date())


def telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Append new server samples, expire partitions past retention, and report daily counts before and after.

    Counts are retained after their partitions expire. A run deletes only the expired partitions that it wrote itself.
    Those from earlier runs are dropped from the table and listed in ``reclaimable_folders`` for storage-level cleanup.
    """
    store = Store(spark, store_dir)
    metrics = Estate(spark, data_dir).server_metrics
    table = store.daily_log("server_samples", sort_by=["server_key"])
    count_snapshots = store.snapshots("day_counts")
    is_expired = f"{utc_date('observed_at')} < {literal(table.kept_from() or date.min)}"
    table.append_unseen(
        metrics.where(f"NOT {is_expired}"), SAMPLE_KEY, "msg_offset", table.next_batch()
    )
    expired_keys = extend(
        metrics.where(is_expired).select(*SAMPLE_KEY).distinct(),
        observed_date=utc_date("observed_at"),
    )
    daily_counts = aggregate(
        union_by_name(table.read().select(*expired_keys.columns), expired_keys),
        ["observed_date"],
        *_COUNT_AGGREGATES,
    )
    if (previous_counts := count_snapshots.before(None)) is not None:
        daily_counts = last_per_key(
            union_by_name(previous_counts, daily_counts),
            ["observed_date"],
            "samples_before",
            "servers_before",
        )
    counts_before = count_snapshots.save(daily_counts)
    reclaimable_paths = pa.table(
        {"path": pa.array(apply_retention(table, as_of, days), pa.string())}
    )
    store.snapshots("reclaimable_folders").save(
        spark.createDataFrame(reclaimable_paths)
    )
    flagged_counts = counts_before.selectExpr(
        "*", f"observed_date < {literal(table.kept_from())} AS expired"
    )
    return with_child_counts(
        flagged_counts, table.read(), "observed_date", "count(*) AS samples_after"
    )
