"""Virtual machine telemetry ingestion and the VM state derived from it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal
from coldaisle.operators.dedupe import first_per_key, last_per_key
from coldaisle.operators.relational import extend
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.payloads import IS_VALID, Field, Quarantine, parse_samples
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

IS_VM_TOPIC = "topic = 'vm.metrics'"

# Readings must fit the VM table's decimal columns, so they must stay below 1000 after rounding to two decimals.
_MAX_DECIMAL_VALUE = literal(math.nextafter(999.995, 0))
_DECIMAL_RANGE_CONSTRAINT = f"BETWEEN -{_MAX_DECIMAL_VALUE} AND {_MAX_DECIMAL_VALUE}"

VM_FIELDS = (
    Field(
        "cpu_utilization_percent",
        "number",
        required=True,
        limit=_DECIMAL_RANGE_CONSTRAINT,
    ),
    Field(
        "memory_utilization_percent",
        "number",
        required=True,
        limit=_DECIMAL_RANGE_CONSTRAINT,
    ),
    Field(
        "storage_utilization_percent",
        "number",
        required=True,
        limit=_DECIMAL_RANGE_CONSTRAINT,
    ),
    Field("uptime_percent", "number", default="99.99", limit=_DECIMAL_RANGE_CONSTRAINT),
    Field("available", "flag", default="true"),
)

_SAMPLE_KEY = ["event_id", "observed_at"]
_SAMPLE_COLUMNS = (
    *_SAMPLE_KEY,
    "vm_key",
    "source",
    *(field.name for field in VM_FIELDS),
)

_STATE_FROM_SAMPLE = {
    **{
        f"{resource}_utilization_pct": f"CAST(new.{resource}_utilization_percent AS decimal(5,2))"
        for resource in ("cpu", "memory", "storage")
    },
    "uptime_pct": "CAST(new.uptime_percent AS decimal(6,3))",
    "status": "IF(new.available, 'running', 'stopped')",
    "health_status": "IF(new.available, 'healthy', 'critical')",
    "last_seen_at": "new.observed_at",
    "updated": "true",
}


def _validate_vm_events(events_df: DataFrame, vms_df: DataFrame) -> DataFrame:
    return parse_samples(events_df.where(IS_VM_TOPIC), VM_FIELDS, vms_df, "vm_key")


def _select_valid_samples(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(IS_VALID).selectExpr(*_SAMPLE_COLUMNS, "msg_offset")


def extract_vm_samples(events_df: DataFrame, vms_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated samples that ``VmMetricConsumer`` would store, computed as a batch query."""
    return first_per_key(
        _select_valid_samples(_validate_vm_events(events_df, vms_df)),
        _SAMPLE_KEY,
        "msg_offset",
    )


class VmMetricConsumer:
    """Stores the first valid event per message ID and timestamp as a sample, for known VMs only."""

    def __init__(self, store: Store, estate: Estate):
        self.estate = estate
        self.telemetry = store.daily_log("vm_telemetry", sort_by=["vm_key"])
        self.quarantine = Quarantine(store)

    def __call__(self, events_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            _validate_vm_events(events_df, self.estate.reopened().virtual_machines)
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: self.telemetry.append_unseen(
                _select_valid_samples(validated_df), _SAMPLE_KEY, "msg_offset", batch_id
            ),
            lambda: self.quarantine(validated_df, batch_id),
        )


class VmStateTracker:
    """Stores samples and upserts the latest per VM, which sets its state unless the inventory record is newer."""

    def __init__(self, store: Store, estate: Estate):
        self.estate = estate
        self.store_samples = VmMetricConsumer(store, estate)
        self.newest = store.keyed("virtual_machines", ["vm_key"])

    def __call__(self, events_df: DataFrame, batch_id: int) -> None:
        self.store_samples(events_df, batch_id)
        self.newest.fold(
            self.store_samples.telemetry.added_by(batch_id),
            _get_latest_per_vm,
            batch_id,
        )

    def machines(self) -> DataFrame:
        """Return all columns of the current VM inventory, with state updated from each VM's latest sample."""
        inventory_df = extend(self.estate.reopened().virtual_machines, updated="false")
        joined_df = inventory_df.join(
            self.newest.read().selectExpr("vm_key", "struct(*) AS new"),
            "vm_key",
            "left",
        )
        should_update = "new.observed_at >= last_seen_at"
        state_exprs = {
            name: f"IF({should_update}, {expr}, {name})"
            for name, expr in _STATE_FROM_SAMPLE.items()
        }
        return extend(joined_df, **state_exprs).drop("new")


def _get_latest_per_vm(samples: DataFrame) -> DataFrame:
    return last_per_key(samples, ["vm_key"], "observed_at", "msg_offset")


def vm_metric_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and store VM samples from the event stream, rejecting unknown VMs."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    consumer = VmMetricConsumer(store, estate)
    consume(
        "vm_metrics",
        estate.stream("topic_events", pace.files_per_batch).where(IS_VM_TOPIC),
        consumer,
        store,
        pace,
    )
    return consumer.telemetry.read().selectExpr(*_SAMPLE_COLUMNS)


def vm_state_tracking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Update each VM's utilization, power state and health from its latest sample."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    tracker = VmStateTracker(store, estate)
    consume(
        "vm_state",
        estate.stream("topic_events", pace.files_per_batch).where(IS_VM_TOPIC),
        tracker,
        store,
        pace,
    )
    return tracker.machines().selectExpr("vm_key", *_STATE_FROM_SAMPLE)
