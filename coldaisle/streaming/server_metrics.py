"""Server telemetry ingestion: rich metric messages, collector envelopes, and the latest sample per server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import first_matching_label
from coldaisle.operators.relational import (
    broadcast_if_small,
    extend,
    with_expensive_columns,
)
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.samples import SAMPLE_KEY, newest_per_server, readings
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.schemas import SERVER_MEASURES
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.payloads import (
    IS_VALID,
    Field,
    Quarantine,
    parse_samples,
    reject_unknown_assets,
)
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

IS_SERVER_TOPIC = "topic = 'server.metrics'"

PROVENANCE_COLUMNS = ("event_id", "source", "is_simulated")


def get_measure_constraint(name: str) -> str | None:
    """Return a server measure's valid range as a SQL predicate suffix, or None if it is unconstrained."""
    if name.endswith("_percent"):
        return "BETWEEN 0 AND 100"
    return {"pue": ">= 1", "temperature_celsius": None, "available": None}.get(
        name, ">= 0"
    )


def _collected(name: str, default: str | None = None) -> Field:
    return Field(
        name,
        "number",
        required=True,
        default=default,
        limit=get_measure_constraint(name),
    )


COLLECTOR_FIELDS = (
    _collected("cpu_utilization_percent"),
    _collected("memory_utilization_percent"),
    _collected("disk_utilization_percent"),
    _collected("temperature_celsius"),
    _collected("network_latency_ms", default="0"),
    _collected("packet_loss_percent", default="0"),
    _collected("bandwidth_utilization_percent", default="0"),
    Field("available", "flag", default="true"),
)

# Defaults for measures that collectors never send. Those not listed here default to 0.
UNCOLLECTED_DEFAULTS = {"pue": 1, "uptime_percent": 100}

DASHBOARD_MEASURES = (
    "storage_free_bytes",
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_read_iops",
    "disk_write_iops",
    "disk_latency_ms",
    "bandwidth_utilization_percent",
    "network_latency_ms",
    "packet_loss_percent",
    "temperature_celsius",
    "humidity_percent",
    "airflow_cfm",
    "pue",
    "power_consumption_watts",
    "uptime_percent",
    "error_rate_per_minute",
)


def _rich_reject_reason_expr() -> str:
    reject_rules = [
        (f"{name} is unreadable", f"{name} IS NULL")
        for name in ("event_id", "observed_at")
    ]
    reject_rules += [
        (f"{name} is missing", f"metrics.{name} IS NULL") for name in SERVER_MEASURES
    ]
    reject_rules += [
        (f"{name} is out of range", f"NOT (metrics.{name} {constraint})")
        for name in SERVER_MEASURES
        if (constraint := get_measure_constraint(name))
    ]
    return first_matching_label(reject_rules)


def validate_rich_messages(messages_df: DataFrame, servers_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` from the first failed check: unknown server, missing field, then out-of-range value."""
    return reject_unknown_assets(
        with_expensive_columns(messages_df, reject_reason=_rich_reject_reason_expr()),
        servers_df,
        "server_key",
    )


def get_rejected_rich_messages(
    messages_df: DataFrame, servers_df: DataFrame
) -> DataFrame:
    """Return the messages that ``validate_rich_messages`` rejects, with their reject reasons.

    The unknown server keys stay small enough to broadcast long after the full inventory is too large, so joining
    on them avoids shuffling the valid messages.
    """
    unknown_keys_df = materialize(
        messages_df.select("server_key")
        .distinct()
        .join(servers_df, "server_key", "left_anti")
    )
    unknown_flags_df = broadcast_if_small(
        extend(unknown_keys_df, is_unknown="true"), "octet_length(server_key)"
    )
    is_rejected = (
        f"is_unknown OR server_key IS NULL OR {_rich_reject_reason_expr()} IS NOT NULL"
    )
    rejected_df = (
        messages_df.join(unknown_flags_df, "server_key", "left")
        .where(is_rejected)
        .drop("is_unknown")
    )
    return validate_rich_messages(rejected_df, servers_df)


def extract_rich_samples(validated_df: DataFrame) -> DataFrame:
    return readings(validated_df.where(IS_VALID), *PROVENANCE_COLUMNS, *SERVER_MEASURES)


def validate_collector_events(events_df: DataFrame, servers_df: DataFrame) -> DataFrame:
    return parse_samples(
        events_df.where(IS_SERVER_TOPIC), COLLECTOR_FIELDS, servers_df, "server_key"
    )


def extract_collector_readings(validated_df: DataFrame) -> DataFrame:
    field_names = (field.name for field in COLLECTOR_FIELDS)
    return validated_df.where(IS_VALID).selectExpr(
        *SAMPLE_KEY, "msg_offset", *PROVENANCE_COLUMNS, *field_names
    )


def fill_uncollected_measures(readings_df: DataFrame) -> DataFrame:
    """Conform collector readings to the full sample schema, filling missing measures with defaults."""
    measure_exprs = (
        (
            name
            if name in readings_df.columns
            else f"CAST({UNCOLLECTED_DEFAULTS.get(name, 0)} AS {data_type}) AS {name}"
        )
        for name, data_type in SERVER_MEASURES.items()
    )
    return readings_df.selectExpr(
        *SAMPLE_KEY, "msg_offset", *PROVENANCE_COLUMNS, *measure_exprs
    )


class ServerMetricConsumer:
    """Stores the first valid rich metric message per server and timestamp, flattened and partitioned by date."""

    def __init__(self, store: Store, estate: Estate):
        self.estate = estate
        self.telemetry = store.daily_log("server_telemetry", sort_by=["server_key"])
        self.quarantine = Quarantine(store, *SAMPLE_KEY, *PROVENANCE_COLUMNS, "metrics")

    def __call__(self, messages_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_rich_messages(
            messages_df, self.estate.reopened().servers
        )
        run_concurrently(
            messages_df.sparkSession,
            lambda: self.telemetry.append_unseen(
                extract_rich_samples(validated_df), SAMPLE_KEY, "msg_offset", batch_id
            ),
            lambda: self.quarantine(validated_df, batch_id),
        )


class CollectorConsumer:
    """Stores collector envelopes as server samples, deduplicated in two steps.

    The first step keeps the first event per event ID and timestamp, and the second per server and timestamp. An
    event dropped by the second step must still suppress its own resends, so the keys that pass the first step are
    tracked in a separate table.
    """

    def __init__(self, store: Store, estate: Estate):
        self.estate = estate
        self.telemetry = store.daily_log("server_telemetry", sort_by=["server_key"])
        self.seen = store.daily_log("seen_server_events")
        self.quarantine = Quarantine(store)

    def __call__(self, events_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_collector_events(events_df, self.estate.reopened().servers)
        )
        event_key = ["observed_at", "event_id"]
        new_events_df = self.seen.unseen(
            extract_collector_readings(validated_df), event_key, "msg_offset", batch_id
        )
        samples_df = fill_uncollected_measures(
            self.telemetry.unseen(new_events_df, SAMPLE_KEY, "msg_offset", batch_id)
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: self.seen.append(new_events_df.selectExpr(*event_key), batch_id),
            lambda: self.telemetry.append(samples_df, batch_id),
            lambda: self.quarantine(validated_df, batch_id),
        )


def server_metric_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Validate, flatten, deduplicate and store the stream of rich server metric messages."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    consumer = ServerMetricConsumer(store, estate)
    consume(
        "server_metrics",
        estate.stream("server_metrics", pace.files_per_batch),
        consumer,
        store,
        pace,
    )
    return consumer.telemetry.read().selectExpr(
        *SAMPLE_KEY,
        "observed_date",
        *PROVENANCE_COLUMNS,
        "cpu_utilization_percent",
        "memory_utilization_percent",
        "disk_utilization_percent",
        "storage_free_bytes",
        "temperature_celsius",
        "pue",
        "available",
    )


def collector_metric_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Store collector envelopes as server samples, with defaults for the measures that collectors do not send."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    consumer = CollectorConsumer(store, estate)
    consume(
        "collector_metrics",
        estate.stream("topic_events", pace.files_per_batch).where(IS_SERVER_TOPIC),
        consumer,
        store,
        pace,
    )
    return consumer.telemetry.read().selectExpr(
        *SAMPLE_KEY,
        "event_id",
        "source",
        *(field.name for field in COLLECTOR_FIELDS),
        *UNCOLLECTED_DEFAULTS,
        "power_consumption_watts",
    )


def latest_server_metrics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    scope: Scope = UNRESTRICTED_SCOPE,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest full sample per server from the telemetry stream and return those of racked servers."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    latest_table = store.keyed("newest_samples", ["server_key"])
    messages_df = estate.stream("server_metrics", pace.files_per_batch).dropna(
        subset=[*SAMPLE_KEY, "event_id"]
    )
    readings_df = readings(messages_df, "event_id", *SERVER_MEASURES)
    consume(
        "newest_samples",
        readings_df,
        lambda batch_df, batch_id: latest_table.fold(
            batch_df, newest_per_server, batch_id
        ),
        store,
        pace,
    )
    return (
        latest_table.read()
        .join(
            scope.narrow(
                get_racked_servers(estate), "site_key", "rack_key", "server_key"
            ),
            "server_key",
        )
        .selectExpr(
            "server_key", "site_key", "observed_at", "event_id", *DASHBOARD_MEASURES
        )
    )
