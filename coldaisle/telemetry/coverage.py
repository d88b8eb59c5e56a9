"""Telemetry coverage, freshness and gap detection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal, is_in
from coldaisle.functions.times import to_micros
from coldaisle.operators.relational import (
    aggregate,
    aggregate_with_total,
    coalesce_zero_exprs,
    union_by_name,
    sum_exprs,
    with_child_counts,
)
from coldaisle.plans.compute import with_latest_readings
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.samples import deduplicate_events
from coldaisle.plans.scope import (
    UNRESTRICTED_SCOPE,
    LAST_FOUR_DAYS,
    LAST_SIX_HOURS,
    Scope,
    TimeRange,
    to_utc,
)
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate
from coldaisle.streaming.server_metrics import IS_SERVER_TOPIC
from coldaisle.streaming.vm_metrics import extract_vm_samples

COLLECTOR_SUFFIX = "-node-exporter"
FRESHNESS_THRESHOLD = timedelta(minutes=20)
SLOT_WIDTH = timedelta(minutes=5)
COVERAGE_READINGS = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_utilization_percent",
    "network_latency_ms",
    "packet_loss_percent",
    "temperature_celsius",
    "power_consumption_watts",
    "uptime_percent",
    "available",
)


def telemetry_coverage(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange = LAST_SIX_HOURS,
    watch_list: Sequence[str] | None = None,
    with_readings: bool = False,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return collector and VM reporting status per racked server, optionally filtered to ``watch_list``.

    ``with_readings`` adds the timestamp and main measures of each server's latest sample.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    coverage_df = build_coverage_view(estate, scope, period, watch_list)
    return (
        with_latest_readings(estate, coverage_df, *COVERAGE_READINGS)
        if with_readings
        else coverage_df
    )


def build_coverage_view(
    estate: Estate,
    scope: Scope,
    period: TimeRange,
    watch_list: Sequence[str] | None = None,
) -> DataFrame:
    collector_filter = f"{IS_SERVER_TOPIC} AND endswith(source_system, '{COLLECTOR_SUFFIX}') AND {period.holds('received_at')}"
    collector_stats_df = aggregate(
        deduplicate_events(
            estate.topic_events, "asset_id", "received_at", where=collector_filter
        ),
        ["asset_id AS server_key"],
        "count(*) AS collector_events",
        "max(received_at) AS last_received_at",
    )
    vm_samples_df = extract_vm_samples(
        period.narrow(estate.topic_events), estate.virtual_machines
    )
    vms_df = estate.virtual_machines.join(
        vm_samples_df.selectExpr("vm_key", "true AS heard").distinct(), "vm_key", "left"
    )
    servers_df = scope.narrow(
        get_racked_servers(estate, "hypervisor_key"),
        "site_key",
        "rack_key",
        "server_key",
    )
    if watch_list is not None:
        servers_df = servers_df.where(is_in("server_key", watch_list))
    return (
        with_child_counts(
            servers_df,
            vms_df,
            "hypervisor_key",
            "count(*) AS vm_count",
            "count(heard) AS vms_reporting",
        )
        .join(collector_stats_df, "server_key", "left")
        .selectExpr(
            "server_key",
            "site_key",
            *coalesce_zero_exprs("collector_events"),
            "last_received_at",
            f"(last_received_at >= {literal(period.end - FRESHNESS_THRESHOLD)}) IS TRUE AS is_fresh",
            "vm_count",
            "vms_reporting",
        )
    )


def telemetry_kpis(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange = LAST_SIX_HOURS,
    watch_list: Sequence[str] | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Count servers, servers with fresh telemetry, collector events, VMs and reporting VMs, per site and in total."""
    return aggregate_with_total(
        telemetry_coverage(
            spark, data_dir, scope, period, watch_list, from_stores=from_stores
        ),
        "site_key",
        "count(server_key) AS servers",
        "count_if(is_fresh) AS fresh_servers",
        *sum_exprs("collector_events", "vm_count", "vms_reporting"),
    )


def sample_gaps(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_FOUR_DAYS,
    slot_width: timedelta = SLOT_WIDTH,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Find runs of consecutive time slots in which an active server sent no telemetry.

    The full server-by-slot grid is never generated. Gaps are derived from the differences between a server's
    populated slots, which never outnumber the grid's. A sentinel slot just past the end closes any trailing gap.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    start_micros = f"unix_micros({literal(period.start)})"
    width_micros = to_micros(slot_width)
    num_slots = math.ceil((to_utc(period.end) - to_utc(period.start)) / slot_width)
    active_servers_df = estate.servers.where("status = 'active'").selectExpr(
        "server_key"
    )
    populated_slots_df = (
        period.narrow(estate.server_metrics)
        .where(f"observed_at < {literal(period.end)}")
        .selectExpr(
            "server_key",
            f"(unix_micros(observed_at) - {start_micros}) div {width_micros} AS slot",
        )
        .distinct()
    )
    slots_df = union_by_name(
        populated_slots_df.join(active_servers_df, "server_key", "left_semi"),
        active_servers_df.selectExpr("server_key", f"{num_slots}L AS slot"),
    )
    return (
        slots_df.selectExpr(
            "*",
            "1 + lag(slot, 1, -1) OVER (PARTITION BY server_key ORDER BY slot) AS first_empty",
        )
        .where("first_empty < slot")
        .selectExpr(
            "server_key",
            f"timestamp_micros({start_micros} + first_empty * {width_micros}) AS gap_start",
            f"timestamp_micros({start_micros} + slot * {width_micros}) AS gap_end",
            "CAST(slot - first_empty AS int) AS empty_slots",
        )
    )
