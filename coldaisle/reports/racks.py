"""Rack capacity and server health reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.numbers import classify_severity, percent
from coldaisle.operators.relational import (
    aggregate,
    union_by_name,
    sum_exprs,
    with_child_counts,
)
from coldaisle.plans.compute import (
    rack_view,
    compute_server_totals,
    with_latest_readings,
)
from coldaisle.plans.network import is_switch_with_role
from coldaisle.plans.placement import hosts, join_rack_location, racks
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.plans.workloads import nodes, pods
from coldaisle.sources.estate import Estate

# Rack space utilization thresholds, in percent.
SPACE_WARNING_PCT = 75
SPACE_CRITICAL_PCT = 90

_IS_CRITICAL = "(status = 'failed' OR health_status = 'critical')"
_IS_IMPAIRED = "(status = 'maintenance' OR health_status IN ('warning', 'degraded'))"


def rack_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return each rack's free space, power utilization, server and VM counts, and open alerts."""
    return scope.narrow(
        rack_view(load_estate_with_stores(spark, data_dir, from_stores)),
        "site_key",
        "rack_key",
    ).selectExpr(
        "rack_id",
        "site_key",
        "room_key",
        "row_key",
        "rack_key",
        "health_status",
        "free_units",
        "space_pct",
        "power_pct",
        f"{classify_severity('space_pct', SPACE_WARNING_PCT, SPACE_CRITICAL_PCT)} AS space_band",
        "server_count",
        "vm_count",
        "open_alerts",
    )


def rack_health_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Summarize each rack's access switches, server health, and hosted VMs, Kubernetes nodes and pods.

    Status and health can disagree, so a server may count as both warning and down, or as none of up, warning and down.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    nodes_with_pod_counts = with_child_counts(
        nodes(estate, "server_key", "vm_key").selectExpr(
            "node_uid", "server_key", "vm_key", "1 AS k8s_nodes"
        ),
        pods(estate, "node_uid"),
        "node_uid",
        "count(*) AS pods",
    )
    vms = with_child_counts(
        estate.virtual_machines,
        nodes_with_pod_counts,
        "vm_key",
        *sum_exprs("k8s_nodes", "pods"),
    )
    hypervisor_totals = aggregate(
        vms, ["hypervisor_key"], "count(*) AS vms", *sum_exprs("k8s_nodes", "pods")
    )
    server_workloads = union_by_name(
        hypervisor_totals.join(hosts(estate), "hypervisor_key"), nodes_with_pod_counts
    )
    rack_devices = union_by_name(
        with_child_counts(
            estate.servers,
            server_workloads,
            "server_key",
            *sum_exprs("vms", "k8s_nodes", "pods"),
        ),
        estate.network_devices.where(is_switch_with_role("access")).selectExpr(
            "rack_id", "device_key"
        ),
    )
    return with_child_counts(
        scope.narrow(racks(estate, "rack_key"), "site_key", "rack_key"),
        rack_devices,
        "rack_id",
        "count(device_key) AS access_switches",
        "count(server_key) AS servers",
        "count_if(status = 'active' AND health_status = 'healthy') AS up_servers",
        f"count_if({_IS_IMPAIRED}) AS warning_servers",
        f"count_if({_IS_CRITICAL}) AS down_servers",
        *sum_exprs("vms", "k8s_nodes", "pods"),
    ).selectExpr(
        "rack_id",
        "site_key",
        "rack_key",
        "access_switches",
        "servers",
        "up_servers",
        "warning_servers",
        "down_servers",
        f"{percent('up_servers', 'servers', 'decimal(4,1)')} AS healthy_pct",
        "vms",
        "k8s_nodes",
        "pods",
    )


def rack_server_state(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Classify each connected server as down, warning or up, and return the worst state and alarm counts per rack."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    state_expr = f"CASE WHEN {_IS_CRITICAL} OR NOT available THEN 'down' WHEN {_IS_IMPAIRED} THEN 'warning' ELSE 'up' END"
    servers = with_latest_readings(
        estate, _get_connected_servers(estate, scope), "available"
    )
    return aggregate(
        servers.selectExpr("*", f"{state_expr} AS state"),
        ["rack_id", "site_key"],
        "count(*) AS servers",
        f"count_if({_IS_CRITICAL}) AS critical_servers",
        *(
            f"count_if(state = '{state}') AS {state}_servers"
            for state in ("down", "warning", "up")
        ),
        "CASE WHEN any(state = 'down') THEN 'down' WHEN any(state = 'warning') THEN 'warning' ELSE 'up' END"
        " AS rack_state",
        *sum_exprs("open_alerts"),
    )


def site_alarm_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Count each site's connected servers (total, critical, and impaired but not critical) and their open alerts."""
    return aggregate(
        _get_connected_servers(
            load_estate_with_stores(spark, data_dir, from_stores), scope
        ),
        ["site_key"],
        "count(*) AS servers",
        f"count_if({_IS_CRITICAL}) AS critical_servers",
        f"count_if({_IS_IMPAIRED} AND NOT {_IS_CRITICAL}) AS warning_servers",
        *sum_exprs("open_alerts"),
    )


def _get_connected_servers(estate: Estate, scope: Scope) -> DataFrame:
    """Return the racked servers that are connected to a switch, with status and health lowercased."""
    connected_servers = compute_server_totals(estate).where(
        "size(array_compact(nics.switch_key)) > 0"
    )
    servers = connected_servers.selectExpr(
        "server_key",
        "rack_id",
        "lower(status) AS status",
        "lower(health_status) AS health_status",
        "open_alerts",
    )
    return scope.narrow(join_rack_location(estate, servers), "site_key", "rack_key")
