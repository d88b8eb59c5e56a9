"""Estate-wide KPIs and the alert queue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.numbers import percent
from coldaisle.functions.text import literal, rank_of
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import cross_join_totals, union_by_name, sum_exprs
from coldaisle.plans.compute import (
    ALERT_IS_OPEN,
    SEVERITY_ORDER,
    rack_view,
    server_view,
    site_view,
    vm_view,
)
from coldaisle.plans.placement import racks
from coldaisle.plans.scope import DEFAULT_AS_OF, UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate

RECENT_WINDOW = timedelta(hours=24)


def inventory_summary(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Count the estate's entities by type, including those without a location."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    service_keys_df = estate.applications.selectExpr(
        "explode(service_keys) AS service_key"
    )
    counts_df = cross_join_totals(
        estate.sites.selectExpr(
            "count(*) AS sites", "sum(size(racks.rack_id)) AS racks"
        ),
        estate.servers.selectExpr("count(*) AS servers"),
        estate.network_devices.selectExpr("count(*) AS network_devices"),
        estate.virtual_machines.selectExpr("count(*) AS virtual_machines"),
        estate.k8s_clusters.selectExpr(
            "count(*) AS k8s_clusters",
            "sum(size(nodes.node_uid)) AS k8s_nodes",
            "sum(size(namespaces)) AS k8s_namespaces",
            "sum(size(workloads.workload_uid)) AS k8s_workloads",
            "sum(size(pods.containers)) AS k8s_pods",
            "sum(size(flatten(pods.containers))) AS k8s_containers",
        ),
        estate.applications.selectExpr("count(*) AS applications"),
        service_keys_df.selectExpr("count(DISTINCT service_key) AS business_services"),
        estate.alerts.where(ALERT_IS_OPEN).selectExpr("count(*) AS open_alerts"),
    )
    return counts_df.unpivot([], None, "entity_type", "entity_count")


def operations_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return the estate-wide home page KPIs in one row, scanning each table once."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    health_statuses = ("healthy", "warning", "critical")
    return cross_join_totals(
        estate.sites.selectExpr("count(*) AS sites"),
        racks(estate, "rack_units", "used_rack_units").selectExpr(
            "count(*) AS racks", *sum_exprs("rack_units", "used_rack_units")
        ),
        estate.servers.selectExpr(
            "count(*) AS servers",
            *(
                f"count_if(health_status = '{status}') AS servers_{status}"
                for status in health_statuses
            ),
        ),
        estate.virtual_machines.selectExpr(
            "count(*) AS virtual_machines",
            "count_if(status = 'running') AS vms_running",
        ),
        estate.network_devices.selectExpr(
            "count(*) AS network_devices",
            "count_if(status = 'active') AS devices_active",
        ),
        estate.applications.selectExpr(
            "count(*) AS applications",
            "count_if(status = 'active') AS apps_active",
            "count_if(status = 'maintenance') AS apps_maintenance",
        ),
        estate.alerts.selectExpr(
            f"count_if({ALERT_IS_OPEN}) AS open_alerts",
            *(
                f"count_if({ALERT_IS_OPEN} AND severity = '{severity}') AS {severity}_alerts"
                for severity in SEVERITY_ORDER
            ),
            "count_if(status = 'open' AND severity = 'warning') AS new_warnings",
            "count_if(status = 'open' AND metric_name IS NOT NULL) AS new_metric_alerts",
            f"count_if(entity_type = 'site' AND opened_at > {literal(as_of - RECENT_WINDOW)}) AS recent_site_alerts",
        ),
    ).selectExpr(
        "sites",
        "racks",
        "servers",
        "virtual_machines",
        "applications",
        "network_devices",
        *(f"servers_{status}" for status in health_statuses),
        "vms_running",
        "virtual_machines - vms_running AS vms_not_running",
        "devices_active",
        "network_devices - devices_active AS devices_not_active",
        "apps_active",
        "apps_maintenance",
        "applications - apps_active - apps_maintenance AS apps_other",
        f"CAST({percent('used_rack_units', 'rack_units', 'decimal(18,0)')} AS bigint) AS rack_use_pct",
        f"CAST({percent('servers_healthy', 'servers', 'decimal(18,0)')} AS bigint) AS healthy_pct",
        "open_alerts",
        "critical_alerts",
        "warning_alerts",
        "new_warnings",
        "new_metric_alerts",
        "recent_site_alerts",
    )


def estate_kpis(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return summary counts for one site or all sites in one row. Assets without a location are excluded."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    return cross_join_totals(
        scope.narrow(site_view(estate), "site_key").selectExpr(
            "count(*) AS site_count",
            *sum_exprs(
                "rack_count",
                "server_count",
                "vm_count",
                "open_alerts",
                "unmonitored_assets",
            ),
        ),
        scope.narrow(estate.k8s_clusters, "site_key").selectExpr(
            "sum(size(pods.phase)) AS pod_count"
        ),
        estate.applications.selectExpr(
            f"count_if(exists(hosting.site_key, site_key -> {scope.admits('site_key')})) AS application_count"
        ),
    )


def compute_kpis(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return drill-down KPIs, with one row each for the racks, servers and VMs in scope."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    scope_levels = ("site_key", "rack_key", "server_key", "vm_key")
    agg_exprs = (
        "count(*) AS assets",
        "count_if(health_status <> 'healthy') AS unhealthy",
        *sum_exprs("open_alerts"),
    )
    return union_by_name(
        scope.narrow(rack_view(estate), *scope_levels[:2]).selectExpr(
            "'rack' AS asset_type", *agg_exprs
        ),
        scope.narrow(server_view(estate), *scope_levels[:3]).selectExpr(
            "'server' AS asset_type",
            *agg_exprs,
            *(
                f"avg({resource}_utilization_percent) AS {resource}_mean"
                for resource in ("cpu", "memory")
            ),
        ),
        scope.narrow(vm_view(estate), *scope_levels).selectExpr(
            "'vm' AS asset_type",
            *agg_exprs,
            *(
                f"avg(CAST({resource}_utilization_pct AS double)) AS {resource}_mean"
                for resource in ("cpu", "memory")
            ),
        ),
    )


def open_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unresolved alerts for triage, ordered by severity and then newest first."""
    detail_cols = (
        "entity_type",
        "entity_key",
        "severity",
        "status",
        "title",
        "metric_name",
        "metric_value",
        "opened_at",
    )
    open_alerts_df = (
        Estate(spark, data_dir)
        .alerts.where(ALERT_IS_OPEN)
        .selectExpr("alert_key", *detail_cols)
    )
    sort_cols = [
        F.expr(rank_of("severity", SEVERITY_ORDER)),
        F.desc("opened_at"),
        "alert_key",
    ]
    return number_rows(open_alerts_df, sort_cols, "list_position").selectExpr(
        "alert_key", "list_position", *detail_cols
    )
