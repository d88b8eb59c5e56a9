"""Site-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.numbers import percent, truncated_percent
from coldaisle.functions.text import rank_of
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    aggregate_with_total,
    union_by_name,
    sum_exprs,
    with_child_counts,
)
from coldaisle.plans.compute import SEVERITY_ORDER, site_view, with_latest_readings
from coldaisle.plans.network import (
    backbone_view,
    is_switch_with_role,
    explode_link_endpoints,
)
from coldaisle.plans.placement import join_rack_location, get_racked_servers, racks
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate


def site_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Rank sites by health, with their asset counts, power load and open alerts rolled up from all levels."""
    sites = scope.narrow(
        site_view(load_estate_with_stores(spark, data_dir, from_stores)), "site_key"
    ).selectExpr(
        "site_key",
        "name",
        "health_status",
        "latitude",
        "longitude",
        "rack_count",
        "server_count",
        "vm_count",
        "open_alerts",
        "critical_alerts",
        "unmonitored_assets",
        "power_load_pct",
    )
    return number_rows(
        sites,
        [F.expr(rank_of("health_status", SEVERITY_ORDER)), "name", "site_key"],
        "list_position",
    )


def site_map_points(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return a map point for each site that has coordinates, with rack and server counts for sizing the marker."""
    sites = scope.narrow(
        site_view(load_estate_with_stores(spark, data_dir, from_stores)), "site_key"
    )
    return sites.where("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "site_key",
        "name",
        "CAST(latitude AS double)",
        "CAST(longitude AS double)",
        "rack_count",
        "server_count",
    )


def site_full_stack(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Count each site's assets at every layer of the stack, from switches to hosted applications."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    switch_counts = estate.network_devices.selectExpr(
        "rack_id",
        f"CAST({is_switch_with_role('core')} AS int) AS core_switches",
        f"CAST({is_switch_with_role('access')} AS int) AS access_switches",
    )
    servers = with_child_counts(
        estate.servers,
        estate.virtual_machines,
        "hypervisor_key",
        "count(*) AS virtual_machines",
    )
    server_counts = servers.selectExpr(
        "rack_id",
        "1 AS servers",
        "virtual_machines",
        "size(filter(nics, nic -> nic.switch_key IS NOT NULL AND nic.status = 'up')) AS active_server_links",
    )
    asset_counts = union_by_name(
        join_rack_location(estate, union_by_name(switch_counts, server_counts)),
        estate.k8s_clusters.selectExpr(
            "site_key",
            "1 AS k8s_clusters",
            "size(nodes.node_uid) AS k8s_nodes",
            "size(pods.phase) AS k8s_pods",
        ),
        estate.applications.selectExpr(
            "explode(hosting.site_key) AS site_key", "1 AS applications"
        ),
        _get_backbone_endpoints(estate).selectExpr("site_key", "1 AS dci_links"),
    )
    agg_exprs = sum_exprs(
        "core_switches",
        "access_switches",
        "servers",
        "virtual_machines",
        "k8s_clusters",
        "k8s_nodes",
        "k8s_pods",
        "applications",
        "dci_links",
        "active_server_links",
    )
    return with_child_counts(
        scope.narrow(estate.sites.selectExpr("site_key"), "site_key"),
        asset_counts,
        "site_key",
        *agg_exprs,
    )


def facility_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return each facility's location, tier, power, PUE and backbone link counts, plus a grand total row."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    facilities = estate.sites.selectExpr(
        "site_key",
        "facility_power_capacity_kw AS capacity_kw",
        "facility_power_used_kw AS used_kw",
        "pue",
        "concat_ws(', ', city, country) AS location",
        f"coalesce({parse_json_fields('attributes')}['tier'], 'Not classified') AS tier",
        "size(array_distinct(racks.room_key)) AS rooms",
        "size(racks.room_key) AS racks",
    )
    backbone_links = _get_backbone_endpoints(estate).selectExpr(
        "site_key", "link_key", "status AS link_status"
    )
    return aggregate_with_total(
        scope.narrow(union_by_name(facilities, backbone_links), "site_key"),
        "site_key",
        "IF(grouping_id() = 0, max(location), NULL) AS location",
        "IF(grouping_id() = 0, max(tier), NULL) AS tier",
        *sum_exprs("rooms", "racks"),
        "CAST(sum(capacity_kw) * 0.001 AS decimal(18,2)) AS capacity_mw",
        "CAST(sum(used_kw) * 0.001 AS decimal(18,2)) AS used_mw",
        f"{percent('sum(used_kw)', 'sum(capacity_kw)')} AS load_pct",
        "CAST(try_divide(sum(pue), count(pue)) AS decimal(4,2)) AS pue",
        "count(DISTINCT link_key) AS dci_links",
        "count(DISTINCT link_key) FILTER (WHERE link_status <> 'up') AS dci_links_at_risk",
    )


def site_utilization_kpis(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return rack, server and VM utilization KPIs per site, plus a total row for the whole scope."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    hypervisor_totals = aggregate(
        estate.virtual_machines,
        ["hypervisor_key"],
        "count(*) AS vms",
        "sum(cpu_utilization_pct) AS vm_cpu",
        "count_if(status = 'running') AS running_vms",
        "count_if(backup_status <> 'protected') AS backup_risk_vms",
    )
    servers = get_racked_servers(estate, "hypervisor_key", "monitoring_status").join(
        hypervisor_totals, "hypervisor_key", "left"
    )
    assets = union_by_name(
        racks(
            estate,
            "rack_key",
            "rack_units",
            "used_rack_units",
            "max_power_watts",
            "current_power_watts",
        ),
        with_latest_readings(
            estate, servers, "cpu_utilization_percent", "memory_utilization_percent"
        ).drop("rack_id"),
    )
    return aggregate_with_total(
        scope.narrow(
            union_by_name(
                estate.sites.selectExpr("site_key"), scope.narrow(assets, "rack_key")
            ),
            "site_key",
        ),
        "site_key",
        "count(rack_id) AS racks",
        "count(server_key) AS servers",
        *sum_exprs("vms"),
        f"{truncated_percent('sum(used_rack_units)', 'sum(rack_units)')} AS space_pct",
        f"{truncated_percent('sum(current_power_watts)', 'sum(max_power_watts)')} AS power_pct",
        "avg(cpu_utilization_percent) AS server_cpu_mean",
        "avg(memory_utilization_percent) AS server_memory_mean",
        "CAST(sum(vm_cpu) AS double) / sum(vms) AS vm_cpu_mean",
        "count_if(monitoring_status = 'unmonitored') AS unmonitored_servers",
        *sum_exprs("running_vms", "backup_risk_vms"),
    )


def _get_backbone_endpoints(estate: Estate) -> DataFrame:
    return explode_link_endpoints(
        backbone_view(estate), "source_site_key", "target_site_key", "site_key"
    )
