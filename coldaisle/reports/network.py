"""Reports on devices, server cabling, the backbone and service paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.numbers import as_decimal, as_whole_number, gigabits
from coldaisle.functions.text import is_in
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    explode_structs_sql,
    with_expensive_columns,
    union_by_name,
)
from coldaisle.plans.network import (
    STANDARD_LAYOUT,
    SiteLayout,
    attachment_view,
    get_switch_attachments,
    backbone_view,
    device_view,
    path_view,
)
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.reports.sites import site_full_stack
from coldaisle.sources.estate import Estate


def network_device_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List each network device's location, operational attributes, and interface and link counts."""
    return scope.narrow(
        device_view(load_estate_with_stores(spark, data_dir, from_stores)),
        "site_key",
        "rack_key",
    ).selectExpr(
        "device_key",
        "site_key",
        "rack_key",
        "device_type",
        "status",
        "management_cidr",
        "ha_role",
        "monitoring_status",
        "firmware_compliance",
        "config_backup",
        "cpu_utilization_pct",
        "memory_utilization_pct",
        "temperature_c",
        "open_alerts",
        "interface_count",
        "link_count",
    )


def network_listing(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List the racked network devices by site and hostname, with their role, vendor and management address."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    devices_df = scope.narrow(device_view(estate), "site_key", "rack_key").where(
        "site_key IS NOT NULL"
    )
    listing_df = devices_df.selectExpr(
        "device_key",
        "site_name",
        "rack_name",
        "hostname",
        "device_type",
        "role",
        "manufacturer",
        "management_cidr",
        "status",
    )
    return number_rows(
        listing_df, ["site_name", "hostname", "device_key"], "list_position"
    )


def server_attachments(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Trace every server NIC to its switch port, its VLAN and the site's upstream devices."""
    return _filter_by_site_and_server(
        attachment_view(load_estate_with_stores(spark, data_dir, from_stores), layout),
        scope,
    ).selectExpr(
        "server_key",
        "interface_name",
        "site_key",
        "rack_key",
        "mac_address",
        "server_ip_addresses",
        "switch_key",
        "switch_interface",
        "switch_vendor",
        "vlan_id",
        "vrf_name",
        "cidr",
        "connection_status",
        "redundancy_role",
        "upstream_core_01",
        "upstream_core_02",
        "upstream_firewall",
        "upstream_router",
    )


def port_connectivity_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List the switch port speed, utilization, error count and status for every server connection."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    interfaces_df = estate.network_devices.selectExpr(
        "device_key AS switch_key",
        explode_structs_sql(
            "interfaces",
            "speed_bps",
            "administrative_status",
            "attributes",
            switch_interface="interface_name",
        ),
    )
    connections_df = (
        scope.narrow(
            get_switch_attachments(estate, "health_status AS server_health"),
            "site_key",
            "rack_key",
            "server_key",
        )
        .join(
            estate.network_devices.selectExpr("device_key AS switch_key"),
            "switch_key",
            "left_semi",
        )
        .join(interfaces_df, ["switch_key", "switch_interface"], "left")
    )
    utilization_exprs = {
        direction: as_decimal(f"port.{direction}_utilization_pct", "decimal(18,1)")
        for direction in ("rx", "tx")
    }
    return with_expensive_columns(
        connections_df, port=parse_json_fields("attributes")
    ).selectExpr(
        "server_key",
        "interface_name",
        "site_key",
        "server_health",
        "switch_key",
        "switch_interface",
        f"{gigabits('coalesce(speed_bps, 0)')} AS speed_gbps",
        "coalesce(port.operational_status, administrative_status, connection_status) AS port_status",
        *(
            f"coalesce({expr}, 0.0) AS {direction}_pct"
            for direction, expr in utilization_exprs.items()
        ),
        f"coalesce({as_whole_number('port.errors', 'bigint')}, 0) AS port_errors",
    )


def backbone_links(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List the circuits between data centers, with both endpoints resolved to a site."""
    return _get_backbone_circuits(
        load_estate_with_stores(spark, data_dir, from_stores), scope
    ).selectExpr(
        "link_key",
        "source_site_key",
        "source_site_name",
        "source_device_key",
        "target_site_key",
        "target_site_name",
        "target_device_key",
        "provider",
        "bandwidth_gbps",
        "utilization_pct",
        "latency_ms",
        "status",
    )


def site_pair_circuits(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Summarize the circuits, providers and bandwidth between each pair of sites, regardless of direction."""
    return aggregate(
        _get_backbone_circuits(
            load_estate_with_stores(spark, data_dir, from_stores), scope
        ),
        [
            "least(source_site_key, target_site_key) AS site_a",
            "greatest(source_site_key, target_site_key) AS site_b",
        ],
        "count(*) AS circuits",
        "count_if(status = 'up') AS circuits_up",
        "sum(bandwidth_bps) AS bandwidth_bps",
        "sort_array(collect_set(provider)) AS providers",
        "sort_array(collect_list(link_key)) AS link_keys",
    )


def backbone_graph(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return the backbone graph, with the given sites (all by default) as nodes and their circuits as edges."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    nodes_df = (
        site_full_stack(spark, data_dir, from_stores=from_stores)
        .join(estate.sites, "site_key")
        .selectExpr(
            "'site' AS element_type",
            "site_key AS element_key",
            "name AS title",
            "health_status AS status",
            "region",
            "servers",
            "virtual_machines",
            "k8s_nodes",
            "k8s_pods",
            "applications",
            "dci_links",
        )
    )
    edges_df = backbone_view(estate).selectExpr(
        "'circuit' AS element_type",
        "link_key AS element_key",
        "provider AS title",
        "status",
        "source_site_key",
        "target_site_key",
        "bandwidth_gbps",
        "latency_ms",
    )
    if sites is not None:
        nodes_df = nodes_df.where(is_in("element_key", sites))
        edges_df = edges_df.where(
            f"{is_in('source_site_key', sites)} AND {is_in('target_site_key', sites)}"
        )
    return union_by_name(nodes_df, edges_df)


def end_to_end_paths(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Trace each pod's path from the site network through its server and VM to its application and service."""
    return _filter_by_site_and_server(
        path_view(load_estate_with_stores(spark, data_dir, from_stores), layout), scope
    ).selectExpr(
        "pod_uid",
        "application_key",
        "service_key",
        "site_key",
        "l3_switch",
        "access_switch",
        "server_key",
        "vm_key",
        "cluster_key",
        "node_uid",
        "path_status",
    )


def _get_backbone_circuits(estate: Estate, scope: Scope) -> DataFrame:
    return backbone_view(estate).where(
        scope.admits("site_key", "source_site_key", "target_site_key")
    )


def _filter_by_site_and_server(df: DataFrame, scope: Scope) -> DataFrame:
    """Filter by site and server, matching on server key or hostname since users tracing a cable may have either."""
    return scope.narrow(df, "site_key").where(
        scope.admits("server_key", "server_key", "server_name")
    )
