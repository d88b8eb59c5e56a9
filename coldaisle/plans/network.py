"""Operational views of network devices, links, server attachments and service paths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldaisle.functions.addresses import with_host_prefix
from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.numbers import as_double, as_whole_number, gigabits
from coldaisle.functions.text import first_matching_label, literal, rank_of, map_lookup
from coldaisle.operators.relational import (
    aggregate,
    explode_structs_sql,
    with_expensive_columns,
    join_aggregate,
    with_child_counts,
)
from coldaisle.plans.placement import hosts, join_rack_location, get_racked_servers
from coldaisle.plans.workloads import (
    APPLICATION_JOIN_KEY,
    nodes,
    get_applications_with_join_key,
    get_pods_with_join_key,
)
from coldaisle.sources.estate import Estate

IS_BACKBONE = "scope = 'inter_data_center'"
LINK_IS_OPERATIONAL = "status IN ('up', 'degraded')"


@dataclass(frozen=True)
class SiteLayout:
    """A site's naming convention for core device keys (site key plus a suffix) and its VLAN assignments."""

    router_01: str = "-core-rtr-01"
    router_02: str = "-core-rtr-02"
    firewall: str = "-edge-fw-01"
    core_01: str = "-core-01"
    core_02: str = "-core-02"
    access_marker: str = "-access-"
    production_vlan: int = 110
    application_vlan: int = 120


STANDARD_LAYOUT = SiteLayout()


def get_core_devices(
    estate: Estate, *roles: str, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return one row per site key with the device key and ``<role>_status`` for each role, or nulls if absent."""
    suffixes = {role: getattr(layout, role) for role in roles}
    role_expr = first_matching_label(
        (name, f"endswith(device_key, {literal(suffix)})")
        for name, suffix in suffixes.items()
    )
    suffix_length = map_lookup(
        "role", {name: len(suffix) for name, suffix in suffixes.items()}
    )
    return aggregate(
        estate.network_devices.selectExpr(
            "device_key", "status", f"{role_expr} AS role"
        ).where("role IS NOT NULL"),
        [f"left(device_key, length(device_key) - {suffix_length}) AS site_key"],
        *(f"max(IF(role = '{name}', device_key, NULL)) AS {name}" for name in roles),
        *(f"max(IF(role = '{name}', status, NULL)) AS {name}_status" for name in roles),
    )


def is_switch_with_role(role_keyword: str) -> str:
    """Return a SQL predicate matching switches whose lowercased free-text role contains ``role_keyword``."""
    return (
        f"(device_type = 'switch' AND contains(lower(role), {literal(role_keyword)}))"
    )


def vlans(estate: Estate, *fields: str) -> DataFrame:
    return estate.sites.selectExpr(
        "site_key", explode_structs_sql("vlans", "vlan_key", *fields)
    )


def links(estate: Estate, *fields: str) -> DataFrame:
    """Return one row per link, with the device that lists the link as its source."""
    explode_expr = explode_structs_sql("links", "target_device_key", *fields)
    return estate.network_devices.selectExpr(
        "device_key AS source_device_key", explode_expr
    )


def explode_link_endpoints(
    df: DataFrame, source: str, target: str, output_column: str
) -> DataFrame:
    """Return one row per link and distinct endpoint, so that an OR join on either endpoint becomes an equi-join."""
    return df.selectExpr(
        "*",
        f"explode(array_distinct(array_compact(array({source}, {target})))) AS {output_column}",
    )


def get_switch_attachments(estate: Estate, *server_columns: str) -> DataFrame:
    """Return the NICs of racked servers that are connected to a switch."""
    explode_expr = explode_structs_sql(
        "nics",
        "interface_name",
        "mac_address",
        "ip_addresses",
        "switch_key",
        "switch_interface",
        "vlan_key",
        "redundancy_role",
        connection_status="status",
    )
    return get_racked_servers(estate, *server_columns, explode_expr).where(
        "switch_key IS NOT NULL"
    )


def device_view(estate: Estate) -> DataFrame:
    """Return every device, racked or not, with its operational attributes and its interface and link counts."""
    attribute_defaults = {
        "ha_role": "standalone",
        "monitoring_status": "unknown",
        "firmware_compliance": "unknown",
        "config_backup": "unknown",
    }
    gauges = ("cpu_utilization_pct", "memory_utilization_pct", "temperature_c")
    devices = with_expensive_columns(
        estate.network_devices, attribute=parse_json_fields("attributes")
    ).selectExpr(
        "device_key",
        "hostname",
        "rack_id",
        "device_type",
        "role",
        "manufacturer",
        "status",
        f"{with_host_prefix('management_address')} AS management_cidr",
        *(
            f"coalesce(attribute['{name}'], '{default}') AS {name}"
            for name, default in attribute_defaults.items()
        ),
        *(
            f"coalesce({as_double(f'attribute[{name!r}]')}, 0D) AS {name}"
            for name in gauges
        ),
        f"coalesce({as_whole_number('attribute.open_alerts')}, 0) AS open_alerts",
        "CAST(size(interfaces.interface_name) AS bigint) AS interface_count",
    )
    endpoints = explode_link_endpoints(
        links(estate), "source_device_key", "target_device_key", "device_key"
    )
    return join_rack_location(
        estate,
        with_child_counts(devices, endpoints, "device_key", "count(*) AS link_count"),
        "left",
    )


def backbone_view(estate: Estate) -> DataFrame:
    """Return the inter-data-center links whose endpoints are both racked devices and therefore have a site."""
    fields = (
        "link_key",
        "scope",
        "provider",
        "bandwidth_bps",
        "utilization_pct",
        "latency_ms",
        "status",
    )
    backbone_links = links(estate, *fields).where(IS_BACKBONE)
    racked_devices = join_rack_location(
        estate, estate.network_devices.selectExpr("device_key", "rack_id")
    )
    for endpoint in ("source", "target"):
        endpoint_sites = racked_devices.selectExpr(
            *(
                f"{name} AS {endpoint}_{name}"
                for name in ("device_key", "site_key", "site_name")
            )
        )
        backbone_links = backbone_links.join(endpoint_sites, f"{endpoint}_device_key")
    return backbone_links.selectExpr(
        "*", f"{gigabits('bandwidth_bps')} AS bandwidth_gbps"
    )


def attachment_view(estate: Estate, layout: SiteLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return each server attachment with its switch, its VLAN and its site's upstream devices."""
    switches = estate.network_devices.selectExpr(
        "device_key AS switch_key",
        "hostname AS switch_name",
        "manufacturer AS switch_vendor",
    )
    upstream_devices = get_core_devices(
        estate, "core_01", "core_02", "firewall", "router_01", layout=layout
    ).selectExpr(
        "site_key",
        "core_01 AS upstream_core_01",
        "core_02 AS upstream_core_02",
        "firewall AS upstream_firewall",
        "router_01 AS upstream_router",
    )
    return (
        join_aggregate(
            get_switch_attachments(estate, "hostname AS server_name"),
            upstream_devices,
            "site_key",
        )
        .join(switches, "switch_key")
        .join(
            vlans(estate, "vlan_id", "vrf_name", "cidr").drop("site_key"),
            "vlan_key",
            "left",
        )
        .selectExpr("*", "array_join(ip_addresses, ', ') AS server_ip_addresses")
    )


def path_view(estate: Estate, layout: SiteLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return the path from a site's router to each pod on a VM-backed node, with its applications and services."""
    application_vlans = estate.sites.selectExpr(
        "site_key",
        "name AS site_name",
        explode_structs_sql("vlans", "vlan_key", "vlan_id", "vrf_name", "cidr"),
    ).where(f"vlan_id = {layout.application_vlan}")
    site_fabrics = (
        get_core_devices(estate, "router_01", "firewall", "core_01", layout=layout)
        .where("router_01 IS NOT NULL AND firewall IS NOT NULL AND core_01 IS NOT NULL")
        .selectExpr(
            "site_key",
            "router_01 AS router",
            "firewall",
            "core_01 AS l3_switch",
            "core_01_status",
        )
        .join(application_vlans, "site_key")
    )
    nic_sort_key = f"struct({rank_of('nic.redundancy_role', ['primary'])}, nic.interface_name, nic.switch_key AS key)"
    preferred_switch = f"array_min(transform(filter(nics, nic -> nic.switch_key IS NOT NULL), nic -> {nic_sort_key}))"
    servers = hosts(
        estate,
        "hostname AS server_name",
        "status AS server_status",
        f"{preferred_switch}.key AS access_switch",
    )
    virtual_nodes = (
        nodes(estate, "vm_key", node_name="name")
        .drop("cluster_name")
        .join(
            estate.virtual_machines.selectExpr(
                "vm_key", "name AS vm_name", "hypervisor_key"
            ),
            "vm_key",
        )
        .join(servers, "hypervisor_key")
    )
    application_services = get_applications_with_join_key(
        estate,
        "application_key",
        "name AS application_name",
        "explode_outer(service_keys) AS service_key",
    )
    is_healthy = (
        "phase = 'Running' AND server_status = 'active' AND core_01_status = 'active'"
    )
    return (
        get_pods_with_join_key(estate, "pod_uid", "name", "node_uid", "phase")
        .join(
            join_aggregate(virtual_nodes, site_fabrics, "site_key", "inner").drop(
                "site_key"
            ),
            ["cluster_key", "node_uid"],
        )
        .join(application_services, APPLICATION_JOIN_KEY, "left")
        .selectExpr(
            "*",
            "name AS pod_name",
            f"IF({is_healthy}, 'healthy', 'at_risk') AS path_status",
        )
    )
