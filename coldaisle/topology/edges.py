"""The directed dependency graph, from each site's router down to business services.

Every edge points from a provider to its dependent and has a key that is stable across rebuilds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import map_lookup
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import aggregate, explode_structs_sql, union_by_name
from coldaisle.plans.network import (
    STANDARD_LAYOUT,
    SiteLayout,
    get_switch_attachments,
    get_core_devices,
    vlans,
)
from coldaisle.plans.placement import hosts, join_rack_location, get_racked_servers
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.plans.workloads import (
    APPLICATION_JOIN_KEY,
    nodes,
    pods,
    get_applications_with_join_key,
    get_pods_with_join_key,
)
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate

_ACTIVE = "'active'"
_SERVER_STATUS = map_lookup(
    "status",
    {"active": "active", "maintenance": "maintenance", "failed": "down"},
    "'unknown'",
)
_VM_STATUS = map_lookup(
    "status",
    {
        "running": "active",
        "failed": "down",
        "stopped": "degraded",
        "suspended": "degraded",
    },
    "'unknown'",
)


def _build_edges(
    df: DataFrame,
    source: tuple[str, str],
    relationship_type: str,
    target: tuple[str, str],
    key_parts: str,
    status_expr: str,
    *extra_exprs: str,
) -> DataFrame:
    """Build an edge for each row with non-null endpoints. Each endpoint is a (vertex type, key column) pair."""
    (source_type, source_key), (target_type, target_key) = source, target
    return df.where(
        f"{source_key} IS NOT NULL AND {target_key} IS NOT NULL"
    ).selectExpr(
        f"concat_ws(':', {key_parts}) AS relationship_key",
        "site_key",
        f"'{source_type}' AS source_type",
        f"{source_key} AS source_key",
        f"'{relationship_type}' AS relationship_type",
        f"'{target_type}' AS target_type",
        f"{target_key} AS target_key",
        f"{status_expr} AS status",
        *extra_exprs,
    )


def build_fabric_layer(
    estate: Estate, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Build each site's edges from router to firewall to both core switches to every VLAN."""
    devices = get_core_devices(
        estate, "router_01", "firewall", "core_01", "core_02", layout=layout
    )
    sites = devices.join(estate.sites.selectExpr("site_key"), "site_key", "left_semi")
    cores = sites.selectExpr(
        "site_key",
        "firewall",
        "stack(2, core_01, core_01_status, core_02, core_02_status) AS (core, core_status)",
    )
    core_vlans = cores.join(vlans(estate, "status"), "site_key")
    router = ("router", "router_01")
    firewall = ("firewall", "firewall")
    core = ("l3_switch", "core")
    return union_by_name(
        _build_edges(
            sites,
            router,
            "routes_to",
            firewall,
            "site_key, 'router', 'firewall'",
            _ACTIVE,
        ),
        _build_edges(
            cores,
            firewall,
            "protects",
            core,
            "site_key, 'firewall', core",
            "core_status",
        ),
        _build_edges(
            core_vlans,
            core,
            "carries",
            ("vlan", "vlan_key"),
            "site_key, core, vlan_key",
            "status",
        ),
    )


def build_access_layer(
    estate: Estate, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Build edges to each racked server from its site's server VLAN and from the switch attached to each NIC."""
    server_vlans = estate.sites.selectExpr(
        "site_key", "environment", explode_structs_sql("vlans", "vlan_key", "vlan_id")
    ).where(
        f"vlan_id = IF(environment = 'production', {layout.production_vlan}, {layout.application_vlan})"
    )
    servers_with_vlan = get_racked_servers(estate, "status").join(
        server_vlans, "site_key"
    )
    server = ("server", "server_key")
    return union_by_name(
        _build_edges(
            servers_with_vlan,
            ("vlan", "vlan_key"),
            "provides_network",
            server,
            "site_key, vlan_key, server_key",
            _SERVER_STATUS,
        ),
        _build_edges(
            get_switch_attachments(estate),
            ("access_switch", "switch_key"),
            "connects_to",
            server,
            "'attachment', server_key, interface_name, switch_key",
            "IF(connection_status = 'up', 'active', connection_status)",
            "concat(server_key, '-dual-homed') AS redundancy_group",
        ),
    )


def build_vm_layer(estate: Estate) -> DataFrame:
    """Build edges from each server, racked or not, to the virtual machines it hosts."""
    hosted_vms = estate.virtual_machines.join(
        join_rack_location(estate, hosts(estate), "left"), "hypervisor_key"
    )
    key_parts = "'server', server_key, 'vm', vm_key"
    return _build_edges(
        hosted_vms,
        ("server", "server_key"),
        "hosts",
        ("vm", "vm_key"),
        key_parts,
        _VM_STATUS,
    )


def build_node_layer(estate: Estate) -> DataFrame:
    """Build edges from servers and virtual machines to the Kubernetes nodes they host."""
    cluster_nodes = nodes(estate, "server_key", "vm_key", "status")
    node = ("k8s_node", "node_uid")
    status_expr = "IF(status = 'ready', 'active', 'degraded')"
    return union_by_name(
        _build_edges(
            cluster_nodes,
            ("server", "server_key"),
            "hosts_node",
            node,
            "'host', server_key, 'node', node_uid",
            status_expr,
        ),
        _build_edges(
            cluster_nodes,
            ("vm", "vm_key"),
            "hosts_node",
            node,
            "'host', vm_key, 'node', node_uid",
            status_expr,
        ),
    )


def build_hosting_layers(estate: Estate) -> DataFrame:
    """Build the server-to-VM, host-to-node and node-to-pod edges."""
    key_parts = "'node', node_uid, 'pod', pod_uid"
    status_expr = "IF(phase = 'Running', 'active', 'degraded')"
    scheduled_pods = pods(estate, "pod_uid", "node_uid", "phase")
    pod_edges = _build_edges(
        scheduled_pods,
        ("k8s_node", "node_uid"),
        "runs",
        ("pod", "pod_uid"),
        key_parts,
        status_expr,
    )
    return union_by_name(build_vm_layer(estate), build_node_layer(estate), pod_edges)


def build_application_layers(estate: Estate) -> DataFrame:
    """Build edges from pods to the applications they serve, and from applications to business services."""
    pod_apps = get_pods_with_join_key(estate, "pod_uid").join(
        get_applications_with_join_key(estate, "application_key"), APPLICATION_JOIN_KEY
    )
    app_services = estate.applications.selectExpr(
        "application_key",
        "array_min(filter(hosting, site -> site.is_primary).site_key) AS site_key",
        "explode(service_keys) AS service_key",
    )
    application = ("application", "application_key")
    service = ("business_service", "service_key")
    return union_by_name(
        _build_edges(
            pod_apps,
            ("pod", "pod_uid"),
            "serves",
            application,
            "'pod', pod_uid, 'app', application_key",
            _ACTIVE,
        ),
        _build_edges(
            app_services,
            application,
            "supports",
            service,
            "'app', application_key, 'service', service_key",
            _ACTIVE,
        ),
    )


def dependency_graph(estate: Estate, layout: SiteLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return the edges of all ten relationship types."""
    return union_by_name(
        build_fabric_layer(estate, layout),
        build_access_layer(estate, layout),
        build_hosting_layers(estate),
        build_application_layers(estate),
    )


def fabric_edges(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Derive each site's dependency edges from router to firewall to core switches to VLANs."""
    return build_fabric_layer(
        load_estate_with_stores(spark, data_dir, from_stores), layout
    )


def server_network_edges(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Derive the edges from VLANs and access switches to the servers that they connect."""
    return build_access_layer(
        load_estate_with_stores(spark, data_dir, from_stores), layout
    )


def hosting_edges(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Derive the edges from servers to virtual machines, from hosts to cluster nodes and from nodes to pods."""
    return build_hosting_layers(load_estate_with_stores(spark, data_dir, from_stores))


def application_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the edges from pods to the applications they serve and from applications to business services."""
    return build_application_layers(Estate(spark, data_dir))


def topology_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List every dependency edge in scope with the name of its site, if it has one."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    site_names = estate.sites.selectExpr("site_key", "name AS site_name")
    return scope.narrow(dependency_graph(estate, layout), "site_key").join(
        site_names, "site_key", "left"
    )


def topology_rebuild(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Upsert the edges derived from the current inventory into the stored graph and summarize the result."""
    edge_table = Store(spark, store_dir).keyed("dependency_edges", ["relationship_key"])
    derived_edges = dependency_graph(
        load_estate_with_stores(spark, data_dir, from_stores), layout
    )
    # Asset keys may contain colons, so two different edges can collide on the same relationship key.
    edge_table.upsert(
        first_per_key(
            derived_edges,
            edge_table.keys,
            "relationship_type",
            "source_key",
            "target_key",
        )
    )
    return aggregate(
        edge_table.read(),
        ["relationship_type", "status"],
        "count(*) AS edge_count",
        "count(DISTINCT source_type, source_key) AS source_count",
        "count(DISTINCT target_type, target_key) AS target_count",
        "count(DISTINCT site_key) AS site_count",
        "count_if(site_key IS NULL) AS edges_without_site",
    )
