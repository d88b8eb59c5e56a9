"""Impact analysis: find the business services that depend on an asset.

Traversing down from each asset would visit a site's pods once per router, firewall and switch. Instead, the pods'
application join keys are propagated *up* the graph one layer at a time, keeping a single row per vertex and join key,
so redundant paths never multiply rows. The result is a *reachability* table:
``(vertex_type, vertex_key, *APPLICATION_JOIN_KEY, hops)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import is_in
from coldaisle.operators.relational import aggregate, union_by_name
from coldaisle.plans.network import STANDARD_LAYOUT, SiteLayout
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.plans.workloads import (
    APPLICATION_JOIN_KEY,
    get_applications_with_join_key,
    get_pods_with_join_key,
)
from coldaisle.session import materialize
from coldaisle.sources.estate import Estate
from coldaisle.topology.edges import (
    build_access_layer,
    build_fabric_layer,
    build_node_layer,
    build_vm_layer,
)

VERTEX_KEY = ["vertex_type", "vertex_key"]

_DEVICE_ROLES = ("router", "firewall", "l3_switch", "access_switch")
_HOPS_FROM_NODE_TO_SERVICE = 3
_HOPS_FROM_ROUTER_TO_VLAN = 3


def get_slot_services(estate: Estate) -> DataFrame:
    """Count the supporting ``applications`` per application join key and business service."""
    app_services = get_applications_with_join_key(
        estate, "explode(service_keys) AS service_key"
    )
    return aggregate(
        app_services, [*APPLICATION_JOIN_KEY, "service_key"], "count(*) AS applications"
    )


def get_compute_reachability(estate: Estate) -> DataFrame:
    """Return reachability for servers and virtual machines, with ``hops`` measuring the full path to a service."""
    keyed_pods = get_pods_with_join_key(estate, "node_uid").where(
        " AND ".join(f"{name} IS NOT NULL" for name in APPLICATION_JOIN_KEY)
    )
    node_reachability = keyed_pods.selectExpr(
        "'k8s_node' AS vertex_type",
        "node_uid AS vertex_key",
        *APPLICATION_JOIN_KEY,
        f"{_HOPS_FROM_NODE_TO_SERVICE} AS hops",
    )
    return _propagate_reachability(
        _propagate_reachability(
            node_reachability.distinct(), build_node_layer(estate), keep=False
        ),
        build_vm_layer(estate),
        keep=True,
    )


def edge_vertex_expr(endpoint: str) -> str:
    """Return SQL for the ``vertex_type`` and ``vertex_key`` of an edge's source or target.

    All roles of a network device map to the same vertex.
    """
    type_expr = f"IF({is_in(f'{endpoint}_type', _DEVICE_ROLES)}, 'network_device', {endpoint}_type)"
    return f"{type_expr} AS vertex_type, {endpoint}_key AS vertex_key"


def _propagate_reachability(
    reachability: DataFrame, edges: DataFrame, keep: bool
) -> DataFrame:
    """Propagate reachability one hop up to the sources of ``edges``, retaining the input vertices if ``keep`` is set."""
    parents = edges.selectExpr(
        f"struct({edge_vertex_expr('target')}) AS child",
        f"struct({edge_vertex_expr('source')}, 1 AS step) AS parent",
    )
    joined = reachability.join(
        parents.selectExpr("child.*", "parent"), VERTEX_KEY, "left" if keep else "inner"
    )
    vertices_expr = (
        "array_compact(array(parent, struct(vertex_type, vertex_key, 0 AS step)))"
        if keep
        else "array(parent)"
    )
    return aggregate(
        joined.selectExpr(*APPLICATION_JOIN_KEY, "hops", f"inline({vertices_expr})"),
        [*VERTEX_KEY, *APPLICATION_JOIN_KEY],
        "min(hops + step) AS hops",
    )


def get_asset_reachability(
    estate: Estate, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return reachability for network devices, servers and VMs, identified by ``asset_type`` and ``asset_key``."""
    compute_reachability = materialize(get_compute_reachability(estate))
    fabric_edges = materialize(build_fabric_layer(estate, layout))
    network_reachability = _propagate_reachability(
        compute_reachability, build_access_layer(estate, layout), keep=False
    )
    for _ in range(_HOPS_FROM_ROUTER_TO_VLAN):
        network_reachability = _propagate_reachability(
            network_reachability, fabric_edges, keep=True
        )
    return union_by_name(compute_reachability, network_reachability).selectExpr(
        "vertex_type AS asset_type",
        "vertex_key AS asset_key",
        *APPLICATION_JOIN_KEY,
        "hops",
    )


def find_dependent_services(
    estate: Estate, assets: DataFrame, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the services that depend on each ``(asset_type, asset_key)``, with the minimum number of ``hops``.

    An application has a single join key, so summing over join keys counts each of a service's ``applications`` once.
    """
    reachability = get_asset_reachability(estate, layout)
    return aggregate(
        reachability.join(assets, ["asset_type", "asset_key"], "left_semi").join(
            get_slot_services(estate), APPLICATION_JOIN_KEY
        ),
        ["asset_type", "asset_key", "service_key"],
        "min(hops) AS hops",
        "sum(applications) AS applications",
    )


def service_impact(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List the business services that transitively depend on each failed network device, server or VM."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    asset_sources = (
        ("network_device", estate.network_devices, "device_key"),
        ("server", estate.servers, "server_key"),
        ("vm", estate.virtual_machines, "vm_key"),
    )
    failed_assets = (
        assets.where("status = 'failed'").selectExpr(
            f"'{asset_type}' AS asset_type", f"{key_col} AS asset_key"
        )
        for asset_type, assets, key_col in asset_sources
    )
    return find_dependent_services(estate, union_by_name(*failed_assets), layout)
