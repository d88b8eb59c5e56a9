"""Cabling and backbone plans, compared against existing links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal, map_lookup
from coldaisle.operators.ordering import number_rows, number_rows_per_group
from coldaisle.operators.relational import extend, join_aggregate
from coldaisle.plans.network import (
    IS_BACKBONE,
    STANDARD_LAYOUT,
    SiteLayout,
    get_core_devices,
    links,
)
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate


def assign_switch_ports(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Plan dual-homed cabling, assigning each server's primary round-robin between its site's two access switches."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    servers = get_racked_servers(estate, "status").selectExpr(
        "site_key", "server_key", "status"
    )
    cables = number_rows_per_group(
        servers, ["site_key"], ["server_key"], "server_number"
    ).selectExpr(
        "*", "stack(2, 'primary', 1, 'secondary', 2) AS (redundancy_role, card)"
    )
    switch_number = "1 + pmod(server_number + card, 2)"
    return cables.selectExpr(
        "server_key",
        "redundancy_role",
        "site_key",
        "server_number",
        f"concat(site_key, {literal(layout.access_marker)}, '0', {switch_number}) AS switch_key",
        "concat('Ethernet1/', card, '/', (server_number + 1) div 2) AS switch_interface",
        map_lookup("status", {"failed": "down", "maintenance": "maintenance"}, "'up'")
        + " AS status",
    )


def access_uplink_plan(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Match access switches to sites by naming convention and plan an uplink to each core switch.

    A switch belongs to any site whose key is a prefix of the switch key. Exploding each key into its few prefixes
    turns the prefix match into an equi-join.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    marker = literal(layout.access_marker)
    hyphen_numbers = "sequence(1, greatest(1, regexp_count(switch_key, '-')))"
    prefixes = f"transform({hyphen_numbers}, n -> substring_index(switch_key, '-', n))"
    switches = (
        estate.network_devices.where(f"contains(device_key, {marker})")
        .selectExpr("device_key AS switch_key")
        .selectExpr("switch_key", f"explode({prefixes}) AS site_key")
        .where(f"contains(substring(switch_key, length(site_key) + 2), {marker})")
    )
    sites = _find_sites_with_roles(estate, layout, "core_01", "core_02")
    uplinks = join_aggregate(switches, sites, "site_key", "inner").selectExpr(
        "site_key",
        "switch_key",
        "stack(2, core_01, switch_key || '-uplink-a', core_02, switch_key || '-uplink-b') AS (core_key, link_key)",
    )
    return _with_is_built(uplinks, "switch_key", "core_key", links(estate))


def backbone_mesh_plan(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Plan two diverse paths between every pair of sites in a region and flag those that are already built.

    The output requires every pair. Each region has only a few sites, so the self-join scales linearly with the estate.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    sites = _find_sites_with_roles(estate, layout, "router_01", "router_02")
    sources, targets = (
        sites.selectExpr(
            "region", f"struct(site_key, router_01, router_02) AS {endpoint}"
        )
        for endpoint in ("source", "target")
    )
    paths = (
        sources.join(targets, "region")
        .where("source.site_key < target.site_key")
        .selectExpr(
            "region",
            "source.site_key AS source_site_key",
            "target.site_key AS target_site_key",
            "stack(2, 'dci-a', source.router_01, target.router_01, 'dci-b', source.router_02, target.router_02)"
            " AS (path, source_device_key, target_device_key)",
        )
        .selectExpr(
            "concat_ws(':', source_site_key, target_site_key, path) AS link_key",
            "* EXCEPT (path)",
        )
    )
    return _with_is_built(
        paths,
        "source_device_key",
        "target_device_key",
        links(estate, "scope").where(IS_BACKBONE),
    )


def backbone_ring_plan(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Plan a redundant ring through all sites, pairing each with the next and the last with the first."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    cores = get_core_devices(estate, "core_01", "core_02", layout=layout)
    sites = estate.sites.join(cores, "site_key", "left").selectExpr(
        "site_key", "core_01 IS NOT NULL AND core_02 IS NOT NULL AS has_cores"
    )
    ring = number_rows(sites, ["site_key"], "ring_position")
    successors = ring.selectExpr(
        f"IF(ring_position = 1, {ring.count()}, ring_position - 1) AS ring_position",
        "site_key AS next_site_key",
        "has_cores AS next_has_cores",
    )
    return ring.join(successors, "ring_position").selectExpr(
        "site_key",
        "ring_position",
        "next_site_key",
        "has_cores AND next_has_cores AS can_link",
    )


def without_reversed(all_links: DataFrame) -> DataFrame:
    """Drop backbone links keyed ``b:a:...`` when ``a`` sorts before ``b`` and the canonical ``a:b:...`` link exists."""
    has_site_pair = f"{IS_BACKBONE} AND contains(link_key, ':')"
    keyed_links = extend(
        all_links,
        first_site=f"IF({has_site_pair}, split_part(link_key, ':', 1), NULL)",
        second_site=f"IF({has_site_pair}, split_part(link_key, ':', 2), link_key)",
    )
    reversed_pairs = keyed_links.where("first_site < second_site").selectExpr(
        "second_site AS first_site", "first_site AS second_site"
    )
    return join_aggregate(
        keyed_links, reversed_pairs.distinct(), reversed_pairs.columns, "left_anti"
    ).drop(*reversed_pairs.columns)


def prune_reversed_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Drop backbone links stored in the reverse direction once the canonical direction exists."""
    stored_links = Estate(spark, data_dir).network_devices.selectExpr(
        "device_key AS source_device_key", "inline(links)"
    )
    pruned_links = (
        Store(spark, store_dir)
        .snapshots("network_links")
        .save(without_reversed(stored_links))
    )
    return pruned_links.selectExpr(
        "link_key", "source_device_key", "target_device_key", "scope", "status"
    )


def _find_sites_with_roles(
    estate: Estate, layout: SiteLayout, *roles: str
) -> DataFrame:
    """Return the sites that have a device in each of ``roles``, along with their region."""
    complete_sites = get_core_devices(estate, *roles, layout=layout).where(
        " AND ".join(f"{role} IS NOT NULL" for role in roles)
    )
    return estate.sites.selectExpr("site_key", "region").join(
        complete_sites, "site_key"
    )


def _with_is_built(
    planned_links: DataFrame, source_col: str, target_col: str, built_links: DataFrame
) -> DataFrame:
    """Add an ``is_built`` flag that is true if a link in ``built_links`` connects the two devices in either direction."""
    built_pairs = built_links.selectExpr(
        "sort_array(array(source_device_key, target_device_key)) AS ends",
        "true AS is_built",
    )
    return (
        extend(planned_links, ends=f"sort_array(array({source_col}, {target_col}))")
        .join(built_pairs.distinct(), "ends", "left")
        .selectExpr("* EXCEPT (ends, is_built)", "is_built IS TRUE AS is_built")
    )
