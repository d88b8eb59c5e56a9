"""Connected components and shortest paths over operational network links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.operators.graph import shortest_paths, connected_components
from coldaisle.operators.relational import aggregate, join_aggregate
from coldaisle.plans.network import LINK_IS_OPERATIONAL, backbone_view, links
from coldaisle.plans.scope import BACKBONE_HUB
from coldaisle.plans.stored import load_estate_with_stores


def network_islands(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Find the connected components of the operational network, each labeled with its smallest device key."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    operational_devices = estate.network_devices.where("status <> 'failed'")
    operational_links = (
        links(estate.reopened(network_devices=operational_devices), "status")
        .where(LINK_IS_OPERATIONAL)
        .selectExpr("source_device_key AS source", "target_device_key AS target")
        .join(
            operational_devices.selectExpr("device_key AS target"),
            "target",
            "left_semi",
        )
    )
    components = connected_components(operational_links).withColumnRenamed(
        "vertex", "device_key"
    )
    component_sizes = aggregate(components, ["component"], "count(*) AS island_size")
    return estate.network_devices.join(
        join_aggregate(components, component_sizes, "component"), "device_key", "left"
    ).selectExpr(
        "device_key",
        "coalesce(component, device_key) AS island_key",
        "coalesce(island_size, 1) AS island_size",
    )


def backbone_latency_from_hub(
    spark: SparkSession,
    data_dir: str,
    hub: str = BACKBONE_HUB,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Find the lowest-latency backbone route from the hub to every site. Unreachable sites get nulls."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    both_directions = "stack(2, source_site_key, target_site_key, target_site_key, source_site_key) AS (source, target)"
    # Integer hundredths of a millisecond sum exactly, so equal-latency routes tie and the one with fewer hops wins.
    edges = (
        backbone_view(estate)
        .where(LINK_IS_OPERATIONAL)
        .selectExpr(both_directions, "CAST(latency_ms * 100 AS bigint) AS cost")
    )
    routes = shortest_paths(edges, hub).selectExpr(
        "vertex AS site_key", "CAST(cost * 0.01 AS decimal(18,2)) AS latency_ms", "hops"
    )
    return estate.sites.selectExpr("site_key").join(routes, "site_key", "left")
