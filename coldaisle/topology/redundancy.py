"""Check whether a server can still reach its site's core routers after any single network device fails.

A device's critical devices (its dominators) lie on every path from it to the routers: the device itself plus the
intersection of its neighbours' critical devices. This rule is iterated from the routers to a fixed point. The state
has one row per site and device that reaches the site's routers without using the backbone, and each row's list is no
longer than the shortest path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.operators.relational import (
    aggregate,
    extend,
    coalesce_zero_exprs,
    union_by_name,
)
from coldaisle.plans.network import (
    IS_BACKBONE,
    LINK_IS_OPERATIONAL,
    STANDARD_LAYOUT,
    SiteLayout,
    get_switch_attachments,
    get_core_devices,
    links,
)
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sources.estate import Estate

_DEVICE_KEY = ["site_key", "device_key"]


def single_points_of_failure(
    spark: SparkSession,
    data_dir: str,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """For each racked server, find the devices whose failure alone would disconnect it from its site's core routers."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    operational_estate = estate.reopened(
        network_devices=estate.network_devices.where("status <> 'failed'")
    )
    attachments = (
        get_switch_attachments(estate)
        .selectExpr(
            "server_key",
            "site_key",
            "switch_key AS device_key",
            "connection_status AS status",
        )
        .where(LINK_IS_OPERATIONAL)
        .join(operational_estate.network_devices, "device_key", "left_semi")
    )
    state_expr = "IF(critical IS NULL, 'isolated', IF(size(critical) > 0, 'single_point', 'redundant'))"
    return (
        get_racked_servers(estate)
        .join(
            aggregate(attachments, ["server_key"], "count(*) AS working_attachments"),
            "server_key",
            "left",
        )
        .join(
            _intersect_critical_devices(
                attachments.join(
                    _find_critical_devices(operational_estate, layout), _DEVICE_KEY
                ),
                ["server_key"],
            ),
            "server_key",
            "left",
        )
        .selectExpr(
            "server_key",
            "site_key",
            *coalesce_zero_exprs("working_attachments"),
            f"{state_expr} AS state",
            "coalesce(critical, array()) AS critical_devices",
        )
    )


def _find_critical_devices(operational_estate: Estate, layout: SiteLayout) -> DataFrame:
    """For each device that reaches a site's routers, list the ``critical`` devices on every path, including itself."""
    operational_links = links(operational_estate, "status", "scope").where(
        f"{LINK_IS_OPERATIONAL} AND ({IS_BACKBONE}) IS NOT TRUE"
    )
    both_directions = (
        "source_device_key, target_device_key, target_device_key, source_device_key"
    )
    edges = operational_links.selectExpr(
        f"stack(2, {both_directions}) AS (neighbour, device_key)"
    ).where("neighbour <> device_key")
    edges = materialize(
        edges.join(
            operational_estate.network_devices, "device_key", "left_semi"
        ).distinct()
    )
    routers = get_core_devices(
        operational_estate, "router_01", "router_02", layout=layout
    ).selectExpr(
        "site_key", "explode(array_compact(array(router_01, router_02))) AS device_key"
    )
    routers = materialize(extend(routers, critical="array(device_key)"))

    # Rows are only added and lists only shrink, so the iteration has converged once both totals are unchanged.
    reachable, totals = routers, None
    while totals != (
        totals := reachable.selectExpr("count(*)", "sum(size(critical))").first()
    ):
        neighbour_paths = edges.join(
            reachable.withColumnRenamed("device_key", "neighbour"), "neighbour"
        )
        paths = neighbour_paths.selectExpr(
            *_DEVICE_KEY, "array_union(critical, array(device_key)) AS critical"
        )
        reachable = materialize(
            _intersect_critical_devices(union_by_name(routers, paths), _DEVICE_KEY)
        )
    return reachable


def _intersect_critical_devices(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Intersect the ``critical`` lists for each key.

    A null sentinel is appended to every list, so its count is the number of lists. Devices that tie with it are in
    all of them.
    """
    exploded = paths.selectExpr(
        *keys, "explode(array_append(critical, NULL)) AS device"
    )
    device_counts = aggregate(exploded, [*keys, "device"], "count(*) AS votes")
    ranked = extend(
        device_counts,
        place=f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY votes DESC)",
    )
    return aggregate(
        ranked.where("place = 1"), keys, "sort_array(collect_list(device)) AS critical"
    )
