"""Tests for cabling plans, routes and connected components on small synthetic networks, with explicit expected rows."""

from decimal import Decimal

from coldaisle.topology.planning import (
    access_uplink_plan,
    assign_switch_ports,
    backbone_mesh_plan,
    backbone_ring_plan,
    prune_reversed_links,
)
from coldaisle.topology.routes import backbone_latency_from_hub, network_islands
from tests.builders import device, link, rack, server, site
from tests.support import collect_values

BACKBONE = {"scope": "inter_data_center"}


def test_adjacent_servers_alternate_primary_switch(spark, folder):
    statuses = {"a": "active", "B": "failed", "c": "maintenance"}
    racked_servers = [
        server(key, rack_id="r", status=status) for key, status in statuses.items()
    ]
    folder.add(
        sites=[site("s", racks=[rack("r")])], servers=[*racked_servers, server("loose")]
    )
    ports_df = assign_switch_ports(spark, folder.path)
    assert collect_values(
        ports_df, "switch_key", "switch_interface", "server_key", "status"
    ) == [
        ("s-access-01", "Ethernet1/1/1", "B", "down"),
        ("s-access-01", "Ethernet1/1/2", "c", "maintenance"),
        ("s-access-01", "Ethernet1/2/1", "a", "up"),
        ("s-access-02", "Ethernet1/1/1", "a", "up"),
        ("s-access-02", "Ethernet1/2/1", "B", "down"),
        ("s-access-02", "Ethernet1/2/2", "c", "maintenance"),
    ]


def test_uplinks_are_planned_only_where_both_cores_exist(spark, folder):
    core_switch = device(
        "a-core-01", links=[link("back", "a-x-access-1", status="down")]
    )
    other_devices = map(
        device,
        ("a-core-02", "a-x-access-1", "a-x-ACCESS-2", "b-core-01", "b-x-access-1"),
    )
    folder.add(
        sites=[site("a"), site("b")], network_devices=[core_switch, *other_devices]
    )
    assert collect_values(
        access_uplink_plan(spark, folder.path), "link_key", "core_key", "is_built"
    ) == [
        ("a-x-access-1-uplink-a", "a-core-01", True),
        ("a-x-access-1-uplink-b", "a-core-02", False),
    ]


def test_mesh_plan_links_same_region_sites_with_both_routers(spark, folder):
    regions = {
        "a": "north",
        "b": "north",
        "c": "north",
        "d": "south",
        "e": None,
        "f": None,
    }
    router_keys = {f"{key}-core-rtr-0{n}" for key in regions for n in (1, 2)} - {
        "b-core-rtr-02",
        "c-core-rtr-02",
    }
    linked_router = device(
        "b-core-rtr-02", links=[link("back", "a-core-rtr-02", **BACKBONE)]
    )
    folder.add(
        sites=[site(key, region=regions[key]) for key in regions],
        network_devices=[linked_router, *map(device, router_keys)],
    )
    mesh_df = backbone_mesh_plan(spark, folder.path)
    assert collect_values(mesh_df, "link_key", "is_built") == [
        ("a:b:dci-a", False),
        ("a:b:dci-b", True),
    ]


def test_ring_plan_wraps_around_and_includes_sites_without_cores(spark, folder):
    folder.add(
        sites=map(site, "bca"),
        network_devices=[device(f"{key}-core-0{n}") for key in "ac" for n in (1, 2)],
    )
    ring = collect_values(
        backbone_ring_plan(spark, folder.path),
        "site_key",
        "ring_position",
        "next_site_key",
        "can_link",
    )
    assert ring == [("a", 1, "b", False), ("b", 2, "c", False), ("c", 3, "a", True)]


def test_reversed_link_is_pruned_only_if_backbone_has_its_counterpart(spark, folder):
    backbone = [
        link(key, None, **BACKBONE)
        for key in ("a:b:new", "b:a:old", "c:a:old", "a:a:loop", "plain")
    ]
    folder.add(
        network_devices=[
            device(
                "router",
                links=[*backbone, link("a:c:lan", None), link("b:a:lan", None)],
            )
        ]
    )
    remaining_keys = collect_values(
        prune_reversed_links(spark, folder.path), "link_key"
    )
    assert remaining_keys == [
        "a:a:loop",
        "a:b:new",
        "a:c:lan",
        "b:a:lan",
        "c:a:old",
        "plain",
    ]


def test_failed_device_and_down_link_each_split_network(spark, folder):
    devices = [
        device("a", links=[link("loop", "a")]),
        device("b", links=[link("ba", "a", status="degraded"), link("bc", "c")]),
        device("c", links=[link("cd", "d")], status="failed"),
        device("d", links=[link("da", "a", status="down"), link("nowhere", None)]),
    ]
    islands_df = network_islands(spark, folder.add(network_devices=devices))
    assert collect_values(islands_df, "device_key", "island_key", "island_size") == [
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 1),
        ("d", "d", 1),
    ]


def test_routes_minimize_latency_and_break_ties_by_hop_count(spark, folder):
    def make_circuit(
        source: str, target: str, latency_ms: int, status: str = "up"
    ) -> dict:
        return link(
            f"{source}:{target}:x",
            target,
            latency_ms=Decimal(latency_ms),
            status=status,
            **BACKBONE,
        )

    circuits = {
        "hub-0": [("a", 2), ("b", 9), ("c", 3), ("d", 1, "down")],
        "a": [("c", 1)],
        "b": [("a", 3)],
        "c": [],
        "d": [],
    }
    routers = [
        device(key, rack_id=key, links=[make_circuit(key, *edge) for edge in edges])
        for key, edges in circuits.items()
    ]
    folder.add(
        sites=[site(key, racks=[rack(key)]) for key in circuits],
        network_devices=routers,
    )
    assert collect_values(
        backbone_latency_from_hub(spark, folder.path), "site_key", "latency_ms", "hops"
    ) == [
        ("a", 2, 1),
        ("b", 5, 2),
        ("c", 3, 1),
        ("d", None, None),
        ("hub-0", 0, 0),
    ]
