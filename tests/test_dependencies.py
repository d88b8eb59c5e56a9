"""Tests for asset dependencies in one small site, with hand-computed expected rows."""

import pytest

from coldaisle.analytics.deployments import deployment_impact
from coldaisle.analytics.incidents import rank_root_causes
from coldaisle.reports.network import end_to_end_paths
from coldaisle.streaming.enrichment import enrich_events
from coldaisle.topology.impact import service_impact
from tests.builders import (
    alert,
    application,
    at,
    cluster,
    device,
    event,
    nic,
    node,
    pod,
    rack,
    server,
    site,
    vm,
)
from tests.support import collect_values


@pytest.fixture
def one_site(folder):
    """Build a site where ``shop`` runs on a VM on server ``host`` and ``wiki`` runs directly on server ``metal``."""
    vlans = [
        {"vlan_key": f"hq-{vlan_id}", "vlan_id": vlan_id} for vlan_id in (110, 120)
    ]
    nics = [nic("eth0", "spare", redundancy_role="secondary"), nic("eth1", "edge")]
    healthy_devices = map(device, ["hq-edge-fw-01", "hq-core-01", "edge", "spare"])
    nodes = [node("virtual", vm_key="v"), node("bare", server_key="metal")]
    pods = [
        pod("shop-1", "1", node_uid="virtual"),
        pod("idle", node_uid="virtual", phase="Pending"),
        pod("wiki-1", "2", node_uid="bare"),
    ]
    folder.add(
        sites=[site("hq", racks=[rack("r1")], vlans=vlans)],
        network_devices=[device("hq-core-rtr-01", status="failed"), *healthy_devices],
        servers=[
            server("host", rack_id="r1", hypervisor_key="h", nics=nics),
            server("metal", rack_id="r1"),
        ],
        virtual_machines=[vm("v", hypervisor_key="h", status="failed")],
        k8s_clusters=[cluster("c", site_key="hq", nodes=nodes, pods=pods)],
        applications=[
            application(
                "shop",
                home_site_key="hq",
                application_index=1,
                service_keys=["sign-in", "pay"],
            ),
            application(
                "wiki",
                home_site_key="hq",
                application_index=2,
                service_keys=["sign-in"],
            ),
        ],
    )
    return folder


def test_service_impact_reports_shortest_path_per_failed_asset_and_service(
    spark, one_site
):
    assert collect_values(
        service_impact(spark, one_site.path),
        "asset_key",
        "service_key",
        "hops",
        "applications",
    ) == [
        ("hq-core-rtr-01", "pay", 9, 1),
        ("hq-core-rtr-01", "sign-in", 8, 2),
        ("v", "pay", 4, 1),
        ("v", "sign-in", 4, 1),
    ]


def test_paths_use_primary_nic_and_exclude_bare_metal(spark, one_site):
    paths = end_to_end_paths(spark, one_site.path)
    route = ("hq", "hq-core-01", "edge", "host", "v", "c", "virtual")
    assert collect_values(paths, *paths.columns) == [
        ("idle", None, None, *route, "at_risk"),
        ("shop-1", "shop", "pay", *route, "healthy"),
        ("shop-1", "shop", "sign-in", *route, "healthy"),
    ]


def test_events_are_enriched_with_asset_location_and_dependents(spark, one_site):
    assets = ["c", "edge", "metal", "nobody", "v", "wiki"]
    events = (
        event(offset, "logs.system", {}, asset_id=key, site_id="named")
        for offset, key in enumerate(assets)
    )
    one_site.add(topic_events=events)
    enriched = enrich_events(spark, one_site.path)
    assert collect_values(enriched, *enriched.columns[3:]) == [
        ("c", "cluster", None, None, "hq", ["shop", "wiki"], ["pay", "sign-in"]),
        ("edge", "network_device", None, None, "named", ["shop"], ["pay", "sign-in"]),
        ("metal", "server", "metal", "r1", "hq", ["wiki"], ["sign-in"]),
        ("nobody", "unknown", None, None, "named", [], []),
        ("v", "vm", "host", "r1", "hq", ["shop"], ["pay", "sign-in"]),
        ("wiki", "application", None, None, "hq", ["wiki"], ["sign-in"]),
    ]


def test_root_causes_rank_by_downstream_alerting_assets_then_time(spark, one_site):
    alerting_entities = [
        ("vm", "v"),
        ("server", "metal"),
        ("server", "host"),
        ("rack", "r1"),
        ("vm", "v"),
    ]
    one_site.add(
        alerts=[
            alert(*entity, at(minutes=15 * step))
            for step, entity in enumerate(alerting_entities)
        ]
    )
    causes = rank_root_causes(spark, one_site.path)
    assert collect_values(
        causes, "cause_rank", "entity_key", "explained_assets", "confidence"
    ) == [
        (1, "r1", 3, 1.0),
        (2, "host", 1, 0.5),
        (3, "v", 0, 0.25),
        (4, "metal", 0, 0.25),
    ]


def test_deployment_windows_are_start_exclusive_and_end_inclusive(spark, folder):
    rates = {-60: 99, -59: 1, 0: "3", 30: "n/a", 60: 8, 61: 99}
    readings = [
        event(
            n,
            "application.metrics",
            {"error_rate_percent": rate},
            asset_id="shop",
            observed_at=at(minutes=minute),
        )
        for n, (minute, rate) in enumerate(rates.items())
    ]
    deployments = [
        event(
            offset,
            "topology.events",
            {},
            event_type="application.deployed",
            asset_id=key,
        )
        for offset, key in enumerate(["shop", "wiki", None], 10)
    ]
    impact = deployment_impact(
        spark, folder.add(topic_events=[*readings, *deployments])
    )
    assert collect_values(impact, *impact.columns[1:]) == [
        ("shop", at(), 2, 1, 2, 8),
        ("wiki", at(), 0, 0, None, None),
    ]
