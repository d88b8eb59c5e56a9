"""A small synthetic infrastructure dataset made up almost entirely of edge cases."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.builders import (
    DataFolder,
    alert,
    application,
    at,
    cluster,
    device,
    event,
    link,
    message_id,
    metric,
    nic,
    node,
    pod,
    rack,
    server,
    site,
    vm,
)

SPECIAL_CHARS_TEXT = ' re\nay, "quoted" \\ \r ü \N{GRINNING FACE} '


def _vlan(key: str, vlan_id: int) -> dict:
    return {
        "vlan_key": key,
        "vlan_id": vlan_id,
        "vrf_name": "main",
        "cidr": "10.0.0.0/8",
        "status": "degraded",
    }


def _sites() -> list[dict]:
    power_fields = {
        "facility_power_capacity_kw": Decimal(2000),
        "facility_power_used_kw": Decimal(1005),
        "pue": Decimal("1.51"),
    }
    duplicate_key_racks = [
        rack("r1", rack_key="relay", used_rack_units=23, max_power_watts=0),
        rack("r2", rack_key="relay", row_key="b"),
    ]
    return [
        site(
            "hub-0",
            region="north",
            city="Oslo",
            racks=duplicate_key_racks,
            vlans=[_vlan("v110", 110), _vlan("v120", 120)],
            **power_fields,
        ),
        site(
            "hub",
            region="north",
            name="Hub-0",
            environment="Production",
            racks=[rack("r3", used_rack_units=50)],
        ),
        site(
            "far",
            name=SPECIAL_CHARS_TEXT,
            racks=[rack("r4", rack_units=0)],
            attributes='{"tier":null}',
            pue=Decimal("1.50"),
        ),
        site(
            "bare",
            health_status="critical",
            facility_power_capacity_kw=Decimal(0),
            facility_power_used_kw=Decimal(1),
        ),
    ]


def _servers() -> list[dict]:
    nics = [
        nic("b", "hub-0-t-access-01", vlan_key="v110"),
        nic("a", "hub-0-core-01", redundancy_role="secondary"),
    ]
    attributes = json.dumps(
        {"business_service": "", "criticality": None, "warranty_expiry": "2025-02-30"}
    )
    return [
        server(
            "host",
            rack_id="r1",
            hypervisor_key="h1",
            nics=nics,
            attributes=attributes,
            manufacturer="\tA ",
        ),
        server(
            "metal",
            rack_id="r1",
            status="failed",
            health_status="WARNING",
            manufacturer=" ",
            nics=nics[:1],
        ),
        server(
            "idle",
            rack_id="r3",
            hypervisor_key="h2",
            status="maintenance",
            health_status="critical",
            nics=nics,
        ),
        server("loose", hypervisor_key="h3", owner_key="lab", status="retired"),
        server("gone", status="retired", last_seen_at=at(minutes=-30), rack_id="r4"),
    ]


def _devices() -> list[dict]:
    def make_circuit(key: str, target: str | None, latency_ms: int, **fields) -> dict:
        return link(
            key,
            target,
            scope="inter_data_center",
            latency_ms=Decimal(latency_ms),
            **fields,
        )

    interface = {
        "interface_name": "p1",
        "ip_addresses": [],
        "attributes": '{"layer":null,"x":null,"rx_utilization_pct":"0.15"}',
    }
    hub0_links = [
        make_circuit("hub-0:hub:a", "hub-core-rtr-01", 0),
        make_circuit("hub-0:far", "edge", 5),
        make_circuit("none", None, 1),
    ]
    hub_links = [
        make_circuit("hub:hub-0:b", "hub-0-core-rtr-02", 3, status="down"),
        make_circuit("far:hub", "edge", 5),
    ]
    default_device_keys = (
        "hub-0-core-01",
        "hub-0-core-02",
        "hub-core-01",
        "hub-core-02",
        "hub-core-rtr-02",
        "-core-01",
    )
    return [
        device(
            "hub-0-core-rtr-01",
            rack_id="r1",
            links=hub0_links,
            management_address="::1",
        ),
        device(
            "hub-0-core-rtr-02",
            rack_id="r2",
            links=[make_circuit("x:x", "hub-0-core-rtr-02", 1)],
        ),
        device(
            "hub-core-rtr-01",
            rack_id="r3",
            links=hub_links,
            attributes='{"open_alerts":"n/a","temperature_c":"7.5"}',
        ),
        device("hub-0-edge-fw-01", status="failed", links=[link("l1", "edge")]),
        device(
            "hub-0-t-access-01",
            rack_id="r1",
            role="Core/ACCESS",
            interfaces=[interface],
            links=[link("l2", "hub-core-02")],
        ),
        device("edge", rack_id="r4"),
        *map(device, default_device_keys),
    ]


def _workloads() -> dict[str, list[dict]]:
    def make_workload(
        uid: str, application_index: str, desired_replicas: int | None
    ) -> dict:
        defaults = {"namespace": "main", "name": uid, "workload_type": "Deployment"}
        return {
            "workload_uid": uid,
            **defaults,
            "desired_replicas": desired_replicas,
            "labels": {"z": "", "application_index": application_index},
        }

    container = {"name": "c", "image": "i", "status": "running"}
    pods = [
        pod("p1", "1", node_uid="on-vm", containers=[container]),
        pod("p2", "01", node_uid="on-metal", phase="Succeeded", workload_uid="w2"),
        pod("p3", "1.0", node_uid="on-loose-vm", phase="Failed", workload_uid="w3"),
        pod("p4", "2", phase="Pending"),
        pod("p5", node_uid="nowhere"),
    ]
    nodes = [
        node("on-vm", vm_key="v1"),
        node("on-metal", server_key="metal"),
        node("on-loose-vm", vm_key="v3"),
        node("nowhere"),
    ]
    workloads = [
        make_workload("w1", "+1", 0),
        make_workload("w2", "1", 5),
        make_workload("w3", "one", None),
    ]
    hosting_sites = [
        {"site_key": key, "is_primary": key != "bare"}
        for key in ("hub-0", "hub", "bare")
    ]
    shared_fields = {"home_site_key": "hub-0", "application_index": 1}
    return {
        "k8s_clusters": [
            cluster(
                "c1", site_key="hub-0", nodes=nodes, pods=pods, workloads=workloads
            ),
            cluster("empty", site_key="far", namespaces=[]),
            cluster(
                "adrift",
                status="retired",
                nodes=[node("n", server_key="gone")],
                pods=[pod("p6", "1", node_uid="n")],
            ),
        ],
        "applications": [
            application(
                "a1",
                hosting=hosting_sites,
                service_keys=["pay", "mail"],
                criticality="high",
                **shared_fields,
            ),
            application("a2", service_keys=["pay"], status="planned", **shared_fields),
            application("a3", hosting=hosting_sites[2:], **shared_fields),
        ],
    }


def _events() -> list[dict]:
    def make_finding(offset: int, event_type: str, **payload) -> dict:
        return event(offset, "ai.findings", payload, event_type=event_type)

    def make_app_metric(offset: int, error_rate, **time_delta) -> dict:
        return event(
            offset,
            "application.metrics",
            {"error_rate_percent": error_rate},
            asset_id="a1",
            observed_at=at(**time_delta),
        )

    def make_vm_metric(offset: int, cpu_percent, **fields) -> dict:
        utilization = {
            "cpu_utilization_percent": cpu_percent,
            "memory_utilization_percent": "1.005",
            "storage_utilization_percent": -5,
        }
        return event(
            offset,
            "vm.metrics",
            {**utilization, "available": "FALSE"},
            asset_id="v1",
            **fields,
        )

    return [
        event(
            1,
            "topology.events",
            {},
            event_type="application.deployed",
            asset_id="a1",
            observed_at=at(minutes=-20),
        ),
        event(
            2, "topology.events", {}, event_type="application.deployed", asset_id="a1"
        ),
        *(
            make_app_metric(10 + n, 2**n, minutes=minutes)
            for n, minutes in enumerate((-80, -60, -20, 0, 0, 40, 60, 61))
        ),
        make_app_metric(20, "n/a"),
        make_vm_metric(21, 999.995),
        make_vm_metric(22, 999.994, message_id=message_id(21)),
        make_vm_metric(23, 2.675, message_id=message_id(21)),
        make_vm_metric(24, 1, observed_at=at(days=-2)),
        make_finding(
            30, "incident.correlated", incident_key="i", impacted_services='["text"]'
        ),
        make_finding(
            31,
            "incident.correlated",
            incident_key="i",
            impacted_services=["b", "a"],
            severity="info",
        ),
        make_finding(
            32,
            "incident.correlated",
            incident_key="i",
            status="resolved",
            correlated_event_count="8",
        ),
        make_finding(
            33,
            "forecast.prediction",
            metric_name="m",
            predicted_value=85,
            threshold_value="85",
        ),
        make_finding(
            34, "forecast.prediction", metric_name="m", predicted_breach_at="soon"
        ),
        make_finding(
            35, "rca.completed", incident_key="i", probable_cause=SPECIAL_CHARS_TEXT
        ),
        make_finding(36, "anomaly.detected", metric_name="m", severity=None),
        *[make_finding(37, "Anomaly.Detected", metric_name="m")] * 2,
        event(
            38,
            "ingestion.errors",
            {"error_message": "z"},
            event_type="ingestion.event_rejected",
        ),
        event(
            39,
            "ingestion.errors",
            {"error_message": "a"},
            event_type="ingestion.event_rejected",
        ),
    ]


def _metrics() -> list[dict]:
    baseline_metrics = [
        metric(
            100 + n, "host", at(minutes=-5 * n - 5), cpu_utilization_percent=n % 2 + 0.5
        )
        for n in range(30)
    ]
    return [
        *baseline_metrics,
        *[
            metric(
                1,
                "host",
                at(),
                cpu_utilization_percent=101.0,
                network_latency_ms=9.0,
                pue=None,
                available=False,
            ),
        ]
        * 2,
        metric(2, "host", at()),
        *(
            metric(
                3 + n,
                "stranger",
                at(days=-4, hours=n),
                memory_utilization_percent=85.0 + n,
            )
            for n in range(3)
        ),
        metric(9, "gone", at(days=-31), storage_free_bytes=2**63 - 1),
        metric(10, "metal", at(days=-31), storage_free_bytes=2**63 - 1),
    ]


def populate_edge_cases(folder: DataFolder) -> str:
    vms = [
        vm(
            "v1",
            hypervisor_key="h1",
            memory_bytes=10 * 2**30,
            ip_addresses=["::1", "10.0.0.1"],
            hostname="RELAY",
        ),
        vm(
            "host",
            hypervisor_key="h1",
            health_status="",
            monitoring_status="unmonitored",
            owner_key="own",
        ),
        vm("v3", hypervisor_key="h3", status="failed", owner_key="own"),
        vm("homeless"),
    ]
    alert_targets = [
        ("vm", "v1"),
        ("vm", "host"),
        ("server", "host"),
        ("rack", "r1"),
        ("site", "hub-0"),
        ("vm", "v3"),
        ("rack", "relay"),
    ]
    alerts = [
        *(
            alert(*target, at(minutes=-15 * n))
            for n, target in enumerate(alert_targets)
        ),
        alert(
            "rack",
            "r2",
            at(minutes=15, microseconds=1),
            status="acknowledged",
            severity="critical",
        ),
        alert(
            "server",
            "idle",
            at(days=-1),
            status="resolved",
            alert_key="alert-server-idle",
            resolved_at=at(),
        ),
    ]
    return folder.add(
        sites=_sites(),
        servers=_servers(),
        virtual_machines=vms,
        network_devices=_devices(),
        alerts=alerts,
        topic_events=_events(),
        server_metrics=_metrics(),
        owner_directory=[
            {"owner_key": "own", "owner_name": SPECIAL_CHARS_TEXT, "owner_type": "team"}
        ],
        business_services=[
            {
                "service_key": key,
                "service_name": "Twin",
                "criticality": "low",
                "status": "active",
                "owner_key": owner,
            }
            for key, owner in (("pay", "own"), ("unused", "nobody"))
        ],
        rack_details=[
            {
                "rack_id": "r1",
                "room_name": "Hall",
                "row_name": "A",
                "temperature_c": Decimal("-0.5"),
            }
        ],
        **_workloads(),
    )
