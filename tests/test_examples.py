"""Job tests on small datasets with explicit expected results. Several rerun a job after the inventory changes."""

from datetime import date

from coldaisle import Scope, Store
from coldaisle.inventory.lifecycle import raise_health_alerts
from coldaisle.inventory.upserts import upsert_racks
from coldaisle.questions.requests import AggregateRequest, Metric, semantic_aggregate
from coldaisle.reports.network import port_connectivity_report
from coldaisle.reports.services import business_service_report
from coldaisle.streaming.findings import finding_ingest
from coldaisle.streaming.server_metrics import (
    latest_server_metrics,
    server_metric_ingest,
)
from coldaisle.streaming.vm_metrics import vm_state_tracking
from coldaisle.telemetry import quality
from coldaisle.telemetry.coverage import telemetry_coverage
from coldaisle.topology.redundancy import single_points_of_failure
from tests.builders import (
    NOW,
    DataFolder,
    alert,
    application,
    at,
    device,
    event,
    link,
    metric,
    nic,
    rack,
    row_message,
    server,
    site,
    vm,
)
from tests.support import collect_values

SITES = [site("hq", racks=[rack("r1")]), site("far", racks=[rack("r2")])]


def test_missing_port_speed_defaults_to_zero(spark, folder):
    ports = [
        {"interface_name": "p1", "speed_bps": 25 * 10**9},
        {"interface_name": "p2", "speed_bps": None},
    ]
    nics = [nic(f"eth{n}", "switch", switch_interface=f"p{n}") for n in (1, 2, 3)]
    folder.add(sites=SITES, servers=[server("s", rack_id="r1", nics=nics)])
    report = port_connectivity_report(
        spark, folder.add(network_devices=[device("switch", interfaces=ports)])
    )
    assert collect_values(report, "switch_interface", "speed_gbps") == [
        ("p1", 25),
        ("p2", 0),
        ("p3", 0),
    ]


def test_tracks_vms_added_between_runs(spark, folder, store_dir):
    def make_vm_event(offset: int, vm_key: str) -> dict:
        payload = {
            f"{resource}_utilization_percent": 50 + offset
            for resource in ("cpu", "memory", "storage")
        }
        return event(offset, "vm.metrics", payload, asset_id=vm_key)

    vm_state_tracking(
        spark,
        folder.add(virtual_machines=[vm("a")], topic_events=[make_vm_event(1, "a")]),
        store_dir,
    )
    folder.add(
        virtual_machines=[vm("b"), vm("silent")], topic_events=[make_vm_event(2, "b")]
    )
    vms_df = vm_state_tracking(spark, folder.path, store_dir)
    expected = [("a", 51, True), ("b", 52, True), ("silent", 10, False)]
    assert (
        collect_values(vms_df, "vm_key", "cpu_utilization_pct", "updated") == expected
    )


def test_resumed_run_reflects_inventory_changes(spark, folder, store_dir):
    payload = {
        f"{resource}_utilization_percent": 50
        for resource in ("cpu", "memory", "storage")
    }
    samples = [
        event(offset, "vm.metrics", payload, asset_id=key)
        for offset, key in enumerate("ab")
    ]
    vm_state_tracking(
        spark,
        folder.add(virtual_machines=[vm("a"), vm("b")], topic_events=samples),
        store_dir,
    )
    folder.replace(
        virtual_machines=[vm("b", status="stopped", last_seen_at=at(hours=1))]
    )
    vms_df = vm_state_tracking(spark, folder.path, store_dir)
    assert collect_values(vms_df, "vm_key", "status", "updated") == [
        ("b", "stopped", False)
    ]


def test_alert_resolved_between_runs_is_reported_as_resolved(spark, folder, store_dir):
    existing = alert("server", "s", at(days=-1), alert_key="alert-server-s")
    raise_health_alerts(
        spark,
        folder.add(servers=[server("s", health_status="critical")], alerts=[existing]),
        store_dir,
    )
    folder.replace(
        servers=[server("s")],
        alerts=[existing | {"status": "resolved", "resolved_at": at(hours=1)}],
    )
    alerts = raise_health_alerts(spark, folder.path, store_dir, at(hours=2))
    expected = [("resolved", "warning", at(hours=1), "untouched")]
    assert (
        collect_values(alerts, "status", "severity", "resolved_at", "outcome")
        == expected
    )


def test_alert_is_reopened_on_rerun_and_persists_after_recovery(
    spark, folder, store_dir, tmp_path
):
    def run(data_dir: str, hours: int) -> list[tuple]:
        return collect_values(
            raise_health_alerts(spark, data_dir, store_dir, at(hours=hours)),
            "outcome",
            "opened_at",
        )

    unhealthy_dir = folder.add(servers=[server("s", health_status="critical")])
    recovered_dir = DataFolder(tmp_path / "later").add(
        servers=[server("s")], alerts=[alert("site", "hq")]
    )
    assert run(unhealthy_dir, 1) == [("opened", at(hours=1))]
    assert run(unhealthy_dir, 2) == [("reopened", at(hours=2))]
    assert run(recovered_dir, 3) == [("untouched", NOW), ("untouched", at(hours=2))]


def test_finding_summary_includes_site_with_only_incident_updates(spark, folder):
    updates = [
        event(
            n,
            "ai.findings",
            {"incident_key": "i"},
            event_type="incident.correlated",
            site_id=site_id,
        )
        for n, site_id in enumerate("AB")
    ]
    summary_df = finding_ingest(spark, folder.add(topic_events=updates))
    assert collect_values(summary_df, "site_id", "incidents", "rejected_events") == [
        ("A", 1, 0),
        ("B", 0, 0),
    ]


def test_aggregates_preserve_dates_and_disambiguate_metric_labels(spark, folder):
    host = server(
        "s", rack_id="r1", warranty_expiry=date(2030, 1, 2), hypervisor_key="h"
    )
    folder.add(
        sites=SITES, servers=[host], virtual_machines=[vm("v", hypervisor_key="h")]
    )

    def run_aggregate(*metrics: Metric) -> list[tuple]:
        request = AggregateRequest(entity="servers", metrics=metrics)
        return collect_values(
            semantic_aggregate(spark, folder.path, request), "metric", "value"
        )

    assert run_aggregate(Metric("min", "warranty_expiry")) == [
        ("min", date(2030, 1, 2))
    ]
    assert run_aggregate(Metric(), Metric("min", "warranty_expiry")) == [
        ("count", "1"),
        ("min", "2030-01-02"),
    ]
    two_sums = run_aggregate(Metric("sum", "gpu_count"), Metric("sum", "vm_count"))
    assert two_sums == [("sum(gpu_count)", 0), ("sum(vm_count)", 1)]


def test_invalid_rich_messages_are_quarantined_once_with_reject_reason(
    spark, folder, store_dir
):
    messages = [
        metric(1, "s", NOW),
        metric(2, "who", NOW),
        metric(3, "s", NOW, pue=None),
        metric(4, "s", NOW, pue=0.9),
    ]
    server_metric_ingest(
        spark, folder.add(servers=[server("s")], server_metrics=messages * 2), store_dir
    )
    assert collect_values(
        Store(spark, store_dir).log("quarantine").read(), "msg_offset", "reject_reason"
    ) == [
        (2, "server_key is unknown"),
        (3, "pue is missing"),
        (4, "pue is out of range"),
    ]


def test_latest_metrics_are_filtered_by_scope_and_joined_to_coverage(spark, folder):
    samples = [
        metric(1, "a", at(hours=-1)),
        metric(2, "a", NOW, network_latency_ms=7.0),
        metric(3, "b", NOW),
    ]
    servers = [
        server("a", rack_id="r1"),
        server("b", rack_id="r2"),
        server("mute", rack_id="r2"),
    ]
    folder.add(sites=SITES, servers=servers, server_metrics=samples)
    assert collect_values(
        latest_server_metrics(spark, folder.path, scope=Scope(site_key="far")),
        "server_key",
    ) == ["b"]
    coverage = telemetry_coverage(spark, folder.path, with_readings=True)
    assert collect_values(coverage, "server_key", "network_latency_ms") == [
        ("a", 7),
        ("b", 1),
        ("mute", None),
    ]


def test_rejected_rack_is_retried_on_redelivery(spark, folder):
    row = {"site_key": "hq", "room_key": "hall", "row_key": "new", "name": "New"}
    rack_msg = row_message(
        1, "racks", row | {"rack_key": "k", "rack_units": "42", "status": "active"}
    )
    messages = [
        rack_msg,
        row_message(2, "rows", row),
        rack_msg | {"msg_offset": 3},
        rack_msg | {"msg_offset": 4},
    ]
    racks = upsert_racks(spark, folder.add(sites=SITES, inventory_messages=messages))
    assert collect_values(racks.where("is_new"), "rack_key", "applied") == [("k", 1)]


def test_service_levels_are_weighted_by_traffic(spark, folder):
    def make_app_event(
        offset: int, app_key: str, request_rate: object, latency: float
    ) -> dict:
        slis = {
            "latency_ms": latency,
            "availability_percent": 99,
            "error_rate_percent": 1,
        }
        return event(
            offset,
            "application.metrics",
            {"requests_per_minute": request_rate, **slis},
            asset_id=app_key,
        )

    criticality = {"pay": "low", "idle": "high", "unused": "critical"}
    folder.add(
        business_services=[
            {"service_key": key, "criticality": level}
            for key, level in criticality.items()
        ],
        applications=[
            application("shop", service_keys=["pay"]),
            application("quiet", service_keys=["pay", "idle"]),
        ],
        topic_events=[
            make_app_event(1, "shop", 30, 10),
            make_app_event(2, "shop", "10", 50),
            make_app_event(3, "shop", "n/a", 1),
            make_app_event(4, "quiet", 0, 9),
        ],
    )
    columns = (
        "list_position",
        "service_key",
        "readings",
        "reporting_applications",
        "latency_ms",
    )
    expected = [
        (1, "unused", 0, 0, None),
        (2, "idle", 1, 1, None),
        (3, "pay", 3, 2, 20),
    ]
    assert (
        collect_values(business_service_report(spark, folder.path), *columns)
        == expected
    )


def test_detects_stuck_sensors_across_chunks_and_samples_over_an_hour_late(
    scattered, folder, monkeypatch
):
    monkeypatch.setattr(quality, "_SAMPLES_PER_CHUNK", 5)
    cpu_values = [1.0] * 11 + [2.0] * 12 + [3.0] + [2.0] * 30
    samples = [
        metric(
            n,
            "s",
            at(minutes=n),
            **dict(zip(quality.SENSORS, (value, float(n), float(n)))),
        )
        for n, value in enumerate(cpu_values)
    ]
    out_of_order = [
        metric(100 + n, "t", at(minutes=minutes))
        for n, minutes in enumerate((90, 30, 29))
    ]
    folder.add(
        servers=[server("s"), server("t")],
        server_metrics=samples + out_of_order + samples[:2],
    )
    report = quality.telemetry_data_quality(scattered, folder.path)
    assert collect_values(
        report, "rows_received", "redelivered", "stored", "late", "stuck"
    ) == [(59, 2, 57, 1, 42)]


def test_critical_devices_lie_on_every_working_path(spark, folder):
    adjacency = {
        "hq-core-rtr-01": ["left", "hq-core-rtr-02"],
        "hq-core-rtr-02": ["right", "broken"],
        "left": ["ring-1", "ring-2", "ring-2", "left"],
        "edge": ["ring-1", "ring-2", "broken"],
        **{name: [] for name in ("right", "ring-1", "ring-2")},
    }
    devices = [
        device(key, links=[link(f"{key}/{peer}", peer) for peer in peers])
        for key, peers in adjacency.items()
    ]
    backbone = link("far", "right", scope="inter_data_center")
    devices += [device("broken", status="failed"), device("remote", links=[backbone])]
    uplinks = {
        "both": ["edge", "right"],
        "deep": ["edge"],
        "twice": ["ring-1", "ring-2"],
        "cut": ["broken", "remote"],
    }
    servers = [
        server(key, rack_id="r1", nics=[nic(peer, peer) for peer in peers])
        for key, peers in uplinks.items()
    ]
    report = single_points_of_failure(
        spark, folder.add(sites=SITES, servers=servers, network_devices=devices)
    )
    assert collect_values(
        report, "server_key", "working_attachments", "state", "critical_devices"
    ) == [
        ("both", 2, "redundant", []),
        ("cut", 1, "isolated", []),
        ("deep", 1, "single_point", ["edge", "hq-core-rtr-01", "left"]),
        ("twice", 2, "single_point", ["hq-core-rtr-01", "left"]),
    ]
