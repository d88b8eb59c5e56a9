"""Tests that reports include the data stored by the ingestion and analytics jobs."""

import json
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldaisle import Scope, Store
from coldaisle.analytics.computed_findings import computed_findings_report
from coldaisle.catalog import discover_jobs
from coldaisle.ingest.health import recent_events, source_health
from coldaisle.ingest.raw_telemetry import raw_events_to_telemetry
from coldaisle.inventory.entities import ENTITIES
from coldaisle.plain_sql import build_job_sql
from coldaisle.plans.scope import LAST_FOUR_DAYS
from coldaisle.reports.findings import anomaly_report, findings_kpis
from coldaisle.reports.ingested import ingest_to_server_report, uploads_to_rack_report
from coldaisle.reports.racks import rack_overview
from coldaisle.reports.servers import server_overview
from coldaisle.streaming.audit import event_audit_stream
from coldaisle.streaming.server_metrics import (
    collector_metric_ingest,
    server_metric_ingest,
)
from coldaisle.telemetry.fleet import fleet_metric_series
from tests.builders import (
    NOW,
    alert,
    at,
    event,
    landing_file,
    message_id,
    metric,
    rack,
    server,
    site,
    vm,
)
from tests.support import assert_same_rows, rows_of, run_sql, collect_values

CPU = "cpu_utilization_percent"


def load(cpu: float) -> dict:
    return {
        CPU: cpu,
        "memory_utilization_percent": 1,
        "disk_utilization_percent": 1,
        "temperature_celsius": 20,
    }


def make_metric_request(
    request_id: int, server_key: str, cpu: float, received_at=NOW, **fields
) -> dict:
    body = {
        "source_system": "probe",
        "asset_id": server_key,
        "observed_at": NOW.isoformat(),
        "payload": load(cpu),
    }
    request = {
        "request_id": request_id,
        "received_at": received_at,
        "source_type": "telemetry",
    }
    return {**request, "body": json.dumps(body | fields)}


def make_upload(file_id: int, entity: str, *rows: dict) -> dict:
    columns = ENTITIES[entity].columns
    lines = [columns, *([str(row.get(name, "")) for name in columns] for row in rows)]
    return landing_file(
        file_id, "inventory", f"{entity}.csv", "\n".join(map(",".join, lines))
    )


@pytest.fixture
def small_estate(folder):
    racks = [rack("r1", current_power_watts=1250), rack("r2", health_status="warning")]
    servers = [
        server("a", rack_id="r1", hypervisor_key="h"),
        server("b", rack_id="r1"),
        server("c", rack_id="r2"),
    ]
    folder.add(
        sites=[site("hq", racks=racks)],
        servers=servers,
        virtual_machines=[vm("v", hypervisor_key="h")],
    )
    folder.add(alerts=[alert("vm", "v")])
    return folder


def test_channels_merge_by_precedence_regardless_of_arrival_order(
    spark, small_estate, store_dir
):
    published = []

    def sink(records, batch_id: int) -> None:
        published.extend(collect_values(records, "topic", "key"))

    def run_report(**tables):
        return ingest_to_server_report(
            spark, small_estate.add(**tables), store_dir, sink=sink
        )

    columns = (
        "server_key",
        "stored_samples",
        "channel",
        CPU,
        "collector_events",
        "vm_count",
        "open_alerts",
    )
    first_df = run_report(
        gateway_requests=[
            make_metric_request(1, "a", 10),
            make_metric_request(2, "b", 11),
        ]
    )
    assert collect_values(first_df, *columns[:4]) == [
        ("a", 1, "gateway", 10),
        ("b", 1, "gateway", 11),
        ("c", 0, None, None),
    ]
    assert published == [("server.metrics", "a"), ("server.metrics", "b")]
    overview_df = server_overview(spark, small_estate.path, from_stores=[store_dir])
    assert collect_values(overview_df, "server_key", CPU) == [
        ("a", 10),
        ("b", 11),
        ("c", None),
    ]

    exporter = {"source_system": "hq-node-exporter"}
    collector_events = [
        event(n, "server.metrics", load(20), asset_id=key, **exporter)
        for n, key in enumerate("ab")
    ]
    rich_metrics = [
        metric(1, "a", NOW, **{CPU: 30.0}),
        metric(2, "a", at(days=-1)),
        metric(3, "a", at(hours=1), pue=0.5),
    ]
    assert collect_values(
        run_report(topic_events=collector_events, server_metrics=rich_metrics), *columns
    ) == [
        ("a", 2, "rich", 30, 1, 1, 1),
        ("b", 1, "collector", 20, 1, 0, 0),
        ("c", 0, None, None, 0, 0, 0),
    ]
    series_df = fleet_metric_series(spark, small_estate.path, from_stores=[store_dir])
    assert collect_values(series_df, "observed_at", "servers", CPU) == [
        (at(days=-1), 1, 1),
        (NOW, 2, 25),
    ]
    assert collect_values(
        Store(spark, store_dir).log("rich_quarantine").read(), "reject_reason"
    ) == ["pue is out of range"]


def test_deduplication_keeps_earliest_arrival_even_if_read_in_later_batch(
    spark, small_estate, store_dir
):
    feed_json = json.dumps(
        {"server_id": "a", "observed_at": NOW.isoformat(), **load(90)}
    )
    later_requests = [
        make_metric_request(3, "a", 10, at(minutes=3)),
        make_metric_request(4, "b", 11, at(minutes=4), message_id=message_id(7)),
    ]
    small_estate.add(
        gateway_requests=[
            *later_requests,
            make_metric_request(5, "b", 12, at(minutes=5)),
        ]
    )
    raw_events_to_telemetry(spark, small_estate.path, store_dir)
    # The earliest copy of message 7 is for another server, so request 4 is dropped as a duplicate and 5 is kept.
    small_estate.add(
        landing_files=[landing_file(1, "server", "early.json", feed_json)],
        gateway_requests=[make_metric_request(1, "c", 13, message_id=message_id(7))],
    )
    stored_df = raw_events_to_telemetry(spark, small_estate.path, store_dir)
    expected = [("a", "feed", 90), ("b", "gateway", 12), ("c", "gateway", 13)]
    assert collect_values(stored_df, "server_key", "channel", CPU) == expected


@pytest.mark.parametrize("has_offsets", [True, False])
def test_consumers_accept_stream_of_broker_records(
    spark, small_estate, tmp_path, has_offsets
):
    envelope = event(0, "server.metrics", {}, asset_id="b") | {"payload": load(20)}
    messages = [metric(0, "a", NOW, **{CPU: 30.0}), envelope]
    broker_dir = str(tmp_path / "broker")
    values = [
        json.dumps(message, default=lambda timestamp: timestamp.isoformat()).encode()
        for message in messages
    ]
    records = pa.table(
        {
            "topic": ["server.metrics"] * 3,
            "key": [b"a", b"b", None],
            "value": [*values, b"not JSON"],
        }
    )
    pq.write_to_dataset(
        records.append_column("offset", [[5, 6, 7]]) if has_offsets else records,
        broker_dir,
    )
    stream_df = spark.readStream.schema(spark.read.parquet(broker_dir).schema).parquet(
        broker_dir
    )

    assert collect_values(
        server_metric_ingest(spark, small_estate.path, records=stream_df),
        "server_key",
        CPU,
    ) == [("a", 30)]
    store_dir = str(tmp_path / "collected")
    assert collect_values(
        collector_metric_ingest(spark, small_estate.path, store_dir, records=stream_df),
        "server_key",
    ) == ["b"]
    assert Store(spark, store_dir).log("quarantine").read().count() == 1
    assert collect_values(
        server_overview(spark, small_estate.path, Scope(server_key="b"), [store_dir]),
        CPU,
    ) == [20]


def test_telemetry_from_multiple_stores_merges_by_precedence(
    spark, small_estate, tmp_path
):
    small_estate.add(
        server_metrics=[
            metric(9, "a", NOW, **{CPU: 30.0}),
            metric(8, "c", NOW, **{CPU: 31.0}),
        ],
        topic_events=[
            event(n, "server.metrics", load(20), asset_id=key)
            for n, key in enumerate("bc")
        ],
    )
    store_dirs = [str(tmp_path / "rich"), str(tmp_path / "collected")]
    server_metric_ingest(spark, small_estate.path, store_dirs[0])
    collector_metric_ingest(spark, small_estate.path, store_dirs[1])
    for from_stores in (store_dirs, store_dirs[::-1]):
        overview_df = server_overview(spark, small_estate.path, from_stores=from_stores)
        assert collect_values(overview_df, "server_key", CPU) == [
            ("a", 30),
            ("b", 20),
            ("c", 31),
        ]


def test_rack_reports_include_uploaded_racks_and_servers(
    spark, small_estate, store_dir
):
    rack_defaults = {
        "site_key": "hq",
        "room_key": "hall",
        "row_key": "a",
        "rack_units": 40,
        "status": "active",
    }
    new_rack = {
        "rack_key": "r3",
        "name": "A new one",
        "used_rack_units": 10,
        "temperature_c": "21.555",
    }
    moved_server = {
        "server_key": "a",
        "hostname": "a",
        "site_key": "hq",
        "rack_key": "r3",
        "serial_number": "serial-a",
    }
    small_estate.add(
        rack_details=[
            {"rack_id": name, "temperature_c": Decimal(18)} for name in ("r1", "r2")
        ],
        landing_files=[
            make_upload(
                1,
                "servers",
                moved_server | {"server_type": "blade", "status": "active"},
            ),
            make_upload(
                2,
                "racks",
                rack_defaults | new_rack,
                rack_defaults
                | {"rack_key": "r2", "name": "R2", "health_status": "critical"},
            ),
        ],
    )
    columns = (
        "list_position",
        "rack_key",
        "is_new",
        "free_units",
        "power_kw",
        "temperature_c",
        "vm_count",
    )
    for _ in range(2):
        assert collect_values(
            uploads_to_rack_report(spark, small_estate.path, store_dir),
            *columns,
            "open_alerts",
        ) == [
            (1, "r2", False, 40, 0, None, 0, 0),
            (2, "r3", True, 30, 0, Decimal("21.56"), 1, 1),
            (3, "r1", False, 48, Decimal("1.3"), 18, 0, 0),
        ]
    overview_df = rack_overview(spark, small_estate.path, from_stores=[store_dir])
    assert collect_values(overview_df, "rack_key", "server_count") == [
        ("r1", 1),
        ("r2", 1),
        ("r3", 1),
    ]


def test_computed_findings_are_stored_idempotently_with_reported_findings(
    spark, data_dir, store_dir
):
    def run_job_sql(job_name: str, columns: str, join_clause: str = "") -> list[dict]:
        return run_sql(
            f"SELECT {columns} FROM ({build_job_sql(discover_jobs()[job_name])}) {join_clause}",
            data_dir,
        )

    computed_findings_report(spark, data_dir, store_dir)
    rows = rows_of(computed_findings_report(spark, data_dir, store_dir))
    site_join = f"LEFT JOIN (SELECT server_key, site_key FROM ({build_job_sql(server_overview)})) USING (server_key)"
    root_join = f"JOIN ({build_job_sql(discover_jobs()['incident_service_impact'])}) USING (site_key, started_at, alert_count)"
    series_cols = "site_key AS site_id, server_key AS asset_id, metric_name"
    anomaly_cols = "actual_value, baseline_value, severity"
    progress_cols = "alert_count AS event_count, confidence"
    incident_cols = "started_at AS found_at, site_key AS site_id, root_entity_key AS asset_id, severity, status"
    expected = {
        ("anomaly", "computed"): run_job_sql(
            "detect_anomalies",
            f"observed_at AS found_at, {series_cols}, {anomaly_cols}",
            site_join,
        ),
        ("forecast", "computed"): run_job_sql(
            "forecast_breaches",
            f"{series_cols}, predicted_value, confidence",
            site_join,
        ),
        ("incident", "computed"): run_job_sql(
            "correlate_incidents", f"{incident_cols}, {progress_cols}", root_join
        ),
        ("root_cause", "computed"): run_job_sql(
            "correlate_incidents", f"{incident_cols}, NULL AS event_count", root_join
        ),
        ("anomaly", "reported"): run_job_sql(
            "anomaly_ingest", f"event_id, site_id, asset_id, {anomaly_cols}"
        ),
        ("forecast", "reported"): run_job_sql(
            "forecast_ingest", "event_id, generated_at AS found_at, threshold_value"
        ),
        ("incident", "reported"): run_job_sql(
            "incident_tracking", "event_id, root_asset_id AS asset_id, status"
        ),
        ("root_cause", "reported"): run_job_sql(
            "root_cause_ingest", "event_id, probable_cause, NULL AS severity"
        ),
    }
    for group, expected_rows in expected.items():
        actual_rows = (
            row for row in rows if (row["finding_type"], row["origin"]) == group
        )
        assert_same_rows(
            ({name: row[name] for name in expected_rows[0]} for row in actual_rows),
            expected_rows,
        )
    assert (
        max(
            Counter(
                row["event_id"] for row in rows if row["origin"] == "computed"
            ).values()
        )
        == 1
    )

    anomaly_ids = sorted(
        row["event_id"] for row in rows if row["finding_type"] == "anomaly"
    )
    assert (
        collect_values(
            anomaly_report(spark, data_dir, from_store=store_dir), "event_id"
        )
        == anomaly_ids
    )
    assert collect_values(
        findings_kpis(spark, data_dir, from_store=store_dir), "anomalies"
    ) == [len(anomaly_ids)]


def test_ingestion_health_from_audit_ledger_matches_source_data(
    spark, data_dir, store_dir
):
    event_audit_stream(spark, data_dir, store_dir)
    for report in (source_health, recent_events):
        stored_rows = rows_of(
            report(spark, data_dir, LAST_FOUR_DAYS, from_store=store_dir)
        )
        assert stored_rows
        assert_same_rows(stored_rows, rows_of(report(spark, data_dir, LAST_FOUR_DAYS)))


def test_report_on_empty_store_raises(spark, folder, store_dir):
    with pytest.raises(FileNotFoundError):
        server_overview(spark, folder.path, from_stores=[store_dir])
