"""Tests that analyses share one telemetry scan and the finding consumer does not rescan its stream per finding type."""

import pytest

from coldaisle import Estate, Store
from coldaisle.analytics.computed_findings import computed_findings_report
from coldaisle.sinks.tables import SnapshotTable
from coldaisle.streaming import findings
from tests.builders import NOW, alert, at, event, message_id, metric, rack, server, site
from tests.support import get_executed_plan, collect_values

CPU = "cpu_utilization_percent"
DISK = "disk_utilization_percent"


def test_analyses_share_deduplicated_telemetry(spark, folder, store_dir, monkeypatch):
    plans, original_save = [], SnapshotTable.save

    def spy_save(table: SnapshotTable, df):
        plans.append(get_executed_plan(df))
        return original_save(table, df)

    monkeypatch.setattr(SnapshotTable, "save", spy_save)
    rising_disk = [
        metric(n, "a", at(days=n - 3), **{DISK: 10.0 * n}) for n in (1, 2, 3)
    ]
    duplicates = [
        metric(4, "a", NOW, **{CPU: 99.0}),
        {**metric(0, "a", NOW, **{CPU: 99.0}), "msg_offset": None},
    ]
    outage = metric(5, "b", NOW, available=False)
    null_key_samples = [
        metric(6, None, NOW, **{CPU: 99.0}),
        metric(7, "b", None, **{CPU: 99.0}),
    ]
    folder.add(
        sites=[site("hq", racks=[rack("r")]), site("lab", racks=[rack("s")])],
        servers=[server("a", rack_id="r"), server("b", rack_id="s")],
        alerts=[alert("server", "a"), alert("server", "b"), alert("rack", "s")],
        server_metrics=[*duplicates, *rising_disk, outage, outage, *null_key_samples],
    )
    report = computed_findings_report(spark, folder.path, store_dir)
    causes = report.where("finding_type = 'root_cause'")
    assert collect_values(causes, "site_id", "probable_cause") == [
        ("hq", "Undetermined"),
        ("lab", "Server outage"),
    ]
    assert collect_values(
        report.where(f"metric_name = '{DISK}'"), "predicted_value"
    ) == [pytest.approx(40)]
    evidence = findings.ROOT_CAUSES.stored(Store(spark, store_dir)).selectExpr(
        "explode(evidence) AS line"
    )
    assert "Samples that report a server unavailable: 1" in collect_values(
        evidence, "line"
    )
    assert len(plans) == 3 and not any("metrics:struct" in plan for plan in plans)


def test_ids_for_all_finding_types_are_extracted_in_one_pass(
    spark, folder, store_dir, monkeypatch
):
    leaf_counts = []
    original_consume = findings.consume

    def spy_consume(name: str, stream, *args) -> None:
        leaf_counts.append(
            stream._jdf.queryExecution().analyzed().collectLeaves().size()
        )
        original_consume(name, stream, *args)

    def make_anomaly(offset: int, msg_number: int, payload: dict) -> dict:
        return event(
            offset,
            "anomalies.events",
            payload,
            event_type="anomaly.detected",
            message_id=message_id(msg_number),
        )

    def run(*events: dict) -> None:
        estate = Estate(spark, folder.add(topic_events=events))
        consumer.run(
            "all", estate.stream("topic_events"), also=[store.log("seen").append]
        )

    monkeypatch.setattr(findings, "consume", spy_consume)
    store = Store(spark, store_dir)
    valid_payload = {"metric_name": CPU}
    consumer = findings.FindingConsumer(store)
    unknown_type_events = [
        event(3, "rca.events", {}, event_type=None),
        event(4, "rca.events", {}),
    ]
    run(
        make_anomaly(1, 1, {}),
        make_anomaly(2, 2, valid_payload),
        make_anomaly(2, 2, valid_payload),
        *unknown_type_events,
    )
    run(make_anomaly(5, 1, valid_payload), make_anomaly(6, 2, valid_payload))
    assert collect_values(findings.ANOMALIES.stored(store), "msg_offset") == [2, 5]
    assert collect_values(
        consumer.quarantine.table.read(), "msg_offset", "reject_reason"
    ) == [
        (1, "metric_name is missing"),
        (4, "event_type is unknown"),
    ]
    assert collect_values(store.log("seen").read(), "msg_offset") == [
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]
    assert leaf_counts == [2, 2]
