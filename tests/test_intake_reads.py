"""Tests that each telemetry ingestion step reads only the files and columns it needs."""

import re

from coldaisle import Estate, Store
from coldaisle.ingest import raw_telemetry
from coldaisle.reports.ingested import ingest_to_server_report
from coldaisle.sinks.tables import AppendOnlyTable
from coldaisle.streaming import server_metrics
from tests.builders import NOW, DataFolder, at, event, metric, rack, server, site
from tests.support import get_executed_plan, collect_values

CPU = "cpu_utilization_percent"


def test_step_scans_only_its_source_table_and_new_files(
    spark, tmp_path, store_dir, monkeypatch
):
    plans = {}
    original_append = AppendOnlyTable.append

    def spy_append(table: AppendOnlyTable, df, batch_id: int) -> None:
        plans[table.folder.uri.rpartition("/")[2]] = get_executed_plan(df)
        original_append(table, df, batch_id)

    monkeypatch.setattr(AppendOnlyTable, "append", spy_append)
    folder = DataFolder(tmp_path / "50% [new] a+b %20 é")
    folder.add(
        sites=[site("hq", racks=[rack("r")])], servers=[server("a", rack_id="r")]
    )
    duplicates = [
        metric(2, "a", NOW, **{CPU: 90.0}),
        metric(1, "a", NOW, **{CPU: 10.0}),
    ]
    folder.add(server_metrics=duplicates, topic_events=[event(1, "logs.system", {})])
    ingest_to_server_report(spark, folder.path, store_dir)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plans["receipts"])
    assert "payload" in scanned_columns and "labels" not in scanned_columns

    folder.add(
        server_metrics=[metric(3, "a", at(days=-1))],
        topic_events=[event(2, "logs.system", {})],
    )
    report = ingest_to_server_report(spark, folder.path, store_dir)
    assert collect_values(report, "stored_samples", "observed_at", CPU) == [
        (2, NOW, 10)
    ]
    assert collect_values(
        Store(spark, store_dir).log("receipts").read(), "msg_offset"
    ) == [1, 2]


def test_batch_is_read_once_and_only_replacement_samples_are_reread(
    spark, folder, store_dir, monkeypatch
):
    batches = []
    scans = []
    original_only = raw_telemetry._only
    original_append = AppendOnlyTable.append

    def spy_only(batch_df, kind: str):
        batches.append(
            (
                batch_df.count(),
                batch_df._jdf.queryExecution().analyzed().rdd().isCheckpointed(),
            )
        )
        return original_only(batch_df, kind)

    def spy_append(table: AppendOnlyTable, df, batch_id: int) -> None:
        if table.folder.uri.endswith("withdrawn_samples"):
            scans.append(
                df._jdf.queryExecution()
                .sparkPlan()
                .collectLeaves()
                .head()
                .metadata()
                .toString()
            )
        original_append(table, df, batch_id)

    monkeypatch.setattr(raw_telemetry, "_only", spy_only)
    monkeypatch.setattr(AppendOnlyTable, "append", spy_append)
    folder.add(
        sites=[site("hq", racks=[rack("r")])],
        servers=[server("a", rack_id="r")],
        server_metrics=[],
    )
    duplicate = metric(5, "a", NOW, **{CPU: 90.0})
    folder.add(
        server_metrics=[
            metric(6, None, NOW),
            duplicate,
            duplicate,
            metric(7, "a", None),
        ]
    )
    folder.add(
        server_metrics=[metric(8, "a", at(days=-1))],
        topic_events=[event(n, "logs.system", {}) for n in (1, 2)],
    )
    report = ingest_to_server_report(spark, folder.path, store_dir)
    assert collect_values(report, "stored_samples", CPU) == [(2, 90)]
    assert set(batches) == {(3, True)}

    folder.add(server_metrics=[metric(1, "a", NOW, **{CPU: 10.0})])
    assert collect_values(
        ingest_to_server_report(spark, folder.path, store_dir), "stored_samples", CPU
    ) == [(2, 10)]
    store = Store(spark, store_dir)
    assert collect_values(
        store.log("withdrawn_samples").read(), "msg_offset.offset_0"
    ) == [5]
    assert collect_values(store.log("rich_quarantine").read(), "msg_offset") == [6, 7]
    assert scans and all("IsNotNull(replaces.precedence)" in scan for scan in scans)


def test_rejected_messages_are_found_without_shuffling_valid_messages(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages = [
        metric(0, "a", NOW),
        metric(1, "a", NOW, pue=0.5),
        metric(2, "b", NOW, pue=0.5),
        metric(3, None, NOW),
    ]
    estate = Estate(
        session,
        folder.add(
            servers=[server("a")], server_metrics=[*messages, metric(4, "b", NOW)]
        ),
    )
    rejected_df = server_metrics.get_rejected_rich_messages(
        estate.server_metrics, estate.servers
    )
    assert "BroadcastHashJoin" in get_executed_plan(rejected_df)
    assert collect_values(rejected_df, "msg_offset", "reject_reason") == [
        (1, "pue is out of range"),
        *((offset, "server_key is unknown") for offset in (2, 3, 4)),
    ]
