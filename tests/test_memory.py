"""Tests that streams deduplicate using Spark's state store, without rescanning earlier batches."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coldaisle import Estate, Store
from coldaisle.ingest.gateway import gateway_event_ingest
from coldaisle.inventory.upserts import upsert_owners
from coldaisle.streaming import enrichment
from coldaisle.streaming.audit import event_audit_stream
from coldaisle.streaming.findings import anomaly_ingest
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import (
    STATE_SETTINGS,
    STATE_STORE_PROVIDER,
    Pace,
    consume,
)
from tests.builders import NOW, at, event, message_id, rack, row_message, server, site
from tests.support import collect_values


def corrupt_table_files(table_path: Path) -> None:
    """Overwrite a table's Parquet files with invalid bytes so that any scan of them fails."""
    files = list(table_path.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_large_batch_drops_old_duplicates_without_reading_earlier_batches(
    spark, folder, store_dir
):
    def ingest_batch(start_offset: int, *extra_events: dict) -> None:
        events = [
            *(
                event(n, "logs.system", {})
                for n in range(start_offset, start_offset + 100_000)
            ),
            *extra_events,
        ]
        event_audit_stream(spark, folder.add(topic_events=reversed(events)), store_dir)

    ingest_batch(0)
    corrupt_table_files(Path(store_dir, "audit"))
    late_fields = {"received_at": at(days=900)}
    duplicates = (
        event(300_000 + n, "logs.system", {}, message_id=message_id(n), **late_fields)
        for n in (0, 100_000)
    )
    ingest_batch(100_000, *duplicates)

    appended_df = Store(spark, store_dir).log("audit").added_by(1)
    assert collect_values(appended_df, "msg_offset") == list(range(100_000, 200_000))
    checkpoint_dir = Path(store_dir, "_checkpoint", "audit")
    assert STATE_STORE_PROVIDER in (checkpoint_dir / "offsets" / "1").read_text()
    assert not any(spark.conf.get(setting, None) for setting in STATE_SETTINGS)
    state_df = spark.read.load(str(checkpoint_dir), "statestore")
    assert (state_df.select("key.*").columns, state_df.count()) == (
        ["message_id"],
        200_000,
    )


def test_retried_batch_yields_same_deduplicated_rows(spark, folder, store_dir):
    received_batches, pending_errors = [], []

    def process_batch(deduplicated_df, batch_id: int) -> None:
        received_batches.append(
            (batch_id, collect_values(deduplicated_df, "msg_offset"))
        )
        if pending_errors:
            raise pending_errors.pop()

    def run_stream(*offsets: int) -> None:
        folder.add(
            topic_events=[
                event(n, "logs.system", {}, message_id=message_id(n % 10))
                for n in offsets
            ]
        )
        events_df = Estate(spark, folder.path).stream("topic_events")
        consume(
            "once",
            *deduplicate_stream(events_df, process_batch),
            Store(spark, store_dir),
        )

    run_stream(1)
    pending_errors.append(OSError("the cluster went away"))
    with pytest.raises(StreamingQueryException):
        run_stream(22, 12, 11)
    run_stream(32, 33)
    assert received_batches == [(0, [1]), (1, [12]), (1, [12]), (2, [33])]


def test_gateway_deduplicates_messages_without_reading_audit_table(
    spark, folder, store_dir
):
    def ingest_requests(*request_ids: int) -> None:
        bodies = (
            json.dumps({"source_system": "probe", "message_id": message_id(n % 10)})
            for n in request_ids
        )
        requests = [
            dict(request_id=n, received_at=NOW, source_type="log", body=b)
            for n, b in zip(request_ids, bodies)
        ]
        gateway_event_ingest(spark, folder.add(gateway_requests=requests), store_dir)

    ingest_requests(1)
    corrupt_table_files(Path(store_dir, "audit"))
    corrupt_table_files(Path(store_dir, "topics"))
    ingest_requests(22, 12, 11)
    assert collect_values(
        Store(spark, store_dir).log("audit").added_by(1), "position.item_id"
    ) == [12]


def test_upsert_skips_duplicate_message_without_reading_applied_messages_table(
    spark, folder, store_dir
):
    def make_owner_message(offset: int, name: str, **overrides) -> dict:
        return row_message(
            offset,
            "owners",
            {"owner_key": "o", "name": name, "owner_type": "team"},
            **overrides,
        )

    upsert_owners(
        spark, folder.add(inventory_messages=[make_owner_message(1, "Old")]), store_dir
    )
    corrupt_table_files(Path(store_dir, "applied_messages"))
    folder.add(
        inventory_messages=[
            make_owner_message(2, "New"),
            make_owner_message(3, "Old", message_id="m1"),
        ]
    )
    assert collect_values(
        upsert_owners(spark, folder.path, store_dir), "name", "applied"
    ) == [("New", 2)]


def test_invalid_finding_does_not_mark_message_id_as_seen(spark, folder, store_dir):
    for offset, payload in enumerate(
        [{}, {"metric_name": "first valid"}, {"metric_name": "too late"}]
    ):
        anomaly = event(
            offset,
            "anomalies.events",
            payload,
            event_type="anomaly.detected",
            message_id=message_id(0),
        )
        anomalies_df = anomaly_ingest(
            spark, folder.add(topic_events=[anomaly]), store_dir
        )
    assert collect_values(anomalies_df, "metric_name") == ["first valid"]


@pytest.mark.parametrize("inventory_changes", [False, True])
def test_enrichment_builds_context_once_per_inventory_version(
    spark, folder, monkeypatch, inventory_changes
):
    folder.add(
        sites=[site("hq", racks=[rack("r1")])], servers=[server("a", rack_id="r1")]
    )
    for offset, key in enumerate("ab"):
        folder.add(
            topic_events=[
                event(offset, "logs.system", {}, asset_id=key, site_id="claimed")
            ]
        )
    built_contexts = []
    original_asset_context = enrichment.asset_context

    def spy_asset_context(estate: Estate, layout):
        built_contexts.append(original_asset_context(estate, layout))
        if inventory_changes and len(built_contexts) == 1:
            folder.add(servers=[server("b", rack_id="r1")])
        return built_contexts[-1]

    monkeypatch.setattr(enrichment, "asset_context", spy_asset_context)
    enriched_df = enrichment.enrich_events(
        spark, folder.path, pace=Pace(files_per_batch=1)
    )
    second_row = (
        ("b", "server", "r1", "hq")
        if inventory_changes
        else ("b", "unknown", None, "claimed")
    )
    assert collect_values(
        enriched_df, "asset_id", "asset_type", "rack_id", "site_key"
    ) == [("a", "server", "r1", "hq"), second_row]
    assert len(built_contexts) == 1 + inventory_changes
