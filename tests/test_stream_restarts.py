"""Tests that streaming output is unaffected by batch boundaries, redelivery, restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coldaisle import Pace
from coldaisle.catalog import discover_jobs
from coldaisle.plain_sql import build_job_sql
from coldaisle.sinks.tables import KeyedTable
from coldaisle.streaming.audit import event_audit_stream, event_rate_per_minute
from coldaisle.streaming.partitions import consumer_lag
from tests.builders import (
    DataFolder,
    alert,
    at,
    event,
    message_id,
    metric,
    server,
    site,
    vm,
)
from tests.support import assert_same_rows, read_table, rows_of, run_sql, collect_values

SOURCE_TABLES = {
    "finding_ingest": "topic_events",
    "incident_tracking": "topic_events",
    "collector_metric_ingest": "topic_events",
    "vm_state_tracking": "topic_events",
    "event_audit_stream": "topic_events",
    "enrich_events": "topic_events",
    "event_rate_per_minute": "topic_events",
    "interface_flap_stream": "topic_events",
    "incident_lifecycle_stream": "topic_events",
    "server_silence_alerts": "server_metrics",
    "server_metric_ingest": "server_metrics",
    "latest_server_metrics": "server_metrics",
    "sustained_breach_alerts": "server_metrics",
    "correlate_incidents": "alerts",
}


def generate_colliding_rows(table: str, rng: random.Random) -> list[dict]:
    """Generate out-of-order rows over a few keys and timestamps, so that late rows and duplicates often collide."""
    offsets = range(10**9, 10**9 + 900)
    if table == "alerts":
        return [
            alert(
                "site",
                "crowded",
                at(minutes=-5 * rng.randrange(2000)),
                alert_key=f"a{n}",
            )
            for n in offsets
        ]
    if table == "server_metrics":
        levels = [None, 10.0, 85.0, 90.0, 99.0, 101.0]
        return [
            metric(
                n,
                rng.choice("ab"),
                at(minutes=-12 * rng.randrange(400)),
                memory_utilization_percent=rng.choice(levels),
            )
            for n in offsets
        ]

    def make_payload() -> dict:
        utilization = {
            f"{resource}_utilization_percent": rng.randrange(105)
            for resource in ("cpu", "memory", "disk", "storage")
        }
        return {
            **utilization,
            "temperature_celsius": "20.5",
            "interface": "p1",
            "oper_status": rng.choice(["up", "down", "?"]),
        }

    return [
        event(
            n,
            rng.choice(["server.metrics", "vm.metrics", "network.metrics"]),
            make_payload(),
            message_id=message_id(rng.randrange(40) if n % 2 else n),
            asset_id=rng.choice("ab"),
            observed_at=at(minutes=-20 * rng.randrange(8 if n % 2 else 80)),
        )
        for n in offsets
    ]


def split_into_three_deliveries(
    rows: list[dict], rng: random.Random
) -> list[list[dict]]:
    """Split rows into thirds by offset, redelivering some earlier rows; alerts have no offset and are sent once."""
    has_offsets = "msg_offset" in rows[0]
    rows = sorted(
        rows, key=lambda row: row["msg_offset"] if has_offsets else rng.random()
    )
    bounds = [len(rows) * n // 3 for n in range(4)]
    return [
        rows[start:end] + (rows[:start:10] if has_offsets else [])
        for start, end in zip(bounds, bounds[1:])
    ]


@pytest.fixture(scope="module")
def after_restarts(ahead_of_time, spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(job_name: str):
        table = SOURCE_TABLES[job_name]
        rng = random.Random(5)
        folder = DataFolder(root / job_name / "data")
        folder.copy_from(data_dir, leave_out=[table])
        folder.add(
            sites=[site("crowded")],
            servers=map(server, "ab"),
            virtual_machines=map(vm, "ab"),
        )
        deliveries = zip(
            *(
                split_into_three_deliveries(rows, rng)
                for rows in (
                    read_table(data_dir, table),
                    generate_colliding_rows(table, rng),
                )
            )
        )
        for base_rows, colliding_rows in deliveries:
            result_df = discover_jobs()[job_name](
                spark,
                folder.add(**{table: base_rows + colliding_rows}),
                str(root / job_name / "store"),
            )
        return rows_of(result_df), folder.path

    return ahead_of_time(run_with_restarts)


@pytest.mark.parametrize("case", SOURCE_TABLES)
def test_three_incremental_runs_match_batch_sql(case, after_restarts):
    rows, data_dir = after_restarts[case].result()
    assert_same_rows(rows, run_sql(build_job_sql(discover_jobs()[case]), data_dir))


def test_offsets_continue_across_runs_and_include_backfilled_event(
    spark, data_dir, folder, store_dir
):
    for delivery in split_into_three_deliveries(
        read_table(data_dir, "topic_events"), random.Random(5)
    ):
        lag_df = consumer_lag(spark, folder.add(topic_events=delivery), store_dir)
    assert_same_rows(rows_of(lag_df), run_sql(build_job_sql(consumer_lag), data_dir))

    lag_before = sum(collect_values(lag_df, "lag"))
    lag_df = consumer_lag(
        spark,
        folder.add(topic_events=[event(0, "vm.metrics", {}) | {"msg_offset": -1}]),
        store_dir,
    )
    assert sum(collect_values(lag_df, "lag")) == lag_before + 1


def test_crash_between_table_writes_causes_no_loss_or_duplicates(
    spark, folder, store_dir, monkeypatch
):
    def crash(*_):
        raise OSError("the cluster went away")

    event_rate_per_minute(
        spark, folder.add(topic_events=[event(1, "logs.system", {})]), store_dir
    )
    folder.add(topic_events=[event(n, "logs.system", {}) for n in (1, 2, 3)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash)
        event_rate_per_minute(spark, folder.path, store_dir)
    folder.add(topic_events=[event(n, "logs.system", {}) for n in (3, 4)])
    assert collect_values(
        event_rate_per_minute(spark, folder.path, store_dir), "event_count"
    ) == [4]


def test_event_rates_with_lateness_bound_match_batch_sql(spark, folder, store_dir):
    for offsets in ((1, 2, 3, 1), (2, 4, 5)):
        folder.add(
            topic_events=[
                event(n, "logs.system", {}, received_at=at(minutes=-(n % 3)))
                for n in offsets
            ]
        )
        rates_df = event_rate_per_minute(
            spark, folder.path, store_dir, lateness="10 minutes"
        )
    assert_same_rows(
        rows_of(rates_df), run_sql(build_job_sql(event_rate_per_minute), folder.path)
    )


def test_stream_starts_on_empty_source_and_reads_one_file_per_batch(
    spark, folder, store_dir
):
    assert event_audit_stream(spark, folder.path, store_dir).isEmpty()
    for offsets in ([1], [1, 2], [2]):
        folder.add(
            topic_events=[event(offset, "logs.system", {}) for offset in offsets]
        )
    ledger_df = event_audit_stream(
        spark, folder.path, store_dir, Pace(files_per_batch=1)
    )
    assert collect_values(ledger_df, "first_offset") == [1, 2]
    assert any("batch=1" in file for file in ledger_df.inputFiles())


def test_stream_with_trigger_interval_runs_until_stopped(spark, folder, store_dir):
    session = spark.newSession()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            event_audit_stream,
            session,
            folder.path,
            store_dir,
            Pace(interval="1 second"),
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for offset in (1, 2):
                folder.add(topic_events=[event(offset, "logs.system", {})])
                while (
                    query.isActive
                    and not Path(store_dir, "audit", f"batch={offset - 1}").exists()
                ):
                    time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_values(future.result(), "first_offset") == [1, 2]


def test_stream_rejects_store_owned_by_another_stream(spark, folder, store_dir):
    event_audit_stream(spark, folder.path, store_dir)
    with pytest.raises(ValueError, match="audit"):
        event_rate_per_minute(spark, folder.path, store_dir)


@pytest.mark.parametrize("name", ["interface_flap_stream", "sustained_breach_alerts"])
def test_series_skewed_into_one_hour_is_split_into_slices(
    scattered, folder, store_dir, name
):
    rng, table = random.Random(9), SOURCE_TABLES[name]
    rows = [
        {**row, "observed_at": at(seconds=rng.randrange(300))}
        for row in generate_colliding_rows(table, rng)
    ]
    for delivery in (rows[:450], rows[450:]):
        result_df = discover_jobs()[name](
            scattered, folder.add(**{table: delivery}), store_dir
        )
    assert_same_rows(
        rows_of(result_df), run_sql(build_job_sql(discover_jobs()[name]), folder.path)
    )
    assert (
        scattered.read.parquet(f"{store_dir}/bucket_summaries/batch=0")
        .select("slice")
        .distinct()
        .count()
        > 4
    )
