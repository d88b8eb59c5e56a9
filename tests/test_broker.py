"""Tests for broker consumers: partition ordering, offsets, lag and malformed records. All records are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from coldaisle import Store
from coldaisle.analytics.isolation_forest import FEATURES
from coldaisle.analytics.live_scoring import LiveScorer, live_anomaly_scoring
from coldaisle.catalog import discover_jobs
from coldaisle.inventory.upserts import inventory_merge_stream
from coldaisle.plain_sql import build_job_sql
from coldaisle.reports.ingested import ingest_to_server_report
from coldaisle.sources.topics import FINDING_TOPICS
from coldaisle.streaming.audit import event_audit_stream, event_rate_per_minute
from coldaisle.streaming.findings import INCIDENTS, finding_ingest
from coldaisle.streaming.partitions import (
    ConsumerGroup,
    consumer_lag,
    with_global_offsets,
)
from coldaisle.streaming.series import interface_flap_stream, sustained_breach_alerts
from coldaisle.streaming.server_metrics import latest_server_metrics
from tests.builders import (
    NOW,
    FakeBroker,
    at,
    event,
    metric,
    rack,
    row_message,
    server,
    site,
    vm,
)
from tests.support import assert_same_rows, read_table, rows_of, run_sql, collect_values

TOPIC = "logs.system"
GROUPS = (
    ConsumerGroup("all", (TOPIC,)),
    ConsumerGroup("tail", (TOPIC,), start="latest"),
)
PROGRESS_COLUMNS = (
    "consumer_group",
    "partition_id",
    "start_offset",
    "committed_offset",
    "end_offset",
    "consumed",
    "lag",
)


@pytest.fixture
def broker(spark, tmp_path) -> FakeBroker:
    return FakeBroker(spark, tmp_path / "broker")


def envelope(
    number: int, topic: str = TOPIC, payload: dict | None = None, **fields
) -> dict:
    return event(number, topic, {}, **fields) | {"payload": payload or {}, "labels": {}}


@pytest.mark.parametrize("crash", [OSError, SystemExit])
def test_consumer_groups_preserve_partition_order_and_recover_from_crash(
    spark, folder, store_dir, broker, crash
):
    first_offsets = {0: 5, 1: 900_000, 4: 70}
    batches_by_group = {"all": {}, "tail": {}}
    failures = []

    def produce(*steps: int) -> None:
        records = [
            (TOPIC, part, first + 2 * step, envelope(step))
            for part, first in first_offsets.items()
            for step in steps
        ]
        broker.add(*random.Random(0).sample(records, len(records)))

    def make_handler(name: str):
        def handle(records, number: int) -> None:
            positions = [(row["partition"], row["offset"]) for row in rows_of(records)]
            assert batches_by_group[name].setdefault(number, positions) == positions
            if name == "tail" and failures:
                raise failures.pop()

        return handle

    def run():
        options = {
            "records": broker.stream(),
            "handlers": {name: make_handler(name) for name in batches_by_group},
        }
        return consumer_lag(
            spark,
            folder.path,
            store_dir,
            groups=GROUPS,
            joined_at=None,
            paused_at=None,
            **options,
        )

    produce(0, 1)
    run()
    produce(1, 2, 2)
    failures.append(crash("the consumer went away"))
    with pytest.raises(crash):
        run()
    produce(0, 3)
    lag = run()

    for name, steps in (("all", range(4)), ("tail", range(2, 4))):
        consumed = [
            record
            for batch_id in sorted(batches_by_group[name])
            for record in batches_by_group[name][batch_id]
        ]
        for part, first in first_offsets.items():
            assert [
                offset for record_part, offset in consumed if record_part == part
            ] == [first + 2 * step for step in steps]
    assert collect_values(lag.where("partition_id IN (2, 4)"), *PROGRESS_COLUMNS) == [
        ("all", 2, 0, 0, 0, 0, 0),
        ("all", 4, 0, 77, 77, 4, 0),
        ("tail", 2, 0, 0, 0, 0, 0),
        ("tail", 4, 73, 77, 77, 2, 0),
    ]


def test_pause_blocks_subsequent_offsets_and_later_run_catches_up(
    spark, folder, store_dir
):
    def run(days_by_offset: dict[int, int], paused_at: datetime | None):
        events = [
            event(offset, TOPIC, {}, asset_id="a", received_at=at(days=day))
            for offset, day in days_by_offset.items()
        ]
        options = {
            "groups": GROUPS,
            "joined_at": at(days=-20),
            "paused_at": paused_at,
            "partitions": 1,
        }
        lag = consumer_lag(spark, folder.add(topic_events=events), store_dir, **options)
        return collect_values(lag, *PROGRESS_COLUMNS, "oldest_waiting_at")

    assert run({10: -30}, NOW) == [
        ("all", 0, 0, 1, 1, 1, 0, None),
        ("tail", 0, 1, 1, 1, 0, 0, None),
    ]
    assert run({10: -30, 20: -25, 30: -20, 40: -28, 50: 0, 60: -9}, NOW) == [
        ("all", 0, 0, 4, 6, 4, 2, at(days=-9)),
        ("tail", 0, 2, 4, 6, 2, 2, at(days=-9)),
    ]
    assert run({70: 1}, None) == [
        ("all", 0, 0, 7, 7, 7, 0, None),
        ("tail", 0, 2, 7, 7, 5, 0, None),
    ]


def test_rejects_invalid_start_and_duplicate_group_names(spark, folder):
    with pytest.raises(ValueError, match="earliest"):
        ConsumerGroup("g", (TOPIC,), start="middle")
    with pytest.raises(ValueError, match="names of their own"):
        consumer_lag(spark, folder.path, groups=GROUPS * 2)


def test_upsert_keeps_latest_update_per_partition_regardless_of_other_partitions(
    spark, folder, store_dir, broker
):
    def make_update(partition: int, offset: int, status: str) -> tuple:
        payload = {"incident_key": f"in partition {partition}", "status": status}
        return (
            "ai.findings",
            partition,
            offset,
            envelope(offset, payload=payload, event_type=INCIDENTS.event_type),
        )

    broker.add(
        make_update(1, 901, "resolved"),
        make_update(0, 10, "open"),
        make_update(0, 9, "resolved"),
        make_update(1, 900, "open"),
    )
    finding_ingest(spark, folder.path, store_dir, records=broker.stream())
    stored = collect_values(
        INCIDENTS.stored(Store(spark, store_dir)), "incident_key", "status"
    )
    assert stored == [("in partition 0", "open"), ("in partition 1", "resolved")]


def test_malformed_timestamp_is_quarantined_and_coverage_counts_broker_records(
    spark, folder, store_dir, broker
):
    servers = [server("a", rack_id="r1", hypervisor_key="h")]
    folder.add(
        sites=[site("hq", racks=[rack("r1")])],
        servers=servers,
        virtual_machines=[vm("v", hypervisor_key="h")],
    )
    metrics = {
        f"{resource}_utilization_percent": 1
        for resource in ("cpu", "memory", "disk", "storage")
    }
    metrics["temperature_celsius"] = 20
    collector_fields = {
        "payload": metrics,
        "asset_id": "a",
        "source_system": "hq-node-exporter",
    }
    broker.add(
        ("server.metrics", 0, 1, metric(1, "a", NOW, cpu_utilization_percent=30.0)),
        (
            "server.metrics",
            0,
            2,
            metric(2, "a", "half past nine", cpu_utilization_percent=99.0),
        ),
        (
            "server.metrics",
            1,
            1,
            envelope(3, observed_at=at(minutes=-1), **collector_fields),
        ),
        (
            "server.metrics",
            1,
            2,
            envelope(
                4, observed_at="soon", **collector_fields | {"source_system": "probe"}
            ),
        ),
        ("vm.metrics", 1, 1, envelope(5, payload=metrics, asset_id="v")),
    )
    report = ingest_to_server_report(
        spark, folder.path, store_dir, records=broker.stream()
    )
    columns = (
        "observed_at",
        "cpu_utilization_percent",
        "stored_samples",
        "collector_events",
        "vms_reporting",
    )
    assert collect_values(report, *columns) == [(NOW, 30, 2, 1, 1)]
    for table, reason in (
        ("rich", "observed_at is unreadable"),
        ("collector", "the envelope is unreadable"),
    ):
        assert collect_values(
            Store(spark, store_dir).log(f"{table}_quarantine").read(), "reject_reason"
        ) == [reason]
    assert collect_values(
        latest_server_metrics(spark, folder.path, records=broker.stream()), *columns[:2]
    ) == [(NOW, 30)]


def test_audit_log_ingests_broker_records_and_marks_malformed_ones_rejected(
    spark, folder, broker
):
    without_timezone = envelope(1, observed_at="2025-03-01T12:00:00")
    broker.add(
        (TOPIC, 0, 8, without_timezone),
        (TOPIC, 0, 9, envelope(1)),
        (TOPIC, 1, 8, "no envelope"),
    )
    audit_log = event_audit_stream(spark, folder.path, records=broker.stream())
    published, rejected = collect_values(audit_log, "status", "observed_at", "payload")
    assert published == ("published", datetime(2025, 3, 1, 12, tzinfo=UTC), "{}")
    assert (
        rejected[:2] == ("rejected", None)
        and json.loads(rejected[2])["input"] == '"no envelope"'
    )


def test_inventory_merge_ingests_row_messages_and_quarantines_malformed_ones(
    spark, folder, store_dir, broker
):
    owner = row_message(
        1, "owners", {"owner_key": "o", "name": "Ops", "owner_type": "team"}
    )
    broker.add(
        ("inventory.events", 0, 1, owner),
        ("inventory.events", 0, 2, ["not", "a", "row"]),
        (
            "inventory.events",
            0,
            3,
            row_message(3, "owners", {}, received_at="yesterday"),
        ),
        (TOPIC, 0, 1, envelope(1)),
    )
    runs = inventory_merge_stream(
        spark, folder.path, store_dir, records=broker.stream()
    )
    assert collect_values(runs, "file_run_id", "rows_processed", "status") == [
        ("run-1", 1, "completed")
    ]
    quarantined = Store(spark, store_dir).log("unreadable_messages").read()
    assert collect_values(quarantined, "msg_offset.offset", "reject_reason") == [
        (2, "message_id is unreadable"),
        (3, "received_at is unreadable"),
    ]


@pytest.mark.parametrize(
    "name",
    ["anomaly_ingest", "forecast_ingest", "incident_tracking", "root_cause_ingest"],
)
def test_findings_from_broker_match_findings_from_table(
    spark, data_dir, folder, broker, name
):
    events = [
        row
        for row in read_table(data_dir, "topic_events")
        if row["topic"] in FINDING_TOPICS
    ]
    parsed_events = (
        row | {field: json.loads(row[field]) for field in ("payload", "labels")}
        for row in events
    )
    broker.add(*((row["topic"], 0, row["msg_offset"], row) for row in parsed_events))
    stored = rows_of(discover_jobs()[name](spark, folder.path, records=broker.stream()))
    assert stored
    assert_same_rows(stored, run_sql(build_job_sql(discover_jobs()[name]), data_dir))


def test_event_rate_falls_back_to_observed_at_when_received_at_is_null(
    spark, folder, store_dir, broker
):
    sparse_fields = {
        "received_at": None,
        "source_type": None,
        "observed_at": at(seconds=-30),
    }
    broker.add(
        (TOPIC, 0, 1, envelope(1)),
        (TOPIC, 1, 1, envelope(2, **sparse_fields)),
        (TOPIC, 1, 2, "no envelope"),
    )
    event_rate_per_minute(spark, folder.path, store_dir, records=broker.stream())
    broker.add((TOPIC, 2, 1, envelope(1)), (TOPIC, 1, 3, envelope(3, **sparse_fields)))
    rates = event_rate_per_minute(
        spark, folder.path, store_dir, records=broker.stream()
    )
    assert collect_values(rates, *rates.columns) == [
        (at(minutes=-1), "unknown", 2),
        (NOW, "api", 1),
    ]


def test_flap_detection_breaks_timestamp_ties_by_offset(
    spark, folder, store_dir, broker
):
    def reading(offset: int, status: str, observed_at: object = NOW) -> tuple:
        message = envelope(
            offset,
            payload={"interface": "p1", "oper_status": status},
            observed_at=observed_at,
        )
        return "network.metrics", 2, offset, message | {"asset_id": "sw"}

    def run(*records: tuple) -> list[tuple]:
        broker.add(*records)
        ports = interface_flap_stream(
            spark, folder.path, store_dir, records=broker.stream()
        )
        return collect_values(ports, "readings", "flaps", "current_status")

    assert run(reading(10, "down"), reading(9, "up"), reading(11, "up", "soon")) == [
        (2, 1, "down")
    ]
    assert run(reading(10, "down"), reading(12, "down", at(days=-2))) == [
        (3, 2, "down")
    ]


def test_late_record_splits_breach_and_malformed_record_is_ignored(
    spark, folder, store_dir, broker
):
    def run(*samples: tuple) -> list[tuple]:
        messages = (
            metric(offset, "a", time, memory_utilization_percent=usage)
            for offset, time, usage in samples
        )
        broker.add(
            *(
                ("server.metrics", 1, message["msg_offset"], message)
                for message in messages
            )
        )
        alerts = sustained_breach_alerts(
            spark, folder.path, store_dir, records=broker.stream()
        )
        return collect_values(alerts, "started_at", "sample_count")

    assert run(
        *((n, at(minutes=n), 90) for n in range(5)), (5, "half past nine", 99)
    ) == [(NOW, 5)]
    assert run((6, at(seconds=90), 10), (7, at(minutes=3), 10)) == [(at(minutes=2), 3)]


def test_failing_group_does_not_block_others_and_new_partition_is_read_from_start(
    spark, folder, store_dir, broker
):
    attempts, consumed = [], []

    def fail_batch(records, number: int) -> None:
        attempts.append((number, collect_values(records, "partition", "offset")))
        raise OSError("the consumer went away")

    handlers = {
        "all": fail_batch,
        "tail": lambda records, _: consumed.extend(
            collect_values(records, "partition", "offset")
        ),
    }
    for positions in ([(0, 0)], [(0, 1), (7, 40), (7, 41)]):
        broker.add(
            *((TOPIC, *position, envelope(position[1])) for position in positions)
        )
        with pytest.raises(OSError):
            options = {"records": broker.stream(), "handlers": handlers}
            consumer_lag(
                spark,
                folder.path,
                store_dir,
                groups=GROUPS,
                joined_at=None,
                paused_at=None,
                **options,
            )
    assert attempts == [(0, [(0, 0)])] * 2
    assert consumed == [(0, 1), (7, 40), (7, 41)]


def test_global_offsets_merge_partitions_by_time_and_preserve_partition_order(
    spark, store_dir
):
    # Rows are (partition, offset, minute). The third record of partition 0 arrives late.
    rows = [(0, 7, 0), (0, 8, 20), (0, 9, 5), (1, 900, 10), (1, 901, 30)]
    schema = (
        "msg_offset struct<topic: string, partition: int, offset: bigint>, minute int"
    )
    records = spark.createDataFrame(
        [((TOPIC, part, offset), minute) for part, offset, minute in rows[::-1]], schema
    )
    rows_by_batch = {}

    def capture_batch(batch, batch_id: int) -> None:
        rows_by_batch[batch_id] = collect_values(batch, "msg_offset", "minute")

    process_batch = with_global_offsets(
        Store(spark, store_dir), capture_batch, "minute"
    )
    for batch_id in (0, 1, 1):
        process_batch(records, batch_id)
    assert rows_by_batch == {
        batch_id: list(enumerate([0, 10, 20, 5, 30], 1 + 5 * batch_id))
        for batch_id in (0, 1)
    }


def test_live_scoring_trains_on_all_partitions_and_publishes_each_finding_once(
    spark, folder, store_dir, broker
):
    rng, published = random.Random(5), []

    def record(number: int, time: object, level: float = 20) -> tuple:
        sample = metric(
            number,
            f"s{number}",
            time,
            **{name: rng.gauss(level, 1) for name in FEATURES},
        )
        return "server.metrics", number % 3, 10 ** (number % 3 + 3) + number, sample

    def run(*records: tuple):
        broker.add(*records)
        options = {
            "records": broker.stream(),
            "sink": lambda batch, _: published.extend(collect_values(batch, "key")),
        }
        return live_anomaly_scoring(spark, folder.path, store_dir, **options)

    spike = record(200, at(hours=1, minutes=1), level=60)
    run(
        *(record(n, at(hours=n // 120)) for n in range(130)),
        spike,
        record(201, "half past nine", level=60),
    )
    findings = run(spike, record(202, at(hours=1, minutes=2), level=60))
    assert collect_values(
        LiveScorer(Store(spark, store_dir)).cards.read(), "version", "samples"
    ) == [(1, 120)]
    assert sorted(published) == collect_values(findings, "server_key")
    assert {"s200", "s201", "s202"} & set(published) == {"s200", "s202"} and len(
        published
    ) < 5
