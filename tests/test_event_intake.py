"""Test gateway and feed file ingestion against row-by-row reference implementations, over two runs of each stream."""

import json
import uuid
from collections import Counter

from coldaisle import Estate, Store
from coldaisle.ingest.envelopes import Publisher
from coldaisle.ingest.feeds import FeedArchive, feed_file_ingest, feed_file_outcomes
from coldaisle.ingest.gateway import (
    gateway_dead_letters,
    gateway_event_ingest,
    build_request_envelopes,
)
from coldaisle.ingest.raw_telemetry import raw_events_to_telemetry
from coldaisle.sources.topics import subscribe
from coldaisle.streaming.runner import consume
from coldaisle.streaming.vm_metrics import VmMetricConsumer
from tests.brute_force.events import (
    is_feed_file,
    read_feed_file,
    screen_request,
    compute_expected_telemetry,
)
from tests.builders import NOW, landing_file, vm
from tests.support import assert_same_rows, read_table, rows_of, collect_values


def body(**fields) -> str:
    return json.dumps({"source_system": "probe", **fields})


def make_requests(bodies, source_type="api", first_id=10**9) -> list[dict]:
    return [
        {
            "request_id": first_id + n,
            "received_at": NOW,
            "source_type": source_type,
            "body": text,
        }
        for n, text in enumerate(bodies)
    ]


# Synthetic request bodies and feed files, many of them intentionally malformed.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{",
    "1,2",
    '{"a":1}]',
    "{'source_system':'probe'}",
    body() + " x",
    body() + body(),
    body() + ",1",
    f" \n{body()}\t",
    body()[:-1] + ',"n":NaN}',
    body(pad="x" * (2**20 - len(body(pad="")))),
    body(pad="x" * (2**20 - len(body(pad="")) + 1)),
    *(
        body(source_system=value)
        for value in (None, "", " \N{NO-BREAK SPACE}", 0, 4.50, "\N{EM SPACE}né\n")
    ),
    *(
        body(topic=value)
        for value in (None, "", " ", " vm.metrics\n", "VM.metrics", "secrets", 5)
    ),
    *(
        body(payload=value, data={"a": 1})
        for value in (None, "{}", "", [], [{}], 3, {}, {"a": {"b": [1.0, None]}})
    ),
    *(body(data=value) for value in (None, "{}", {"text": 'a "b"\\'})),
    *(body(labels=value) for value in (None, "{}", [{"a": 1}], {"a": None})),
    *(
        body(message_id=value)
        for value in ("", "-", "AB" * 16, "a-" * 32, "a" * 33, "g" * 32, " " + "a" * 32)
    ),
    *(body(is_simulated=value) for value in (True, "tRuE", "yes", 1, "false")),
    *(
        body(event_type=value, asset_id=value, site_id=value)
        for value in ("", "  ", 12, " x ")
    ),
    *(
        body(observed_at=value)
        for value in (
            "",
            "2024",
            2024,
            "2024-02-30",
            "2024-02-29",
            "20240229",
            "2024-03-01T10",
            "2024-03-01 10:15Z",
            "20240301T101530+0530",
            "2024-03-01T10:15:30,123456789-08",
            "2024-03-01T10:15:60",
            "2024-03-01T25:00:00Z",
            "2024-03-01T10:15:30Z ",
            "2024-3-1",
            "now",
            "1200-01-01T00:00:00Z",
        )
    ),
    body(
        source_system="", topic="secrets", payload=None, message_id="x", observed_at="x"
    ),
    '{"source_system":"probe","payload":{"a":1,"a":1}}',
]
EDGE_CASE_FEED_FILES = [
    ("a.csv", ""),
    ("a.csv", "\N{BYTE ORDER MARK}\r\n\r\n"),
    ("a.csv", "asset_id\n"),
    ("a.csv", b"asset_id\n\xff\n"),
    (
        "a.csv",
        '\N{BYTE ORDER MARK}asset_id,note\r\n\r\n a ,"x\r\n""y"""\r\nb\r\nc,d,surplus\r\n,\r\n',
    ),
    ("a.csv", "note,note,,topic\n1,2,3,\n4\n"),
    (
        "a.csv",
        "server_id,device_id,timestamp,observed_at\n,d,never,\ns,,,2024-01-01\ns,,,soon\ns,,,\n",
    ),
    ("a.csv", "note,source_system\nshort\n"),
    ("a.json", ""),
    ("a.json", "[]"),
    ("a.json", "{}"),
    ("a.json", "null"),
    ("a.json", '{"a":1}\n{"a":2}'),
    ("a.json", '[{"a":1},"{}",{"a":2}]'),
    (
        "a.json",
        '[{"pod_id":7,"text":"5","n":5.0,"none":null,"deep":{"topic":["x\\n"]},"q\\"":""},{"topic":" "}]',
    ),
    (
        "a.json",
        '[{"asset_id":null,"server_id":"s","event_type":null,"is_simulated":"TRUE"},[]]',
    ),
    ("a.json.uploading", "{}"),
    ("a.CSV", "a\n1\n"),
]


def test_gateway_publishes_or_dead_letters_every_request(
    spark, data_dir, folder, store_dir
):
    base_requests = read_table(data_dir, "gateway_requests")
    edge_cases = make_requests(EDGE_CASE_BODIES) + make_requests(
        [body(), "[]", "{"], "API", first_id=2 * 10**9
    )
    gateway_event_ingest(spark, folder.add(gateway_requests=base_requests), store_dir)
    accepted = gateway_event_ingest(
        spark, folder.add(gateway_requests=edge_cases), store_dir
    )
    rejected = gateway_dead_letters(spark, folder.path, store_dir)

    validated = [screen_request(request) for request in base_requests + edge_cases]
    columns = accepted.drop("message_id").columns
    expected = [
        {name: row[name] for name in columns}
        for row in validated
        if not row["error_code"]
    ]
    assert_same_rows(rows_of(accepted.select(columns)), expected)
    dead_letter_fields = {
        "topic": "ingestion.errors",
        "event_type": "ingestion.event_rejected",
    }
    dead_letters = (
        {
            **row,
            **dead_letter_fields,
            "source_system": row["source_system"] or f"unknown-{row['source_type']}",
        }
        for row in validated
        if row["error_code"]
    )
    assert_same_rows(
        rows_of(rejected),
        [{name: row[name] for name in rejected.columns} for row in dead_letters],
    )

    ids = collect_values(accepted, "message_id", "supplied_id")
    derived_ids = [message_id for message_id, supplied_id in ids if supplied_id is None]
    assert all(
        message_id == (supplied_id or str(uuid.UUID(message_id)))
        for message_id, supplied_id in ids
    )
    assert len(set(derived_ids)) == len(derived_ids)
    statuses = Counter(
        collect_values(Publisher(Store(spark, store_dir)).audit.read(), "status")
    )
    assert statuses == {
        "published": len({message_id for message_id, _ in ids}),
        "rejected": rejected.count(),
    }


def test_derived_message_ids_are_stable_across_replays(spark, folder):
    requests = Estate(
        spark, folder.add(gateway_requests=make_requests([body(), body(), "{"]))
    ).gateway_requests
    first, second = (
        collect_values(build_request_envelopes(df), "message_id")
        for df in (requests, requests.repartition(3))
    )
    assert first == second and len(set(first)) == 3


def test_consumer_can_subscribe_to_gateway_topics(spark, folder, store_dir, tmp_path):
    metrics = {
        f"{resource}_utilization_percent": 5
        for resource in ("cpu", "memory", "storage")
    }
    bodies = [
        body(topic="vm.metrics", asset_id=key, payload=metrics)
        for key in ("known", "unknown")
    ] + [body()]
    gateway_event_ingest(
        spark,
        folder.add(
            gateway_requests=make_requests(bodies), virtual_machines=[vm("known")]
        ),
        store_dir,
    )
    topics = Publisher(Store(spark, store_dir)).topics
    for message in rows_of(topics.read()):
        envelope = json.loads(message["value"])
        assert (envelope["schema_version"], message["key"]) == (
            "1.0",
            envelope["asset_id"] or envelope["message_id"],
        )

    store = Store(spark, tmp_path / "consumer")
    consumer = VmMetricConsumer(store, Estate(spark, folder.path))
    consume(
        "follower", subscribe(spark, topics.folder.uri, ["vm.metrics"]), consumer, store
    )
    assert collect_values(consumer.telemetry.read(), "vm_key", "uptime_percent") == [
        ("known", 99.99)
    ]
    assert collect_values(
        consumer.quarantine.table.read(), "asset_id", "reject_reason"
    ) == [("unknown", "vm_key is unknown")]


def test_feed_files_publish_until_first_invalid_record(
    spark, data_dir, folder, store_dir
):
    base_files = read_table(data_dir, "landing_files")
    edge_cases = [
        landing_file(10**9 + n, "network", *file)
        for n, file in enumerate(EDGE_CASE_FEED_FILES * 2)
    ]
    feed_file_ingest(spark, folder.add(landing_files=base_files), store_dir)
    records = rows_of(
        feed_file_ingest(spark, folder.add(landing_files=edge_cases), store_dir)
    )

    parsed_files = [
        (file, *read_feed_file(file))
        for file in base_files + edge_cases
        if is_feed_file(file)
    ]
    assert_same_rows(
        records, [record for _, published, _ in parsed_files for record in published]
    )
    outcomes = [
        {
            "file_id": file["file_id"],
            "folder": file["folder"],
            "status": "rejected" if code else "published",
        }
        | {"error_code": code, "records_published": len(published)}
        for file, published, code in parsed_files
    ]
    assert_same_rows(
        rows_of(feed_file_outcomes(spark, folder.path, store_dir)), outcomes
    )

    store = Store(spark, store_dir)
    rejected = sorted((file["file_id"], code) for file, _, code in parsed_files if code)
    assert (
        collect_values(FeedArchive(store).reports.read(), "file_id", "error_code")
        == rejected
    )
    assert (
        collect_values(
            Publisher(store).dead_letters("position.item_id"), "item_id", "error_code"
        )
        == rejected
    )
    audited_ids = collect_values(
        Publisher(store).audit.read().where("status = 'published'"), "message_id"
    )
    assert audited_ids == sorted({record["message_id"] for record in records})


def test_discovers_feed_folders_created_after_first_run(
    spark, folder, store_dir, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    assert feed_file_ingest(spark, folder.path, store_dir, str(landing)).isEmpty()
    for name in ("server", "topology", "elsewhere"):
        (landing / name).mkdir()
        (landing / name / "events.json").write_text(json.dumps({"server_id": name}))
    records = feed_file_ingest(spark, folder.path, store_dir, str(landing))
    assert collect_values(records, "asset_id", "topic") == [
        ("server", "server.metrics"),
        ("topology", "topology.events"),
    ]


def test_raw_events_are_written_to_telemetry_exactly_once(
    spark, data_dir, folder, store_dir
):
    requests, files, servers = (
        read_table(data_dir, name)
        for name in ("gateway_requests", "landing_files", "servers")
    )
    cutoff = sorted(request["received_at"] for request in requests)[len(requests) // 2]
    folder.add(servers=servers)
    for is_after_cutoff in (False, True):
        folder.add(
            gateway_requests=[
                request
                for request in requests
                if (request["received_at"] > cutoff) == is_after_cutoff
            ],
            landing_files=[
                file
                for file in files
                if (file["arrived_at"] > cutoff) == is_after_cutoff
            ],
        )
        stored = raw_events_to_telemetry(spark, folder.path, store_dir)
    expected = compute_expected_telemetry(
        requests, files, {server["server_key"] for server in servers}
    )
    assert {sample["channel"] for sample in expected} == {"gateway", "feed"}
    assert_same_rows(rows_of(stored), expected)
