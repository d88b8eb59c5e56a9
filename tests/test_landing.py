"""Tests that landing folder ingestion loses no files, including backdated, empty, large and overwritten ones."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest

from coldaisle import Estate, Pace, Store
from coldaisle.ingest.feeds import feed_file_outcomes, validate_feed_files
from coldaisle.ingest.uploads import (
    inventory_file_intake,
    validate_uploads,
    build_row_messages,
)
from coldaisle.inventory.load import file_run_summary
from coldaisle.streaming.audit import event_audit_stream
from tests.builders import event, landing_file, site
from tests.support import collect_values

OWNERS_HEADER = "owner_key,name,owner_type,contact_email\n"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a landing file with mtime `NOON` + `seconds` and returns the landing folder."""

    def write_file(name: str, text: str, seconds: float = 0) -> str:
        path = tmp_path / "landing" / f"{name}.uploading"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (NOON.timestamp() + seconds,) * 2)
        path.replace(path.with_suffix(""))
        return str(tmp_path / "landing")

    return write_file


def count_nonempty_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_stream_reads_backfilled_file_regardless_of_age(spark, folder, store_dir):
    event_audit_stream(
        spark, folder.add(topic_events=[event(1, "logs.system", {})]), store_dir
    )
    folder.add(topic_events=[event(2, "logs.system", {})])
    os.utime(max((folder.root / "topic_events.parquet").iterdir()), (1e6, 1e6))
    assert collect_values(
        event_audit_stream(spark, folder.path, store_dir), "first_offset"
    ) == [1, 2]


def test_records_outcome_for_overwritten_empty_and_backdated_uploads(
    spark, folder, store_dir, drop
):
    def run_intake(landing_dir: str) -> list[tuple]:
        outcomes_df = inventory_file_intake(spark, folder.path, store_dir, landing_dir)
        return collect_values(
            outcomes_df, "entity_type", "status", "error_code", "rows_published"
        )

    assert run_intake(drop("inventory/owners.csv", OWNERS_HEADER + "a,A,team,\n")) == [
        ("owners", "published", None, 1)
    ]
    drop("inventory/owners.csv", OWNERS_HEADER + "a,A,team,\nb,B,team,\n")
    drop("inventory/owners_[old].csv", OWNERS_HEADER + "a,A,team,\n", seconds=-1e8)
    landing_dir = drop("inventory/sites.csv", "")
    assert (
        run_intake(landing_dir)
        == run_intake(landing_dir)
        == [
            ("owners", "duplicate", None, 0),
            ("owners", "published", None, 1),
            ("owners", "published", None, 2),
            ("sites", "rejected", "INVALID_HEADERS", 0),
        ]
    )


def test_loads_parent_entities_first_when_child_files_arrive_first(
    spark, folder, store_dir, drop
):
    drop(
        "inventory/rows.csv",
        "site_key,room_key,row_key,name\nhq,lab,a,A\n",
        seconds=-0.05,
    )
    landing_dir = drop(
        "inventory/rooms.csv",
        "site_key,room_key,name,floor,status\nhq,lab,Lab,,active\n",
    )
    file_run_summary(
        spark,
        folder.add(sites=[site("hq")]),
        store_dir,
        landing_dir,
        Pace(files_per_batch=1),
    )
    drop(
        "inventory/rows_2.csv",
        "site_key,room_key,row_key,name\nhq,lab,b,B\nhq,attic,c,C\n",
        seconds=60,
    )
    drop("inventory/owners.csv", OWNERS_HEADER + "too,short\n")

    summary_df = file_run_summary(spark, folder.path, store_dir, landing_dir)
    later = NOON.replace(minute=1)
    columns = (
        "list_position",
        "file_name",
        "status",
        "rows_received",
        "rows_rejected",
        "completed_at",
    )
    assert collect_values(summary_df, *columns, "error_summary") == [
        (
            1,
            "owners.csv",
            "rejected",
            1,
            0,
            later,
            "The row has more or fewer cells than the header.",
        ),
        (
            2,
            "rows_2.csv",
            "rejected",
            2,
            1,
            later,
            "Rows rejected: 1. In row 3, room_key is unknown.",
        ),
        (3, "rooms.csv", "completed", 1, 0, NOON, None),
        (4, "rows.csv", "completed", 1, 0, NOON, None),
    ]


def test_running_stream_ingests_and_audits_new_files(spark, folder, store_dir, drop):
    session = spark.newSession()
    landing_dir = drop("server/first.json", "{}")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            feed_file_outcomes,
            session,
            folder.path,
            store_dir,
            landing_dir,
            Pace(interval="1 second"),
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        query = session.streams.active[0]
        stream_names = ("feeds", "feeds_follower")
        try:
            for batch_id in "01":
                commit_paths = [
                    Path(store_dir, f"_checkpoint/{name}/commits/{batch_id}")
                    for name in stream_names
                ]
                while not (future.done() or all(map(Path.exists, commit_paths))):
                    time.sleep(0.1)
                drop("server/second.csv", "")
        finally:
            query.stop()
    for df in (future.result(), Store(spark, store_dir).log("audit").read()):
        assert collect_values(df, "error_code") == [None, "MISSING_HEADERS"]


def test_large_feed_is_validated_in_parallel_and_stops_at_first_invalid_record(
    scattered, folder
):
    records = [
        {"server_id": f"s{n}", "observed_at": "never" if n in (14_000, 19_000) else ""}
        for n in range(20_000)
    ]
    folder.add(
        landing_files=[landing_file(1, "server", "big.json", json.dumps(records))]
    )
    validated = validate_feed_files(Estate(scattered, folder.path).landing_files)
    assert collect_values(validated.files, "error_code", "records_published") == [
        ("INVALID_TIMESTAMP", 14_000)
    ]
    published_df = (
        validated.envelopes()
        .where("error_code IS NULL")
        .selectExpr("right(message_id, 8) AS id", "asset_id")
    )
    assert collect_values(published_df, "id", "asset_id") == [
        (f"{n + 1:08x}", f"s{n}") for n in range(14_000)
    ]
    assert count_nonempty_partitions(validated.records) > 3


def test_large_upload_is_parsed_in_parallel_and_row_numbers_skip_blank_rows(
    scattered, folder, store_dir
):
    text = OWNERS_HEADER + "".join(
        f"k{n},Name,team,\n" + (',"",, \n' if n % 7 == 0 else "") for n in range(20_000)
    )
    folder.add(landing_files=[landing_file(1, "inventory", "owners.csv", text)])
    files_df = Estate(scattered, folder.path).landing_files
    validated = validate_uploads(
        files_df, Store(scattered, store_dir).log("file_runs"), 0
    )
    assert collect_values(
        build_row_messages(validated), "row_number", "data.owner_key"
    ) == [(n + 2, f"k{n}") for n in range(20_000)]
    assert count_nonempty_partitions(validated.rows) > 3
