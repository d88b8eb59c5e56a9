"""Tests for inventory CSV uploads, from raw bytes to merged tables."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from coldaisle import Estate, Store
from coldaisle.ingest.uploads import (
    UploadIntake,
    inventory_file_errors,
    inventory_file_intake,
    inventory_row_publish,
    subscribe_to_rows,
)
from coldaisle.inventory.entities import ENTITIES, OWNERS
from coldaisle.inventory.load import file_run_summary, inventory_csv_load, load_uploads
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.sinks.tables import KeyedTable
from tests.brute_force.inventory import Inventory, validate_uploads
from tests.builders import at, landing_file, site
from tests.support import assert_same_rows, read_table, rows_of, collect_values

HEADER = "owner_key,name,owner_type,contact_email\n"
VALID_CSV = HEADER + "ops,Operations,team,\n"

# Synthetic uploads, many of them intentionally malformed.
EDGE_CASE_UPLOADS = [
    ("Owners_b.csv", VALID_CSV),
    ("owners_a.csv", VALID_CSV),
    ("sites.csv", VALID_CSV),
    ("owners-2.csv", VALID_CSV),
    ("ownersx.csv", VALID_CSV),
    ("owners.csv.csv", VALID_CSV + "\n"),
    ("owners.csv.uploading", VALID_CSV),
    ("owners.csv", ""),
    ("owners.csv", HEADER + " , ,\N{NO-BREAK SPACE},\n\n"),
    ("owners.csv", VALID_CSV.encode() + b"\xe9"),
    ("owners.csv", "owner_key,Name, owner_type,x,x\n"),
    ("owners.csv", HEADER + '\n,,,\n"a\nb",c\n \nok,ok,team,\n1,2,3,4,5'),
    (
        "owners.csv",
        '\N{BYTE ORDER MARK}name,contact_email,owner_type,owner_key,name\r\n,,,,\r\nx,, team ,k,"a,""b""\r\nc"\r\n',
    ),
]


def test_uploads_are_validated_per_file_and_deduplicated_across_runs(
    spark, data_dir, folder, store_dir
):
    base_files = read_table(data_dir, "landing_files")
    late_uploads = [
        *EDGE_CASE_UPLOADS,
        *((file["file_name"], file["content"]) for file in base_files[:20]),
    ]
    late_files = [
        landing_file(10**9 + n, "inventory", *file, arrived_at=at(days=9))
        for n, file in enumerate(late_uploads)
    ]
    inventory_file_intake(spark, folder.add(landing_files=base_files), store_dir)
    outcomes_df = inventory_file_intake(
        spark, folder.add(landing_files=late_files), store_dir
    )

    validated_files = validate_uploads(base_files + late_files)
    expected = [
        {name: file[name] for name in ("file_id", "entity_type", "sha256", "status")}
        | {
            "error_code": file["errors"][0][1] if file["errors"] else None,
            "rows_published": len(file["rows"]),
        }
        for file in validated_files
    ]
    assert_same_rows(rows_of(outcomes_df), expected)

    expected_messages = [
        {
            "message_id": f"{file['sha256']}:{n}",
            "file_id": file["file_id"],
            "entity_type": file["entity_type"],
        }
        | {
            "row_number": n,
            "cells": [row[name] for name in ENTITIES[file["entity_type"]].columns],
        }
        for file in validated_files
        for n, row in enumerate(file["rows"], 2)
    ]
    assert_same_rows(
        rows_of(inventory_row_publish(spark, folder.path, store_dir)), expected_messages
    )

    errors_df = inventory_file_errors(spark, folder.path, store_dir).drop(
        "error_message"
    )
    expected = [
        (file["file_id"], file["file_name"], *error)
        for file in validated_files
        for error in file["errors"]
    ]
    assert_same_rows(
        rows_of(errors_df), [dict(zip(errors_df.columns, error)) for error in expected]
    )

    intake = UploadIntake(Store(spark, store_dir))
    assert collect_values(intake.reports.read(), "file_id") == sorted(
        file["file_id"] for file in validated_files if file["errors"]
    )
    runs = collect_values(intake.file_runs.read(), "entity_type", "sha256")
    assert runs == sorted(
        {(file["entity_type"], file["sha256"]) for file in validated_files}
    )


def test_intake_watches_landing_dir_without_modifying_it(
    spark, folder, store_dir, tmp_path
):
    upload_dir = tmp_path / "drop zone" / "inventory"
    (upload_dir / "monday").mkdir(parents=True)
    (upload_dir / "monday" / "owners_from hq.csv").write_text(VALID_CSV)
    (upload_dir / "owners_2.csv.uploading").write_text(HEADER + "lab,Lab,team,\n")

    def run_intake():
        outcomes_df = inventory_file_intake(
            spark, folder.path, store_dir, landing_dir=str(upload_dir.parent)
        )
        return collect_values(outcomes_df, "status")

    assert run_intake() == ["published"]
    (upload_dir / "owners_2.csv.uploading").rename(upload_dir / "owners_2.csv")
    (upload_dir / "owners_again.csv").write_text(VALID_CSV)
    assert run_intake() == ["duplicate", "published", "published"]
    assert len(list(upload_dir.rglob("*.csv"))) == 3

    topics = UploadIntake(Store(spark, store_dir)).topics
    published = map(json.loads, collect_values(topics.read(), "value"))
    file_by_owner = {
        message["data"]["owner_key"]: message["file_name"] for message in published
    }
    assert file_by_owner == {"ops": "owners_from hq.csv", "lab": "owners_2.csv"}

    store = Store(spark, tmp_path / "inventory")
    merge = InventoryMerge(store, Estate(spark, folder.path), [OWNERS])
    merge.run("follower", subscribe_to_rows(spark, topics.folder.uri))
    assert collect_values(merge.table(OWNERS), "name") == ["Lab", "Operations"]


def test_csv_load_applies_rows_in_load_order(spark, data_dir, store_dir):
    inventory = Inventory(data_dir)
    files = validate_uploads(read_table(data_dir, "landing_files"))
    initial_counts = {name: len(table) for name, table in inventory.tables.items()}
    applied = Counter()
    published = Counter()
    applied_by_file = Counter()
    load_order = [*ENTITIES, "unsupported"]
    for file in sorted(
        files,
        key=lambda file: (file["arrived_at"], load_order.index(file["entity_type"])),
    ):
        for row in file["rows"]:
            was_applied = inventory.apply(file["entity_type"], row, file["arrived_at"])
            published[file["entity_type"]] += 1
            applied[file["entity_type"]] += was_applied
            applied_by_file[file["file_id"]] += was_applied

    expected = [
        {
            "entity_type": name,
            "rows_published": published[name],
            "rows_inserted": len(table) - initial_counts[name],
        }
        | {
            "rows_updated": applied[name] - len(table) + initial_counts[name],
            "rows_rejected": published[name] - applied[name],
        }
        | {"entity_count": len(table)}
        for name, table in inventory.tables.items()
    ]
    assert_same_rows(rows_of(inventory_csv_load(spark, data_dir, store_dir)), expected)
    assert_same_rows(rows_of(inventory_csv_load(spark, data_dir, store_dir)), expected)

    def get_expected_outcome(file):
        applied_count = applied_by_file[file["file_id"]]
        return (
            file["file_id"],
            "completed" if 0 < applied_count == len(file["rows"]) else "rejected",
            applied_count,
        )

    runs = collect_values(
        file_run_summary(spark, data_dir, store_dir),
        "file_id",
        "status",
        "rows_processed",
    )
    assert runs == sorted(
        get_expected_outcome(file) for file in files if file["status"] != "duplicate"
    )


def test_interrupted_load_resumes_on_next_run(spark, folder, store_dir, monkeypatch):
    def crash(*_):
        raise OSError("the cluster went away")

    # The row arrives before its parent room, so it must stay rejected even though the room is stored by the retry.
    uploads = [
        landing_file(
            1,
            "inventory",
            "rows.csv",
            "site_key,room_key,row_key,name\nhq,lab,a,A\n",
            arrived_at=at(days=-1),
        ),
        landing_file(
            2,
            "inventory",
            "rooms.csv",
            "site_key,room_key,name,floor,status\nhq,lab,Lab,,active\n",
        ),
    ]
    estate = Estate(spark, folder.add(sites=[site("hq")], landing_files=uploads))
    store = Store(spark, store_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "fold", crash)
        load_uploads(estate, store)
    merge = load_uploads(estate, store)
    assert collect_values(merge.table(ENTITIES["rooms"]), "room_key", "applied") == [
        ("lab", 1)
    ]
    assert collect_values(merge.run_progress.read(), "entity_type", "status") == [
        ("rooms", "completed"),
        ("rows", "rejected"),
    ]
