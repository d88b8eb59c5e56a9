"""Tests that the set-based merge produces exactly the same result as applying messages sequentially."""

import hashlib
import json
import random
import uuid
from collections import defaultdict

import pytest

from coldaisle import Estate, Store
from coldaisle.inventory import upserts
from coldaisle.inventory.entities import COMPONENTS, ENTITIES, SERVERS
from coldaisle.inventory.lifecycle import inventory_change_log
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.plans.compute import capacity_view
from tests.brute_force.inventory import Inventory, parse_row
from tests.builders import device, rack, row_message, server, site
from tests.support import assert_same_rows, read_table, rows_of, collect_values

ENTITIES_BY_UPSERT = {
    "upsert_owners": ["owners"],
    "upsert_sites": ["sites"],
    "upsert_racks": ["rooms", "rows", "racks"],
    "upsert_servers": ["servers"],
    "upsert_server_components": [entity.name for entity in COMPONENTS],
    "upsert_network_devices": ["network_devices"],
    "upsert_network_interfaces": ["network_interfaces"],
    "upsert_hypervisors": ["hypervisors"],
    "upsert_virtual_machines": ["virtual_machines"],
}


@pytest.fixture(scope="module")
def merged_alone(ahead_of_time, spark, data_dir):
    return ahead_of_time(lambda name: rows_of(getattr(upserts, name)(spark, data_dir)))


def component_rows(inventory: Inventory) -> list[dict]:
    output_columns = (
        ("physical_cores", "model"),
        ("capacity_bytes", "ecc"),
        ("vram_bytes", "pci_address"),
        ("capacity_bytes", "media_type"),
    )
    return [
        {
            "entity_type": entity.name,
            "server_key": key[0],
            "component_key": str(key[1]),
            "capacity": row[capacity_col],
        }
        | {
            "detail": (
                json.dumps(row[detail_col])
                if isinstance(row[detail_col], bool)
                else row[detail_col]
            ),
            "applied": row["applied"],
        }
        for entity, (capacity_col, detail_col) in zip(COMPONENTS, output_columns)
        for key, row in inventory.tables[entity.name].items()
    ]


@pytest.mark.parametrize("case", ENTITIES_BY_UPSERT)
def test_standalone_upsert_matches_sequential_merge(case, merged_alone, data_dir):
    inventory = Inventory(data_dir)
    entities = ENTITIES_BY_UPSERT[case]
    rows = merged_alone[case].result()
    messages = [
        message
        for message in read_table(data_dir, "inventory_messages")
        if message["entity_type"] in entities
    ]
    inventory.consume(messages, retry_rejected=case == "upsert_racks")
    for row in inventory.tables["racks"].values():
        row["is_new"] = "created_at" in row
    is_components = case == "upsert_server_components"
    assert_same_rows(
        rows,
        (
            component_rows(inventory)
            if is_components
            else inventory.rows(entities[-1], list(rows[0]))
        ),
    )


def generate_conflicting_messages(count: int, first_offset: int) -> list[dict]:
    """Generate messages over a small key space to cause late-arriving parents, ambiguous racks and serial collisions."""
    rng = random.Random(7)
    valid_values = {
        "date": "2030-02-28",
        "flag": "TRUE",
        "mac": "AA-bb-00:11:22:33",
        "ip": "::1/64",
        "ip list": "10.0.0.1; ;::2",
    }
    messages = []
    for offset in range(first_offset, first_offset + count):
        if messages and rng.random() < 0.3:
            messages.append({**rng.choice(messages), "msg_offset": offset})
            continue
        entity = rng.choice(list(ENTITIES.values()))
        data = {}
        for field in entity.cells:
            if field.limit and field.limit.startswith("IN"):
                data[field.name] = rng.choice(field.limit.split("'")[1::2])
            elif field.name in ("serial_number", "pci_address"):
                data[field.name] = rng.choice(["", *"abcdefghijkl"])
            elif field.kind == "text":
                data[field.name] = (
                    f"k{rng.randrange(2 if field.name in ('site_key', 'room_key', 'row_key') else 9)}"
                )
            else:
                data[field.name] = valid_values.get(field.kind) or rng.choice(
                    ["1", "+02", "2"]
                )
        if rng.random() < 0.15:
            data[rng.choice(entity.columns)] = rng.choice(
                ["", "n/a", "-1", "1.0", "40000", "99.995", None]
            )
        messages.append(
            row_message(offset, entity.name, data, file_run_id=f"run-{offset % 11}")
        )
    return messages


def test_incremental_merge_of_all_entities_matches_sequential_merge(
    spark, data_dir, folder, store_dir
):
    folder.copy_from(data_dir, leave_out=["inventory_messages"])
    folder.add(
        sites=[
            site("k0", racks=[rack("r", room_key="k0", row_key="k0", rack_key="k0")])
        ],
        servers=[
            server("k0", serial_number="a", hypervisor_key="k0", hypervisor_type="kvm")
        ],
        network_devices=[device("k0", serial_number="a")],
    )
    conflicting = generate_conflicting_messages(1200, first_offset=10**9)
    batches = [
        read_table(data_dir, "inventory_messages") + conflicting[:300],
        conflicting[200:],
    ]
    for messages in batches:
        file_runs_df = upserts.inventory_merge_stream(
            spark, folder.add(inventory_messages=messages), store_dir
        )

    inventory = Inventory(folder.path)
    messages = sorted(sum(batches, []), key=lambda message: message["msg_offset"])
    was_applied = inventory.consume(messages)
    messages_by_run = defaultdict(dict)
    for message in messages:
        messages_by_run[message["file_run_id"]].setdefault(
            message["message_id"], message
        )
    expected = []
    for run_messages in messages_by_run.values():
        first, applied = next(iter(run_messages.values())), sum(
            was_applied[msg_id] for msg_id in run_messages
        )
        expected.append(
            {name: first[name] for name in ("file_run_id", "file_name", "entity_type")}
            | {
                "rows_published": len(run_messages),
                "rows_processed": applied,
                "rows_rejected": len(run_messages) - applied,
            }
            | {"status": "completed" if applied == len(run_messages) else "rejected"}
        )
    assert_same_rows(rows_of(file_runs_df), expected)

    merge = InventoryMerge(Store(spark, store_dir), Estate(spark, folder.path))
    for entity in ENTITIES.values():
        table = merge.table(entity)
        columns = [
            name
            for name, dtype in table.dtypes
            if name != "attributes" and "struct" not in dtype
        ]
        assert_same_rows(
            rows_of(table.select(columns)), inventory.rows(entity.name, columns)
        )
    quarantined_ids = collect_values(merge.rejected_rows.read(), "message_id")
    assert quarantined_ids == sorted(
        msg_id for msg_id, applied in was_applied.items() if not applied
    )

    totals = (
        capacity_view(merge.merged_estate())
        .selectExpr("count(*)", "sum(cpu_sockets)")
        .first()
    )
    assert tuple(totals) == (
        len(inventory.tables["servers"]),
        len(inventory.tables["server_cpus"]),
    )


def test_rejected_row_is_quarantined_with_reason_and_replay_is_idempotent(
    spark, folder, store_dir
):
    row = {
        "site_key": "hq",
        "name": "New",
        "site_type": "edge",
        "status": "active",
        "latitude": "1",
        "longitude": "2",
    }
    messages = [
        row_message(1, "sites", {**row, "monitoring_coverage_pct": "0"}),
        row_message(2, "sites", {**row, "latitude": "91"}),
    ]
    folder.add(sites=[site("hq", racks=[rack("r1")])])
    for _ in range(2):
        sites = upserts.upsert_sites(
            spark, folder.add(inventory_messages=messages), store_dir
        )
    assert collect_values(
        sites, "name", "latitude", "monitoring_coverage_pct", "applied"
    ) == [("New", 1, 0, 1)]

    merge = InventoryMerge(
        Store(spark, store_dir), Estate(spark, folder.path), [ENTITIES["sites"]]
    )
    assert collect_values(merge.table(ENTITIES["sites"]), "racks.rack_id") == [["r1"]]
    assert collect_values(
        merge.rejected_rows.read(), "error_code", "error_message", "data.latitude"
    ) == [("DATABASE_REJECTED", "latitude must be BETWEEN -90 AND 90", "91")]


def test_change_log_has_one_entry_per_server(spark, data_dir, store_dir):
    changes = [
        ("discovered", row["last_seen_at"], row)
        for row in read_table(data_dir, "servers")
    ] + [
        ("created", message["received_at"], row)
        for message in sorted(
            read_table(data_dir, "inventory_messages"),
            key=lambda message: message["msg_offset"],
        )
        if message["entity_type"] == "servers"
        and (row := parse_row(SERVERS, message["data"]))
    ]
    expected = {}
    for change_type, occurred_at, row in changes:
        key = row["server_key"]
        values = {name: row[name] for name in ("hostname", "status", "serial_number")}
        entry = {
            "server_key": key,
            "entity_id": str(uuid.UUID(hashlib.md5(key.encode()).hexdigest())),
        }
        entry |= {
            "change_type": change_type,
            "occurred_at": occurred_at,
            **values,
            "current_values": json.dumps(values),
        }
        expected.setdefault(key, entry)
    for _ in range(2):
        assert_same_rows(
            rows_of(inventory_change_log(spark, data_dir, store_dir)), expected.values()
        )
