"""Test the asset catalog built from the merged inventory, and queries against it and the detail tables."""

import re
from decimal import Decimal

from coldaisle.questions.listings import entity_listing
from coldaisle.questions.requests import (
    AggregateRequest,
    Filter,
    ListRequest,
    Metric,
    semantic_aggregate,
    semantic_list,
)
from coldaisle.reports.asset_catalog import messages_to_asset_catalog
from coldaisle.reports.navigation import search_inventory
from coldaisle.reports.network import network_device_overview
from tests.brute_force.inventory import Inventory
from tests.builders import (
    application,
    device,
    link,
    rack,
    row_message,
    server,
    site,
    vm,
)
from tests.support import assert_same_rows, read_table, rows_of, collect_values

OWNERS = [
    {"owner_key": key, "owner_name": name, "owner_type": "team"}
    for key, name in (("o", "Ops"), ("l", "Lab"))
]


def test_catalog_matches_sequential_message_replay(spark, data_dir):
    inventory = Inventory(data_dir)
    initial_keys = {name: set(table) for name, table in inventory.tables.items()}
    inventory.consume(read_table(data_dir, "inventory_messages"))
    tables, expected = inventory.tables, []
    owner_names = {
        row["owner_key"]: row["owner_name"]
        for row in read_table(data_dir, "owner_directory")
    }
    owner_names |= {key: row["name"] for (key,), row in tables["owners"].items()}
    racks_by_id = {row["rack_id"]: row for row in tables["racks"].values()}
    for table in ("sites", "servers", "virtual_machines", "network_devices"):
        for (key,), row in tables[table].items():
            hypervisor = (
                tables["hypervisors"].get((row["hypervisor_key"],))
                if table == "virtual_machines"
                else None
            )
            host_key = hypervisor and hypervisor["server_key"]
            rack_id = (tables["servers"][host_key,] if host_key else row).get("rack_id")
            location = row if table == "sites" else racks_by_id.get(rack_id, {})
            is_searchable = location and table != "network_devices"
            search_texts = filter(
                None,
                (key, row.get("name"), row.get("hostname")) if is_searchable else (),
            )
            expected.append(
                {
                    "entity_type": table.removesuffix("s"),
                    "entity_key": key,
                    "display_name": row["name"] if "name" in row else row["hostname"],
                    "status": row["status"],
                    "origin": (
                        ("updated" if row["applied"] else "given")
                        if (key,) in initial_keys[table]
                        else "new"
                    ),
                    "site_key": location.get("site_key"),
                    "rack_key": location.get("rack_key"),
                    "host_key": host_key,
                    "owner_key": row.get("owner_key"),
                    "owner_name": owner_names.get(row.get("owner_key")),
                    "found": any(
                        re.search("(?is)re.ay", text) for text in search_texts
                    ),
                }
            )
    assert {row["origin"] for row in expected} == {"given", "updated", "new"} and any(
        row["found"] for row in expected
    )
    assert_same_rows(rows_of(messages_to_asset_catalog(spark, data_dir)), expected)


def test_search_requests_and_network_reports_include_uploaded_records(
    spark, folder, store_dir
):
    common_fields = {
        "site_key": "hq",
        "rack_key": "r1",
        "status": "active",
        "owner_key": "o",
    }
    switch = {
        "device_key": "sw",
        "hostname": "sw",
        "device_type": "switch",
        "management_address": "192.0.2.1",
    }
    uploads = [
        ("owners", {"owner_key": "o", "name": "Operations", "owner_type": "team"}),
        ("rooms", common_fields | {"room_key": "hall", "name": "Great Hall"}),
        (
            "servers",
            common_fields
            | {"server_key": "new", "hostname": "relay-9", "server_type": "edge"},
        ),
        ("network_devices", common_fields | switch),
    ]
    data_dir = folder.add(
        sites=[site("hq", racks=[rack("r1")])],
        servers=[server("old", rack_id="r1", owner_key="l")],
        owner_directory=OWNERS,
        rack_details=[{"rack_id": "r1", "room_name": "Hall", "row_name": "Row A"}],
        inventory_messages=[
            row_message(offset, *upload) for offset, upload in enumerate(uploads)
        ],
    )
    catalog_df = messages_to_asset_catalog(spark, data_dir, store_dir)
    store_options = {"from_stores": [store_dir]}
    assert collect_values(
        catalog_df.where("found"), "entity_key", "origin", "owner_name"
    ) == [("new", "new", "Operations")]

    assert search_inventory(spark, data_dir).isEmpty()
    assert collect_values(
        search_inventory(spark, data_dir, **store_options), "entity_key", "parent"
    ) == [("new", "r1")]
    request = AggregateRequest(entity="servers", group_by=["owner_name"])
    owner_counts_df = semantic_aggregate(spark, data_dir, request, **store_options)
    assert collect_values(owner_counts_df, "owner_name", "value") == [
        ("Lab", 1),
        ("Operations", 1),
    ]
    racks_df = entity_listing(spark, data_dir, "racks", **store_options)
    assert collect_values(racks_df, "room_name", "row_name", "server_count") == [
        ("Great Hall", "Row A", 2)
    ]
    assert collect_values(
        network_device_overview(spark, data_dir, **store_options),
        "device_key",
        "site_key",
    ) == [("sw", "hq")]


def test_detail_columns_can_be_listed_filtered_and_grouped(spark, folder):
    circuit = {
        "link_key": "l1",
        "source_interface": "xe-0",
        "circuit_id": "C-17",
        "packet_loss_pct": Decimal("0.5"),
    }
    backbone_links = [link(key, "d", scope="inter_data_center") for key in ("l1", "l2")]
    rack_temperatures = {"r1": 20, "r2": 31}
    data_dir = folder.add(
        sites=[site("hq", racks=[rack("r1"), rack("r2"), rack("unsurveyed")])],
        servers=[server("s", rack_id="r1", hypervisor_key="h")],
        virtual_machines=[
            vm(key, hypervisor_key="h", owner_key=key) for key in ("o", "stranger")
        ],
        network_devices=[device("d", rack_id="r1", links=backbone_links)],
        applications=[
            application(
                "shop",
                hosting=[{"site_key": "hq", "is_primary": True}],
                service_keys=["pay"],
            )
        ],
        owner_directory=OWNERS,
        business_services=[{"service_key": "pay", "service_name": "Payments"}],
        rack_details=[
            {"rack_id": key, "room_name": "Hall", "temperature_c": Decimal(celsius)}
            for key, celsius in rack_temperatures.items()
        ],
        device_details=[{"device_key": "d", "link_details": [circuit]}],
    )

    def run_list_request(entity: str, *fields: str, **options) -> list:
        return collect_values(
            semantic_list(
                spark, data_dir, ListRequest(entity=entity, fields=fields, **options)
            ),
            *fields
        )

    assert run_list_request("virtual_machines", "vm_key", "owner_name") == [
        ("o", "Ops"),
        ("stranger", None),
    ]
    assert run_list_request(
        "applications",
        "application_key",
        filters=[Filter("service_name", "contains", "PAYM")],
    ) == ["shop"]
    assert run_list_request(
        "racks", "rack_key", filters=[Filter("temperature_c", "gt", 30)]
    ) == ["r2"]
    circuits = run_list_request(
        "dci_connectivity", "link_key", "circuit_id", "source_interface"
    )
    assert circuits == [("l1", "C-17", "xe-0"), ("l2", None, None)]
    request = AggregateRequest(
        entity="racks", group_by=["room_name"], metrics=[Metric("avg", "temperature_c")]
    )
    avg_temperature_df = semantic_aggregate(spark, data_dir, request)
    assert collect_values(avg_temperature_df, "room_name", "value") == [
        (None, None),
        ("Hall", 25.5),
    ]
