"""Tests that maintenance jobs are idempotent and that exports round-trip losslessly."""

import csv
import json
from pathlib import Path

from coldaisle import Estate, Store
from coldaisle.inventory.export import EXPORTED_TABLES, inventory_export
from coldaisle.inventory.lifecycle import raise_health_alerts, drop_retired_assets
from coldaisle.inventory.maintenance import (
    reconcile_pods_and_workloads,
    with_inherited_owners,
    with_layer2_tags,
    with_promoted_attributes,
)
from coldaisle.topology.edges import topology_rebuild
from coldaisle.topology.planning import without_reversed
from tests.builders import DataFolder, server, site, vm
from tests.odd_estate import populate_edge_cases
from tests.support import assert_same_rows, read_table, rows_of, collect_values


def assert_idempotent(transform, df, *ignored_columns):
    result_df = transform(df)
    assert_same_rows(
        rows_of(transform(result_df).drop(*ignored_columns)),
        rows_of(result_df.drop(*ignored_columns)),
    )


def test_maintenance_transforms_are_idempotent(spark, data_dir):
    estate = Estate(spark, data_dir)
    pods_df, workloads_df = (
        estate.k8s_clusters.selectExpr("cluster_key", f"inline({column})")
        for column in ("pods", "workloads")
    )
    assert_idempotent(with_promoted_attributes, estate.servers, "changed")
    assert_idempotent(
        lambda df: with_inherited_owners(df, estate.servers),
        estate.virtual_machines,
        "inheritance",
    )
    assert_idempotent(
        lambda df: reconcile_pods_and_workloads(df, workloads_df)[0], pods_df
    )
    assert_idempotent(
        lambda df: reconcile_pods_and_workloads(pods_df, df)[1], workloads_df
    )
    assert_idempotent(
        with_layer2_tags,
        estate.network_devices.selectExpr("device_key", "inline(interfaces)"),
        "tagged",
    )
    assert_idempotent(
        without_reversed, estate.network_devices.selectExpr("inline(links)")
    )


def test_health_alerts_are_idempotent_except_for_outcome(spark, data_dir, store_dir):
    first_run, second_run = (
        rows_of(raise_health_alerts(spark, data_dir, store_dir).drop("outcome"))
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_dropping_retired_assets_is_idempotent(spark, data_dir):
    estate = Estate(spark, data_dir)
    remaining_tables = drop_retired_assets(estate)
    for name, df in drop_retired_assets(estate.reopened(**remaining_tables)).items():
        assert df.count() == remaining_tables[name].count()
    assert remaining_tables["servers"].count() < estate.servers.count()


def test_topology_rebuild_updates_existing_edges_without_duplicates(
    spark, tmp_path, store_dir
):
    for status in ("running", "failed"):
        tables = {
            "servers": [server("s", hypervisor_key="h")],
            "virtual_machines": [vm("v", hypervisor_key="h", status=status)],
        }
        topology_rebuild(spark, DataFolder(tmp_path / status).add(**tables), store_dir)
    edges_df = (
        Store(spark, store_dir).keyed("dependency_edges", ["relationship_key"]).read()
    )
    assert collect_values(edges_df, "relationship_key", "status") == [
        ("server:s:vm:v", "down")
    ]


def to_csv_cell(value) -> str:
    if isinstance(value, (list, dict)):
        return json.dumps(value, sort_keys=True, default=float)
    if hasattr(value, "hour"):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return "" if value is None else str(value)


def test_export_round_trips_all_values_in_key_order(spark, folder, store_dir):
    populate_edge_cases(folder)
    folder.add(
        sites=[
            site("", name="lone\rreturn"),
            site("#hash", name="a\r\nb"),
            site('\N{GRINNING FACE}\r\n,"\r '),
        ]
    )
    manifest_df = inventory_export(spark, folder.path, store_dir)
    assert collect_values(
        manifest_df.where("table_name = 'sites'"), "first_key", "last_key"
    ) == [("", '\N{GRINNING FACE}\r\n,"\r ')]
    (export_dir,) = Path(store_dir).iterdir()

    def read_exported_table(name: str) -> list[dict]:
        rows = []
        for part_path in sorted((export_dir / name).glob("*.csv")):
            with part_path.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
        return rows

    for name in EXPORTED_TABLES:
        source_rows = sorted(
            read_table(folder.path, name), key=lambda row: next(iter(row.values()))
        )
        for exported_row, source_row in zip(
            read_exported_table(name), source_rows, strict=True
        ):
            for column, value in source_row.items():
                cell = (
                    json.dumps(json.loads(exported_row[column]))
                    if isinstance(value, list)
                    else exported_row[column]
                )
                assert cell == to_csv_cell(value)
    assert [row["table_name"] for row in read_exported_table("manifest")] == [
        *sorted(EXPORTED_TABLES),
        "TOTAL",
    ]
