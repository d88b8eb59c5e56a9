"""Jobs that upsert the stream of row messages into the inventory, for all entities or for one entity family.

A single-family job processes each message once, on first delivery, and resolves parents outside the family
against the current estate data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import is_in
from coldaisle.inventory import entities
from coldaisle.inventory.entities import Entity
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.operators.relational import union_by_name
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.runner import CATCH_UP, Pace


def _stream_row_messages(estate: Estate, pace: Pace) -> DataFrame:
    return estate.stream("inventory_messages", pace.files_per_batch).withColumnRenamed(
        "msg_offset", "position"
    )


def merge_messages(
    estate: Estate, store: Store, pace: Pace = CATCH_UP
) -> InventoryMerge:
    """Merge all of the estate's row messages that this store has not yet processed."""
    merge = InventoryMerge(store, estate)
    merge.run("inventory_merge", _stream_row_messages(estate, pace), pace)
    return merge


def inventory_merge_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Merge the row messages of all fourteen entities into the current tables and return each upload's outcome."""
    merge = merge_messages(
        with_broker_streams(Estate(spark, data_dir), records),
        Store(spark, store_dir),
        pace,
    )
    return merge.run_progress.read().drop("first_position")


def _merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    pace: Pace,
    *family: Entity,
) -> InventoryMerge:
    estate = Estate(spark, data_dir)
    store = Store(spark, store_dir)
    # Retrying a rejected message can only succeed if the same job also merges its parent entity.
    merge = InventoryMerge(
        store, estate, family, retry_rejected=entities.ROOMS in family
    )
    merge.run(
        f"{family[-1].name}_merge",
        _stream_row_messages(estate, pace).where(is_in("entity_type", merge.tables)),
        pace,
    )
    return merge


def _get_merged_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    pace: Pace,
    entity: Entity,
) -> DataFrame:
    return _merge(spark, data_dir, store_dir, pace, entity).table(entity)


def upsert_owners(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert owner rows into the initially empty owner table, keeping the latest valid row per key."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.OWNERS
    ).selectExpr(*entities.OWNERS.columns, "created_at", "updated_at", "applied")


def upsert_sites(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert site rows into the site table, applying strict typing, range checks and defaults."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.SITES
    ).selectExpr(
        "site_key",
        "name",
        "site_type",
        "status",
        "city",
        "country",
        "latitude",
        "longitude",
        "owner_key",
        "region",
        "environment",
        "health_status",
        "facility_power_capacity_kw",
        "pue",
        "monitoring_coverage_pct",
        "applied",
    )


def upsert_racks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert rooms, rows and racks into the location hierarchy, requiring each parent to exist at merge time."""
    merge = _merge(
        spark, data_dir, store_dir, pace, entities.ROOMS, entities.ROWS, entities.RACKS
    )
    return merge.table(entities.RACKS).selectExpr(
        *entities.RACKS.key,
        "name",
        "rack_units",
        "used_rack_units",
        "max_power_watts",
        "current_power_watts",
        "status",
        "health_status",
        "created_at IS NOT NULL AS is_new",
        "applied",
    )


def upsert_servers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert server rows, resolving rack references and enforcing unique serial numbers."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.SERVERS
    ).selectExpr(
        "server_key",
        "hostname",
        "rack_id",
        "server_type",
        "manufacturer",
        "serial_number",
        "status",
        "health_status",
        "environment",
        "owner_key",
        "warranty_expiry",
        "last_seen_at",
        "applied",
    )


def upsert_server_components(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each server's CPU, memory, GPU and disk rows and return one row per component."""
    component_columns = (
        (entities.CPUS, "physical_cores", "model"),
        (entities.MEMORY, "capacity_bytes", "ecc"),
        (entities.GPUS, "vram_bytes", "pci_address"),
        (entities.DISKS, "capacity_bytes", "media_type"),
    )
    merge = _merge(spark, data_dir, store_dir, pace, *entities.COMPONENTS)
    component_dfs = (
        merge.table(entity).selectExpr(
            f"'{entity.name}' AS entity_type",
            "server_key",
            f"CAST({entity.key[-1]} AS string) AS component_key",
            f"CAST({capacity_col} AS bigint) AS capacity",
            f"CAST({detail_col} AS string) AS detail",
            "applied",
        )
        for entity, capacity_col, detail_col in component_columns
    )
    return union_by_name(*component_dfs)


def upsert_network_devices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert network device rows, validating management addresses, rack references and serial numbers."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.DEVICES
    ).selectExpr(
        "device_key",
        "hostname",
        "rack_id",
        "device_type",
        "role",
        "serial_number",
        "management_address",
        "status",
        "applied",
    )


def upsert_network_interfaces(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert interface rows that belong to a server or a network device, validating MAC and IP addresses."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.INTERFACES
    ).selectExpr(
        *entities.INTERFACES.key,
        "mac_address",
        "ip_addresses",
        "speed_bps",
        "administrative_status",
        "applied",
    )


def upsert_hypervisors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert hypervisor rows, allowing only one hypervisor per server."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.HYPERVISORS
    ).selectExpr(
        "hypervisor_key",
        "server_key",
        "hypervisor_type",
        "version",
        "cluster_name",
        "status",
        "applied",
    )


def upsert_virtual_machines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert virtual machine rows, resolving hypervisor references and parsing sizes, addresses and utilization."""
    return _get_merged_table(
        spark, data_dir, store_dir, pace, entities.VIRTUAL_MACHINES
    ).selectExpr(
        "vm_key",
        "name",
        "hostname",
        "hypervisor_key",
        "vcpu_count",
        "memory_bytes",
        "ip_addresses",
        "status",
        "health_status",
        "owner_key",
        "cpu_utilization_pct",
        "uptime_pct",
        "backup_status",
        "last_seen_at",
        "applied",
    )
