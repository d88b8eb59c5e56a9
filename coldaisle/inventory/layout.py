"""Convert between the estate's nested tables and the flat per-entity tables that uploads are merged into."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from coldaisle.inventory.entities import ROOMS, ROWS, Entity
from coldaisle.operators.relational import aggregate, union_by_name
from coldaisle.plans.placement import hosts
from coldaisle.sources.estate import Estate

# Upload provenance columns. These are null until an upload is applied to the row; the `applied` count starts at 0.
_PROVENANCE_COLUMNS = {
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "source_key": "string",
    "is_simulated": "boolean",
}

_COMPONENT_LISTS = {
    "server_cpus": "cpus",
    "server_memory": "memory_modules",
    "server_gpus": "gpus",
    "server_storage": "disks",
}


def _derive_rack_locations(estate: Estate, *keys: str) -> DataFrame:
    locations_expr = (
        f"array_distinct(arrays_zip({', '.join(f'racks.{key}' for key in keys)}))"
    )
    return estate.sites.selectExpr(
        "site_key", f"inline({locations_expr}) AS ({', '.join(keys)})"
    )


def _flatten_interfaces(estate: Estate) -> DataFrame:
    return union_by_name(
        estate.servers.selectExpr(
            "'server' AS parent_type", "server_key AS parent_key", "inline(nics)"
        ),
        estate.network_devices.selectExpr(
            "'network_device' AS parent_type",
            "device_key AS parent_key",
            "inline(interfaces)",
        ),
    )


_FLATTENERS: dict[str, Callable[[Estate], DataFrame]] = {
    "owners": lambda estate: estate.spark.range(0).limit(0).select(),
    "rooms": lambda estate: _derive_rack_locations(estate, "room_key"),
    "rows": lambda estate: _derive_rack_locations(estate, "room_key", "row_key"),
    "racks": lambda estate: estate.sites.selectExpr("site_key", "inline(racks)"),
    "network_interfaces": _flatten_interfaces,
    "hypervisors": lambda estate: hosts(estate, "hypervisor_type").drop("rack_id"),
}


def flatten_entity(estate: Estate, entity: Entity) -> DataFrame:
    """Return an entity's rows as a flat table, with nulls for uploadable columns that the estate does not have."""
    if entity.name in _COMPONENT_LISTS:
        df = estate.servers.selectExpr(
            "server_key", f"inline({_COMPONENT_LISTS[entity.name]})"
        )
    elif entity.name in _FLATTENERS:
        df = _FLATTENERS[entity.name](estate)
    else:
        df = estate.table(entity.name)
    existing_columns = set(df.columns)
    target_schema = {
        **{cell.name: cell.sql_type for cell in entity.stored_cells},
        **_PROVENANCE_COLUMNS,
    }
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in target_schema.items()
        if name not in existing_columns
    )
    return df.selectExpr("*", *null_exprs, "0L AS applied")


def build_nested_estate(estate: Estate, tables: Mapping[str, DataFrame]) -> Estate:
    """Rebuild the nested estate from all fourteen merged tables so that any report can run on it."""
    interfaces = tables["network_interfaces"]
    nics = interfaces.where("parent_type = 'server'").withColumnRenamed(
        "parent_key", "server_key"
    )
    ports = interfaces.where("parent_type = 'network_device'").withColumnRenamed(
        "parent_key", "device_key"
    )
    hypervisors = tables["hypervisors"].selectExpr(
        "server_key", "hypervisor_key", "hypervisor_type"
    )
    servers = (
        tables["servers"]
        .drop("hypervisor_key", "hypervisor_type")
        .join(hypervisors, "server_key", "left")
    )
    for name, column in _COMPONENT_LISTS.items():
        servers = _nest_children(servers, column, tables[name], "server_key")
    nested_tables = {
        "sites": _nest_children(tables["sites"], "racks", tables["racks"], "site_key"),
        "servers": _nest_children(servers, "nics", nics, "server_key"),
        "network_devices": _nest_children(
            tables["network_devices"], "interfaces", ports, "device_key"
        ),
        "virtual_machines": tables["virtual_machines"],
    }
    return estate.reopened(
        **{
            name: df.selectExpr(*estate.table(name).columns)
            for name, df in nested_tables.items()
        },
        owner_directory=partial(_merge_owner_directory, estate, tables["owners"]),
        rack_details=partial(_merge_rack_details, estate, tables),
    )


def _merge_owner_directory(estate: Estate, owners: DataFrame) -> DataFrame:
    uploaded_owners = owners.withColumnRenamed("name", "owner_name").select(
        *estate.owner_directory.columns
    )
    return union_by_name(
        uploaded_owners,
        estate.owner_directory.join(uploaded_owners, "owner_key", "left_anti"),
    )


def _merge_rack_details(estate: Estate, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Override rack details with uploaded values: room and row names if set, temperature and humidity even if null."""
    racks = (
        tables["racks"]
        .join(
            tables["rooms"].selectExpr(*ROOMS.key, "name AS room_name"),
            list(ROOMS.key),
            "left",
        )
        .join(
            tables["rows"].selectExpr(*ROWS.key, "name AS row_name"),
            list(ROWS.key),
            "left",
        )
        .join(
            estate.rack_details.selectExpr("rack_id", "struct(*) AS surveyed"),
            "rack_id",
            "left",
        )
    )
    return racks.selectExpr(
        "rack_id",
        *(
            f"coalesce({name}, surveyed.{name}) AS {name}"
            for name in ("room_name", "row_name")
        ),
        *(
            f"IF(applied > 0, {name}, surveyed.{name}) AS {name}"
            for name in ("temperature_c", "humidity_pct")
        ),
    )


def _nest_children(
    parents: DataFrame, array_column: str, children: DataFrame, join_key: str
) -> DataFrame:
    fields = ", ".join(parents.schema[array_column].dataType.elementType.fieldNames())
    child_arrays = aggregate(
        children, [join_key], f"sort_array(collect_list(struct({fields}))) AS _children"
    )
    return parents.join(child_arrays, join_key, "left").selectExpr(
        f"* EXCEPT ({array_column}, _children)",
        f"coalesce(_children, array()) AS {array_column}",
    )
