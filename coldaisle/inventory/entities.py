"""Schemas of the fourteen uploadable entities: columns, keys, parent references and unique constraints.

The column names, allowed values and defaults define the upload format. Columns are listed in CSV header order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from coldaisle.inventory.cells import Cell, choice, optional_text_cells, required

RACK_LOOKUP_KEY = ("site_key", "rack_key")


@dataclass(frozen=True)
class Entity:
    """The schema and constraints of an uploadable table.

    A row references its parent by the parent's key columns or, if there are several ``parents``, by ``parent_type``
    and ``parent_key``. A row with an unknown parent is rejected unless ``parent_is_optional``, in which case the
    foreign key is set to null. With ``is_racked``, a row may reference a rack by site and rack key. The ``unique``
    columns together form a unique constraint. ``fixed`` columns are immutable after insert.
    """

    name: str
    key: Sequence[str]
    cells: Sequence[Cell]
    parents: Sequence[str] = ()
    parent_is_optional: bool = False
    is_racked: bool = False
    unique: Sequence[str] = ()
    fixed: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [cell.name for cell in self.cells]

    @property
    def stored_cells(self) -> list[Cell]:
        """The cells stored as table columns. The rack lookup key is excluded because it resolves to ``rack_id``."""
        return [
            cell
            for cell in self.cells
            if not (self.is_racked and cell.name in RACK_LOOKUP_KEY)
        ]


_FACILITY_STATUS = choice("status", ["planned", "active", "maintenance", "retired"])
_HARDWARE_STATUS = choice(
    "status", ["planned", "active", "maintenance", "failed", "retired", "unknown"]
)
_HEALTH = Cell("health_status", default="healthy")
_ENVIRONMENT = Cell("environment", default="production")
_CRITICALITY = Cell("criticality", default="medium")
_MONITORING = Cell("monitoring_status", default="monitored")
_CLIMATE_CELLS = (
    Cell("temperature_c", "decimal(5,2)"),
    Cell("humidity_pct", "decimal(5,2)"),
)

OWNERS = Entity(
    "owners",
    key=["owner_key"],
    cells=[
        required("owner_key"),
        required("name"),
        choice("owner_type", ["team", "department", "vendor", "customer"]),
        Cell("contact_email"),
    ],
)
SITES = Entity(
    "sites",
    key=["site_key"],
    cells=[
        required("site_key"),
        required("name"),
        choice("site_type", ["data_center", "colocation", "edge", "cloud_region"]),
        _FACILITY_STATUS,
        *optional_text_cells("city", "country"),
        required("latitude", "decimal(9,6)", "BETWEEN -90 AND 90"),
        required("longitude", "decimal(9,6)", "BETWEEN -180 AND 180"),
        *optional_text_cells("timezone", "owner_key", "source_native_id", "region"),
        _ENVIRONMENT,
        _HEALTH,
        Cell("facility_power_capacity_kw", "decimal(12,2)"),
        Cell("facility_power_used_kw", "decimal(12,2)"),
        Cell("cooling_capacity_kw", "decimal(12,2)"),
        *_CLIMATE_CELLS,
        Cell("pue", "decimal(4,2)"),
        Cell("monitoring_coverage_pct", "decimal(5,2)", default="100"),
        Cell("inventory_completeness_pct", "decimal(5,2)", default="100"),
    ],
)
ROOMS = Entity(
    "rooms",
    key=["site_key", "room_key"],
    parents=["sites"],
    cells=[
        required("site_key"),
        required("room_key"),
        required("name"),
        Cell("floor"),
        _FACILITY_STATUS,
    ],
)
ROWS = Entity(
    "rows",
    key=["site_key", "room_key", "row_key"],
    parents=["rooms"],
    cells=[
        required("site_key"),
        required("room_key"),
        required("row_key"),
        required("name"),
    ],
)
RACKS = Entity(
    "racks",
    key=["site_key", "room_key", "row_key", "rack_key"],
    parents=["rows"],
    cells=[
        required("site_key"),
        required("room_key"),
        required("row_key"),
        required("rack_key"),
        required("name"),
        required("rack_units", "short", "BETWEEN 1 AND 100"),
        Cell("max_power_watts", "int", "> 0"),
        _FACILITY_STATUS,
        _HEALTH,
        Cell("used_rack_units", "short", default="0"),
        Cell("current_power_watts", "int", default="0"),
        *_CLIMATE_CELLS,
        _MONITORING,
    ],
)
SERVERS = Entity(
    "servers",
    key=["server_key"],
    is_racked=True,
    unique=["serial_number"],
    fixed=["server_type"],
    cells=[
        required("server_key"),
        required("hostname"),
        *optional_text_cells("site_key", "rack_key"),
        Cell("rack_unit_start", "short"),
        Cell("rack_unit_height", "short", "> 0"),
        choice("server_type", ["physical", "blade", "appliance", "bare_metal", "edge"]),
        *optional_text_cells(
            "manufacturer", "model", "serial_number", "asset_tag", "architecture"
        ),
        *optional_text_cells("operating_system", "operating_system_version"),
        _HARDWARE_STATUS,
        *optional_text_cells("owner_key", "source_native_id"),
        _HEALTH,
        _ENVIRONMENT,
        _CRITICALITY,
        _MONITORING,
        Cell("warranty_expiry", "date"),
        Cell("end_of_support", "date"),
        Cell("business_service"),
    ],
)
CPUS = Entity(
    "server_cpus",
    key=["server_key", "socket_index"],
    parents=["servers"],
    cells=[
        required("server_key"),
        required("socket_index", "short", ">= 0"),
        Cell("manufacturer"),
        required("model"),
        Cell("architecture"),
        required("physical_cores", "short", "> 0"),
        required("logical_processors", "short", ">= physical_cores"),
        Cell("base_frequency_mhz", "int", "> 0"),
        Cell("max_frequency_mhz", "int", "> 0"),
        Cell("l3_cache_bytes", "long", ">= 0"),
        Cell("numa_node", "short", ">= 0"),
    ],
)
MEMORY = Entity(
    "server_memory",
    key=["server_key", "slot"],
    parents=["servers"],
    cells=[
        required("server_key"),
        required("slot"),
        *optional_text_cells(
            "manufacturer", "part_number", "serial_number", "memory_type"
        ),
        required("capacity_bytes", "long", "> 0"),
        Cell("speed_mts", "int", "> 0"),
        Cell("ecc", "flag"),
    ],
)
GPUS = Entity(
    "server_gpus",
    key=["server_key", "device_index"],
    parents=["servers"],
    unique=["server_key", "pci_address"],
    cells=[
        required("server_key"),
        required("device_index", "short", ">= 0"),
        Cell("manufacturer"),
        required("model"),
        *optional_text_cells("serial_number", "pci_address"),
        required("vram_bytes", "long", "> 0"),
        *optional_text_cells(
            "driver_version", "firmware_version", "compute_capability"
        ),
    ],
)
DISKS = Entity(
    "server_storage",
    key=["server_key", "device_name"],
    parents=["servers"],
    cells=[
        required("server_key"),
        required("device_name"),
        *optional_text_cells("manufacturer", "model", "serial_number"),
        choice("media_type", ["hdd", "ssd", "nvme", "virtual", "other"]),
        Cell("interface_type"),
        required("capacity_bytes", "long", "> 0"),
        *optional_text_cells("firmware_version", "raid_group"),
        choice("status", ["active", "degraded", "failed", "retired", "unknown"]),
    ],
)
DEVICES = Entity(
    "network_devices",
    key=["device_key"],
    is_racked=True,
    unique=["serial_number"],
    cells=[
        required("device_key"),
        required("hostname"),
        *optional_text_cells("site_key", "rack_key"),
        choice(
            "device_type",
            ["switch", "router", "firewall", "load_balancer", "wireless", "other"],
        ),
        Cell("role", default=""),
        *optional_text_cells("manufacturer", "model"),
        Cell("serial_number", default=""),
        *optional_text_cells("operating_system", "operating_system_version"),
        required("management_address", "ip"),
        _HARDWARE_STATUS,
        *optional_text_cells("owner_key", "source_native_id"),
    ],
)
INTERFACES = Entity(
    "network_interfaces",
    key=["parent_type", "parent_key", "interface_name"],
    parents=["servers", "network_devices"],
    cells=[
        choice("parent_type", ["server", "network_device"]),
        required("parent_key"),
        required("interface_name"),
        Cell("interface_type"),
        Cell("mac_address", "mac"),
        Cell("ip_addresses", "ip list"),
        Cell("mtu", "int", "> 0"),
        Cell("speed_bps", "long", "> 0"),
        choice("administrative_status", ["up", "down", "unknown"]),
    ],
)
HYPERVISORS = Entity(
    "hypervisors",
    key=["hypervisor_key"],
    parents=["servers"],
    unique=["server_key"],
    cells=[
        required("hypervisor_key"),
        required("server_key"),
        required("hypervisor_type"),
        *optional_text_cells("version", "cluster_name"),
        choice(
            "status",
            ["active", "maintenance", "disconnected", "failed", "retired", "unknown"],
        ),
        Cell("source_native_id"),
    ],
)
VIRTUAL_MACHINES = Entity(
    "virtual_machines",
    key=["vm_key"],
    parents=["hypervisors"],
    parent_is_optional=True,
    cells=[
        required("vm_key"),
        required("name"),
        *optional_text_cells("hostname", "hypervisor_key"),
        required("vcpu_count", "short", "> 0"),
        required("memory_bytes", "long", "> 0"),
        Cell("provisioned_storage_bytes", "long", "> 0"),
        *optional_text_cells("operating_system", "operating_system_version"),
        Cell("ip_addresses", "ip list"),
        choice(
            "status",
            [
                "planned",
                "running",
                "stopped",
                "suspended",
                "failed",
                "retired",
                "unknown",
            ],
        ),
        *optional_text_cells("owner_key", "source_native_id"),
        _HEALTH,
        _ENVIRONMENT,
        _CRITICALITY,
        _MONITORING,
        *(
            Cell(f"{resource}_utilization_pct", "decimal(5,2)", default="0")
            for resource in ("cpu", "memory", "storage")
        ),
        Cell("uptime_pct", "decimal(6,3)", default="100"),
        Cell("snapshot_count", "int", default="0"),
        Cell("backup_status", default="protected"),
    ],
)

COMPONENTS = (CPUS, MEMORY, GPUS, DISKS)

# In load order: parents come before their children.
ENTITIES = {
    entity.name: entity
    for entity in (
        OWNERS,
        SITES,
        ROOMS,
        ROWS,
        RACKS,
        SERVERS,
        *COMPONENTS,
        DEVICES,
        INTERFACES,
        HYPERVISORS,
        VIRTUAL_MACHINES,
    )
}
