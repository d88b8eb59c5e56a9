"""Operational views of virtual machines, servers, racks and sites.

Metrics roll up one level at a time, and each level is aggregated before it is joined to its parent. Every join
is therefore one-to-one and unaffected by skew: a host with a third of all VMs or alerts is joined as a single row.
The views are wide; Catalyst prunes the joins whose columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldaisle.functions.numbers import percent, truncated_percent
from coldaisle.operators.relational import (
    aggregate,
    join_aggregate,
    union_by_name,
    sum_exprs,
    with_child_counts,
)
from coldaisle.plans.placement import placed_vms, join_rack_location, racks
from coldaisle.plans.samples import newest_per_server, readings
from coldaisle.sources.estate import Estate

# An acknowledged alert is still open.
ALERT_IS_OPEN = "status <> 'resolved'"

SEVERITY_ORDER = ("critical", "warning")


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, part) -> total + coalesce(part, 0))"


CAPACITY_COLUMNS = (
    "CAST(size(cpus) AS bigint) AS cpu_sockets",
    f"{_array_sum_sql('cpus.physical_cores')} AS physical_cores",
    f"{_array_sum_sql('cpus.logical_processors')} AS logical_processors",
    f"{_array_sum_sql('memory_modules.capacity_bytes')} AS ram_bytes",
    "CAST(size(gpus) AS bigint) AS gpu_count",
    f"{_array_sum_sql('gpus.vram_bytes')} AS vram_bytes",
    f"{_array_sum_sql('disks.capacity_bytes')} AS local_storage_bytes",
)

LATEST_READINGS = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_utilization_percent",
    "temperature_celsius",
    "power_consumption_watts",
    "uptime_percent",
    "available",
)

_RACK_LOCATION_COLUMNS = ("room_key", "row_key", "rack_key", "rack_id")
_ALERT_COUNTS = ("open_alerts", "critical_alerts")
_ROLLUP_COUNTS = ("vm_count", "unmonitored_assets", *_ALERT_COUNTS)
_IS_UNMONITORED = "monitoring_status = 'unmonitored'"


def _add_direct_alert_counts(
    estate: Estate, assets: DataFrame, entity_type: str, join_key: str
) -> DataFrame:
    """Add each asset's own open alerts to the counts rolled up from its children."""
    direct_counts = aggregate(
        estate.alerts.where(f"{ALERT_IS_OPEN} AND entity_type = '{entity_type}'"),
        [f"entity_key AS {join_key}"],
        "count(*) AS own_open_alerts",
        "count_if(severity = 'critical') AS own_critical_alerts",
    )
    return assets.join(direct_counts, join_key, "left").selectExpr(
        f"* EXCEPT ({', '.join(f'{name}, own_{name}' for name in _ALERT_COUNTS)})",
        *(f"{name} + coalesce(own_{name}, 0) AS {name}" for name in _ALERT_COUNTS),
    )


def _compute_vm_totals(estate: Estate, vms: DataFrame) -> DataFrame:
    return _add_direct_alert_counts(
        estate,
        vms.selectExpr("*", *(f"0L AS {name}" for name in _ALERT_COUNTS)),
        "vm",
        "vm_key",
    )


def compute_server_totals(estate: Estate) -> DataFrame:
    """Return all servers with VM counts, plus alert and unmonitored asset counts covering each server and its VMs."""
    servers_with_vm_counts = with_child_counts(
        estate.servers,
        _compute_vm_totals(estate, estate.virtual_machines),
        "hypervisor_key",
        "count(*) AS vm_count",
        f"count_if({_IS_UNMONITORED}) AS unmonitored_vms",
        *sum_exprs(*_ALERT_COUNTS),
    )
    return _add_direct_alert_counts(
        estate, servers_with_vm_counts, "server", "server_key"
    ).selectExpr(
        "*", f"unmonitored_vms + IF({_IS_UNMONITORED}, 1, 0) AS unmonitored_assets"
    )


def with_latest_readings(
    estate: Estate, servers: DataFrame, *measures: str
) -> DataFrame:
    """Add the timestamp and given measures of each server's latest sample, regardless of age, or nulls if none."""
    latest_readings = newest_per_server(
        readings(estate.server_metrics, *measures)
    ).drop("msg_offset")
    return servers.join(latest_readings, "server_key", "left")


def capacity_view(estate: Estate) -> DataFrame:
    """Return each server's total CPU, memory, GPU and disk capacity."""
    return estate.servers.selectExpr("server_key", "hostname", *CAPACITY_COLUMNS)


def vm_view(estate: Estate) -> DataFrame:
    """Return the VMs on racked hosts with their location and open alert counts."""
    return _compute_vm_totals(
        estate, placed_vms(estate, "hostname AS physical_host", "hypervisor_type")
    )


def server_view(estate: Estate) -> DataFrame:
    """Return racked servers with their location, hardware capacity, latest readings, and VM and open alert counts."""
    servers = join_rack_location(
        estate, compute_server_totals(estate).selectExpr("*", *CAPACITY_COLUMNS)
    )
    return with_latest_readings(estate, servers, *LATEST_READINGS)


def rack_view(estate: Estate) -> DataFrame:
    """Return every rack with its space and power utilization and its rolled-up asset and alert counts."""
    rack_utilization = racks(
        estate,
        "room_key",
        "row_key",
        "rack_key",
        "name",
        "status",
        "health_status",
        "rack_units",
        "used_rack_units",
        "max_power_watts",
        "current_power_watts",
    ).selectExpr(
        "*",
        "rack_units - used_rack_units AS free_units",
        f"{truncated_percent('used_rack_units', 'rack_units')} AS space_pct",
        f"{truncated_percent('current_power_watts', 'max_power_watts')} AS power_pct",
    )
    rack_totals = with_child_counts(
        rack_utilization,
        compute_server_totals(estate),
        "rack_id",
        "count(*) AS server_count",
        *sum_exprs(*_ROLLUP_COUNTS),
    )
    return _add_direct_alert_counts(estate, rack_totals, "rack", "rack_id")


def site_view(estate: Estate) -> DataFrame:
    """Return every site with its power load, asset counts and open alerts rolled up from all levels."""
    power_load_pct = percent("facility_power_used_kw", "facility_power_capacity_kw")
    sites = estate.sites.selectExpr("*", f"{power_load_pct} AS power_load_pct")
    measures = ("count(*) AS rack_count", *sum_exprs("server_count", *_ROLLUP_COUNTS))
    return _add_direct_alert_counts(
        estate,
        with_child_counts(sites, rack_view(estate), "site_key", *measures),
        "site",
        "site_key",
    )


def hierarchy_view(estate: Estate) -> DataFrame:
    """Return one row per leaf of the site, rack, server and VM hierarchy, with nulls for missing lower levels.

    Spark cannot split a skewed partition on the nullable side of an outer join, so each leaf type is joined
    to its ancestors separately and the results are unioned.
    """
    site_racks = estate.sites.selectExpr(
        "site_key",
        "health_status AS site_health",
        "explode_outer(racks) AS rack",
    ).selectExpr(
        "* EXCEPT (rack)",
        *(f"rack.{name}" for name in _RACK_LOCATION_COLUMNS),
        "rack.health_status AS rack_health",
    )
    servers = estate.servers.selectExpr(
        "rack_id", "server_key", "health_status AS server_health", "hypervisor_key"
    )
    vms = estate.virtual_machines.selectExpr(
        "hypervisor_key", "vm_key", "health_status AS vm_health"
    )
    racked_servers = servers.join(site_racks, "rack_id")
    leaves = union_by_name(
        site_racks.join(
            servers.selectExpr("rack_id").distinct(), "rack_id", "left_anti"
        ),
        join_aggregate(
            racked_servers,
            vms.selectExpr("hypervisor_key").distinct(),
            "hypervisor_key",
            "left_anti",
        ),
        vms.join(racked_servers, "hypervisor_key"),
    )
    return leaves.selectExpr(
        *site_racks.columns, "server_key", "server_health", *vms.columns
    )
