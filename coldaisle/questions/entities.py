"""The allow-list of entities and fields that can be queried."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldaisle.plans.compute import rack_view, server_view, site_view, vm_view
from coldaisle.plans.network import attachment_view, backbone_view, path_view
from coldaisle.plans.workloads import application_view, pod_view
from coldaisle.sources.estate import Estate


class InvalidRequest(ValueError):
    """Raised when a request references a name that is not allow-listed or has conflicting options."""


def require_allowed(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    allowed = list(allowed)
    for name in names:
        if name not in allowed:
            raise InvalidRequest(
                f"{name!r} is not an allowed {kind}; choose from {allowed}"
            )


@dataclass(frozen=True)
class DetailTable:
    """A lookup table, joined on ``key``, that provides extra fields for some of an entity's rows."""

    key: str
    fields: Sequence[str]
    table: Callable[[Estate], DataFrame]


@dataclass(frozen=True)
class EntitySpec:
    """An entity's view and its allow-listed fields. The first eight fields are selected by default."""

    view: Callable[[Estate], DataFrame]
    fields: list[str]

    def rows(self, estate: Estate, required_fields: Iterable[str]) -> DataFrame:
        """Return the view, left-joining only the detail tables that provide any of ``required_fields``."""
        df = self.view(estate)
        required_fields = set(required_fields)
        for detail in DETAIL_TABLES:
            if required_fields.intersection(detail.fields):
                df = df.join(
                    detail.table(estate).select(detail.key, *detail.fields),
                    detail.key,
                    "left",
                )
        return df


DETAIL_TABLES = (
    DetailTable("owner_key", ["owner_name"], lambda estate: estate.owner_directory),
    DetailTable(
        "service_key", ["service_name"], lambda estate: estate.business_services
    ),
    DetailTable(
        "rack_id",
        ["room_name", "row_name", "temperature_c", "humidity_pct"],
        lambda estate: estate.rack_details,
    ),
    DetailTable(
        "switch_key",
        ["switch_model"],
        lambda estate: estate.device_details.selectExpr(
            "device_key AS switch_key", "model AS switch_model"
        ),
    ),
    DetailTable(
        "link_key",
        ["source_interface", "target_interface", "circuit_id", "packet_loss_pct"],
        lambda estate: estate.device_details.selectExpr("inline(link_details)"),
    ),
)


def _get_managed_pods(estate: Estate) -> DataFrame:
    site_names = estate.sites.selectExpr("site_key", "name AS site_name")
    return (
        pod_view(estate).where("workload_name IS NOT NULL").join(site_names, "site_key")
    )


ENTITY_SPECS = {
    "data_centers": EntitySpec(
        site_view,
        [
            "site_key",
            "name",
            "region",
            "environment",
            "health_status",
            "rack_count",
            "server_count",
            "vm_count",
            "open_alerts",
            "critical_alerts",
            "unmonitored_assets",
            "facility_power_used_kw",
            "facility_power_capacity_kw",
            "power_load_pct",
            "pue",
            "monitoring_coverage_pct",
            "owner_key",
            "owner_name",
        ],
    ),
    "racks": EntitySpec(
        rack_view,
        [
            "site_key",
            "site_name",
            "rack_key",
            "name",
            "room_name",
            "row_name",
            "health_status",
            "rack_units",
            "used_rack_units",
            "max_power_watts",
            "current_power_watts",
            "space_pct",
            "power_pct",
            "server_count",
            "vm_count",
            "open_alerts",
            "temperature_c",
            "humidity_pct",
            "room_key",
            "row_key",
            "rack_id",
        ],
    ),
    "servers": EntitySpec(
        server_view,
        [
            "site_key",
            "site_name",
            "rack_key",
            "rack_name",
            "server_key",
            "hostname",
            "health_status",
            "status",
            "environment",
            "criticality",
            "monitoring_status",
            "manufacturer",
            "model",
            "operating_system",
            "physical_cores",
            "logical_processors",
            "ram_bytes",
            "local_storage_bytes",
            "gpu_count",
            "cpu_utilization_percent",
            "memory_utilization_percent",
            "disk_utilization_percent",
            "temperature_celsius",
            "power_consumption_watts",
            "uptime_percent",
            "available",
            "vm_count",
            "open_alerts",
            "owner_key",
            "owner_name",
            "business_service",
            "warranty_expiry",
            "end_of_support",
            "last_seen_at",
        ],
    ),
    "virtual_machines": EntitySpec(
        vm_view,
        [
            "site_key",
            "site_name",
            "rack_key",
            "rack_name",
            "server_key",
            "physical_host",
            "vm_key",
            "name",
            "hostname",
            "health_status",
            "status",
            "monitoring_status",
            "vcpu_count",
            "memory_bytes",
            "provisioned_storage_bytes",
            "cpu_utilization_pct",
            "memory_utilization_pct",
            "storage_utilization_pct",
            "uptime_pct",
            "backup_status",
            "open_alerts",
            "owner_key",
            "owner_name",
            "last_seen_at",
        ],
    ),
    "kubernetes_pods": EntitySpec(
        _get_managed_pods,
        [
            "site_key",
            "site_name",
            "cluster_key",
            "cluster_name",
            "namespace",
            "workload_type",
            "workload_name",
            "pod_name",
            "phase",
            "node_name",
            "pod_uid",
        ],
    ),
    "applications": EntitySpec(
        application_view,
        [
            "site_key",
            "site_name",
            "application_key",
            "application_name",
            "environment",
            "criticality",
            "status",
            "owner_name",
            "service_name",
            "owner_key",
            "service_key",
        ],
    ),
    "alerts": EntitySpec(
        lambda estate: estate.alerts,
        [
            "alert_key",
            "entity_type",
            "severity",
            "status",
            "title",
            "description",
            "metric_name",
            "metric_value",
            "threshold_value",
            "opened_at",
            "entity_key",
        ],
    ),
    "server_connectivity": EntitySpec(
        attachment_view,
        [
            "site_key",
            "site_name",
            "server_key",
            "server_name",
            "rack_key",
            "rack_name",
            "interface_name",
            "mac_address",
            "server_ip_addresses",
            "switch_key",
            "switch_name",
            "switch_interface",
            "switch_vendor",
            "vlan_id",
            "vrf_name",
            "cidr",
            "connection_status",
            "redundancy_role",
            "upstream_core_01",
            "upstream_core_02",
            "upstream_firewall",
            "upstream_router",
            "switch_model",
        ],
    ),
    "connectivity_paths": EntitySpec(
        path_view,
        [
            "site_key",
            "site_name",
            "router",
            "firewall",
            "l3_switch",
            "vlan_key",
            "vlan_id",
            "vrf_name",
            "cidr",
            "server_key",
            "server_name",
            "vm_key",
            "vm_name",
            "cluster_key",
            "node_name",
            "pod_name",
            "phase",
            "application_key",
            "application_name",
            "service_key",
            "service_name",
            "path_status",
            "pod_uid",
        ],
    ),
    "dci_connectivity": EntitySpec(
        backbone_view,
        [
            "link_key",
            "source_site_key",
            "source_site_name",
            "source_device_key",
            "target_site_key",
            "target_site_name",
            "target_device_key",
            "provider",
            "bandwidth_bps",
            "bandwidth_gbps",
            "utilization_pct",
            "latency_ms",
            "status",
            "source_interface",
            "target_interface",
            "circuit_id",
            "packet_loss_pct",
        ],
    ),
}
