"""Reports on servers and the virtual machines that they host."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.numbers import readable_size
from coldaisle.functions.text import caption, label_or_unknown, literal, rank_of
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import aggregate
from coldaisle.plans.compute import (
    LATEST_READINGS,
    SEVERITY_ORDER,
    capacity_view,
    hierarchy_view,
    compute_server_totals,
    server_view,
    vm_view,
)
from coldaisle.plans.placement import join_rack_location
from coldaisle.plans.scope import DEFAULT_AS_OF, UNRESTRICTED_SCOPE, Scope, to_utc
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate

STALENESS_THRESHOLD = timedelta(minutes=30)
WARRANTY_NOTICE_PERIOD = timedelta(days=365)

_SERVER_SCOPE_LEVELS = ("site_key", "rack_key", "server_key")


def server_capacity(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Return CPU, memory, GPU and local storage totals per server, including unracked servers."""
    return capacity_view(load_estate_with_stores(spark, data_dir, from_stores))


def technical_hierarchy(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Flatten the site-to-VM hierarchy for drill-down, keeping parents that have no children."""
    return scope.narrow(
        hierarchy_view(load_estate_with_stores(spark, data_dir, from_stores)),
        *_SERVER_SCOPE_LEVELS,
    )


def server_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return each racked server's location, hardware, latest readings, VM count and open alerts."""
    return scope.narrow(
        server_view(load_estate_with_stores(spark, data_dir, from_stores)),
        *_SERVER_SCOPE_LEVELS,
    ).selectExpr(
        "server_key",
        "hostname",
        "site_key",
        "rack_key",
        "status",
        "health_status",
        "physical_cores",
        "ram_bytes",
        "local_storage_bytes",
        "gpu_count",
        "observed_at",
        *LATEST_READINGS,
        "vm_count",
        "open_alerts",
    )


def server_health_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List racked servers for display, worst health first, with human-readable sizes and rounded readings."""
    servers = scope.narrow(
        server_view(load_estate_with_stores(spark, data_dir, from_stores)),
        *_SERVER_SCOPE_LEVELS,
    ).selectExpr(
        "server_key",
        "hostname",
        "site_name",
        "rack_name",
        "manufacturer",
        "model",
        "physical_cores",
        f"{caption('health_status')} AS health",
        f"{caption('monitoring_status')} AS monitoring",
        f"{readable_size('ram_bytes')} AS ram_size",
        f"{readable_size('local_storage_bytes')} AS storage_size",
        *(
            f"round({resource}_utilization_percent, 1) AS {resource}_pct"
            for resource in ("cpu", "memory", "disk")
        ),
        "round(temperature_celsius, 1) AS temperature_c",
        "round(power_consumption_watts) AS power_watts",
        "vm_count",
        "open_alerts",
        "operating_system",
        "business_service",
        "owner_key",
        f"{rank_of('health_status', SEVERITY_ORDER)} AS _health_rank",
    )
    return number_rows(
        servers, ["_health_rank", "hostname", "server_key"], "list_position"
    ).drop("_health_rank")


def vm_overview(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return each VM's location, human-readable sizes, utilization, backup status and open alerts."""
    return scope.narrow(
        vm_view(load_estate_with_stores(spark, data_dir, from_stores)),
        *_SERVER_SCOPE_LEVELS,
        "vm_key",
    ).selectExpr(
        "vm_key",
        "name",
        "site_key",
        "rack_key",
        "server_key",
        "hypervisor_type",
        "status",
        "health_status",
        "vcpu_count",
        f"{readable_size('memory_bytes')} AS memory_size",
        f"{readable_size('provisioned_storage_bytes')} AS storage_size",
        "cpu_utilization_pct",
        "backup_status",
        "array_join(ip_addresses, ', ') AS addresses",
        "open_alerts",
    )


def vm_health_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List VMs for display, worst health first, with their host, sizes, utilization and backup status."""
    vms = scope.narrow(
        vm_view(load_estate_with_stores(spark, data_dir, from_stores)),
        *_SERVER_SCOPE_LEVELS,
        "vm_key",
    ).selectExpr(
        "vm_key",
        "name",
        "hostname",
        "site_name",
        "rack_name",
        "physical_host",
        "hypervisor_type",
        "vcpu_count",
        f"{caption('health_status')} AS health",
        f"{caption('backup_status')} AS backup",
        f"{readable_size('memory_bytes')} AS memory_size",
        f"{readable_size('provisioned_storage_bytes')} AS storage_size",
        "cpu_utilization_pct",
        "memory_utilization_pct",
        "storage_utilization_pct",
        "uptime_pct",
        "array_join(ip_addresses, ', ') AS addresses",
        "open_alerts",
        "owner_key",
        f"{rank_of('health_status', SEVERITY_ORDER)} AS _health_rank",
    )
    return number_rows(vms, ["_health_rank", "name", "vm_key"], "list_position").drop(
        "_health_rank"
    )


def server_vendor_counts(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Count servers per vendor and rank the vendors by descending count."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    vendor_counts = _count_servers_by(estate, "manufacturer").withColumnRenamed(
        "server_count", "vendor_count"
    )
    ranked_vendors = number_rows(
        vendor_counts, [F.desc("vendor_count"), "manufacturer"], "vendor_rank"
    )
    return ranked_vendors.selectExpr(
        "manufacturer", "vendor_count", "CAST(vendor_rank AS int)"
    )


def server_model_counts(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str] = ()
) -> DataFrame:
    """Count servers per vendor and model, with each vendor's total and rank."""
    model_counts = _count_servers_by(
        load_estate_with_stores(spark, data_dir, from_stores), "manufacturer", "model"
    )
    return model_counts.join(
        server_vendor_counts(spark, data_dir, from_stores), "manufacturer"
    )


def _count_servers_by(estate: Estate, *group_columns: str) -> DataFrame:
    group_exprs = [
        f"{label_or_unknown(column)} AS {column}" for column in group_columns
    ]
    return aggregate(estate.servers, group_exprs, "count(*) AS server_count")


def assets_needing_attention(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    as_of: datetime = DEFAULT_AS_OF,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List servers that are inactive, stale, unmonitored, near or past warranty expiry, or alerting, worst first."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    flag_conditions = {
        "not_active": "status <> 'active'",
        "stale": f"last_seen_at < {literal(as_of - STALENESS_THRESHOLD)}",
        "unmonitored": "monitoring_status = 'unmonitored'",
        "warranty_due": f"(warranty_expiry <= {literal(to_utc(as_of + WARRANTY_NOTICE_PERIOD).date())}) IS TRUE",
        "alerting": "open_alerts > 0",
    }
    flagged_servers = (
        scope.narrow(
            join_rack_location(estate, compute_server_totals(estate)),
            *_SERVER_SCOPE_LEVELS,
        )
        .selectExpr(
            "server_key",
            "site_key",
            "status",
            *(f"{condition} AS {flag}" for flag, condition in flag_conditions.items()),
            "open_alerts",
        )
        .where(" OR ".join(flag_conditions))
    )
    order_by = [
        F.expr(rank_of("status", ["failed", "maintenance"])),
        F.desc("open_alerts"),
        "hostname",
        "server_key",
    ]
    return number_rows(flagged_servers, order_by, "list_position")
