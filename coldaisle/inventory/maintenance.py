"""Maintenance jobs for the current-state tables.

Each job applies a pure, idempotent DataFrame transformation and saves the result as a new snapshot in the
job's store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import edit_json_object, parse_json_fields
from coldaisle.functions.text import first_matching_label, literal, map_lookup
from coldaisle.functions.times import as_date
from coldaisle.operators.relational import (
    aggregate,
    extend,
    with_expensive_columns,
    join_aggregate,
    coalesce_zero_exprs,
    with_child_counts,
)
from coldaisle.plans.workloads import APPLICATION_INDEX_LABEL
from coldaisle.session import run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate

DEFAULT_OWNER = "unassigned"
LAYER_2_ATTRIBUTES = {"layer": 2, "ip_assignment": "not_applicable_layer_2"}

# JSON attributes take precedence for descriptive fields, and existing columns for dates.
# Servers that are failed or in maintenance are marked unhealthy.
_PROMOTED_COLUMNS = {
    **{
        name: f"coalesce(attribute.{name}, {name})"
        for name in (
            "environment",
            "criticality",
            "monitoring_status",
            "business_service",
        )
    },
    **{
        name: f"coalesce({name}, {as_date(f'attribute.{name}')})"
        for name in ("warranty_expiry", "end_of_support")
    },
    "health_status": map_lookup(
        "status", {"failed": "critical", "maintenance": "warning"}, "health_status"
    ),
}


def with_promoted_attributes(servers: DataFrame) -> DataFrame:
    """Promote the servers' JSON attributes to typed columns and flag the rows that ``changed``."""
    has_changed = " OR ".join(
        f"NOT ({expr} <=> {name})" for name, expr in _PROMOTED_COLUMNS.items()
    )
    parsed = with_expensive_columns(servers, attribute=parse_json_fields("attributes"))
    return extend(parsed, **_PROMOTED_COLUMNS, changed=has_changed).drop("attribute")


def promote_server_attributes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Promote values from the servers' free-form attributes to typed columns, using per-column precedence rules."""
    promoted = with_promoted_attributes(Estate(spark, data_dir).servers)
    return (
        Store(spark, store_dir)
        .snapshots("servers")
        .save(promoted)
        .selectExpr("server_key", *_PROMOTED_COLUMNS, "changed")
    )


def with_inherited_owners(
    vms: DataFrame, servers: DataFrame, default_owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Set each VM's owner to its host's, falling back to its own, then the default; ``inheritance`` records the source."""
    host_owners = servers.selectExpr(
        "hypervisor_key", "struct(server_key, owner_key) AS host"
    )
    owner_source_expr = first_matching_label(
        [
            ("host", "host.owner_key IS NOT NULL"),
            ("own", "owner_key IS NOT NULL"),
            ("default", "true"),
        ]
    )
    return extend(
        vms.join(host_owners, "hypervisor_key", "left"),
        owner_key=f"coalesce(host.owner_key, owner_key, {literal(default_owner)})",
        inheritance=f"struct(host.server_key, owner_key AS previous_owner_key, {owner_source_expr} AS owner_source)",
    ).drop("host")


def inherit_vm_owners(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    default_owner: str = DEFAULT_OWNER,
) -> DataFrame:
    """Assign each virtual machine its host's owner and fill any remaining null owners with the default."""
    estate = Estate(spark, data_dir)
    vms_with_owners = with_inherited_owners(
        estate.virtual_machines, estate.servers, default_owner
    )
    return (
        Store(spark, store_dir)
        .snapshots("virtual_machines")
        .save(vms_with_owners)
        .selectExpr(
            "vm_key",
            "inheritance.server_key",
            "inheritance.previous_owner_key",
            "owner_key",
            "inheritance.owner_source",
        )
    )


def reconcile_pods_and_workloads(
    pods: DataFrame, workloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return pods assigned to the first workload with a matching label, and workloads with their replica counts.

    Each side is aggregated by cluster, namespace and label before being joined to the other, avoiding a many-to-many join.
    """
    join_keys = ["cluster_key", "namespace", "label_index"]
    pods, workloads = (
        extend(df, label_index=APPLICATION_INDEX_LABEL) for df in (pods, workloads)
    )
    first_workloads = aggregate(
        workloads, join_keys, "min(workload_uid) AS matched_uid"
    )
    assigned_pods = extend(
        join_aggregate(pods, first_workloads, join_keys),
        workload_uid="coalesce(matched_uid, workload_uid)",
    )
    pod_counts = aggregate(
        pods,
        join_keys,
        "count(*) AS matching_pods",
        "count_if(phase = 'Running') AS available_replicas",
    )
    count_columns = (
        "matching_pods",
        "available_replicas",
        "assigned_pods",
        "missing_replicas",
    )
    workloads_with_counts = join_aggregate(
        workloads.drop(*count_columns), pod_counts, join_keys
    ).selectExpr(
        "* EXCEPT (label_index, matching_pods, available_replicas)",
        *coalesce_zero_exprs("matching_pods", "available_replicas"),
    )
    shortfall_expr = "IF(desired_replicas < available_replicas, 0, desired_replicas - available_replicas)"
    return (
        assigned_pods.drop("label_index", "matched_uid"),
        extend(
            with_child_counts(
                workloads_with_counts,
                assigned_pods,
                "workload_uid",
                "count(*) AS assigned_pods",
            ),
            missing_replicas=shortfall_expr,
        ),
    )


def reconcile_workloads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign pods to workloads by label and recompute each workload's available replicas."""
    clusters = Estate(spark, data_dir).k8s_clusters
    store = Store(spark, store_dir)
    pods, workloads = reconcile_pods_and_workloads(
        *(
            clusters.selectExpr("cluster_key", f"inline({name})")
            for name in ("pods", "workloads")
        )
    )
    _, workloads_snapshot = run_concurrently(
        spark,
        lambda: store.snapshots("pods").save(pods),
        lambda: store.snapshots("workloads").save(workloads),
    )
    return workloads_snapshot.selectExpr(
        "cluster_key",
        "workload_uid",
        "namespace",
        "desired_replicas",
        "matching_pods",
        "available_replicas",
        "assigned_pods",
        "missing_replicas",
    )


def with_layer2_tags(interfaces: DataFrame) -> DataFrame:
    """Add layer 2 attributes to interfaces that have no IP address and no layer, and flag them as ``tagged``."""
    needs_tag = f"size(ip_addresses) = 0 AND coalesce({parse_json_fields('attributes')}['layer'], '') = ''"
    flagged = with_expensive_columns(interfaces.drop("tagged"), tagged=needs_tag)
    return extend(
        flagged,
        attributes=f"IF(tagged, {edit_json_object('attributes', put=LAYER_2_ATTRIBUTES)}, attributes)",
    )


def tag_layer2_interfaces(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Mark device interfaces without IP addresses as layer 2 by merging fields into their JSON attributes."""
    interfaces = Estate(spark, data_dir).network_devices.selectExpr(
        "device_key", "inline(interfaces)"
    )
    snapshot = (
        Store(spark, store_dir)
        .snapshots("device_interfaces")
        .save(with_layer2_tags(interfaces))
    )
    return with_expensive_columns(
        snapshot, attribute=parse_json_fields("attributes")
    ).selectExpr(
        "device_key",
        "interface_name",
        "tagged",
        "attribute.layer",
        "attribute.ip_assignment",
        "attribute.operational_status",
        "size(attribute) AS attribute_count",
        "attributes",
    )
