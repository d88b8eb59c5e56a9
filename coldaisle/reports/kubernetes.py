"""Reports on Kubernetes clusters and their pods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import label_or_unknown, rank_of
from coldaisle.operators.relational import aggregate, aggregate_with_total, sum_exprs
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.workloads import POD_IS_UNHEALTHY, pod_view, pods
from coldaisle.sources.estate import Estate

_SCOPE_LEVELS = ("site_key", "cluster_key", "namespace")


def pod_container_report(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """List pods with their workload, node and containers, ranking failed and pending ones first."""
    pods_df = scope.narrow(pod_view(Estate(spark, data_dir)), *_SCOPE_LEVELS)
    return pods_df.selectExpr(
        "site_key",
        "cluster_key",
        "namespace",
        "pod_uid",
        "pod_name",
        "phase",
        f"{rank_of('phase', ['Failed', 'Pending'])} AS phase_rank",
        "node_name",
        "workload_name",
        "workload_type",
        "inline_outer(containers) AS (container_name, image, container_status)",
    )


def pod_health(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """Count pods per phase and flag the unhealthy phases."""
    pods_df = scope.narrow(
        pods(Estate(spark, data_dir), "namespace", "phase"), *_SCOPE_LEVELS
    )
    phase_counts_df = aggregate(
        pods_df, [f"{label_or_unknown('phase')} AS phase"], "count(*) AS pod_count"
    )
    return phase_counts_df.selectExpr("*", f"{POD_IS_UNHEALTHY} AS is_unhealthy")


def cluster_report(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """Count nodes, namespaces, workloads and pods by health for each cluster assigned to a site, plus a total row.

    Nodes are not namespaced, so a namespace filter in the scope applies to every count except nodes.
    """
    namespace_filter = scope.admits("namespace")
    phase_conditions = {
        "running_pods": "phase = 'Running'",
        "pending_pods": "phase = 'Pending'",
        "failed_pods": "phase = 'Failed'",
        "not_running_pods": "phase <> 'Running'",
        "unhealthy_pods": POD_IS_UNHEALTHY,
    }
    pod_filter = scope.admits("namespace", "pod.namespace")
    clusters_df = (
        scope.narrow(Estate(spark, data_dir).k8s_clusters, "site_key", "cluster_key")
        .where("site_key IS NOT NULL")
        .selectExpr(
            "*",
            f"filter(arrays_zip(pods.namespace, pods.phase), pod -> {pod_filter}).phase AS phases",
        )
        .selectExpr(
            "cluster_key",
            "site_key",
            "size(nodes.node_uid) AS nodes",
            "size(phases) AS pods",
            f"size(filter(namespaces, namespace -> {namespace_filter})) AS namespaces",
            f"size(filter(workloads.namespace, namespace -> {namespace_filter})) AS workloads",
            *(
                f"size(filter(phases, phase -> {condition})) AS {name}"
                for name, condition in phase_conditions.items()
            ),
        )
    )
    return aggregate_with_total(
        clusters_df,
        "cluster_key",
        "IF(grouping_id() = 0, max(site_key), NULL) AS site_key",
        *sum_exprs("nodes", "namespaces", "workloads", "pods", *phase_conditions),
    )
