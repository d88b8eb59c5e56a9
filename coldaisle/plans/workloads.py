"""Kubernetes objects as flat tables, and the mapping between pods and applications.

A pod *serves* every application whose home site is its cluster's site and whose ``application_index`` equals
the pod's label of that name. The site and index form the join key, ``APPLICATION_JOIN_KEY``. The relationship is
many-to-many, so jobs aggregate each side by this key rather than joining individual pods to applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldaisle.functions.numbers import as_integer
from coldaisle.functions.text import is_in
from coldaisle.operators.relational import explode_structs_sql
from coldaisle.sources.estate import Estate

APPLICATION_JOIN_KEY = ["home_site_key", "application_index"]

# A pod that completed successfully is healthy even though it is no longer running.
HEALTHY_PHASES = ("Running", "Succeeded")
POD_IS_UNHEALTHY = f"NOT {is_in('phase', HEALTHY_PHASES)}"

APPLICATION_INDEX_LABEL = as_integer("labels['application_index']", "bigint")


def nodes(estate: Estate, *fields: str, **aliases: str) -> DataFrame:
    return _members(
        estate, explode_structs_sql("nodes", "node_uid", *fields, **aliases)
    )


def workloads(estate: Estate, *fields: str, **aliases: str) -> DataFrame:
    return _members(
        estate, explode_structs_sql("workloads", "workload_uid", *fields, **aliases)
    )


def pods(estate: Estate, *fields: str, **aliases: str) -> DataFrame:
    return _members(estate, explode_structs_sql("pods", *fields, **aliases))


def _members(estate: Estate, projection: str) -> DataFrame:
    return estate.k8s_clusters.selectExpr(
        "cluster_key", "name AS cluster_name", "site_key", projection
    )


def get_pods_with_join_key(estate: Estate, *fields: str) -> DataFrame:
    """Return pods with their application join key. A pod with a null key column matches no application."""
    return pods(estate, "labels", *fields).selectExpr(
        "* EXCEPT (labels)",
        "site_key AS home_site_key",
        f"{APPLICATION_INDEX_LABEL} AS application_index",
    )


def get_applications_with_join_key(estate: Estate, *columns: str) -> DataFrame:
    index_expr = "CAST(application_index AS bigint) AS application_index"
    return estate.applications.selectExpr("home_site_key", index_expr, *columns)


def hosting(estate: Estate, *columns: str) -> DataFrame:
    """Return one row per application and hosting site, with the site name."""
    application_sites = estate.applications.selectExpr(
        "application_key", *columns, "inline(hosting)"
    )
    return application_sites.join(
        estate.sites.selectExpr("site_key", "name AS site_name"), "site_key"
    )


def pod_view(estate: Estate) -> DataFrame:
    """Return the pods of clusters that have a site, left-joined to their node and workload."""
    cluster_pods = pods(
        estate,
        "pod_uid",
        "namespace",
        "phase",
        "node_uid",
        "workload_uid",
        "containers",
        pod_name="name",
    )
    node_names = nodes(estate, node_name="name").drop("cluster_name", "site_key")
    owner_workloads = workloads(estate, "workload_type", workload_name="name").drop(
        "cluster_name", "site_key"
    )
    return (
        cluster_pods.where("site_key IS NOT NULL")
        .join(node_names, ["cluster_key", "node_uid"], "left")
        .join(owner_workloads, ["cluster_key", "workload_uid"], "left")
    )


def application_view(estate: Estate) -> DataFrame:
    """Return one row per application, hosting site and business service, with a null ``service_key`` if there is none."""
    columns = (
        "name AS application_name",
        "environment",
        "criticality",
        "status",
        "owner_key",
        "components",
    )
    return hosting(estate, *columns, "service_keys").selectExpr(
        "* EXCEPT (service_keys)", "explode_outer(service_keys) AS service_key"
    )
