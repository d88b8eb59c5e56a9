"""Reports on applications and the business services that they support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.text import string_array_literal, rank_of
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    aggregate_with_total,
    join_aggregate,
    union_by_name,
    sum_exprs,
)
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.workloads import (
    POD_IS_UNHEALTHY,
    APPLICATION_JOIN_KEY,
    application_view,
    hosting,
    get_applications_with_join_key,
    get_pods_with_join_key,
)
from coldaisle.sources.estate import Estate

CRITICALITIES = ("critical", "high", "medium", "low")

# Listings sort critical applications first, then high; all other criticalities share the same rank.
CRITICALITY_RANK = rank_of("criticality", CRITICALITIES[:2])

_SCOPE_LEVELS = ("site_key", "application_key")


def application_portfolio(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """List hosted applications, most critical first, with their component count and hosting sites."""
    attribute_cols = ("name", "criticality", "status")
    component_count_expr = (
        "CAST(size(components.component_key) AS bigint) AS component_count"
    )
    portfolio_df = aggregate(
        scope.narrow(
            hosting(Estate(spark, data_dir), *attribute_cols, component_count_expr),
            *_SCOPE_LEVELS,
        ),
        ["application_key", *attribute_cols, "component_count"],
        "array_join(sort_array(collect_set(site_name)), ', ') AS site_names",
    )
    return number_rows(
        portfolio_df,
        [F.expr(CRITICALITY_RANK), "name", "application_key"],
        "list_position",
    )


def application_component_report(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """List every hosted application by site, component and business service."""
    return scope.narrow(
        application_view(Estate(spark, data_dir)), *_SCOPE_LEVELS
    ).selectExpr(
        "application_key",
        "site_key",
        "site_name",
        "is_primary",
        "inline_outer(components) AS (component_key, component_type, runtime, component_status)",
        "service_key",
        f"{CRITICALITY_RANK} AS criticality_rank",
    )


def application_kpis(
    spark: SparkSession, data_dir: str, scope: Scope = UNRESTRICTED_SCOPE
) -> DataFrame:
    """Compute application KPIs per hosting site, plus a total row that counts multi-site applications once.

    Business services are not tied to a site, so their count ignores the scope.
    """
    applications_df = Estate(spark, data_dir).applications
    metric_exprs = {
        "applications": "1",
        "components": "size(components.component_key)",
        "critical_applications": "IF(criticality = 'critical', 1, 0)",
        "inactive_applications": "IF(status <> 'active', 1, 0)",
    }
    hosted_df = scope.narrow(applications_df, "application_key").selectExpr(
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        f"posexplode(filter(hosting.site_key, site_key -> {scope.admits('site_key')})) AS (nth_site, site_key)",
    )
    # The total row counts each application only at its first site, which avoids a distinct count.
    kpis_df = aggregate_with_total(
        hosted_df,
        "site_key",
        *(
            f"coalesce(IF(grouping_id() = 0, sum({name}), sum({name}) FILTER (WHERE nth_site = 0)), 0) AS {name}"
            for name in metric_exprs
        ),
        "count(DISTINCT site_key) AS hosting_sites",
    )
    service_count_df = applications_df.selectExpr(
        "explode(service_keys) AS service_key"
    ).selectExpr("count(DISTINCT service_key)")
    return kpis_df.withColumn("business_services", service_count_df.scalar())


def business_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business service's applications, sites and pods, including inactive applications and unhealthy pods.

    Each pod has a single application join key, so summing over a service's distinct join keys counts each pod once.
    """
    estate = Estate(spark, data_dir)
    service_key_expr = "explode(service_keys) AS service_key"
    service_apps_df = get_applications_with_join_key(
        estate, "criticality", "status", "hosting", service_key_expr
    )
    pod_counts_df = aggregate(
        get_pods_with_join_key(estate, "phase"),
        APPLICATION_JOIN_KEY,
        "count(*) AS pods",
        f"count_if({POD_IS_UNHEALTHY}) AS unhealthy_pods",
    )
    dependencies_df = union_by_name(
        service_apps_df.selectExpr(
            "service_key",
            "status",
            f"{rank_of('criticality', CRITICALITIES)} AS criticality_rank",
        ),
        service_apps_df.selectExpr(
            "service_key", "explode(hosting.site_key) AS site_key"
        ).distinct(),
        join_aggregate(
            service_apps_df.selectExpr("service_key", *APPLICATION_JOIN_KEY).distinct(),
            pod_counts_df,
            APPLICATION_JOIN_KEY,
            "inner",
        ),
    )
    return aggregate(
        dependencies_df,
        ["service_key"],
        f"try_element_at({string_array_literal(CRITICALITIES)}, min(criticality_rank)) AS criticality",
        "count(status) AS applications",
        "count_if(status <> 'active') AS inactive_applications",
        "count(site_key) AS hosting_sites",
        *sum_exprs("pods", "unhealthy_pods"),
    )
