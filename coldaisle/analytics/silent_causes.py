"""Detection of non-alerting root causes by traversing the dependency graph upstream from alerting assets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.analytics.incidents import INCIDENT_KEY, correlate_alert_bursts
from coldaisle.operators.graph import personalized_pagerank
from coldaisle.operators.ordering import number_rows_per_group
from coldaisle.operators.relational import aggregate, join_aggregate, union_by_name
from coldaisle.plans.network import STANDARD_LAYOUT, SiteLayout
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize, run_concurrently
from coldaisle.sources.estate import Estate
from coldaisle.topology.edges import (
    build_access_layer,
    build_fabric_layer,
    build_vm_layer,
)
from coldaisle.topology.impact import edge_vertex_expr


def build_provider_edges(
    estate: Estate, layout: SiteLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Build weighted edges from each VM, server, VLAN and device to the providers it depends on.

    The weight is 1 / the provider's in-degree: the more dependents it has, the weaker the evidence from any one of them.
    """
    layers = union_by_name(
        build_fabric_layer(estate, layout),
        build_access_layer(estate, layout),
        build_vm_layer(estate),
    )
    reversed_endpoints = (
        f"struct({edge_vertex_expr('target')}) AS source",
        f"struct({edge_vertex_expr('source')}) AS target",
    )
    edges = materialize(layers.selectExpr(*reversed_endpoints).distinct())
    return join_aggregate(
        edges, aggregate(edges, ["target"], "1 / count(*) AS weight"), "target", "inner"
    )


def silent_root_causes(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    layout: SiteLayout = STANDARD_LAYOUT,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Rank each incident's root cause candidates, including switches and hosts that raised no alert.

    ``score`` is an asset's personalized PageRank, seeded with the alerting servers and VMs. A provider shared
    by many seeds scores higher than any single seed.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    edges, bursts = run_concurrently(
        spark,
        lambda: build_provider_edges(estate, layout),
        lambda: correlate_alert_bursts(estate),
    )
    seeds = bursts.where("entity_type IN ('server', 'vm')").selectExpr(
        *INCIDENT_KEY,
        "struct(entity_type AS vertex_type, entity_key AS vertex_key) AS vertex",
    )
    scores = personalized_pagerank(edges, seeds, INCIDENT_KEY, damping).selectExpr(
        *INCIDENT_KEY,
        "vertex.vertex_type AS asset_type",
        "vertex.vertex_key AS asset_key",
        "is_seed AS alerting",
        "score",
    )
    # Round so that floating-point noise does not break ties between topologically equivalent assets.
    order_by = [F.round("score", 6).desc(), "asset_type", "asset_key"]
    return number_rows_per_group(
        scores, INCIDENT_KEY, order_by, "cause_rank"
    ).selectExpr(*scores.columns, "CAST(cause_rank AS int)")
