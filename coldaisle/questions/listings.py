"""Predefined listings: all allow-listed fields of an entity, filtered by scope, with the most severe rows first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.text import rank_of
from coldaisle.operators.ordering import number_rows, top_rows
from coldaisle.plans.compute import ALERT_IS_OPEN, SEVERITY_ORDER
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.questions.entities import ENTITY_SPECS, require_allowed


@dataclass(frozen=True)
class ListingSpec:
    """``order`` ends with the entity's key as a tiebreaker; ``scoped_by`` maps each scope level to its filter columns."""

    order: Sequence[str]
    scoped_by: Mapping[str, Sequence[str]] = field(default_factory=dict)
    where: str = "true"


def _default_scope_columns(*levels: str) -> dict[str, Sequence[str]]:
    return {level: [level] for level in levels}


_HEALTH_RANK = rank_of("health_status", SEVERITY_ORDER)
_AT_RISK_RANK = rank_of("path_status", ["at_risk"])
_SITE_AND_SERVER_SCOPE_COLUMNS = {
    **_default_scope_columns("site_key"),
    "server_key": ["server_key", "server_name"],
}

LISTING_SPECS = {
    "data_centers": ListingSpec(
        [_HEALTH_RANK, "name", "site_key"], _default_scope_columns("site_key")
    ),
    "racks": ListingSpec(
        [_HEALTH_RANK, "site_name", "name", "rack_id"],
        _default_scope_columns("site_key", "rack_key"),
    ),
    "servers": ListingSpec(
        [_HEALTH_RANK, "hostname", "server_key"],
        _default_scope_columns("site_key", "rack_key", "server_key"),
    ),
    "virtual_machines": ListingSpec(
        [_HEALTH_RANK, "name", "vm_key"],
        _default_scope_columns("site_key", "rack_key", "server_key", "vm_key"),
    ),
    "kubernetes_pods": ListingSpec(
        [
            "site_name",
            "cluster_name",
            "namespace",
            "workload_name",
            "pod_name",
            "pod_uid",
        ],
        _default_scope_columns("site_key", "cluster_key", "namespace"),
    ),
    "applications": ListingSpec(
        [
            rank_of("criticality", ["critical", "high"]),
            "application_name",
            "application_key",
            "site_key",
            "service_key",
        ],
        _default_scope_columns("site_key", "application_key"),
    ),
    "alerts": ListingSpec(
        [rank_of("severity", SEVERITY_ORDER), "-unix_micros(opened_at)", "alert_key"],
        where=ALERT_IS_OPEN,
    ),
    "server_connectivity": ListingSpec(
        [
            rank_of("connection_status", ["down", "degraded"]),
            "site_name",
            "server_name",
            "server_key",
            "interface_name",
        ],
        _SITE_AND_SERVER_SCOPE_COLUMNS,
    ),
    "connectivity_paths": ListingSpec(
        [
            _AT_RISK_RANK,
            "site_name",
            "server_name",
            "pod_name",
            "pod_uid",
            "application_key",
            "service_key",
        ],
        _SITE_AND_SERVER_SCOPE_COLUMNS,
    ),
    "dci_connectivity": ListingSpec(
        ["source_site_name", "target_site_name", "provider", "link_key"],
        {"site_key": ["source_site_key", "target_site_key"]},
    ),
}


def entity_listing(
    spark: SparkSession,
    data_dir: str,
    entity: str = "virtual_machines",
    scope: Scope = UNRESTRICTED_SCOPE,
    limit: int | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List all allow-listed fields of an entity within a scope, numbering the rows with the most severe first."""
    require_allowed("entity", [entity], LISTING_SPECS)
    listing_spec = LISTING_SPECS[entity]
    entity_spec = ENTITY_SPECS[entity]
    conditions = [
        listing_spec.where,
        *(
            scope.admits(level, *columns)
            for level, columns in listing_spec.scoped_by.items()
        ),
    ]
    entity_df = entity_spec.rows(
        load_estate_with_stores(spark, data_dir, from_stores), entity_spec.fields
    )
    filtered_df = entity_df.where(" AND ".join(conditions)).selectExpr(
        *entity_spec.fields
    )
    order_by = [F.expr(sort_expr).asc_nulls_last() for sort_expr in listing_spec.order]
    numbered_df = (
        number_rows(filtered_df, order_by, "list_position")
        if limit is None
        else top_rows(filtered_df, order_by, limit)
    )
    return numbered_df.selectExpr("CAST(list_position AS bigint)", *entity_spec.fields)
