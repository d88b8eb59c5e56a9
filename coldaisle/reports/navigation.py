"""Free-text inventory search and drill-down filter options."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import WHITE_SPACE, contains_ignore_case
from coldaisle.operators.relational import union_by_name
from coldaisle.plans.placement import (
    placed_vms,
    join_rack_location,
    get_racked_servers,
    racks,
)
from coldaisle.plans.scope import BACKBONE_HUB, Scope
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate

MIN_TERM_LENGTH = 2

# Default search term and drill-down scope.
EXAMPLE_TERM = " Re_ay "
HUB_SCOPE = Scope(site_key=BACKBONE_HUB)


@dataclass(frozen=True)
class _SearchSpec:
    rows: Callable[[Estate], DataFrame]
    key: str
    name: str
    parent: str
    status: str = "health_status"
    also_searched: Sequence[str] = ()


_SEARCH_SPECS = {
    "site": _SearchSpec(lambda estate: estate.sites, "site_key", "name", "NULL"),
    "rack": _SearchSpec(
        lambda estate: racks(estate, "rack_key", "name", "health_status"),
        "rack_key",
        "name",
        "site_key",
    ),
    "server": _SearchSpec(
        lambda estate: join_rack_location(estate, estate.servers),
        "server_key",
        "hostname",
        "rack_key",
    ),
    "virtual_machine": _SearchSpec(
        placed_vms, "vm_key", "name", "server_key", also_searched=["hostname"]
    ),
    "application": _SearchSpec(
        lambda estate: estate.applications,
        "application_key",
        "name",
        "environment",
        "status",
    ),
}


def search_entities(
    estate: Estate, term: str, entity_types: Iterable[str] = _SEARCH_SPECS
) -> DataFrame:
    """Return entities of the given types whose key or name contains ``term``.

    Servers and VMs without a rack location are excluded.
    """
    term = term.strip(WHITE_SPACE)
    if len(term) < MIN_TERM_LENGTH:
        raise ValueError(f"a search term needs at least {MIN_TERM_LENGTH} characters")

    def find_matches(entity_type: str) -> DataFrame:
        spec = _SEARCH_SPECS[entity_type]
        conditions = (
            contains_ignore_case(column, term)
            for column in (spec.key, spec.name, *spec.also_searched)
        )
        return (
            spec.rows(estate)
            .where(" OR ".join(conditions))
            .selectExpr(
                f"'{entity_type}' AS entity_type",
                f"{spec.key} AS entity_key",
                f"{spec.name} AS display_name",
                f"{spec.status} AS status",
                f"CAST({spec.parent} AS string) AS parent",
            )
        )

    return union_by_name(*map(find_matches, entity_types))


def search_inventory(
    spark: SparkSession,
    data_dir: str,
    term: str = EXAMPLE_TERM,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Search sites, racks, servers, VMs and applications by case-insensitive substring match on key or name.

    ``term`` supports SQL LIKE wildcards: ``_`` matches one character and ``%`` matches any sequence of characters.
    """
    return search_entities(load_estate_with_stores(spark, data_dir, from_stores), term)


def scope_options(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = HUB_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List the drill-down options at every level, each filtered only by its parent levels."""

    def select_options(
        level: str, df: DataFrame, key_col: str, label_col: str, *parent_levels: str
    ):
        return scope.narrow(df, *parent_levels).selectExpr(
            f"'{level}' AS scope_level",
            f"{key_col} AS option_key",
            f"{label_col} AS option_label",
        )

    estate = load_estate_with_stores(spark, data_dir, from_stores)
    namespaces_df = estate.k8s_clusters.selectExpr(
        "site_key", "cluster_key", "explode(namespaces) AS namespace"
    )
    hosted_apps_df = estate.applications.where(
        f"exists(hosting.site_key, site_key -> {scope.admits('site_key')})"
    )
    return union_by_name(
        select_options("site", estate.sites, "site_key", "name"),
        select_options(
            "rack", racks(estate, "rack_key", "name"), "rack_key", "name", "site_key"
        ),
        select_options(
            "server",
            get_racked_servers(estate, "hostname"),
            "server_key",
            "hostname",
            "site_key",
            "rack_key",
        ),
        select_options(
            "vm",
            placed_vms(estate),
            "vm_key",
            "name",
            "site_key",
            "rack_key",
            "server_key",
        ),
        select_options(
            "cluster", estate.k8s_clusters, "cluster_key", "name", "site_key"
        ),
        select_options(
            "namespace",
            namespaces_df,
            "namespace",
            "namespace",
            "site_key",
            "cluster_key",
        ),
        select_options("application", hosted_apps_df, "application_key", "name"),
    ).distinct()
