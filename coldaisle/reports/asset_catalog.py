"""A catalog of all assets in the stored inventory, with their location, owner and origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldaisle.inventory import entities
from coldaisle.inventory.entities import Entity
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.inventory.upserts import merge_messages
from coldaisle.operators.relational import union_by_name
from coldaisle.reports.navigation import EXAMPLE_TERM, search_entities
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.runner import CATCH_UP, Pace

_ASSET_KEY = ["entity_type", "entity_key"]
_ORIGIN = "CASE WHEN created_at IS NOT NULL THEN 'new' WHEN applied > 0 THEN 'updated' ELSE 'given' END"


def build_asset_catalog(merge: InventoryMerge, term: str = EXAMPLE_TERM) -> DataFrame:
    """List every stored site, server, VM and network device, racked or not.

    The ``found`` column flags the assets returned by a search for ``term``.
    """
    estate = merge.merged_estate()
    servers_df = merge.table(entities.SERVERS)

    def select_assets(entity: Entity, name_col: str, location_col: str) -> DataFrame:
        return merge.table(entity).selectExpr(
            f"'{entity.name.removesuffix('s')}' AS entity_type",
            f"{entity.key[0]} AS entity_key",
            f"{name_col} AS display_name",
            "status",
            f"{_ORIGIN} AS origin",
            "owner_key",
            location_col,
        )

    hosts_df = merge.table(entities.HYPERVISORS).selectExpr(
        "hypervisor_key", "server_key AS host_key"
    )
    hosts_df = hosts_df.join(
        servers_df.selectExpr("server_key AS host_key", "rack_id"), "host_key"
    )
    equipment_df = union_by_name(
        select_assets(entities.SERVERS, "hostname", "rack_id"),
        select_assets(entities.DEVICES, "hostname", "rack_id"),
        select_assets(entities.VIRTUAL_MACHINES, "name", "hypervisor_key").join(
            hosts_df, "hypervisor_key", "left"
        ),
    )
    racks_df = merge.table(entities.RACKS).select("rack_id", "site_key", "rack_key")
    matches_df = search_entities(
        estate, term, ["site", "server", "virtual_machine"]
    ).selectExpr(*_ASSET_KEY, "true AS found")
    return (
        union_by_name(
            select_assets(entities.SITES, "name", "site_key"),
            equipment_df.join(racks_df, "rack_id", "left"),
        )
        .join(
            estate.owner_directory.select("owner_key", "owner_name"),
            "owner_key",
            "left",
        )
        .join(matches_df, _ASSET_KEY, "left")
        .selectExpr(
            *_ASSET_KEY,
            "display_name",
            "status",
            "origin",
            "site_key",
            "rack_key",
            "host_key",
            "owner_key",
            "owner_name",
            "found IS TRUE AS found",
        )
    )


def messages_to_asset_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    term: str = EXAMPLE_TERM,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Upsert inventory row messages into one store, then list its assets with their location, owner and origin.

    The same store can be passed as ``from_stores`` to search, listings, requests and the network reports.
    """
    estate = with_broker_streams(Estate(spark, data_dir), records)
    return build_asset_catalog(
        merge_messages(estate, Store(spark, store_dir), pace), term
    )
