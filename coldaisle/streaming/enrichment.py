"""Enrich events with their asset's location and its dependent applications and services."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import rank_of
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.plans.network import STANDARD_LAYOUT, SiteLayout
from coldaisle.plans.placement import hosts, racks
from coldaisle.plans.workloads import (
    APPLICATION_JOIN_KEY,
    get_applications_with_join_key,
    get_pods_with_join_key,
)
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import CATCH_UP, Pace, consume
from coldaisle.topology.impact import get_asset_reachability

# In priority order: a key that appears in several tables resolves to the first matching type.
ASSET_TYPES = ("server", "vm", "network_device", "cluster", "application")

_ASSET_KEY = ["asset_type", "asset_id"]
_INVENTORY_TABLES = (
    "sites",
    "servers",
    "virtual_machines",
    "network_devices",
    "k8s_clusters",
    "applications",
)


def asset_context(estate: Estate, layout: SiteLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return the type, location and dependents of every asset that an event can reference."""

    def select_assets(
        df: DataFrame, asset_type: str, key_column: str, *columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{asset_type}' AS asset_type", f"{key_column} AS asset_id", *columns
        )

    vms_with_hosts = estate.virtual_machines.join(
        hosts(estate), "hypervisor_key", "left"
    )
    assets = union_by_name(
        select_assets(
            estate.servers, "server", "server_key", "server_key AS host_key", "rack_id"
        ),
        select_assets(
            vms_with_hosts, "vm", "vm_key", "server_key AS host_key", "rack_id"
        ),
        select_assets(
            estate.network_devices, "network_device", "device_key", "rack_id"
        ),
        select_assets(
            estate.k8s_clusters, "cluster", "cluster_key", "site_key AS own_site"
        ),
        select_assets(
            estate.applications,
            "application",
            "application_key",
            "home_site_key AS own_site",
        ),
    )
    assets = materialize(
        first_per_key(assets, ["asset_id"], rank_of("asset_type", ASSET_TYPES))
    )

    asset_join_keys = union_by_name(
        get_asset_reachability(estate, layout).selectExpr(
            "asset_type", "asset_key AS asset_id", *APPLICATION_JOIN_KEY
        ),
        select_assets(
            get_pods_with_join_key(estate),
            "cluster",
            "cluster_key",
            *APPLICATION_JOIN_KEY,
        ).distinct(),
    ).join(assets, _ASSET_KEY, "left_semi")
    asset_applications = union_by_name(
        asset_join_keys.join(
            get_applications_with_join_key(estate, "application_key", "service_keys"),
            APPLICATION_JOIN_KEY,
        ),
        select_assets(
            estate.applications,
            "application",
            "application_key",
            "application_key",
            "service_keys",
        ),
    )
    dependents = aggregate(
        extend(asset_applications, service_key="explode_outer(service_keys)"),
        _ASSET_KEY,
        *(
            f"sort_array(collect_set({key})) AS {key}s"
            for key in ("application_key", "service_key")
        ),
    )
    rack_sites = racks(estate).selectExpr("rack_id", "site_key AS rack_site")
    return assets.join(rack_sites, "rack_id", "left").join(
        dependents, _ASSET_KEY, "left"
    )


def enrich_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    layout: SiteLayout = STANDARD_LAYOUT,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and add their asset's host, rack, site, applications and business services.

    The output table is partitioned by topic. An event whose asset is unknown or has no site falls back to its own
    ``site_id``. The asset context is cached and only recomputed when an inventory file changes.
    """
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    enriched_table = store.log("enriched_events", partition_by=["topic"])

    @lru_cache(maxsize=1)
    def load_context(inventory_version: int) -> DataFrame:
        return materialize(asset_context(estate.reopened(), layout))

    def enrich_batch(events: DataFrame, batch_id: int) -> None:
        enriched_df = extend(
            events.join(
                load_context(estate.version(*_INVENTORY_TABLES)), "asset_id", "left"
            ),
            asset_type="coalesce(asset_type, 'unknown')",
            site_key="coalesce(rack_site, own_site, site_id)",
            application_keys="coalesce(application_keys, array())",
            service_keys="coalesce(service_keys, array())",
        )
        enriched_table.append(enriched_df.drop("rack_site", "own_site"), batch_id)

    consume(
        "enrichment",
        *deduplicate_stream(
            estate.stream("topic_events", pace.files_per_batch), enrich_batch
        ),
        store,
        pace,
    )
    return enriched_table.read().select(
        "message_id",
        "topic",
        "observed_at",
        "asset_id",
        "asset_type",
        "host_key",
        "rack_id",
        "site_key",
        "application_keys",
        "service_keys",
    )
