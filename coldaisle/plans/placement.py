"""Asset placement: racks in sites, assets in racks and virtual machines on hosts.

An asset is *racked* if its ``rack_id`` matches a rack. Its site comes from that rack, regardless of its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldaisle.operators.relational import explode_structs_sql, union_by_name
from coldaisle.sources.estate import Estate


def racks(estate: Estate, *fields: str, **aliases: str) -> DataFrame:
    """Return one row per rack with its site and the given fields."""
    return estate.sites.selectExpr(
        "site_key",
        "name AS site_name",
        explode_structs_sql("racks", "rack_id", *fields, **aliases),
    )


def join_rack_location(
    estate: Estate, assets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join site and rack columns to assets on ``rack_id``. Unmatched assets are dropped unless ``how`` is ``"left"``."""
    return assets.join(racks(estate, "rack_key", rack_name="name"), "rack_id", how)


def get_racked_servers(estate: Estate, *columns: str) -> DataFrame:
    return join_rack_location(
        estate, estate.servers.selectExpr("server_key", "rack_id", *columns)
    )


def hosts(estate: Estate, *columns: str) -> DataFrame:
    """Return the servers that run a hypervisor."""
    hypervisor_hosts = estate.servers.where("hypervisor_key IS NOT NULL")
    return hypervisor_hosts.selectExpr(
        "hypervisor_key", "server_key", "rack_id", *columns
    )


def placed_vms(estate: Estate, *host_columns: str) -> DataFrame:
    """Return the VMs on racked hosts, joined with the host and its location."""
    return estate.virtual_machines.join(
        join_rack_location(estate, hosts(estate, *host_columns)), "hypervisor_key"
    )


def get_entity_ancestors(estate: Estate) -> DataFrame:
    """Return each entity with a known location that an alert can reference, with its ancestor site, rack and server.

    This lets callers match alerts at any level of the hierarchy with an equi-join instead of an OR join.
    """
    return union_by_name(
        estate.sites.selectExpr(
            "'site' AS entity_type", "site_key AS entity_key", "site_key"
        ),
        racks(estate).selectExpr(
            "'rack' AS entity_type", "rack_id AS entity_key", "site_key"
        ),
        get_racked_servers(estate).selectExpr(
            "'server' AS entity_type",
            "server_key AS entity_key",
            "site_key",
            "rack_id AS in_rack",
        ),
        placed_vms(estate).selectExpr(
            "'vm' AS entity_type",
            "vm_key AS entity_key",
            "site_key",
            "rack_id AS in_rack",
            "server_key AS on_server",
        ),
    )
