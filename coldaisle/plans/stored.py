"""Load an estate from the tables written by ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import rank_of
from coldaisle.inventory.entities import ENTITIES
from coldaisle.inventory.merge import InventoryMerge
from coldaisle.operators.relational import extend
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.telemetry.table import (
    TelemetryTable,
    to_metric_messages,
    union_by_precedence,
)

# For samples with the same server and timestamp, these channels take precedence over all others, in this order.
_PREFERRED_CHANNELS = ("rich", "collector")


def load_estate_with_stores(
    spark: SparkSession, data_dir: str, from_stores: Sequence[str]
) -> Estate:
    """Load the estate in ``data_dir``, overriding it with the merged inventory and server telemetry of the given stores.

    Telemetry from multiple stores is unioned. For samples with the same server and timestamp, a rich metric message
    takes precedence, then a collector envelope, and then the store that is listed first.
    """
    estate = Estate(spark, data_dir)
    telemetry_dfs = []
    for store in (Store(spark, path) for path in from_stores):
        table_names = store.folder.names()
        if "run_progress" in table_names:
            merged_entities = [
                entity for name, entity in ENTITIES.items() if name in table_names
            ]
            estate = InventoryMerge(store, estate, merged_entities).merged_estate()
        else:
            telemetry_dfs.append(_samples(store, table_names))
    if not telemetry_dfs:
        return estate
    precedence_expr = f"struct({rank_of('channel', _PREFERRED_CHANNELS)} AS channel, msg_offset AS within_channel)"
    return estate.reopened(
        server_metrics=to_metric_messages(
            extend(union_by_precedence(telemetry_dfs), msg_offset=precedence_expr)
        )
    )


def _samples(store: Store, table_names: Sequence[str]) -> DataFrame:
    if "telemetry" in table_names:
        return TelemetryTable(store).contenders()
    if "server_telemetry" in table_names:
        channel = "'collector'" if "seen_server_events" in table_names else "'rich'"
        return extend(store.daily_log("server_telemetry").read(), channel=channel)
    raise FileNotFoundError(
        f"{store.folder.uri} holds neither a merged inventory nor server telemetry"
    )
