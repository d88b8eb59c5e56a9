"""Asset lifecycle jobs: log new assets, raise alerts for unhealthy ones and purge retired ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import to_compact_json
from coldaisle.functions.text import literal, stable_uuid
from coldaisle.inventory.cells import parse_cells
from coldaisle.inventory.entities import SERVERS
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
    sum_exprs,
)
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate

# Servers have no single metric to alert on, so their alerts report a score derived from the health status.
HEALTH_SCORES = {"critical": 20, "warning": 65}
HEALTH_SCORE_THRESHOLD = 75
VM_UTILIZATION_THRESHOLD = 80

# Maps each purged table to the nested arrays that are deleted along with its rows, used to count dependent rows.
_DEPENDENT_TABLES = {
    "k8s_clusters": {
        "namespaces": "namespaces",
        "nodes": "nodes.node_uid",
        "workloads": "workloads.workload_uid",
        "pods": "pods.containers",
        "containers": "flatten(pods.containers)",
    },
    "servers": {
        name: name for name in ("cpus", "memory_modules", "gpus", "disks", "nics")
    },
    "server_metrics": {},
}


def inventory_change_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log each server once, when it is first discovered or created, with a stable id and a snapshot."""
    estate = Estate(spark, data_dir)
    change_log = Store(spark, store_dir).log("inventory_changes")
    snapshot_columns = ("hostname", "status", "serial_number")
    uploaded_servers = parse_cells(
        estate.inventory_messages.where(f"entity_type = '{SERVERS.name}'"),
        SERVERS.cells,
    )
    events = union_by_name(
        estate.servers.selectExpr(
            "server_key",
            "'discovered' AS change_type",
            "last_seen_at AS occurred_at",
            *snapshot_columns,
        ),
        uploaded_servers.where("error IS NULL").selectExpr(
            "server_key",
            "'created' AS change_type",
            "received_at AS occurred_at",
            *snapshot_columns,
            "msg_offset",
        ),
    )
    batch_id = change_log.next_batch()
    # Discovered servers have a null offset, which sorts first, so discovery takes precedence over uploads.
    first_events = change_log.unseen(events, ["server_key"], "msg_offset", batch_id)
    entries = first_events.selectExpr(
        "server_key",
        f"{stable_uuid('server_key')} AS entity_id",
        "change_type",
        "occurred_at",
        *snapshot_columns,
        f"{to_compact_json(f'struct({", ".join(snapshot_columns)})')} AS current_values",
    )
    change_log.append(entries, batch_id)
    return change_log.read()


def build_health_alerts(estate: Estate) -> DataFrame:
    """Build one alert for each unhealthy server and virtual machine."""

    def build_alerts(
        assets: DataFrame,
        entity_type: str,
        metric_name: str,
        value_expr: str,
        threshold: int,
    ) -> DataFrame:
        key_column = f"{entity_type}_key"
        return assets.where("health_status <> 'healthy'").selectExpr(
            f"concat('alert-{entity_type}-', {key_column}) AS alert_key",
            f"'{entity_type}' AS entity_type",
            f"{key_column} AS entity_key",
            "IF(health_status = 'critical', 'critical', 'warning') AS severity",
            f"concat({key_column}, ' is not healthy') AS title",
            "concat('Its health status is ', health_status, '.') AS description",
            f"'{metric_name}' AS metric_name",
            f"CAST({value_expr} AS double) AS metric_value",
            f"CAST({threshold} AS double) AS threshold_value",
        )

    score_expr = f"IF(health_status = 'critical', {HEALTH_SCORES['critical']}, {HEALTH_SCORES['warning']})"
    max_utilization_expr = (
        "greatest(cpu_utilization_pct, memory_utilization_pct, storage_utilization_pct)"
    )
    return union_by_name(
        build_alerts(
            estate.servers, "server", "health_score", score_expr, HEALTH_SCORE_THRESHOLD
        ),
        build_alerts(
            estate.virtual_machines,
            "vm",
            "resource_utilization_pct",
            max_utilization_expr,
            VM_UTILIZATION_THRESHOLD,
        ),
    )


def raise_health_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Open or reopen one alert for every unhealthy server and virtual machine.

    The store holds the alerts from all runs. A stored alert overrides the estate's alert only until the latter's
    severity, status or timestamps change, e.g. when someone resolves it. ``outcome`` records this run's action.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    table = Store(spark, store_dir).keyed("alerts", ["alert_key"])
    state_expr = "struct(severity, status, opened_at, resolved_at)"
    source_alerts = estate.alerts.selectExpr(
        "alert_key", "struct(*) AS known", f"{state_expr} AS state"
    )
    batch_id = table.next_batch()
    previous_alerts = (
        source_alerts.limit(0)
        if table.before(batch_id) is None
        else table.before(batch_id)
    )
    raised_alerts = extend(
        build_health_alerts(estate)
        .join(
            source_alerts.selectExpr("alert_key", "state AS raised_over"),
            "alert_key",
            "left",
        )
        .join(
            previous_alerts.selectExpr("alert_key", "true AS was_raised"),
            "alert_key",
            "left",
        ),
        status="'open'",
        opened_at=literal(as_of),
        outcome="IF(was_raised OR raised_over IS NOT NULL, 'reopened', 'opened')",
        raised_in=f"{batch_id}L",
    )
    table.upsert(raised_alerts.drop("was_raised"), batch_id)

    is_override_active = "(raised_in IS NOT NULL AND raised_over <=> state)"
    override_exprs = {
        name: f"IF({is_override_active}, {name}, known.{name})"
        for name in ("severity", "status", "opened_at")
    }
    output_columns = (
        "entity_type",
        "entity_key",
        "severity",
        "status",
        "metric_name",
        "metric_value",
        "threshold_value",
    )
    return (
        table.read()
        .join(source_alerts, "alert_key", "full")
        .where(f"known IS NOT NULL OR {is_override_active}")
        .selectExpr(
            "alert_key",
            *(
                f"{override_exprs.get(name, f'IF(known IS NULL, {name}, known.{name})')} AS {name}"
                for name in output_columns
            ),
            f"{override_exprs['opened_at']} AS opened_at",
            "known.resolved_at",
            f"IF(raised_in = {batch_id}, outcome, 'untouched') AS outcome",
        )
    )


def drop_retired_assets(estate: Estate) -> dict[str, DataFrame]:
    """Return the clusters, servers and server metrics that remain after retired assets are deleted.

    A retired server is retained if it has a hypervisor or is a node of a remaining cluster.
    """
    clusters = estate.k8s_clusters.where("status <> 'retired'")
    purge_candidates = estate.servers.where(
        "status = 'retired' AND hypervisor_key IS NULL"
    ).selectExpr("server_key")
    servers_to_purge = purge_candidates.join(
        clusters.selectExpr("explode(nodes.server_key) AS server_key").distinct(),
        "server_key",
        "left_anti",
    )
    return {
        "k8s_clusters": clusters,
        "servers": estate.servers.join(servers_to_purge, "server_key", "left_anti"),
        "server_metrics": join_aggregate(
            estate.server_metrics, servers_to_purge, "server_key", "left_anti"
        ),
    }


def purge_retired_assets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write snapshots without retired clusters, servers and their dependent rows, and return deletion counts."""
    estate = Estate(spark, data_dir)
    store = Store(spark, store_dir)

    def save_and_count(name: str, remaining_df: DataFrame) -> DataFrame:
        snapshot = store.snapshots(name).save(remaining_df)
        return union_by_name(
            _count_rows(name, estate.table(name), "rows_before"),
            _count_rows(name, snapshot, "rows_after"),
        )

    counts = run_concurrently(
        spark,
        *(
            partial(save_and_count, name, df)
            for name, df in drop_retired_assets(estate).items()
        ),
    )
    return aggregate(
        union_by_name(*counts), ["table_name"], *sum_exprs("rows_before", "rows_after")
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def _count_rows(table_name: str, df: DataFrame, count_column: str) -> DataFrame:
    size_exprs = (
        f"sum(size({array_expr})) AS {dependent}"
        for dependent, array_expr in _DEPENDENT_TABLES[table_name].items()
    )
    return df.selectExpr(f"count(*) AS {table_name}", *size_exprs).unpivot(
        [], None, "table_name", count_column
    )
