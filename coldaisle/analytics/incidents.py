"""Correlation of alert storms into incidents, and root cause ranking for each incident.

An incident is a session of one site's alerts, with consecutive alerts at most ``gap`` apart. Alerts are pre-aggregated
into *bursts*, one row per entity and time bucket, so downstream cost does not depend on the size of a storm.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.text import string_array_literal, rank_of
from coldaisle.functions.times import to_micros, time_bucket
from coldaisle.operators.ordering import number_rows_per_group
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
    sum_exprs,
)
from coldaisle.operators.sequences import with_session_start
from coldaisle.plans.compute import ALERT_IS_OPEN
from coldaisle.plans.placement import get_entity_ancestors
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.plans.workloads import APPLICATION_JOIN_KEY
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.streaming.runner import CATCH_UP, Pace, consume
from coldaisle.topology.impact import get_compute_reachability, get_slot_services

INCIDENT_GAP = timedelta(minutes=15)
SEVERITIES = ("critical", "warning", "info")

INCIDENT_KEY = ["site_key", "started_at"]
ENTITY_KEY = ["entity_type", "entity_key"]

_ROOT_CAUSE_ORDER = ("-explained_assets", "first_alert_at", *ENTITY_KEY)


def alert_bursts(
    alerts: DataFrame, estate: Estate, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Aggregate alerts by entity and time bucket, and add the parent site, rack and server. Drop unplaced entities."""
    bursts = aggregate(
        alerts,
        [*ENTITY_KEY, f"{time_bucket('opened_at', gap)} AS bucket"],
        "min(opened_at) AS first_alert_at",
        "max(opened_at) AS last_alert_at",
        "count(*) AS alert_count",
        f"min({rank_of('severity', SEVERITIES)}) AS severity_rank",
        f"any({ALERT_IS_OPEN}) AS is_open",
    )
    return bursts.join(get_entity_ancestors(estate), ENTITY_KEY)


def assign_incidents(bursts: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Sessionize bursts per site, adding ``started_at``, which together with the site identifies the incident."""
    return with_session_start(
        bursts, "site_key", "first_alert_at", "last_alert_at", gap
    )


def summarize_incidents(correlated_bursts: DataFrame) -> DataFrame:
    """Aggregate correlated bursts into one row per incident."""
    return aggregate(
        correlated_bursts,
        INCIDENT_KEY,
        "max(last_alert_at) AS last_alert_at",
        *sum_exprs("alert_count"),
        f"count(DISTINCT {', '.join(ENTITY_KEY)}) AS asset_count",
        f"try_element_at({string_array_literal(SEVERITIES)}, min(severity_rank)) AS severity",
        "IF(any(is_open), 'open', 'resolved') AS status",
    )


def find_root_cause_candidates(correlated_bursts: DataFrame) -> DataFrame:
    """Return each incident's alerting entities, each with its number of alerting descendants.

    Each entity emits one row per ancestor (at most three) to be counted, which avoids a self-join.
    """
    entities = aggregate(
        correlated_bursts,
        [*INCIDENT_KEY, *ENTITY_KEY, "in_rack", "on_server"],
        "min(first_alert_at) AS first_alert_at",
        *sum_exprs("alert_count"),
    )
    entities_and_ancestors = entities.selectExpr(
        *INCIDENT_KEY,
        """stack(4,
            entity_type, entity_key, first_alert_at, alert_count,
            'server', on_server, NULL, NULL,
            'rack', in_rack, NULL, NULL,
            'site', IF(entity_type = 'site', NULL, site_key), NULL, NULL
        ) AS (entity_type, entity_key, alerted_at, own_alerts)""",
    )
    return aggregate(
        entities_and_ancestors.where("entity_key IS NOT NULL"),
        [*INCIDENT_KEY, *ENTITY_KEY],
        "min(alerted_at) AS first_alert_at",
        "count_if(alerted_at IS NULL) AS explained_assets",
        "sum(own_alerts) AS alert_count",
    ).where("first_alert_at IS NOT NULL")


def select_top_root_causes(correlated_bursts: DataFrame) -> DataFrame:
    """Return each incident's top root cause candidate and the fraction of alerting entities that it explains."""
    top_candidate_expr = f"min_by(struct({', '.join(ENTITY_KEY)}, explained_assets), struct({', '.join(_ROOT_CAUSE_ORDER)}))"
    agg_exprs = (
        *sum_exprs("alert_count"),
        f"{top_candidate_expr} AS root",
        "count(*) AS size",
    )
    return aggregate(
        find_root_cause_candidates(correlated_bursts), INCIDENT_KEY, *agg_exprs
    ).selectExpr(
        *INCIDENT_KEY,
        "alert_count",
        "root.entity_type AS root_entity_type",
        "root.entity_key AS root_entity_key",
        "root.explained_assets",
        "(root.explained_assets + 1) / size AS confidence",
    )


def with_impacted_services(
    incidents: DataFrame, correlated_bursts: DataFrame, estate: Estate
) -> DataFrame:
    """Add a sorted array of the services that depend on an incident's alerting VMs, servers, or servers in its racks."""
    server_racks = estate.servers.selectExpr(
        "'server' AS vertex_type", "server_key AS vertex_key", "rack_id"
    )
    slots = (
        get_compute_reachability(estate)
        .join(server_racks, ["vertex_type", "vertex_key"], "left")
        .selectExpr(
            *APPLICATION_JOIN_KEY,
            f"stack(2, vertex_type, vertex_key, 'rack', rack_id) AS ({', '.join(ENTITY_KEY)})",
        )
        .distinct()
    )
    services_by_entity = aggregate(
        slots.join(get_slot_services(estate), APPLICATION_JOIN_KEY),
        ENTITY_KEY,
        "collect_set(service_key) AS services",
    )
    entities = correlated_bursts.selectExpr(*INCIDENT_KEY, *ENTITY_KEY).distinct()
    incident_services = join_aggregate(
        entities, services_by_entity, ENTITY_KEY, "inner"
    ).selectExpr(*INCIDENT_KEY, "explode(services) AS service_key")
    impacts = aggregate(
        incident_services,
        INCIDENT_KEY,
        "sort_array(collect_set(service_key)) AS impacted_services",
    )
    return extend(
        incidents.join(impacts, INCIDENT_KEY, "left"),
        impacted_services="coalesce(impacted_services, array())",
    )


def correlate_alert_bursts(estate: Estate, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    return assign_incidents(materialize(alert_bursts(estate.alerts, estate, gap)), gap)


class IncidentCorrelator:
    """Batch handler that incrementally updates the incident table as alerts arrive, in any order.

    For each site, only the time range covered by the new alerts and their adjacent incidents is
    recomputed. A late-arriving alert can still merge two existing incidents.
    """

    def __init__(self, store: Store, estate: Estate, gap: timedelta = INCIDENT_GAP):
        self.estate = estate
        self.gap = gap
        self.bursts = store.log("alert_bursts")
        self.incidents = store.keyed("incidents", INCIDENT_KEY)

    def __call__(self, alerts: DataFrame, batch_id: int) -> None:
        self.bursts.append(
            alert_bursts(alerts, self.estate.reopened(), self.gap).sortWithinPartitions(
                "bucket"
            ),
            batch_id,
        )
        new_bursts = self.bursts.added_by(batch_id)
        stored = self.incidents.before(batch_id)
        if stored is None:
            self.incidents.upsert(
                summarize_incidents(assign_incidents(new_bursts, self.gap)), batch_id
            )
            return
        gap_interval = f"INTERVAL {to_micros(self.gap)} MICROSECONDS"
        affected = materialize(
            join_aggregate(
                stored,
                _get_site_time_ranges(new_bursts, "first_alert_at"),
                "site_key",
                "inner",
            )
            .where(
                f"last_alert_at >= since - {gap_interval} AND started_at <= until + {gap_interval}"
            )
            .selectExpr(*INCIDENT_KEY, "last_alert_at")
        )
        stored_bursts = join_aggregate(
            self._bursts_from(affected, batch_id),
            _get_site_time_ranges(affected, "started_at"),
            "site_key",
            "inner",
        )
        combined_bursts = union_by_name(
            new_bursts, stored_bursts.where("first_alert_at BETWEEN since AND until")
        )
        self.incidents.replace(
            summarize_incidents(assign_incidents(combined_bursts, self.gap)),
            affected.selectExpr(*INCIDENT_KEY),
            batch_id,
        )

    def _bursts_from(self, incidents: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored bursts since the earliest given incident, using a literal filter to enable file skipping."""
        (first_bucket,) = incidents.selectExpr(
            f"min({time_bucket('started_at', self.gap)})"
        ).first()
        return self.bursts.before(batch_id).where(
            "false" if first_bucket is None else f"bucket >= {first_bucket}"
        )


def _get_site_time_ranges(df: DataFrame, start_col: str) -> DataFrame:
    return aggregate(
        df, ["site_key"], f"min({start_col}) AS since", "max(last_alert_at) AS until"
    )


def correlate_incidents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    gap: timedelta = INCIDENT_GAP,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Correlate streaming alerts into incidents by grouping each site's alerts that are close in time."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    store = Store(spark, store_dir)
    correlator = IncidentCorrelator(store, estate, gap)
    alerts = estate.stream("alerts", pace.files_per_batch).selectExpr(
        *ENTITY_KEY, "opened_at", "severity", "status"
    )
    consume("alert_correlation", alerts, correlator, store, pace)
    return correlator.incidents.read()


def rank_root_causes(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = INCIDENT_GAP,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Rank each incident's alerting assets by their number of alerting descendants."""
    candidates = find_root_cause_candidates(
        correlate_alert_bursts(
            load_estate_with_stores(spark, data_dir, from_stores), gap
        )
    ).drop("alert_count")
    order_by = [F.expr(sort_expr) for sort_expr in _ROOT_CAUSE_ORDER]
    return number_rows_per_group(
        candidates, INCIDENT_KEY, order_by, "cause_rank"
    ).selectExpr(
        *INCIDENT_KEY,
        *ENTITY_KEY,
        "first_alert_at",
        "explained_assets",
        "CAST(cause_rank AS int)",
        "(explained_assets + 1) / group_size AS confidence",
    )


def incident_service_impact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap: timedelta = INCIDENT_GAP,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Correlate alerts into incidents, each with its most likely root cause and the business services at risk."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    correlated_bursts = materialize(correlate_alert_bursts(estate, gap))
    incidents = with_impacted_services(
        select_top_root_causes(correlated_bursts).drop("explained_assets"),
        correlated_bursts,
        estate,
    )
    return Store(spark, store_dir).snapshots("incidents").save(incidents)
