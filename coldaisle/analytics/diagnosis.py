"""Rule-based root-cause analysis that produces one human-readable finding per incident.

Four kinds of evidence are collected for the affected servers: the metrics named in the alerts, telemetry and error logs
from the hour before each alert, and the state of the servers' network. A rack or site alert affects all servers in that
rack or site. Readings are joined to incidents on asset and time bucket, so all joins are equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics.incidents import (
    ENTITY_KEY,
    INCIDENT_KEY,
    INCIDENT_GAP,
    correlate_alert_bursts,
    select_top_root_causes,
    summarize_incidents,
    with_impacted_services,
)
from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.text import (
    first_matching_label,
    composite_key,
    stable_uuid,
    map_lookup,
)
from coldaisle.functions.times import time_bucket
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    with_expensive_columns,
    join_aggregate,
    sum_exprs,
)
from coldaisle.plans.network import get_switch_attachments, get_core_devices
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.samples import SAMPLE_KEY, deduplicate_events, readings
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate

_LOOKBACK_BUCKETS = 4


@dataclass(frozen=True)
class Symptom:
    """A measure that indicates a cause once it reaches the threshold ``level``."""

    measure: str
    level: float
    cause: str
    action: str

    @property
    def shows(self) -> str:
        return f"{self.measure} >= {self.level}"


# In order of precedence: network problems tend to cause the later symptoms, rather than the reverse.
SYMPTOMS = (
    Symptom(
        "packet_loss_percent",
        3,
        "Packet loss",
        "Check the access ports and uplinks for errors.",
    ),
    Symptom(
        "network_latency_ms",
        80,
        "Network congestion",
        "Shift traffic to the redundant path.",
    ),
    Symptom(
        "temperature_celsius",
        45,
        "Overheating",
        "Inspect the rack's fans, airflow and cooling.",
    ),
    Symptom(
        "memory_utilization_percent",
        85,
        "Memory exhaustion",
        "Restart the growing process or add memory.",
    ),
    Symptom(
        "disk_utilization_percent",
        85,
        "Disk nearly full",
        "Free up or extend the volume.",
    ),
    Symptom(
        "cpu_utilization_percent",
        90,
        "CPU saturation",
        "Move or throttle the busiest workloads.",
    ),
)
DIAGNOSED_MEASURES = (*(symptom.measure for symptom in SYMPTOMS), "available")


@dataclass(frozen=True)
class CauseRule:
    """A candidate cause with its SQL predicate, evidence strength and recommended action."""

    name: str
    test: str
    strength: float
    action: str


# The first matching rule determines the probable cause. Only the current network state is available, so the rules that
# use it apply only to open incidents.
_CAUSE_RULES = (
    CauseRule(
        "Core network device failure",
        "is_open AND failed_core IS NOT NULL",
        0.8,
        "Fail over to the device's peer.",
    ),
    CauseRule(
        "Loss of server connectivity",
        "is_open AND cut_off_servers > 0",
        0.9,
        "Restore the switch or the cabling.",
    ),
    CauseRule(
        "Server outage",
        "unavailable_samples > 0",
        0.9,
        "Check power and hardware, and move the workloads away.",
    ),
    *(
        CauseRule(symptom.cause, symptom.shows, 0.9, symptom.action)
        for symptom in SYMPTOMS
    ),
    CauseRule(
        "Shared rack fault",
        "shared_root = 'rack'",
        0.6,
        "Inspect the rack's power and switches.",
    ),
    CauseRule(
        "Site-wide fault",
        "shared_root = 'site'",
        0.6,
        "Check the facility's power and cooling.",
    ),
    CauseRule(
        "Software errors",
        "error_logs > 0",
        0.6,
        "Read the error logs and roll back recent changes.",
    ),
    *(
        CauseRule(
            symptom.cause, f"alert_metric = '{symptom.measure}'", 0.5, symptom.action
        )
        for symptom in SYMPTOMS
    ),
    CauseRule(
        "Undetermined",
        "true",
        0.1,
        "Start with the root asset; no telemetry or log points to a cause.",
    ),
)

# An expression with nothing to report evaluates to null and is dropped from the evidence array.
_EVIDENCE_EXPRS = (
    "concat('Alerts: ', alert_count, '; alerting assets: ', asset_count)",
    "concat('Alerting assets beneath ', root_entity_key, ': ', nullif(explained_assets, 0))",
    "concat('Alerts on ', alert_metric, ': ', metric_alerts)",
    *(
        f"IF({symptom.shows}, concat('Peak {symptom.measure}: ', {symptom.measure}), NULL)"
        for symptom in SYMPTOMS
    ),
    "concat('Samples that report a server unavailable: ', nullif(unavailable_samples, 0))",
    "concat('Error logs: ', error_logs, coalesce(concat('; the last reads: ', last_error.message), ''))",
    "concat('Servers now without a working network attachment: ', cut_off_servers)",
    "concat('Core device now failed: ', failed_core)",
)


def incident_diagnosis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    from_stores: Sequence[str] = (),
    *,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Write one finding per incident, with its probable cause, evidence, service impact and a recommended action.

    ``root_confidence`` is the fraction of alerting assets explained by the root asset. ``confidence`` is
    ``root_confidence`` multiplied by the matching rule's evidence strength, so it is low if the cause is undetermined.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    correlated = materialize(correlate_alert_bursts(estate))
    lookback_buckets = correlated.selectExpr(
        *INCIDENT_KEY,
        "last_alert_at",
        "IF(entity_type = 'vm', 'server', entity_type) AS entity_type",
        "coalesce(on_server, entity_key) AS entity_key",
        f"explode(sequence(bucket - {_LOOKBACK_BUCKETS}, bucket)) AS bucket",
    )
    lookback_windows = materialize(
        aggregate(
            lookback_buckets,
            [*INCIDENT_KEY, *ENTITY_KEY, "bucket"],
            "max(last_alert_at) AS until",
        )
    )
    lookback_windows = broadcast_if_small(
        lookback_windows, "8 + octet_length(site_key) + octet_length(entity_key)"
    )
    incidents = with_impacted_services(
        summarize_incidents(correlated), correlated, estate
    )
    for evidence in (
        select_top_root_causes(correlated).drop("alert_count"),
        _get_alert_evidence(estate, correlated),
        _get_telemetry_evidence(estate, lookback_windows, taken),
        _get_log_evidence(estate, lookback_windows),
        _get_cabling_evidence(estate, lookback_windows),
    ):
        incidents = incidents.join(evidence, INCIDENT_KEY, "left")
    incidents = join_aggregate(incidents, _find_failed_core_devices(estate), "site_key")
    shared_root = "IF(explained_assets > 0, root_entity_type, NULL)"
    incidents = extend(incidents, is_open="status = 'open'", shared_root=shared_root)
    diagnosed = extend(
        incidents,
        probable_cause=first_matching_label(
            (rule.name, rule.test) for rule in _CAUSE_RULES
        ),
    )
    findings = diagnosed.selectExpr(
        f"{stable_uuid(composite_key('site_key', 'unix_micros(started_at)'))} AS incident_key",
        *INCIDENT_KEY,
        "last_alert_at",
        "severity",
        "status",
        "alert_count",
        "root_entity_type",
        "root_entity_key",
        "confidence AS root_confidence",
        "probable_cause",
        f"confidence * {first_matching_label((rule.strength, rule.test) for rule in _CAUSE_RULES)} AS confidence",
        f"array_compact(array({', '.join(_EVIDENCE_EXPRS)})) AS evidence",
        "impacted_services",
        f"{map_lookup('probable_cause', {rule.name: rule.action for rule in _CAUSE_RULES})} AS recommendation",
    )
    return Store(spark, store_dir).snapshots("root_causes").save(findings)


def _bucket_expr(timestamp_column: str) -> str:
    return f"{time_bucket(timestamp_column, INCIDENT_GAP)} AS bucket"


def _get_alert_evidence(estate: Estate, correlated: DataFrame) -> DataFrame:
    """Return the metric with the most alerts in each incident."""
    bucket_counts = aggregate(
        estate.alerts.where("metric_name IS NOT NULL"),
        [*ENTITY_KEY, _bucket_expr("opened_at"), "metric_name AS alert_metric"],
        "count(*) AS metric_alerts",
    )
    metric_counts = aggregate(
        bucket_counts.join(correlated, [*ENTITY_KEY, "bucket"]),
        [*INCIDENT_KEY, "alert_metric"],
        *sum_exprs("metric_alerts"),
    )
    return first_per_key(metric_counts, INCIDENT_KEY, "-metric_alerts", "alert_metric")


def _join_preceding_rows(
    estate: Estate, df: DataFrame, lookback_windows: DataFrame
) -> DataFrame:
    """Return the rows that precede an alert on their server, rack or site, with each such alert's incident key."""
    hierarchy_expr = f"stack(3, 'server', server_key, 'rack', rack_id, 'site', site_key) AS ({', '.join(ENTITY_KEY)})"
    with_location = df.join(get_racked_servers(estate), "server_key")
    candidates = with_location.selectExpr(
        *df.columns, _bucket_expr("observed_at"), hierarchy_expr
    )
    return (
        candidates.join(lookback_windows, [*ENTITY_KEY, "bucket"])
        .where("observed_at <= until")
        .select(*INCIDENT_KEY, *df.columns)
    )


def _get_telemetry_evidence(
    estate: Estate, lookback_windows: DataFrame, taken: DataFrame | None
) -> DataFrame:
    measures = [symptom.measure for symptom in SYMPTOMS]
    if taken is None:
        telemetry = readings(estate.server_metrics, *DIAGNOSED_MEASURES)
    else:
        # Filtering early is safe: peaks below the threshold are never reported, and `taken` is already deduplicated.
        has_symptom = " OR ".join(
            ["NOT available", *(symptom.shows for symptom in SYMPTOMS)]
        )
        telemetry = taken.where(has_symptom).select(
            *SAMPLE_KEY, "msg_offset", *DIAGNOSED_MEASURES
        )
    return aggregate(
        first_per_key(
            _join_preceding_rows(estate, telemetry, lookback_windows),
            [*INCIDENT_KEY, *SAMPLE_KEY],
            "msg_offset",
        ),
        INCIDENT_KEY,
        *(f"max({name}) AS {name}" for name in measures),
        "count_if(NOT available) AS unavailable_samples",
    )


def _get_log_evidence(estate: Estate, lookback_windows: DataFrame) -> DataFrame:
    log_fields = parse_json_fields("IF(startswith(topic, 'logs.'), payload, NULL)")
    error_logs = deduplicate_events(
        with_expensive_columns(estate.topic_events, line=log_fields),
        "asset_id AS server_key",
        "observed_at",
        "line.message AS message",
        where="upper(line.severity) = 'ERROR'",
    )
    return aggregate(
        _join_preceding_rows(estate, error_logs, lookback_windows).distinct(),
        INCIDENT_KEY,
        "count(*) AS error_logs",
        "max(struct(observed_at, message)) AS last_error",
    )


def _get_cabling_evidence(estate: Estate, lookback_windows: DataFrame) -> DataFrame:
    """Count each incident's alerting servers whose network attachments are all down or on a failed switch."""
    alerting_servers = lookback_windows.where(
        "entity_type = 'server'"
    ).withColumnRenamed("entity_key", "server_key")
    switches = estate.network_devices.selectExpr(
        "device_key AS switch_key", "status AS switch_status"
    )
    connectivity = aggregate(
        get_switch_attachments(estate).join(switches, "switch_key"),
        ["server_key"],
        "every(connection_status = 'down' OR switch_status = 'failed') AS is_cut_off",
    )
    return aggregate(
        alerting_servers.join(connectivity.where("is_cut_off"), "server_key"),
        INCIDENT_KEY,
        "count(DISTINCT server_key) AS cut_off_servers",
    )


def _find_failed_core_devices(estate: Estate) -> DataFrame:
    """Return the furthest-upstream failed core device for each site."""
    roles = ("router_01", "firewall", "core_01", "core_02")
    failed_device_exprs = ", ".join(
        f"IF({role}_status = 'failed', {role}, NULL)" for role in roles
    )
    return get_core_devices(estate, *roles).selectExpr(
        "site_key", f"coalesce({failed_device_exprs}) AS failed_core"
    )
