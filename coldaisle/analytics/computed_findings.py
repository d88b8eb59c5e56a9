"""Publish computed findings so that they are stored and reported the same way as externally reported ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics.diagnosis import DIAGNOSED_MEASURES, incident_diagnosis
from coldaisle.analytics.trends import (
    BREACH_THRESHOLD,
    FORECAST_MEASURES,
    MONITORED_MEASURES,
    detect_anomalies,
    forecast_breaches,
)
from coldaisle.functions.json_text import edit_json_object, parse_json_fields
from coldaisle.functions.text import composite_key, literal, stable_uuid
from coldaisle.operators.dedupe import last_per_key
from coldaisle.operators.relational import extend, union_by_name
from coldaisle.plans.placement import get_racked_servers
from coldaisle.plans.samples import readings, samples
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import AppendOnlyTable, Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import FINDING_TOPICS, decode, encode, subscribe
from coldaisle.streaming.findings import (
    ANOMALIES,
    FORECASTS,
    INCIDENTS,
    MERGED,
    ROOT_CAUSES,
    FindingConsumer,
    FindingKind,
)

SOURCE_SYSTEM = "estate-analytics"

_IS_COMPUTED = "msg_offset.computed IS NOT NULL"


def computed_findings_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute, publish and store anomalies, forecasts, incidents and root causes, and list them with reported ones.

    Finding IDs are deterministic, so a rerun creates no duplicates. A rerun does update each incident's state, and
    retracts any incident that a late-arriving alert has merged into another. The root cause of a retracted incident is
    also excluded from the report.
    """
    estate = Estate(spark, data_dir)
    store = Store(spark, store_dir)
    topic_log = store.log("topics", partition_by=["topic"])
    revision = f"xxhash64(IF(event_type = '{INCIDENTS.event_type}', payload, NULL)) AS revision"
    envelopes = _build_finding_envelopes(estate, (store.folder / "analyses").uri, as_of)
    messages = encode(
        _with_retractions(envelopes, topic_log), "position", "message_id", revision
    )
    topic_log.append_unseen(
        messages, ["message_id", "revision"], "position", topic_log.next_batch()
    )

    events = union_by_name(
        estate.stream("topic_events").withColumnRenamed("msg_offset", "reported"),
        subscribe(spark, topic_log.folder.uri, FINDING_TOPICS).withColumnRenamed(
            "msg_offset", "computed"
        ),
    )
    FindingConsumer(store).run(
        "all_findings", extend(events, msg_offset="struct(reported, computed)")
    )

    is_retracted = f"{_IS_COMPUTED} AND status = '{MERGED}'"
    retracted_keys = INCIDENTS.stored(store).where(is_retracted).select("incident_key")

    def select_findings(
        kind: FindingKind, finding_type: str, *columns: str
    ) -> DataFrame:
        origin = f"IF({_IS_COMPUTED}, 'computed', 'reported') AS origin"
        findings = kind.stored(store)
        if "incident_key" in findings.columns:
            findings = findings.join(retracted_keys, "incident_key", "left_anti")
        return findings.selectExpr(
            f"'{finding_type}' AS finding_type",
            origin,
            "event_id",
            f"{kind.time_column} AS found_at",
            "site_id",
            *columns,
        )

    # Computed root causes include their incident's severity and status; reported ones do not.
    state_exprs = (
        f"IF({_IS_COMPUTED}, {parse_json_fields('payload')}.{name}, NULL) AS {name}"
        for name in ("severity", "status")
    )
    return union_by_name(
        select_findings(
            ANOMALIES,
            "anomaly",
            "asset_id",
            "metric_name",
            "actual_value",
            "baseline_value",
            "severity",
        ),
        select_findings(
            FORECASTS,
            "forecast",
            "asset_id",
            "metric_name",
            "predicted_value",
            "threshold_value",
            "confidence",
        ),
        select_findings(
            INCIDENTS,
            "incident",
            "root_asset_id AS asset_id",
            "severity",
            "status",
            "CAST(correlated_event_count AS bigint) AS event_count",
            "correlation_confidence AS confidence",
        ),
        select_findings(
            ROOT_CAUSES,
            "root_cause",
            "root_asset_id AS asset_id",
            *state_exprs,
            "probable_cause",
            "confidence",
        ),
    ).select(
        "finding_type",
        "origin",
        "event_id",
        "found_at",
        "site_id",
        "asset_id",
        "metric_name",
        "actual_value",
        "baseline_value",
        "predicted_value",
        "threshold_value",
        "severity",
        "status",
        "event_count",
        "probable_cause",
        "confidence",
    )


def _with_retractions(envelopes: DataFrame, topic_log: AppendOnlyTable) -> DataFrame:
    """Add a retraction for each previously published incident that is missing from ``envelopes``."""
    if (published := topic_log.before(None)) is None:
        return envelopes
    incidents = decode(published.where(f"topic = '{INCIDENTS.topic}'"), "position")
    stale_incidents = incidents.where(f"event_type = '{INCIDENTS.event_type}'").join(
        envelopes, "message_id", "left_anti"
    )
    retractions = extend(
        stale_incidents,
        payload=edit_json_object(
            "payload", put={"status": MERGED, "correlated_event_count": 0}
        ),
    )
    return union_by_name(
        envelopes, last_per_key(retractions, ["message_id"], "payload")
    )


def _load_shared_samples(metrics: DataFrame) -> DataFrame:
    """Materialize the measures used by all three analyses, so messages are read and deduplicated only once."""
    measures = sorted({*MONITORED_MEASURES, *FORECAST_MEASURES, *DIAGNOSED_MEASURES})
    # Keeping the measures in a struct forces a sort aggregate. A hash aggregate this wide would use more memory.
    metrics_struct = (
        f"struct({', '.join(f'metrics.{name}' for name in measures)}) AS metrics"
    )
    return materialize(
        readings(
            samples(metrics.where("msg_offset IS NOT NULL"), metrics_struct), *measures
        )
    )


def _build_finding_envelopes(
    estate: Estate, store_dir: str, as_of: datetime
) -> DataFrame:
    spark = estate.spark
    data_dir = estate.data_dir
    shared_samples = _load_shared_samples(estate.server_metrics)
    anomalies, forecasts, diagnoses = run_concurrently(
        spark,
        lambda: detect_anomalies(spark, data_dir, store_dir, taken=shared_samples),
        lambda: forecast_breaches(
            spark, data_dir, store_dir, as_of, taken=shared_samples
        ),
        lambda: incident_diagnosis(spark, data_dir, store_dir, taken=shared_samples),
    )

    def to_envelopes(
        kind: FindingKind,
        findings: DataFrame,
        key_columns: list[str],
        *extra_fields: str,
    ) -> DataFrame:
        natural_key = composite_key(
            literal(kind.event_type), "unix_micros(observed_at)", *key_columns
        )
        keyed_findings = extend(
            findings,
            message_id=stable_uuid(natural_key),
            site_id="site_key",
            is_simulated="false",
        )
        return kind.envelopes(keyed_findings, SOURCE_SYSTEM, *extra_fields)

    def to_series_envelopes(
        kind: FindingKind, findings: DataFrame, **fields: str
    ) -> DataFrame:
        site_findings = findings.join(
            get_racked_servers(estate).select("server_key", "site_key"),
            "server_key",
            "left",
        )
        return to_envelopes(
            kind,
            extend(site_findings, asset_id="server_key", **fields),
            ["server_key", "metric_name"],
        )

    incidents = extend(
        diagnoses,
        observed_at="started_at",
        asset_id="root_entity_key",
        root_asset_id="root_entity_key",
        correlated_event_count="alert_count",
        correlation_confidence="root_confidence",
        summary="concat('Alerts around ', root_entity_type, ' ', root_entity_key)",
        service_impact="nullif(array_join(impacted_services, ', '), '')",
    )
    return union_by_name(
        to_series_envelopes(ANOMALIES, anomalies, model_name="'rolling-z-score'"),
        to_series_envelopes(
            FORECASTS,
            forecasts,
            observed_at=literal(as_of),
            threshold_value=literal(BREACH_THRESHOLD),
            predicted_breach_at=f"{literal(as_of)} + hours_to_breach * INTERVAL 1 HOUR",
            model_name="'linear-trend'",
        ),
        to_envelopes(INCIDENTS, incidents, ["site_key"]),
        to_envelopes(ROOT_CAUSES, incidents, ["site_key"], "severity", "status"),
    )
