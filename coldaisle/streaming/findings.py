"""Ingest the anomalies, forecasts, incidents and root causes that analysis jobs publish to the finding topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import to_compact_json
from coldaisle.functions.text import literal, is_in
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import aggregate, extend, union_by_name, sum_exprs
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import (
    FINDING_TOPICS,
    arrival_position_expr,
    with_broker_streams,
)
from coldaisle.streaming.memory import flag_new_keys
from coldaisle.streaming.payloads import IS_VALID, Field, Quarantine, parse_payload
from coldaisle.streaming.runner import CATCH_UP, Consumer, Pace, consume

IS_FINDING_TOPIC = is_in("topic", FINDING_TOPICS)
FORECAST_IS_AT_RISK = "(predicted_value >= threshold_value) IS TRUE"

# Status of an incident that was retracted because it was merged into another.
MERGED = "merged"


@dataclass(frozen=True)
class FindingKind:
    """A finding type stored in an append-only table, deduplicated by message ID."""

    table: str
    topic: str
    event_type: str
    time_column: str
    fields: Sequence[Field]

    @property
    def is_own(self) -> str:
        return f"({IS_FINDING_TOPIC} AND event_type = '{self.event_type}')"

    def envelopes(
        self, findings: DataFrame, source_system: str, *extra_fields: str
    ) -> DataFrame:
        """Wrap computed findings in event envelopes, using their IDs, timestamps and available payload fields."""
        payload_columns = [
            name
            for name in (*(field.name for field in self.fields), *extra_fields)
            if name in findings.columns
        ]
        return findings.selectExpr(
            "message_id",
            "'api' AS source_type",
            f"{literal(source_system)} AS source_system",
            f"'{self.topic}' AS topic",
            f"'{self.event_type}' AS event_type",
            "asset_id",
            "site_id",
            "observed_at",
            "observed_at AS received_at",
            "is_simulated",
            "'{}' AS labels",
            f"{to_compact_json(f'struct({", ".join(payload_columns)})')} AS payload",
            f"{arrival_position_expr('observed_at', 'analytics', 'xxhash64(message_id)')} AS position",
        )

    def checked(self, events: DataFrame) -> DataFrame:
        """Return events of this kind with parsed fields and ``reject_reason``. Validated input is not parsed again."""
        matching_events = events.where(self.is_own)
        return (
            matching_events
            if "reject_reason" in matching_events.columns
            else parse_payload(matching_events, self.fields)
        )

    def valid(self, events: DataFrame) -> DataFrame:
        return (
            self.checked(events)
            .where(IS_VALID)
            .selectExpr(
                "message_id AS event_id",
                f"observed_at AS {self.time_column}",
                "site_id",
                "asset_id",
                *(field.name for field in self.fields),
                "payload",
                "msg_offset",
            )
        )

    def rows(self, events: DataFrame) -> DataFrame:
        """Build the table's rows from these events in a single batch."""
        return first_per_key(self.valid(events), ["event_id"], "msg_offset")

    def save(self, store: Store, events: DataFrame, batch_id: int) -> None:
        store.log(self.table).append(self.rows(events.where("is_new")), batch_id)

    def stored(self, store: Store) -> DataFrame:
        return store.log(self.table).read()


class IncidentKind(FindingKind):
    """Incidents are upserted by key: progress columns come from the latest event and all others from the first."""

    _PROGRESS = ("status", "correlated_event_count", "payload", "last_offset")

    def valid(self, events: DataFrame) -> DataFrame:
        return super().valid(events).selectExpr("*", "msg_offset AS last_offset")

    def rows(self, events: DataFrame) -> DataFrame:
        return self._folded(self.valid(events))

    def save(self, store: Store, events: DataFrame, batch_id: int) -> None:
        store.keyed(self.table, ["incident_key"]).fold(
            self.valid(events), self._folded, batch_id
        )

    def stored(self, store: Store) -> DataFrame:
        return store.keyed(self.table, ["incident_key"]).read()

    def _folded(self, updates: DataFrame) -> DataFrame:
        immutable_columns = [
            name
            for name in updates.columns
            if name not in ("incident_key", *self._PROGRESS)
        ]
        return aggregate(
            updates,
            ["incident_key"],
            f"min_by(struct({', '.join(immutable_columns)}), msg_offset) AS facts",
            f"max_by(struct({', '.join(self._PROGRESS)}), last_offset) AS progress",
        ).selectExpr("incident_key", "facts.*", "progress.*")


# The defaults below apply when a producer omits the field.
ANOMALIES = FindingKind(
    "anomalies",
    "anomalies.events",
    "anomaly.detected",
    "observed_at",
    (
        Field("metric_name", required=True),
        Field("actual_value", "number"),
        Field("baseline_value", "number"),
        Field("anomaly_score", "number"),
        Field("severity", default="warning"),
        Field("model_name", default="IsolationForest-demo"),
    ),
)
FORECASTS = FindingKind(
    "forecasts",
    "ai.findings",
    "forecast.prediction",
    "generated_at",
    (
        Field("metric_name", required=True),
        Field("horizon_hours", "integer", default="24"),
        Field("predicted_value", "number"),
        Field("threshold_value", "number"),
        Field("predicted_breach_at", "instant"),
        Field("confidence", "number"),
        Field("model_name", default="linear-trend-demo"),
    ),
)
INCIDENTS = IncidentKind(
    "incidents",
    "ai.findings",
    "incident.correlated",
    "started_at",
    (
        Field("incident_key", required=True),
        Field("severity", default="critical"),
        Field("status", default="open"),
        Field("root_asset_id"),
        Field("correlated_event_count", "integer", default="1"),
        Field("impacted_services", "list", default="[]"),
        Field("summary", default="Correlated incident"),
        Field("correlation_confidence", "number"),
    ),
)
ROOT_CAUSES = FindingKind(
    "root_causes",
    "rca.events",
    "rca.completed",
    "generated_at",
    (
        Field("incident_key", required=True),
        Field("root_asset_id"),
        Field("probable_cause", required=True),
        Field("confidence", "number"),
        Field("service_impact"),
        Field("evidence", "list", default="[]"),
        Field("recommendation"),
    ),
)
ALL_KINDS = (ANOMALIES, FORECASTS, INCIDENTS, ROOT_CAUSES)


class FindingConsumer:
    """Routes finding events to one table per kind and quarantines invalid events and unknown event types."""

    def __init__(self, store: Store, kinds: Sequence[FindingKind] = ALL_KINDS):
        self.store = store
        self.kinds = kinds
        self.quarantine = Quarantine(store)

    def run(
        self,
        name: str,
        events: DataFrame,
        pace: Pace = CATCH_UP,
        also: Sequence[Consumer] = (),
    ) -> None:
        """Consume an event stream, passing each batch to the additional consumers in ``also`` as well.

        Only valid findings have their IDs recorded for deduplication.
        """
        findings = events.where(IS_FINDING_TOPIC)
        consumers = [
            *(partial(kind.save, self.store) for kind in self.kinds),
            self.quarantine,
            *also,
        ]

        def process_batch(flagged_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(self._judged(flagged_df))
            run_concurrently(
                batch_df.sparkSession,
                *(partial(consumer, batch_df, batch_id) for consumer in consumers),
            )

        consume(
            name,
            *flag_new_keys(findings, self._valid_ids(findings), process_batch),
            self.store,
            pace,
        )

    def _valid_ids(self, findings: DataFrame) -> DataFrame:
        """Return the IDs of valid findings in a single pass, since a branch per kind would re-read the stream."""
        df = findings.selectExpr(
            "topic",
            "event_type",
            "message_id",
            "observed_at",
            "payload AS body",
            "false AS ok",
        )
        for kind in self.kinds:
            validated_df = parse_payload(
                extend(df, payload=f"IF({kind.is_own}, body, NULL)"), kind.fields
            )
            df = extend(validated_df, ok=f"IF({kind.is_own}, {IS_VALID}, ok)").select(
                *df.columns
            )
        return df.where("ok").select("event_type", "message_id")

    def _judged(self, findings: DataFrame) -> DataFrame:
        """Add each kind's parsed fields and ``reject_reason``, so that all output tables can share the result."""
        is_routed = is_in("event_type", (kind.event_type for kind in self.kinds))
        reason_expr = f"IF(NOT {is_routed}, 'event_type is unknown', NULL)"
        unrouted_df = extend(
            findings.where(f"({is_routed}) IS NOT TRUE"), reject_reason=reason_expr
        )
        return union_by_name(
            unrouted_df, *(kind.checked(findings) for kind in self.kinds)
        )


def _ingest_finding_kind(
    kind: FindingKind,
    estate: Estate,
    store_dir: str | None,
    pace: Pace,
    records: DataFrame | None,
) -> DataFrame:
    store = Store(estate.spark, store_dir)
    events = with_broker_streams(estate, records).stream(
        "topic_events", pace.files_per_batch
    )
    FindingConsumer(store, [kind]).run(
        kind.table, events.where(f"event_type = '{kind.event_type}'"), pace
    )
    return kind.stored(store).drop("payload", "msg_offset")


def anomaly_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and store reported anomalies with their actual and baseline values."""
    return _ingest_finding_kind(
        ANOMALIES, Estate(spark, data_dir), store_dir, pace, records
    )


def forecast_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and store reported forecasts, and flag those that reach their threshold."""
    forecasts = _ingest_finding_kind(
        FORECASTS, Estate(spark, data_dir), store_dir, pace, records
    )
    return forecasts.selectExpr("*", f"{FORECAST_IS_AT_RISK} AS at_risk")


def incident_tracking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Upsert incident events into one row per incident, keeping first-seen attributes and the latest status."""
    columns = [
        "incident_key",
        "event_id",
        "started_at",
        "site_id",
        *(field.name for field in INCIDENTS.fields),
    ]
    incidents = _ingest_finding_kind(
        INCIDENTS, Estate(spark, data_dir), store_dir, pace, records
    )
    return incidents.selectExpr(*dict.fromkeys(columns))


def root_cause_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and store completed root-cause findings with their evidence and recommendation."""
    columns = [
        "event_id",
        "incident_key",
        "generated_at",
        "site_id",
        *(field.name for field in ROOT_CAUSES.fields),
    ]
    root_causes = _ingest_finding_kind(
        ROOT_CAUSES, Estate(spark, data_dir), store_dir, pace, records
    )
    return root_causes.selectExpr(*dict.fromkeys(columns))


def finding_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Consume the three finding topics in one job, route events to four tables and return counts per site."""
    store = Store(spark, store_dir)
    consumer = FindingConsumer(store)
    sites_table = store.log("reporting_sites")

    def append_new_sites(events: DataFrame, batch_id: int) -> None:
        sites_table.append_unseen(
            events.selectExpr("coalesce(site_id, '') AS site_id"),
            ["site_id"],
            "site_id",
            batch_id,
        )

    events = with_broker_streams(Estate(spark, data_dir), records).stream(
        "topic_events", pace.files_per_batch
    )
    consumer.run("findings", events, pace, also=[append_new_sites])
    counts = union_by_name(
        sites_table.read(),
        ANOMALIES.stored(store).selectExpr("site_id", "1 AS anomalies"),
        FORECASTS.stored(store).selectExpr(
            "site_id",
            "1 AS forecasts",
            f"CAST({FORECAST_IS_AT_RISK} AS int) AS forecasts_at_risk",
        ),
        INCIDENTS.stored(store).selectExpr(
            "site_id",
            "1 AS incidents",
            "CAST(status = 'open' AS int) AS open_incidents",
        ),
        ROOT_CAUSES.stored(store).selectExpr("site_id", "1 AS root_causes"),
        consumer.quarantine.table.read().selectExpr("site_id", "1 AS rejected_events"),
    )
    return aggregate(
        counts,
        ["coalesce(site_id, '') AS site_id"],
        *sum_exprs(*counts.drop("site_id").columns),
    )
