"""Streaming correlation of fault signals into incidents with stable ids, supporting merges and retractions.

Processed one at a time in arrival order, a *signal* joins every incident at its site that has a signal within ``gap``
of it. If there is none, it opens a new incident with its message id as the incident id. If there are several, they
merge into the one that was opened first. A batch produces the same result without iterating:

* The surviving incidents are the chains (sessions) of signals, each identified by its earliest-arriving signal.
* A signal opens an incident unless an earlier arrival lies within the gap. In a time bucket as wide as the gap, only
  the earliest arrival can open one, so each signal is compared with three candidates regardless of signal volume.

A stored incident is treated as a single time span, because any instant within a gap of that span is within a gap of one
of its signals. Historical signals therefore never need to be reread.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics.incidents import INCIDENT_GAP
from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.text import first_matching_label, composite_key, stable_uuid
from coldaisle.functions.times import interval, time_bucket
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    join_aggregate,
    union_by_name,
)
from coldaisle.operators.sequences import with_chain_start
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import RecordSink, encode, with_broker_streams
from coldaisle.streaming.findings import INCIDENTS, MERGED
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

SOURCE_SYSTEM = "incident-correlator"

IS_SIGNAL = f"""site_id IS NOT NULL AND observed_at IS NOT NULL AND CASE
    WHEN event_type IN ('anomaly.detected', 'alert.opened') THEN true
    WHEN topic = 'network.metrics' THEN {parse_json_fields("payload")}.oper_status = 'down'
    WHEN startswith(topic, 'logs.') THEN upper({parse_json_fields("payload")}.severity) = 'ERROR'
END"""

_AGG_FUNCTIONS = {"started_at": "min", "last_signal_at": "max", "signal_count": "sum"}
_REPORTED_COLUMNS = [
    "incident_id",
    "site_id",
    "state",
    "merged_into",
    *_AGG_FUNCTIONS,
    "asset_count",
]
_EXTRA_PAYLOAD_COLUMNS = ("change", "merged_into", "last_signal_at", "asset_count")


class IncidentLifecycle:
    """Batch handler that stores every incident ever opened and publishes changes. Input must be deduplicated."""

    def __init__(
        self,
        store: Store,
        gap: timedelta = INCIDENT_GAP,
        sink: RecordSink | None = None,
    ):
        self.gap, self.sink = gap, sink
        self.incidents = store.keyed("live_incidents", ["incident_id"])
        self.assets = store.log("incident_assets")
        self.topics = store.log("topics", partition_by=["topic"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        arrival_expr = f"struct({batch_id}L AS batch, msg_offset)"
        signals = materialize(
            extend(
                events.where("is_signal"),
                arrival=arrival_expr,
                bucket=time_bucket("observed_at", self.gap),
            )
        )
        stored = self.incidents.before(batch_id)
        spans = materialize(self._parts(signals, stored))
        assets = materialize(self._members(signals, spans, batch_id))
        changes = _resolve_incident_merges(
            spans.join(self._joiners(signals, spans), "incident_id", "left_anti"),
            assets,
        )
        changes = materialize(
            changes
            if stored is None
            else union_by_name(changes, _redirect_merged_incidents(stored, spans))
        )
        new_assets = assets.where("NOT is_stored").selectExpr(
            "survivor AS incident_id", "asset_id"
        )
        run_concurrently(
            events.sparkSession,
            lambda: self.incidents.upsert(changes, batch_id),
            lambda: self.assets.append(new_assets, batch_id),
            lambda: self._publish(changes, batch_id),
        )

    def _parts(self, signals: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Return the time spans of new signal buckets and affected incidents, with their chain's ``survivor`` and totals.

        A bucket has the ``incident_id`` that its earliest arrival would open. A stored incident has a null ``bucket``.
        """
        spans = aggregate(
            signals,
            ["site_id", "bucket"],
            "min(observed_at) AS started_at",
            "max(observed_at) AS last_signal_at",
            "count(*) AS signal_count",
            "min(struct(arrival AS opened_by, message_id AS incident_id, observed_at AS opened_at)) AS earliest",
        ).selectExpr("* EXCEPT (earliest)", "earliest.*")
        if stored is not None:
            gap = interval(self.gap)
            bound_exprs = (
                f"min(observed_at) - {gap} AS since",
                f"max(observed_at) + {gap} AS until",
            )
            site_ranges = aggregate(signals, ["site_id"], *bound_exprs)
            recent = stored.where(
                stored.last_signal_at >= site_ranges.selectExpr("min(since)").scalar()
            )
            overlapping = join_aggregate(recent, site_ranges, "site_id", "inner").where(
                "last_signal_at >= since AND started_at <= until"
            )
            spans = union_by_name(
                spans, overlapping.select(*spans.drop("bucket").columns)
            )
        chain_window = "OVER (PARTITION BY site_id, chain_start)"
        return extend(
            with_chain_start(
                spans, "site_id", "started_at", "last_signal_at", self.gap
            ),
            survivor=f"min_by(incident_id, opened_by) {chain_window}",
            has_news=f"count(bucket) {chain_window} > 0",
            **{
                f"chain_{name}": f"{agg_func}({name}) {chain_window}"
                for name, agg_func in _AGG_FUNCTIONS.items()
            },
        ).where("has_news")

    def _joiners(self, signals: DataFrame, spans: DataFrame) -> DataFrame:
        """Return the candidate ids of buckets that open no incident because an earlier arrival is within the gap."""
        time_ranges = union_by_name(
            signals.selectExpr(
                "site_id", "arrival", "observed_at AS since", "observed_at AS until"
            ),
            spans.where("bucket IS NULL").selectExpr(
                "site_id",
                "opened_by AS arrival",
                "started_at AS since",
                "last_signal_at AS until",
            ),
        )
        buckets_expr = f"sequence({time_bucket('since', self.gap)} - 1, {time_bucket('until', self.gap)} + 1)"
        candidate_pairs = extend(time_ranges, bucket=f"explode({buckets_expr})").join(
            spans, ["site_id", "bucket"]
        )
        is_within_gap = f"opened_at BETWEEN since - {interval(self.gap)} AND until + {interval(self.gap)}"
        return (
            candidate_pairs.where(f"arrival < opened_by AND {is_within_gap}")
            .select("incident_id")
            .distinct()
        )

    def _members(
        self, signals: DataFrame, spans: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each surviving incident's distinct assets; ``is_stored`` flags those already stored under its id."""
        bucket_assets = (
            signals.where("asset_id IS NOT NULL")
            .select("site_id", "bucket", "asset_id")
            .distinct()
        )
        assets = bucket_assets.join(spans, ["site_id", "bucket"]).selectExpr(
            "survivor", "asset_id", "false AS is_stored"
        )
        if (stored_assets := self.assets.before(batch_id)) is not None:
            inherited_assets = stored_assets.join(_reached(spans), "incident_id")
            assets = union_by_name(
                assets, extend(inherited_assets, is_stored="incident_id = survivor")
            )
        return aggregate(
            assets, ["survivor", "asset_id"], "any(is_stored) AS is_stored"
        )

    def _publish(self, changes: DataFrame, batch_id: int) -> None:
        """Publish one envelope per changed incident, keyed by site so that a site's messages share a partition."""
        change_conditions = {
            "retracted": "merged_into IS NOT NULL",
            "opened": f"opened_by.batch = {batch_id}",
            "changed": "true",
        }
        change_events = extend(
            changes,
            message_id=stable_uuid(
                composite_key("incident_id", "merged_into", "signal_count")
            ),
            asset_id="site_id",
            observed_at="coalesce(started_at, opened_at)",
            is_simulated="false",
            incident_key="incident_id",
            status=f"IF(merged_into IS NULL, 'open', '{MERGED}')",
            correlated_event_count="coalesce(signal_count, 0)",
            change=first_matching_label(change_conditions.items()),
        )
        envelopes = INCIDENTS.envelopes(
            change_events, SOURCE_SYSTEM, *_EXTRA_PAYLOAD_COLUMNS
        )
        self.topics.append(encode(envelopes, "position"), batch_id)
        if self.sink:
            self.sink(
                self.topics.added_by(batch_id).select("topic", "key", "value"), batch_id
            )


def _resolve_incident_merges(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    with_asset_counts = incidents.join(
        aggregate(assets, ["survivor"], "count(*) AS assets"), "survivor", "left"
    )
    metric_exprs = {
        **{name: f"chain_{name}" for name in _AGG_FUNCTIONS},
        "asset_count": "coalesce(assets, 0)",
    }
    return extend(
        with_asset_counts,
        state=f"IF(incident_id = survivor, 'current', '{MERGED}')",
        merged_into="nullif(survivor, incident_id)",
        **{
            name: f"IF(incident_id = survivor, {expr}, NULL)"
            for name, expr in metric_exprs.items()
        },
    ).select(*_REPORTED_COLUMNS, "opened_by", "opened_at")


def _reached(spans: DataFrame) -> DataFrame:
    """Return the stored incidents affected by a batch, broadcast if small to avoid shuffling the stored tables."""
    affected = spans.where("bucket IS NULL").select("incident_id", "survivor")
    return broadcast_if_small(
        affected, "octet_length(incident_id) + octet_length(survivor)"
    )


def _redirect_merged_incidents(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Update ``merged_into`` for previously merged incidents whose target has now been merged as well."""
    redirects = (
        _reached(spans)
        .where("incident_id <> survivor")
        .selectExpr("incident_id AS merged_into", "survivor")
    )
    return extend(stored.join(redirects, "merged_into"), merged_into="survivor").drop(
        "survivor"
    )


def incident_lifecycle_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    gap: timedelta = INCIDENT_GAP,
    *,
    records: DataFrame | None = None,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Correlate streaming anomalies, alerts, port failures and error logs into incidents with stable ids.

    A signal can merge incidents no matter how late it arrives. Merged incidents stay in the output and reference the
    current incident that holds their signals. Openings, changes and retractions are published as incident findings.
    """
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    lifecycle = IncidentLifecycle(store, gap, sink)
    events = estate.stream("topic_events", pace.files_per_batch).selectExpr(
        "message_id",
        "msg_offset",
        "site_id",
        "asset_id",
        "observed_at",
        f"{IS_SIGNAL} AS is_signal",
    )
    consume("incident_lifecycle", *deduplicate_stream(events, lifecycle), store, pace)
    return lifecycle.incidents.read().select(*_REPORTED_COLUMNS)
