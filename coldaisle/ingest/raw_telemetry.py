"""Runs event ingestion and the server metric consumers as a single stream that writes to one telemetry table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import string_array_literal
from coldaisle.ingest.envelopes import Publisher
from coldaisle.ingest.feeds import FEEDS, IS_FEED_FILE, FeedArchive, validate_feed_files
from coldaisle.ingest.gateway import build_request_envelopes
from coldaisle.operators.relational import extend, union_by_name
from coldaisle.plans.samples import SAMPLE_KEY
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.landing import LandingZone
from coldaisle.sources.topics import CHANNELS, RecordSink
from coldaisle.streaming import server_metrics
from coldaisle.streaming.payloads import Quarantine
from coldaisle.streaming.runner import CATCH_UP, Pace, consume
from coldaisle.streaming.vm_metrics import IS_VM_TOPIC
from coldaisle.telemetry.table import TelemetryTable


class TelemetryIntake:
    """Publishes events from gateway requests and feed files, and stores the server samples they contain.

    With ``from_topics``, it also stores rich metric messages and collector envelopes, which take precedence in that
    order, and logs all topic events to ``receipts`` for coverage counts. Each input has its own quarantine table.
    """

    def __init__(
        self,
        store: Store,
        estate: Estate,
        from_topics: bool = False,
        sink: RecordSink | None = None,
    ):
        self.store = store
        self.estate = estate
        self.from_topics = from_topics
        self.publish = Publisher(store, sink)
        self.telemetry = TelemetryTable(store)
        self.receipts = store.log("receipts")

    def run(self, landing_dir: str | None, pace: Pace) -> TelemetryTable:
        landing = LandingZone(self.estate, self.store, landing_dir, FEEDS)
        max_files = pace.files_per_batch
        streams = {
            "gateway_requests": self.estate.arrivals("gateway_requests", max_files),
            "file": landing.stream(max_files).where(IS_FEED_FILE),
        }
        if self.from_topics:
            streams |= {
                table: self.estate.arrivals(table, max_files)
                for table in ("server_metrics", "topic_events")
            }
        arrivals = union_by_name(
            *(
                _deduplicate_paths(stream).selectExpr(f"struct(*) AS {kind}")
                for kind, stream in streams.items()
            )
        )
        query_name = "all_telemetry" if self.from_topics else "raw_telemetry"
        consume(
            query_name,
            arrivals,
            self,
            self.store,
            pace,
            poll=landing.pick_up,
            follower=self.publish.auditor,
        )
        return self.telemetry

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch once; otherwise every action would rescan all inputs.
        arrivals = materialize(batch)
        handlers = (
            [self._rich, self._collected, self._raw]
            if self.from_topics
            else [self._raw]
        )
        samples = run_concurrently(
            arrivals.sparkSession,
            *(partial(handler, arrivals, batch_id) for handler in handlers),
        )
        self.telemetry.add(samples, batch_id)

    def _rich(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        messages = self._arrived(arrivals, "server_metrics")
        servers = self.estate.reopened().servers
        quarantine_columns = (
            *SAMPLE_KEY,
            *server_metrics.PROVENANCE_COLUMNS,
            "metrics",
        )
        Quarantine(self.store, *quarantine_columns, name="rich_quarantine")(
            server_metrics.get_rejected_rich_messages(messages, servers), batch_id
        )
        # The join's shuffle also co-locates duplicate messages, and Spark can still split a skewed server's partition.
        validated = server_metrics.validate_rich_messages(
            messages, servers.hint("shuffle_hash")
        )
        return extend(
            server_metrics.extract_rich_samples(validated),
            message_key="server_key",
            channel="'rich'",
        )

    def _collected(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        events = self._arrived(arrivals, "topic_events")
        receipts = extend(
            events.drop("labels"), payload=f"IF({IS_VM_TOPIC}, payload, NULL)"
        )
        samples, _ = run_concurrently(
            arrivals.sparkSession,
            lambda: self._samples(events, "collector_quarantine", batch_id),
            lambda: self.receipts.append(receipts, batch_id),
        )
        return extend(samples, channel="'collector'")

    def _raw(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        request_envelopes, validated_feeds = run_concurrently(
            arrivals.sparkSession,
            lambda: materialize(
                build_request_envelopes(self._arrived(arrivals, "gateway_requests"))
            ),
            lambda: validate_feed_files(_only(arrivals, "file")),
        )
        envelopes = union_by_name(request_envelopes, validated_feeds.envelopes())
        samples, *_ = run_concurrently(
            arrivals.sparkSession,
            lambda: self._samples(
                envelopes.withColumnRenamed("position", "msg_offset"),
                "quarantine",
                batch_id,
            ),
            lambda: self.publish(envelopes, batch_id),
            lambda: FeedArchive(self.store)(validated_feeds.files, batch_id),
        )
        return extend(
            samples, channel=f"{string_array_literal(CHANNELS)}[msg_offset.channel]"
        )

    def _arrived(self, arrivals: DataFrame, table: str) -> DataFrame:
        return self.estate.arrived(table, _only(arrivals, table))

    def _samples(
        self, events: DataFrame, quarantine_name: str, batch_id: int
    ) -> DataFrame:
        validated = materialize(
            server_metrics.validate_collector_events(
                events, self.estate.reopened().servers
            )
        )
        Quarantine(self.store, name=quarantine_name)(validated, batch_id)
        samples = server_metrics.fill_uncollected_measures(
            server_metrics.extract_collector_readings(validated)
        )
        return extend(samples, message_key="event_id")


def _deduplicate_paths(stream: DataFrame) -> DataFrame:
    """Keep only the first row per file of a path-only stream. Other streams are returned unchanged."""
    return (
        stream.where("_metadata.row_index = 0")
        if stream.columns == ["path"]
        else stream
    )


def _only(arrivals: DataFrame, kind: str) -> DataFrame:
    return arrivals.where(f"{kind} IS NOT NULL").selectExpr(f"{kind}.*")


def raw_events_to_telemetry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Ingest server metrics from gateway requests and feed files into the telemetry table."""
    telemetry = TelemetryIntake(
        Store(spark, store_dir), Estate(spark, data_dir), sink=sink
    ).run(landing_dir, pace)
    return telemetry.read().selectExpr(
        "server_key",
        "observed_at",
        "channel",
        "source",
        "cpu_utilization_percent",
        "memory_utilization_percent",
        "disk_utilization_percent",
        "temperature_celsius",
        "network_latency_ms",
        "available",
    )
