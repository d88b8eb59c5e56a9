"""Reports that run ingestion and then query the stored results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import rank_of
from coldaisle.ingest.raw_telemetry import TelemetryIntake
from coldaisle.inventory.entities import RACKS
from coldaisle.inventory.layout import flatten_entity
from coldaisle.inventory.load import load_uploads
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import with_child_counts
from coldaisle.plans.compute import SEVERITY_ORDER, rack_view, compute_server_totals
from coldaisle.plans.placement import join_rack_location
from coldaisle.plans.samples import SAMPLE_KEY, newest_per_server
from coldaisle.plans.scope import UNRESTRICTED_SCOPE, LAST_SIX_HOURS, Scope, TimeRange
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import RecordSink, with_broker_streams
from coldaisle.streaming.runner import CATCH_UP, Pace
from coldaisle.telemetry.coverage import COVERAGE_READINGS, build_coverage_view


def ingest_to_server_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange = LAST_SIX_HOURS,
    *,
    records: DataFrame | None = None,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Ingest server telemetry from all channels into one table, then report each racked server's latest readings.

    For the same server and timestamp, rich metric messages take precedence over collector envelopes, which take
    precedence over posted requests and feed files. Collector coverage within ``period`` is computed from the topic
    events that this store has received.
    """
    estate = Estate(spark, data_dir)
    intake = TelemetryIntake(
        Store(spark, store_dir),
        with_broker_streams(estate, records),
        from_topics=True,
        sink=sink,
    )
    samples_df = scope.narrow(intake.run(landing_dir, pace).contenders(), "server_key")
    latest_df = newest_per_server(
        samples_df.select(*SAMPLE_KEY, "msg_offset", "channel", *COVERAGE_READINGS)
    )
    ingested_estate = estate.reopened(topic_events=intake.receipts.read())
    coverage_df = build_coverage_view(ingested_estate, scope, period).drop(
        "site_key", "vm_count"
    )
    servers_df = (
        join_rack_location(estate, compute_server_totals(estate))
        .join(coverage_df, "server_key")
        .join(latest_df, "server_key", "left")
    )
    return with_child_counts(
        servers_df,
        samples_df,
        "server_key",
        "count(DISTINCT observed_at) AS stored_samples",
    ).selectExpr(
        "server_key",
        "hostname",
        "site_key",
        "rack_key",
        "stored_samples",
        "observed_at",
        "channel",
        *COVERAGE_READINGS,
        "collector_events",
        "last_received_at",
        "vm_count",
        "vms_reporting",
        "open_alerts",
    )


def uploads_to_rack_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = CATCH_UP,
    scope: Scope = UNRESTRICTED_SCOPE,
) -> DataFrame:
    """Load inventory uploads, then list rack space, power in kW, climate, assets and alerts, least healthy first."""
    merge = load_uploads(
        Estate(spark, data_dir), Store(spark, store_dir), landing_dir, pace
    )
    return _build_rack_report(merge.merged_estate(), merge.table(RACKS), scope)


def rack_capacity_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List rack space, power in kW, climate, assets and alerts without loading uploads, least healthy first."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    return _build_rack_report(estate, flatten_entity(estate, RACKS), scope).drop(
        "is_new"
    )


def _build_rack_report(
    estate: Estate, stored_racks_df: DataFrame, scope: Scope
) -> DataFrame:
    racks_df = (
        scope.narrow(rack_view(estate), "site_key", "rack_key")
        .join(
            stored_racks_df.selectExpr("rack_id", "created_at IS NOT NULL AS is_new"),
            "rack_id",
        )
        .join(estate.rack_details, "rack_id", "left")
        .selectExpr(
            *RACKS.key,
            "site_name",
            "name AS rack_name",
            "is_new",
            "health_status",
            "free_units",
            "space_pct",
            "CAST(current_power_watts * 0.001 AS decimal(18,1)) AS power_kw",
            "power_pct",
            "temperature_c",
            "humidity_pct",
            "server_count",
            "vm_count",
            "open_alerts",
            f"{rank_of('health_status', SEVERITY_ORDER)} AS _health_rank",
        )
    )
    sort_cols = ["_health_rank", "site_name", "rack_name", *RACKS.key]
    return number_rows(materialize(racks_df), sort_cols, "list_position").drop(
        "_health_rank"
    )
