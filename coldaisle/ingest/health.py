"""Ingestion health reports: event volume and rejections by source system and topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.times import to_micros, utc_date
from coldaisle.operators.ordering import top_rows
from coldaisle.operators.relational import aggregate, aggregate_with_total, sum_exprs
from coldaisle.plans.samples import deduplicate_events
from coldaisle.plans.scope import TimeRange, filter_by_period
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import EVENT_STATUS, IS_REJECTION

LATENESS_THRESHOLD = timedelta(minutes=20)
RECENT_EVENT_LIMIT = 200

# 2^14 HyperLogLog registers give a standard error of 0.8% and a sketch of at most 16 kB.
_SKETCH_PRECISION = 14
_DAYS_PER_WEEK = 7


def _load_deliveries(
    spark: SparkSession, data_dir: str, period: TimeRange | None, from_store: str | None
) -> DataFrame:
    """Load the topic events or the audit log. The log has no duplicates, so the time filter can be pushed down."""
    if from_store:
        return filter_by_period(
            Store(spark, from_store).log("audit").read(), period, "received_at"
        )
    return Estate(spark, data_dir).topic_events


def source_health(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """Summarize published and rejected event counts and error messages per source system."""
    events = deduplicate_events(
        _load_deliveries(spark, data_dir, period, from_store),
        "source_type",
        "source_system",
        "received_at",
        f"{IS_REJECTION} AS is_rejected",
        f"IF({IS_REJECTION}, {parse_json_fields('payload')}['error_message'], NULL) AS error",
    )
    return aggregate(
        filter_by_period(events, period, "received_at"),
        ["source_type", "source_system"],
        "count_if(NOT is_rejected) AS published",
        "count_if(is_rejected) AS rejected",
        "max(received_at) AS last_received_at",
        "max(received_at) FILTER (WHERE NOT is_rejected) AS last_published_at",
        "max(error) AS greatest_error",
        "max_by(error, struct(received_at, msg_offset)) FILTER (WHERE error IS NOT NULL) AS most_recent_error",
    )


def topic_ingestion_summary(
    spark: SparkSession, data_dir: str, period: TimeRange | None = None
) -> DataFrame:
    """Count published, rejected, late and resent events per topic and in total."""
    is_late = f"unix_micros(received_at) - unix_micros(observed_at) > {to_micros(LATENESS_THRESHOLD)}"
    event_struct = f"struct(topic, source_system, received_at, {IS_REJECTION} AS is_rejected, {is_late} AS is_late)"
    events = aggregate(
        Estate(spark, data_dir).topic_events,
        ["message_id"],
        f"min_by({event_struct}, msg_offset) AS event",
        "count(DISTINCT msg_offset) - 1 AS resends",
    ).selectExpr("event.*", "resends")
    return aggregate_with_total(
        filter_by_period(events, period, "received_at"),
        "topic",
        "count(resends) AS events",
        "count_if(NOT is_rejected) AS published",
        "count_if(is_rejected) AS rejected",
        "count(DISTINCT source_system) AS source_systems",
        "count_if(is_late) AS late",
        *sum_exprs("resends"),
    )


def recent_events(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    limit: int = RECENT_EVENT_LIMIT,
    from_store: str | None = None,
) -> DataFrame:
    """Return the most recently received events. Resent events are ranked by their first delivery."""
    display_columns = (
        "received_at",
        "source_type",
        "source_system",
        "topic",
        "event_type",
    )
    deliveries = _load_deliveries(spark, data_dir, period, from_store)
    events = deduplicate_events(
        deliveries, *display_columns, "site_id", "asset_id", "is_simulated"
    )
    latest_events = top_rows(
        filter_by_period(events, period, "received_at"),
        [F.desc("received_at"), F.desc("msg_offset")],
        limit,
    )
    return latest_events.selectExpr(
        "message_id",
        "list_position",
        *display_columns,
        "coalesce(site_id, '') AS site_id",
        "coalesce(asset_id, '') AS asset_id",
        "IF(is_simulated, 'Simulated', 'Live') AS data_type",
        f"{EVENT_STATUS} AS status",
    )


def approx_reporting_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct assets report on each topic per day and per trailing week.

    Weekly estimates merge seven daily HyperLogLog sketches, which avoids a second pass over the events.
    """
    deliveries = Estate(spark, data_dir).topic_events.selectExpr(
        "msg_offset",
        "topic",
        f"{utc_date('observed_at')} AS day",
        "IF(asset_id IS NULL, NULL, xxhash64(asset_id)) AS asset",
    )
    daily_sketches = aggregate(
        deliveries.distinct(),
        ["topic", "day"],
        "count(*) AS deliveries",
        f"hll_sketch_agg(asset, {_SKETCH_PRECISION}) AS assets",
    )
    rolling_estimates = aggregate(
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS age"
        ),
        ["topic", "date_add(day, age) AS observed_date"],
        "max(deliveries) FILTER (WHERE age = 0) AS deliveries",
        "max(hll_sketch_estimate(assets)) FILTER (WHERE age = 0) AS assets_day",
        "hll_sketch_estimate(hll_union_agg(assets)) AS assets_week",
    )
    return rolling_estimates.where("deliveries IS NOT NULL")
