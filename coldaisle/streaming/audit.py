"""Audit log of all published events, and per-minute event rates."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.times import bucket_start
from coldaisle.operators.relational import aggregate, sum_exprs
from coldaisle.sinks.tables import KeyedTable, Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import EVENT_STATUS, IS_REJECTION, with_broker_streams
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

_MINUTE_KEY = ["minute_start", "source_type"]


def event_audit_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Maintain an audit log with exactly one row per message, no matter how late a duplicate arrives."""
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    audit_log = store.log("audit")
    entries = estate.stream("topic_events", pace.files_per_batch).selectExpr(
        "*",
        f"{EVENT_STATUS} AS status",
        f"IF({IS_REJECTION}, NULL, received_at) AS published_at",
    )
    consume("audit", *deduplicate_stream(entries, audit_log.append), store, pace)
    return audit_log.read().selectExpr(
        "message_id",
        "msg_offset AS first_offset",
        "topic",
        "event_type",
        "asset_id",
        "observed_at",
        "received_at",
        "status",
        "published_at",
        "payload",
    )


def event_rate_per_minute(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    lateness: str | None = None,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Incrementally count published events by minute received and source type, excluding duplicates.

    By default the counts are exact, at the cost of keeping all message IDs in the state store. If events and their
    duplicates arrive within a known delay, pass it as ``lateness`` (e.g. ``"1 hour"``) to bound state with a watermark.
    For broker records, a missing ``received_at`` defaults to ``observed_at`` and a missing source type to ``unknown``.
    """
    store = Store(spark, store_dir)
    rates = store.keyed("event_rates", _MINUTE_KEY)
    events = with_broker_streams(Estate(spark, data_dir), records).stream(
        "topic_events", pace.files_per_batch
    )
    deliveries = events.selectExpr(
        "message_id",
        "msg_offset",
        "coalesce(source_type, 'unknown') AS source_type",
        "coalesce(received_at, observed_at) AS received_at",
        f"{IS_REJECTION} AS is_rejected",
    )
    if lateness:
        consume(
            "recent_event_rates",
            _watermarked_rates(deliveries, lateness),
            rates.upsert,
            store,
            pace,
        )
    else:
        consume(
            "event_rates",
            *deduplicate_stream(deliveries, partial(_update_event_counts, rates)),
            store,
            pace,
        )
    return rates.read()


def _update_event_counts(rates: KeyedTable, events: DataFrame, batch_id: int) -> None:
    minute_expr = f"{bucket_start('received_at', timedelta(minutes=1))} AS minute_start"
    increments = events.where("NOT is_rejected").selectExpr(
        minute_expr, "source_type", "1L AS event_count"
    )
    rates.fold(
        increments,
        lambda counts: aggregate(counts, _MINUTE_KEY, *sum_exprs("event_count")),
        batch_id,
    )


def _watermarked_rates(deliveries: DataFrame, lateness: str) -> DataFrame:
    deduplicated = deliveries.withWatermark(
        "received_at", lateness
    ).dropDuplicatesWithinWatermark(["message_id"])
    windowed_counts = (
        deduplicated.where("NOT is_rejected")
        .groupBy(F.window("received_at", "1 minute"), "source_type")
        .count()
    )
    return windowed_counts.selectExpr(
        "window.start AS minute_start", "source_type", "count AS event_count"
    )
