"""Deduplicated server samples and topic events.

Streams can redeliver and resend messages. Deduplication keeps the first delivery, ordered by ``msg_offset``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldaisle.functions.text import literal
from coldaisle.operators.dedupe import first_per_key
from coldaisle.sources.schemas import SERVER_MEASURES

SAMPLE_KEY = ["server_key", "observed_at"]


def readings(metrics: DataFrame, *columns: str) -> DataFrame:
    """Flatten server metric messages to their key, offset and the given measures or columns."""
    column_exprs = (
        f"metrics.{name}" if name in SERVER_MEASURES else name for name in columns
    )
    return metrics.selectExpr(*SAMPLE_KEY, "msg_offset", *column_exprs)


def samples(metrics: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings by server and timestamp. Values are not range-checked."""
    return first_per_key(readings(metrics, *columns), SAMPLE_KEY, "msg_offset")


def newest_per_server(flat_readings: DataFrame) -> DataFrame:
    """Return each server's latest sample, in a single pass that shuffles a row per server rather than per sample."""
    return first_per_key(
        flat_readings, ["server_key"], "-unix_micros(observed_at)", "msg_offset"
    )


def unpivot_measures(
    wide_df: DataFrame, measures: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot measure columns into ``(metric_name, value)`` rows, dropping null values."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS double)" for name in measures
    )
    return wide_df.selectExpr(
        *id_columns, f"stack({len(measures)}, {stack_args}) AS (metric_name, value)"
    ).where("value IS NOT NULL")


def get_metric_series(
    metrics: DataFrame, measures: Sequence[str], samples_df: DataFrame | None = None
) -> DataFrame:
    """Return the non-null values of the given measures, one row per server, timestamp and measure.

    Pass ``samples_df`` to reuse an existing result of ``samples`` instead of recomputing it from ``metrics``.
    """
    return unpivot_measures(
        samples(metrics, *measures) if samples_df is None else samples_df,
        measures,
        *SAMPLE_KEY,
    )


def deduplicate_events(
    topic_events: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Return the first delivery of each message, if that delivery satisfies ``where``.

    A message ID can be redelivered with a different payload, so the filter cannot be applied before deduplication.
    Non-matching deliveries still take part in deduplication, but only their ID and offset are shuffled.
    """
    payload_expr = f"IF({where}, struct({', '.join(columns)}), NULL) AS event"
    first_deliveries = first_per_key(
        topic_events.selectExpr("message_id", "msg_offset", payload_expr),
        ["message_id"],
        "msg_offset",
    )
    return first_deliveries.where("event IS NOT NULL").selectExpr(
        "message_id", "msg_offset", "event.*"
    )
