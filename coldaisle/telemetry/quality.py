"""Telemetry data quality: ingestion outcomes per source, late samples and stuck sensors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import first_matching_label
from coldaisle.functions.times import to_micros, utc_date
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
    sum_exprs,
)
from coldaisle.operators.sequences import with_running_max
from coldaisle.plans.samples import SAMPLE_KEY, readings
from coldaisle.session import materialize, run_concurrently
from coldaisle.sources.estate import Estate
from coldaisle.streaming.payloads import IS_VALID
from coldaisle.streaming.server_metrics import validate_rich_messages

SENSORS = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "temperature_celsius",
)

# Order matters: a message's first delivery is assigned the first outcome whose condition matches.
_OUTCOME_CONDITIONS = {
    "resent": "msg_offset > first_offset",
    "unknown_server": "endswith(reject_reason, 'is unknown')",
    "incomplete": "endswith(reject_reason, 'is missing')",
    "out_of_range": f"NOT {IS_VALID}",
    "superseded": "msg_offset > kept_offset",
    "stored": "true",
}
_SOURCE_DATE_KEY = ["source", "observed_date"]
_SAMPLES_PER_CHUNK = 4096


def telemetry_data_quality(
    spark: SparkSession,
    data_dir: str,
    late_after: timedelta = timedelta(hours=1),
    stuck_samples: int = 12,
) -> DataFrame:
    """Count telemetry messages by ingestion outcome, plus late and stuck samples, per source and day.

    A stored sample is late if a previously delivered sample from the same server is newer by more than
    ``late_after``. It is stuck if it is one of ``stuck_samples`` consecutive samples from its server in which at
    least one sensor's value is constant.
    """
    estate = Estate(spark, data_dir)
    validated_df = validate_rich_messages(estate.server_metrics, estate.servers)
    deliveries_df = readings(
        validated_df, "event_id", "source", "reject_reason", *SENSORS
    )
    messages_df = materialize(
        aggregate(deliveries_df, deliveries_df.columns, "count(*) AS rows_received")
    )
    first_offsets_df = aggregate(
        messages_df, ["event_id"], "min(msg_offset) AS first_offset"
    )
    first_valid_offsets_df = aggregate(
        messages_df.where(IS_VALID), SAMPLE_KEY, "min(msg_offset) AS kept_offset"
    )
    joined_df = join_aggregate(
        join_aggregate(messages_df, first_offsets_df, "event_id"),
        first_valid_offsets_df,
        SAMPLE_KEY,
    )
    classified_df = extend(
        joined_df,
        fate=first_matching_label(_OUTCOME_CONDITIONS.items()),
        observed_date=utc_date("observed_at"),
    )
    classified_df = materialize(
        classified_df.select(
            *_SOURCE_DATE_KEY,
            *SAMPLE_KEY,
            "msg_offset",
            *SENSORS,
            "rows_received",
            "fate",
        )
    )

    stored_df = classified_df.where("fate = 'stored'")
    anomaly_dfs = run_concurrently(
        spark,
        lambda: _find_late_samples(stored_df, late_after),
        lambda: _find_stuck_sensors(stored_df, stuck_samples),
    )
    outcome_exprs = (
        f"CAST(fate = '{outcome}' AS int) AS {outcome}"
        for outcome in _OUTCOME_CONDITIONS
    )
    counts_df = union_by_name(
        classified_df.selectExpr(
            *_SOURCE_DATE_KEY,
            "rows_received",
            "rows_received - 1 AS redelivered",
            *outcome_exprs,
        ),
        *anomaly_dfs,
    )
    return aggregate(
        counts_df,
        _SOURCE_DATE_KEY,
        *sum_exprs(*counts_df.drop(*_SOURCE_DATE_KEY).columns),
    )


def _find_late_samples(stored: DataFrame, late_after: timedelta) -> DataFrame:
    samples_df = stored.select(*_SOURCE_DATE_KEY, *SAMPLE_KEY, "msg_offset")
    running_max_df = with_running_max(
        samples_df, ["server_key"], "msg_offset", "observed_at", "newest"
    )
    is_late = (
        f"unix_micros(newest) - unix_micros(observed_at) > {to_micros(late_after)}"
    )
    return running_max_df.where(is_late).selectExpr(*_SOURCE_DATE_KEY, "1 AS late")


def _find_stuck_sensors(stored: DataFrame, run: int) -> DataFrame:
    """Return one row per sample that is among ``run`` consecutive samples with a constant sensor value.

    The result for a sample depends only on its nearest neighbours, so long series are split into chunks that
    overlap by ``run`` rows on each side.
    """
    numbered_df = number_rows(
        stored.select(*_SOURCE_DATE_KEY, *SAMPLE_KEY, *SENSORS), SAMPLE_KEY, "place"
    )
    chunk_ids_expr = f"sequence((place - {run}) DIV {_SAMPLES_PER_CHUNK}, (place + {run}) DIV {_SAMPLES_PER_CHUNK})"
    window_spec = "PARTITION BY chunk, server_key ORDER BY place"
    trailing_window = f"OVER ({window_spec} ROWS {run - 1} PRECEDING)"
    has_constant_sensor = " OR ".join(
        f"min({name}) {trailing_window} = max({name}) {trailing_window}"
        for name in SENSORS
    )
    flagged_df = extend(
        extend(numbered_df, chunk=f"explode({chunk_ids_expr})"),
        ends_run=f"count(*) {trailing_window} = {run} AND ({has_constant_sensor})",
    )
    flagged_df = extend(
        flagged_df,
        is_stuck=f"max(ends_run) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND {run - 1} FOLLOWING)",
    )
    return flagged_df.where(
        f"is_stuck AND chunk = place DIV {_SAMPLES_PER_CHUNK}"
    ).selectExpr(*_SOURCE_DATE_KEY, "1 AS stuck")
