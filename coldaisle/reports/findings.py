"""Reports on the findings published by analysis jobs.

Reports read from a finding consumer's store when ``from_store`` is set, and from the finding topics otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import cross_join_totals
from coldaisle.plans.scope import TimeRange, filter_by_period
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.streaming.findings import (
    ANOMALIES,
    FORECAST_IS_AT_RISK,
    FORECASTS,
    INCIDENTS,
    IS_FINDING_TOPIC,
    ROOT_CAUSES,
    FindingKind,
)

_TableLoader = Callable[[FindingKind], DataFrame]


def _confidence_pct(fraction_col: str) -> str:
    return f"try_cast(try_cast({fraction_col} AS decimal(28,12)) * 100 AS decimal(18,1)) AS confidence_pct"


def _make_table_loader(
    spark: SparkSession, data_dir: str, period: TimeRange | None, from_store: str | None
) -> _TableLoader:
    if from_store:
        return lambda kind: filter_by_period(
            kind.stored(Store(spark, from_store)), period, kind.time_column
        )
    events_df = materialize(
        Estate(spark, data_dir).topic_events.where(IS_FINDING_TOPIC)
    )
    return lambda kind: filter_by_period(kind.rows(events_df), period, kind.time_column)


def _rank_by_recency(
    load_table: _TableLoader, kind: FindingKind, key_col: str, *columns: str
) -> DataFrame:
    findings_df = load_table(kind).selectExpr(
        key_col, kind.time_column, "site_id", *columns
    )
    return number_rows(
        findings_df, [F.desc(kind.time_column), key_col], "list_position"
    )


def findings_kpis(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """Count anomalies, forecasts that reach their threshold, open incidents and root causes, in one row."""
    load_table = _make_table_loader(spark, data_dir, period, from_store)
    return cross_join_totals(
        load_table(ANOMALIES).selectExpr("count(*) AS anomalies"),
        load_table(FORECASTS).selectExpr(
            f"count_if({FORECAST_IS_AT_RISK}) AS forecasts_at_risk"
        ),
        load_table(INCIDENTS).selectExpr("count_if(status = 'open') AS open_incidents"),
        load_table(ROOT_CAUSES).selectExpr("count(*) AS root_causes"),
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """List reported anomalies, newest first, with their deviation from the baseline."""
    return _rank_by_recency(
        _make_table_loader(spark, data_dir, period, from_store),
        ANOMALIES,
        "event_id",
        "asset_id",
        "metric_name",
        "actual_value",
        "baseline_value",
        "actual_value - baseline_value AS deviation",
        "severity",
    )


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """List reported forecasts, newest first, with the predicted breach time and confidence percentage."""
    return _rank_by_recency(
        _make_table_loader(spark, data_dir, period, from_store),
        FORECASTS,
        "event_id",
        "asset_id",
        "metric_name",
        "predicted_value",
        "threshold_value",
        "predicted_breach_at",
        _confidence_pct("confidence"),
        "model_name",
    )


def incident_report(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """List reported incidents, newest first, with their root asset, event count and impacted services."""
    return _rank_by_recency(
        _make_table_loader(spark, data_dir, period, from_store),
        INCIDENTS,
        "incident_key",
        "severity",
        "status",
        "root_asset_id",
        "correlated_event_count",
        "array_join(impacted_services, ', ') AS impacted_services",
        _confidence_pct("correlation_confidence"),
        "summary",
    )


def root_cause_report(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_store: str | None = None,
) -> DataFrame:
    """List reported root causes, newest first, with their evidence and recommendation."""
    return _rank_by_recency(
        _make_table_loader(spark, data_dir, period, from_store),
        ROOT_CAUSES,
        "event_id",
        "incident_key",
        "root_asset_id",
        "probable_cause",
        _confidence_pct("confidence"),
        "service_impact",
        "array_join(evidence, '; ') AS evidence",
        "recommendation",
    )
