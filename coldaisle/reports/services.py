"""Service-level reporting for business services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import rank_of
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import aggregate, coalesce_zero_exprs, sum_exprs
from coldaisle.plans.samples import deduplicate_events
from coldaisle.plans.scope import TimeRange, filter_by_period
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.streaming.payloads import IS_VALID, Field, parse_payload

_TRAFFIC_FIELD = Field("requests_per_minute", "number", required=True, limit=">= 0")
_SERVICE_LEVEL_FIELDS = (
    Field("availability_percent", "number", required=True, limit="BETWEEN 0 AND 100"),
    Field("latency_ms", "number", required=True, limit=">= 0"),
    Field("error_rate_percent", "number", required=True, limit="BETWEEN 0 AND 100"),
)


def business_service_report(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """List business services, most critical first, with their tier, owner and application service-level metrics.

    Availability, latency and error rate are averaged over valid readings, weighted by requests per minute.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    metric_columns = [field.name for field in _SERVICE_LEVEL_FIELDS]
    topic_filter = "topic = 'application.metrics'"
    events = filter_by_period(
        deduplicate_events(
            estate.topic_events,
            "asset_id",
            "observed_at",
            "payload",
            where=topic_filter,
        ),
        period,
    )
    application_totals = aggregate(
        parse_payload(events, (_TRAFFIC_FIELD, *_SERVICE_LEVEL_FIELDS)).where(IS_VALID),
        ["asset_id AS application_key"],
        "count(*) AS readings",
        f"sum({_TRAFFIC_FIELD.name}) AS weight",
        *(
            f"sum({_TRAFFIC_FIELD.name} * {metric}) AS {metric}"
            for metric in metric_columns
        ),
    )
    application_services = estate.applications.selectExpr(
        "application_key", "explode(service_keys) AS service_key"
    )
    service_metrics = aggregate(
        application_totals.join(application_services, "application_key"),
        ["service_key"],
        *sum_exprs("readings"),
        "count(*) AS reporting_applications",
        *(
            f"try_divide(sum({metric}), sum(weight)) AS {metric}"
            for metric in metric_columns
        ),
    )
    services = (
        estate.business_services.join(estate.owner_directory, "owner_key", "left")
        .join(service_metrics, "service_key", "left")
        .selectExpr("*", f"{rank_of('criticality', ('critical', 'high'))} AS urgency")
    )
    return number_rows(
        services, ["urgency", "service_name", "service_key"], "list_position"
    ).selectExpr(
        "service_key",
        "list_position",
        "service_name",
        "criticality",
        "service_tier",
        "status",
        "owner_name",
        "description",
        *coalesce_zero_exprs("readings", "reporting_applications"),
        *metric_columns,
    )
