"""Measure the impact of each deployment on its application's error rate."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.numbers import as_double
from coldaisle.functions.times import to_micros, time_bucket
from coldaisle.operators.relational import aggregate, union_by_name
from coldaisle.operators.sequences import with_preceding_and_following_sums
from coldaisle.plans.samples import deduplicate_events
from coldaisle.session import materialize
from coldaisle.sources.estate import Estate

_IS_DEPLOYMENT = "event_type = 'application.deployed'"
_IS_APP_METRIC = "topic = 'application.metrics'"


def deployment_impact(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compare an application's mean error rate over the ``span`` before and after each deployment.

    A range join would pair every deployment of a busy application with every nearby reading. To avoid that, time is
    split into buckets one span wide, so each window is the end of one bucket plus the start of the next.
    Each deployment adds a marker row at each of its three window boundaries, and running sums within each bucket
    give the totals before and after each marker.
    """
    events = materialize(_get_deployments_and_metrics(Estate(spark, data_dir)))
    bucket_expr = f"{time_bucket('observed_at', span)} AS bucket"
    partition_keys = ["application_key", "bucket"]
    markers = (
        events.where("is_deployment")
        .selectExpr(
            "message_id",
            "application_key",
            "observed_at AS deployed_at",
            "explode(array(-1, 0, 1)) AS edge",
        )
        .selectExpr(
            "*",
            f"timestamp_micros(unix_micros(deployed_at) + edge * {to_micros(span)}L) AS observed_at",
        )
        .selectExpr("*", bucket_expr)
    )
    readings = aggregate(
        events.where("rate IS NOT NULL"),
        ["application_key", "observed_at"],
        "count(*) AS n",
        "sum(rate) AS total",
    ).selectExpr("*", bucket_expr)
    # Readings have a null message_id, so they sort before markers with the same timestamp.
    running_sums = with_preceding_and_following_sums(
        union_by_name(readings, markers),
        partition_keys,
        ["observed_at", "message_id"],
        ["n", "total"],
    )

    def window_sum(start_edge: int, column: str) -> str:
        return f"sum(CASE edge WHEN {start_edge} THEN {column}_later WHEN {start_edge + 1} THEN {column}_earlier END)"

    return aggregate(
        running_sums.where("edge IS NOT NULL"),
        ["message_id", "application_key", "deployed_at"],
        f"{window_sum(-1, 'n')} AS readings_before",
        f"{window_sum(0, 'n')} AS readings_after",
        f"try_divide({window_sum(-1, 'total')}, {window_sum(-1, 'n')}) AS error_rate_before",
        f"try_divide({window_sum(0, 'total')}, {window_sum(0, 'n')}) AS error_rate_after",
    )


def _get_deployments_and_metrics(estate: Estate) -> DataFrame:
    events = deduplicate_events(
        estate.topic_events,
        "asset_id AS application_key",
        "observed_at",
        f"{_IS_DEPLOYMENT} AS is_deployment",
        f"IF({_IS_APP_METRIC}, {parse_json_fields('payload')}['error_rate_percent'], NULL) AS sent_rate",
        where=f"asset_id IS NOT NULL AND ({_IS_DEPLOYMENT} OR {_IS_APP_METRIC})",
    )
    return events.selectExpr(
        "* EXCEPT (sent_rate)", f"{as_double('sent_rate')} AS rate"
    )
