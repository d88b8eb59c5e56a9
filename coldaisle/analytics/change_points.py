"""Cumulative sum (CUSUM) change-point detection for slow, sustained growth that no single reading reveals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics.trends import BREACH_THRESHOLD
from coldaisle.functions.text import literal
from coldaisle.functions.times import utc_date
from coldaisle.operators.quantiles import exact_quantile
from coldaisle.operators.relational import aggregate, extend, join_aggregate
from coldaisle.operators.sequences import with_floored_sum
from coldaisle.plans.samples import get_metric_series
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store

_SERVER_DAY_KEY = ["server_key", "day"]
# The sum uses fixed-point arithmetic (integer millionths), so it is exact and resets to exactly 0.
_FIXED_POINT_SCALE = 1_000_000
# The sum never gets this large, so clamping negative steps to this size does not change the result.
_MAX_NEGATIVE_STEP = 1e12


@dataclass(frozen=True)
class CusumConfig:
    """Parameters for one-sided CUSUM drift detection.

    Each value adds its excess over the baseline, minus ``slack`` and capped at ``max_step``, to a running sum floored
    at 0. The baseline is the median over the ``baseline_days`` UTC dates before the value's date. Drift is detected
    once the sum exceeds ``limit``. With ``max_step`` below ``limit``, a single spike cannot trigger a detection.
    """

    measure: str = "memory_utilization_percent"
    baseline_days: int = 7
    slack: float = 5.0
    max_step: float = 5.0
    limit: float = 15.0
    threshold: float = BREACH_THRESHOLD


MEMORY_LEAK_CONFIG = CusumConfig()


def detect_drift_onsets(
    metrics: DataFrame, config: CusumConfig = MEMORY_LEAK_CONFIG
) -> DataFrame:
    """Return one row per run in which a server's CUSUM stays positive and exceeds the limit at some point.

    The onset is the run's first value. Null values and values with no prior days to form a baseline are skipped.
    """
    series = materialize(
        extend(
            get_metric_series(metrics, [config.measure]), day=utc_date("observed_at")
        ).drop("metric_name")
    )
    excess = (
        f"least(value - baseline - {literal(config.slack)}, {literal(config.max_step)})"
    )
    steps = extend(
        join_aggregate(
            series,
            _compute_rolling_baselines(series, config.baseline_days),
            _SERVER_DAY_KEY,
            "inner",
        ),
        step=f"floor(greatest({excess}, {literal(-_MAX_NEGATIVE_STEP)}) * {_FIXED_POINT_SCALE} + 0.5D)",
    )
    positive_sums = with_floored_sum(
        steps, ["server_key"], "observed_at", "step"
    ).where("floored_sum > 0")
    above_limit_filter = (
        f"FILTER (WHERE floored_sum > {round(config.limit * _FIXED_POINT_SCALE)})"
    )
    runs = aggregate(
        positive_sums,
        ["server_key", "last_zero"],
        "min(observed_at) AS onset_at",
        "min_by(baseline, observed_at) AS baseline_value",
        f"min(observed_at) {above_limit_filter} AS detected_at",
        f"min_by(value, observed_at) {above_limit_filter} AS detected_value",
        "max(value) AS peak_value",
        f"min(observed_at) FILTER (WHERE value >= {literal(config.threshold)}) AS breach_at",
    )
    return runs.where("detected_at IS NOT NULL").drop("last_zero")


def _compute_rolling_baselines(series: DataFrame, window_days: int) -> DataFrame:
    """Compute each server's median over the preceding ``window_days``, for every day on which it has data.

    Daily value counts are exploded onto the following days and used as weights for the median.
    """
    value_counts = aggregate(
        series, [*_SERVER_DAY_KEY, "value"], "count(*) AS readings"
    )
    shifted_counts = extend(
        extend(value_counts, ahead=f"explode(sequence(1, {window_days}))"),
        day="date_add(day, ahead)",
    )
    window_counts = join_aggregate(
        shifted_counts,
        series.select(*_SERVER_DAY_KEY).distinct(),
        _SERVER_DAY_KEY,
        "left_semi",
    )
    return exact_quantile(
        window_counts, _SERVER_DAY_KEY, "value", 0.5, "readings"
    ).withColumnRenamed("value", "baseline")


def memory_leak_onsets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    config: CusumConfig = MEMORY_LEAK_CONFIG,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Detect sustained growth in a server's memory usage before it reaches the threshold, and estimate its onset."""
    onsets = detect_drift_onsets(
        load_estate_with_stores(spark, data_dir, from_stores).server_metrics, config
    )
    return Store(spark, store_dir).snapshots("drift_anomalies").save(onsets)
