"""Per-series statistics: anomaly detection against a rolling baseline, and linear forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal
from coldaisle.functions.times import to_micros
from coldaisle.operators.relational import aggregate
from coldaisle.operators.rolling import detect_rolling_outliers
from coldaisle.plans.samples import samples, get_metric_series
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sinks.tables import Store

MONITORED_MEASURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "network_latency_ms",
    "packet_loss_percent",
)
FORECAST_MEASURES = ("memory_utilization_percent", "disk_utilization_percent")
MIN_FORECAST_POINTS = 3
BREACH_THRESHOLD = 85.0

_SERIES_KEY = ["server_key", "metric_name"]
_EPSILON = 1e-9


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lookback: int = 24,
    warning_score: float = 4.0,
    critical_score: float = 6.0,
    from_stores: Sequence[str] = (),
    *,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Flag readings whose z-score against the previous ``lookback`` values exceeds ``warning_score``."""
    metrics = load_estate_with_stores(spark, data_dir, from_stores).server_metrics
    taken = samples(metrics, *MONITORED_MEASURES) if taken is None else taken
    outliers = detect_rolling_outliers(
        taken, "server_key", "observed_at", MONITORED_MEASURES, lookback, warning_score
    )
    # Round so that floating-point error cannot push a score that is exactly at a threshold over it.
    anomalies = outliers.where(
        f"round(score, 6) > {literal(warning_score)}"
    ).selectExpr(
        *_SERIES_KEY,
        "observed_at",
        "value AS actual_value",
        "mean AS baseline_value",
        "score AS anomaly_score",
        f"IF(round(score, 6) > {literal(critical_score)}, 'critical', 'warning') AS severity",
    )
    return Store(spark, store_dir).snapshots("anomalies").save(anomalies)


def forecast_breaches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_hours: int = 24,
    threshold: float = BREACH_THRESHOLD,
    from_stores: Sequence[str] = (),
    *,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Forecast when each server's memory and disk utilization will reach the threshold, using linear regression."""
    day_offset = f"(unix_micros(observed_at) - unix_micros({literal(as_of)})) / {to_micros(timedelta(days=1))}"

    def snap_to_zero(value: str) -> str:
        return f"IF(abs({value}) < {literal(_EPSILON)}, 0D, {value})"

    metrics = load_estate_with_stores(spark, data_dir, from_stores).server_metrics
    regressions = aggregate(
        get_metric_series(metrics, FORECAST_MEASURES, taken).selectExpr(
            "*", f"{day_offset} AS day"
        ),
        _SERIES_KEY,
        "count(*) AS points",
        f"{snap_to_zero('regr_slope(value, day)')} AS slope_per_day",
        "regr_intercept(value, day) AS current_value",
        f"IF(min(value) = max(value), NULL, {snap_to_zero('regr_r2(value, day)')}) AS confidence",
    )
    predicted = f"current_value + slope_per_day * {horizon_hours} / 24"
    hours_to_breach = f"greatest(0D, 24 * try_divide({literal(threshold)} - current_value, slope_per_day))"
    forecasts = regressions.where(f"points >= {MIN_FORECAST_POINTS}").selectExpr(
        *_SERIES_KEY,
        "points",
        "slope_per_day",
        f"{predicted} AS predicted_value",
        "confidence",
        f"IF(slope_per_day > 0 AND {predicted} >= {literal(threshold)}, {hours_to_breach}, NULL) AS hours_to_breach",
    )
    return Store(spark, store_dir).snapshots("forecasts").save(forecasts)
