"""Disk exhaustion forecasts using outlier-robust median regression and a backtested prediction band."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal
from coldaisle.functions.times import to_micros
from coldaisle.operators.quantiles import exact_quantile, fit_median_regression
from coldaisle.operators.relational import aggregate, extend, join_aggregate
from coldaisle.plans.samples import get_metric_series
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store

FULL_PERCENT = 100
MIN_POINTS = 8

_FIT_KEY = ["server_key", "is_backtest"]

_log = logging.getLogger(__name__)


def fit_trend_bands(points: DataFrame, keys: list[str], coverage: float) -> DataFrame:
    """Fit a median regression of ``value`` on ``day``, with a prediction band, for each series with enough points.

    At the center of the data, ``margin`` covers the ``coverage`` fraction of the residuals. Uncertainty increases with
    distance from the center, so the margin is widened like a prediction interval up to ``last_day`` and then grows
    linearly by ``flare`` per day.
    """
    moments = (
        "avg(day) AS mean_day",
        "var_pop(day) * count(*) AS spread",
        "max(day) AS last_day",
    )
    # Cast to float to drop the low-order digits of floating-point sums, so reruns give the same result.
    series_stats = (
        aggregate(points, keys, "count(*) AS points", *moments)
        .where(f"points >= {MIN_POINTS}")
        .selectExpr(
            *keys,
            "points",
            "last_day",
            "float(last_day - mean_day) AS lead",
            "float(spread) AS spread",
        )
    )
    series_stats = materialize(series_stats)
    eligible_points = points.join(series_stats, keys, "left_semi")
    coefficients = fit_median_regression(eligible_points, keys, "day", "value")
    residuals = extend(
        eligible_points.join(coefficients, keys),
        residual="abs(value - intercept - slope * day)",
    )
    fits = coefficients.join(series_stats, keys).join(
        exact_quantile(residuals, keys, "residual", coverage), keys
    )
    # The fit uses two degrees of freedom, and median regression has pi / 2 times the variance of least squares.
    scale = "residual * sqrt(points / (points - 2))"
    variance_ratio = "pi() / 2"
    return extend(
        fits,
        widening=f"sqrt(1 + {variance_ratio} * (1 / points + lead * lead / spread))",
    ).selectExpr(
        *keys,
        "points",
        "intercept",
        "slope",
        "last_day",
        f"{scale} * widening AS margin",
        f"{scale} * {variance_ratio} * lead / spread / widening AS flare",
    )


def _margin_at(day: str) -> str:
    return f"(margin + flare * greatest({day} - last_day, 0))"


def _days_until_full(side: int) -> str:
    """Return SQL for the days until the trend (``side`` 0), upper bound (1) or lower bound (-1) reaches capacity.

    The result is 0 if it already has, and null if it never will.
    """
    level = f"(intercept + {side} * {_margin_at('0')})"
    rate = f"(slope + {side} * flare)"
    return f"CASE WHEN {level} >= {FULL_PERCENT} THEN 0D WHEN {rate} > 0 THEN ({FULL_PERCENT} - {level}) / {rate} END"


def summarize_backtests(forecasts: DataFrame) -> DataFrame:
    """Return one row with the backtest count, the empirical coverage and the mean band width."""
    return forecasts.selectExpr(
        "count(backtest_actual) AS backtests",
        "avg(double(backtest_actual BETWEEN backtest_lower AND backtest_upper)) AS coverage",
        "avg(backtest_upper - backtest_lower) AS mean_band_width",
    )


def disk_exhaustion_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    coverage: float = 0.9,
    backtest_days: int = 7,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Predict the days until each server's disk is full, with an interval whose coverage is backtested.

    The interval's endpoints are where the bounds of the prediction band reach 100 percent. The band should contain the
    ``coverage`` fraction of future values. The backtest fits the same model without the last ``backtest_days`` and
    compares it with the server's latest value. Writes the ``disk_forecasts`` snapshot, and the backtest's coverage and
    band width to ``disk_backtest``.
    """
    day_offset = f"(unix_micros(observed_at) - unix_micros({literal(as_of)})) / {to_micros(timedelta(days=1))}"
    disk_usage = get_metric_series(
        load_estate_with_stores(spark, data_dir, from_stores).server_metrics,
        ["disk_utilization_percent"],
    )
    points = materialize(
        disk_usage.selectExpr("server_key", f"{day_offset} AS day", "value")
    )
    training_points = extend(
        points,
        is_backtest=f"explode(IF(day < -{backtest_days}, array(false, true), array(false)))",
    )
    fits = materialize(fit_trend_bands(training_points, _FIT_KEY, coverage))

    held_out_points = points.where(f"day >= -{backtest_days}")
    latest_actuals = aggregate(
        held_out_points,
        ["server_key"],
        "max(day) AS day",
        "max_by(value, day) AS backtest_actual",
    )
    backtests = join_aggregate(
        fits.where("is_backtest"), latest_actuals, "server_key", "inner"
    ).selectExpr(
        "server_key",
        "backtest_actual",
        f"intercept + slope * day - {_margin_at('day')} AS backtest_lower",
        f"intercept + slope * day + {_margin_at('day')} AS backtest_upper",
    )
    side_by_column = {"days_to_full": 0, "earliest_days": 1, "latest_days": -1}
    forecasts = fits.where("NOT is_backtest").selectExpr(
        "server_key",
        "points",
        "intercept AS level_now",
        "slope AS slope_per_day",
        *(
            f"{_days_until_full(side)} AS {name}"
            for name, side in side_by_column.items()
        ),
    )

    store = Store(spark, store_dir)
    saved_forecasts = store.snapshots("disk_forecasts").save(
        forecasts.join(backtests, "server_key", "left")
    )
    _log.info(
        "disk forecast backtest: %s",
        store.snapshots("disk_backtest")
        .save(summarize_backtests(saved_forecasts))
        .first(),
    )
    return saved_forecasts
