"""Tests for memory leak detection and disk forecasts, using synthetic cases and reference implementations."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from coldaisle import Store
from coldaisle.analytics.capacity import disk_exhaustion_forecast
from coldaisle.analytics.change_points import memory_leak_onsets
from coldaisle.operators.quantiles import exact_quantile, fit_median_regression
from tests.builders import NOW, at, metric
from tests.support import assert_same_rows, read_table, rows_of, collect_values


def samples(resource: str, series: dict[str, dict[float, float | None]]) -> list[dict]:
    """Build utilization metric messages from a ``{server_key: {hour: value}}`` mapping."""
    points = (
        (key, hour, value)
        for key, values in series.items()
        for hour, value in values.items()
    )
    metric_name = f"{resource}_utilization_percent"
    return [
        metric(offset, key, at(hours=hour), **{metric_name: value})
        for offset, (key, hour, value) in enumerate(points)
    ]


def find_onsets_brute_force(key: str, values: dict[float, float | None]) -> list[dict]:
    points = sorted(
        (hour, value) for hour, value in values.items() if value is not None
    )
    cusum = 0
    steps = []
    for hour, value in points:
        if history := [
            past_value
            for past_hour, past_value in points
            if 1 <= hour // 24 - past_hour // 24 <= 7
        ]:
            cusum = max(
                0, round(cusum + min(value - statistics.median(history) - 5, 5), 6)
            )
            steps.append((at(hours=hour), value, statistics.median(history), cusum))
    runs = (
        list(run)
        for is_positive, run in itertools.groupby(steps, lambda step: step[3] > 0)
        if is_positive
    )
    return [
        {
            "server_key": key,
            "onset_at": run[0][0],
            "baseline_value": run[0][2],
            "detected_at": detected[0],
            "detected_value": detected[1],
            "peak_value": max(step[1] for step in run),
            "breach_at": next((step[0] for step in run if step[1] >= 85), None),
        }
        for run in runs
        if (detected := next((step for step in run if step[3] > 15), None))
    ]


def min_mean_absolute_residual(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute residual of any line.

    Some optimal line passes through a data point, and its slope is the weighted median of the slopes to the others.
    """
    min_loss = np.abs(y - np.median(y)).mean()
    for dx, dy in ((x - x[n], y - y[n]) for n in range(len(x)) if np.ptp(x)):
        slopes = dy[dx != 0] / dx[dx != 0]
        weights = np.abs(dx[dx != 0])
        slope = np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
        min_loss = min(min_loss, np.abs(dy - slope * dx).mean())
    return min_loss


def test_detects_leak_before_threshold_breach_and_ignores_spikes(spark, folder):
    baseline = dict.fromkeys(range(-240, 0), 40.0)
    leak = baseline | {hour: 40.0 + (hour + 60) for hour in range(-60, 0)}
    spikes = baseline | dict.fromkeys([-100, -50, -49, -48], 99.0)
    onsets = memory_leak_onsets(
        spark,
        folder.add(server_metrics=samples("memory", {"leak": leak, "spikes": spikes})),
    )
    assert collect_values(onsets, *onsets.columns) == [
        ("leak", at(hours=-54), 40, at(hours=-49), 51, 99, at(hours=-15))
    ]


def test_cusum_carries_across_partitions_of_long_series(scattered, folder):
    rng = random.Random(4)
    levels = [None, -1e300, 1e300, *[30.1, 40.2, 40.2, 45.2, 50.3, 55.5, 85.0] * 9]
    series = {
        key: {-rng.randrange(3000) / 4: rng.choice(levels) for _ in range(size)}
        for key, size in (("hot", 1500), ("cold", 90))
    }
    series["growing"] = {hour: 0.1 * hour + 80 for hour in range(-700, 0)}
    expected = [
        onset
        for key, values in series.items()
        for onset in find_onsets_brute_force(key, values)
    ]
    assert len(expected) > 5
    folder.add(server_metrics=samples("memory", series))
    assert_same_rows(rows_of(memory_leak_onsets(scattered, folder.path)), expected)


def test_quantiles_are_exact_for_groups_that_span_partitions(scattered):
    rng = random.Random(5)
    groups = {
        size: [float(rng.randrange(400)) for _ in range(size)]
        for size in (1, 2, 10, 11, 3000)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    actual = exact_quantile(
        scattered.createDataFrame(rows, "key int, value double"), ["key"], "value", 0.9
    )
    expected = {
        key: np.quantile(values, 0.9, method="averaged_inverted_cdf")
        for key, values in groups.items()
    }
    assert dict(collect_values(actual, "key", "value")) == expected


def test_median_regression_minimizes_loss_regardless_of_partitioning(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(-30, 0, 1500)
    groups = {
        "heavy tails": (x, 50 + 0.5 * x + rng.standard_cauchy(len(x))),
        "many ties": (x.round(), (x / 10).round() + rng.integers(3, size=len(x))),
        "flat": (x, np.full(len(x), 7.0)),
        "one instant": (np.zeros(9), np.arange(9.0) ** 3),
        "wild": (np.append(x[:20] / 1e6, -1e4), np.append(x[:20], 1e9)),
    }
    rows = [
        (key, *point)
        for key, (xs, ys) in groups.items()
        for point in zip(xs.tolist(), ys.tolist())
    ]
    points = spark.createDataFrame(rows, "key string, x double, y double")
    fits = (
        fit_median_regression(points.repartition(partitions), ["key"], "x", "y")
        for partitions in (1, 5)
    )
    lines, repartitioned_lines = (
        collect_values(fit, "key", "intercept", "slope") for fit in fits
    )
    assert (
        lines == repartitioned_lines
        and lines[0] == ("flat", 7, 0)
        and len(lines) == len(groups)
    )
    for key, intercept, slope in lines:
        xs, ys = groups[key]
        assert (
            np.abs(ys - intercept - slope * xs).mean()
            <= min_mean_absolute_residual(xs, ys) + 0.001
        ), key


def test_disk_exhaustion_forecast_is_robust_to_outliers(spark, folder):
    hours = range(-720, 0, 12)
    series = {
        "filling": {hour: 80 + hour / 24 for hour in hours}
        | {-12: 0.0, -24: 400.0, -36: 0.0},
        "flat": dict.fromkeys(hours, 50.0),
        "full": dict.fromkeys(hours[-8:], 100.0),
        "new": dict.fromkeys(hours[-7:], 99.0) | {0: None},
    }
    forecasts = disk_exhaustion_forecast(
        spark, folder.add(server_metrics=samples("disk", series))
    )
    assert collect_values(forecasts, *forecasts.columns) == [
        pytest.approx(("filling", 60, 80, 1, 20, 20, 20, 0, 79.5, 79.5), abs=1e-6),
        ("flat", 60, 50, 0, None, None, None, 50, 50, 50),
        ("full", 8, 100, 0, 0, 0, 0, None, None, None),
    ]


def test_fleet_forecasts_minimize_loss_and_backtest_coverage_is_near_90_percent(
    spark, data_dir, store_dir
):
    series = defaultdict(dict)
    for row in sorted(
        read_table(data_dir, "server_metrics"), key=lambda row: row["msg_offset"]
    ):
        day = (row["observed_at"] - NOW) / timedelta(days=1)
        series[row["server_key"]].setdefault(
            day, row["metrics"]["disk_utilization_percent"]
        )
    points = {
        key: np.array(sorted(item for item in values.items() if item[1] is not None))
        for key, values in series.items()
    }

    forecasts = rows_of(disk_exhaustion_forecast(spark, data_dir, store_dir))
    point_counts = {
        key: len(server_points)
        for key, server_points in points.items()
        if len(server_points) >= 8
    }
    assert {row["server_key"]: row["points"] for row in forecasts} == point_counts
    for row in forecasts:
        x, y = points[row["server_key"]].T
        assert (
            np.abs(y - row["level_now"] - row["slope_per_day"] * x).mean()
            <= min_mean_absolute_residual(x, y) + 0.001
        )
        days = [
            np.inf if row[name] is None else row[name]
            for name in ("earliest_days", "days_to_full", "latest_days")
        ]
        assert days == sorted(days)
        assert row["backtest_actual"] == (
            y[-1] if 8 <= np.count_nonzero(x < -7) < len(x) else None
        )
    (summary,) = rows_of(Store(spark, store_dir).snapshots("disk_backtest").read())
    assert summary["backtests"] > 200 and 0.85 < summary["coverage"] < 0.95
