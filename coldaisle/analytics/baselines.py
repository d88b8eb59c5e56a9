"""Per-server daily CPU baselines, fitted for all servers at once from hourly aggregates.

The expected value for an hour is its mean, shrunk towards the mean of the adjacent hours. Shrinkage strength is
selected per server by leave-one-out error, which has a closed form for this model: smooth patterns get strong
shrinkage and abrupt ones almost none. The width of the normal band is a quantile of the server's leave-one-out
errors, which makes it robust to outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal
from coldaisle.functions.times import utc_hour
from coldaisle.operators.relational import aggregate, aggregate_with_total, extend
from coldaisle.plans.samples import SAMPLE_KEY, samples
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store

DEFAULT_CUTOFF = DEFAULT_AS_OF - timedelta(days=1)
MIN_TRAINING_SAMPLES = 96

# Candidate weights for the adjacent hours, expressed as an equivalent number of samples.
SHRINKAGE_STRENGTHS = (0.01, 1.0, 4.0, 16.0, 64.0)

BAND_COVERAGE = 0.95

# Errors are counted in log-scale bins with this growth factor, so the quantile is deterministic and sorts few rows.
_BIN_GROWTH_FACTOR = 1.02
_MIN_ERROR = 1e-6


def _get_cpu_samples(metrics: DataFrame) -> DataFrame:
    return (
        samples(metrics, "cpu_utilization_percent")
        .selectExpr(
            *SAMPLE_KEY,
            "cpu_utilization_percent AS actual_value",
            f"{utc_hour('observed_at')} AS hour",
        )
        .where("actual_value IS NOT NULL")
    )


def fit_baselines(metrics: DataFrame) -> DataFrame:
    """Return 24 rows per server with enough samples, each holding one hour's expected value and band."""
    cpu_samples = _get_cpu_samples(metrics)
    patterns = materialize(_fit_daily_patterns(cpu_samples))
    return patterns.join(
        _compute_band_widths(cpu_samples, patterns), "server_key"
    ).selectExpr(
        "server_key",
        "hour",
        "hour_mean",
        "pull",
        "expected_value",
        "expected_value - width AS lower_bound",
        "expected_value + width AS upper_bound",
    )


def _fit_daily_patterns(cpu_samples: DataFrame) -> DataFrame:
    hourly_stats = aggregate(
        cpu_samples,
        ["server_key", "hour"],
        "struct(count(*) AS n, sum(actual_value) AS total, sum(actual_value * actual_value) AS squares) AS sums",
    )
    server_stats = aggregate(
        hourly_stats,
        ["server_key"],
        "map_from_entries(collect_list(struct(hour, sums))) AS day",
        "sum(sums.n) AS training_samples",
        "sum(sums.total) / sum(sums.n) AS overall_mean",
    ).where(f"training_samples >= {MIN_TRAINING_SAMPLES}")

    def mean_at(offset: int) -> str:
        return (
            f"(day[pmod(hour + {offset}, 24)].total / day[pmod(hour + {offset}, 24)].n)"
        )

    candidates = server_stats.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).selectExpr(
        "server_key",
        "hour",
        *(
            f"coalesce(day[hour].{name}, 0) AS {name}"
            for name in ("n", "total", "squares")
        ),
        f"coalesce({mean_at(0)}, overall_mean) AS hour_mean",
        f"coalesce(({mean_at(-1)} + {mean_at(1)}) / 2, {mean_at(-1)}, {mean_at(1)}, overall_mean) AS neighbours",
        f"explode(array({', '.join(map(literal, SHRINKAGE_STRENGTHS))})) AS pull",
    )
    # A leave-one-out (LOO) residual is the ordinary residual scaled by a factor that depends only on the sample's hour.
    loo_factor = "(n + pull) / (greatest(n, 1) + pull - 1)"
    loo_squared_error = f"pow({loo_factor}, 2) * greatest(0D, squares - 2 * fit * total + n * fit * fit)"
    window = "OVER (PARTITION BY server_key, pull)"
    fitted = extend(candidates, fit="(total + pull * neighbours) / (n + pull)")
    scored = extend(
        fitted,
        error=f"round(sqrt(sum({loo_squared_error}) {window} / sum(n) {window}), 6)",
    )
    return (
        extend(
            scored,
            standing="dense_rank() OVER (PARTITION BY server_key ORDER BY error, pull)",
        )
        .where("standing = 1")
        .selectExpr(
            "server_key",
            "hour",
            "hour_mean",
            "pull",
            "round(fit, 6) AS expected_value",
            f"{loo_factor} AS left_out_factor",
        )
    )


def _compute_band_widths(cpu_samples: DataFrame, patterns: DataFrame) -> DataFrame:
    loo_error = f"greatest(abs(actual_value - expected_value) * left_out_factor, {literal(_MIN_ERROR)})"
    histogram = aggregate(
        cpu_samples.join(patterns, ["server_key", "hour"]),
        ["server_key", f"ceil(log({_BIN_GROWTH_FACTOR}, {loo_error})) AS bin"],
        "count(*) AS n",
    )
    cumulative_share = "sum(n) OVER (PARTITION BY server_key ORDER BY bin) / sum(n) OVER (PARTITION BY server_key)"
    covering_bins = extend(histogram, share=cumulative_share).where(
        f"share >= {BAND_COVERAGE}"
    )
    return aggregate(
        covering_bins, ["server_key"], f"pow({_BIN_GROWTH_FACTOR}, min(bin)) AS width"
    )


def summarize_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return the MAE of the model and of plain hourly means, plus band coverage, per server and overall."""
    return aggregate_with_total(
        predictions,
        "server_key",
        "count(actual_value) AS samples",
        "avg(abs(actual_value - expected_value)) AS mean_absolute_error",
        "avg(abs(actual_value - hour_mean)) AS hour_mean_error",
        "avg(CAST(actual_value BETWEEN lower_bound AND upper_bound AS int)) AS share_in_band",
    )


def learned_cpu_baseline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Fit each server's daily CPU baseline on samples before ``cutoff`` and predict the rest, with bounds.

    Writes the baselines and a report of their error on the held-out samples to the store.
    """
    metrics = load_estate_with_stores(spark, data_dir, from_stores).server_metrics
    store = Store(spark, store_dir)
    is_training = f"observed_at < {literal(cutoff)}"
    baselines = store.snapshots("cpu_baselines").save(
        fit_baselines(metrics.where(is_training))
    )
    predictions = materialize(
        _get_cpu_samples(metrics.where(f"NOT {is_training}")).join(
            baselines, ["server_key", "hour"]
        )
    )
    store.snapshots("cpu_baseline_errors").save(
        summarize_prediction_errors(predictions)
    )
    return predictions.selectExpr(
        *SAMPLE_KEY, "actual_value", "expected_value", "lower_bound", "upper_bound"
    )
