"""Time series and latest readings for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.times import utc_date
from coldaisle.operators.dedupe import last_per_key
from coldaisle.operators.relational import TOTAL_KEY, aggregate, union_by_name
from coldaisle.plans.placement import placed_vms, get_racked_servers
from coldaisle.plans.samples import (
    unpivot_measures,
    newest_per_server,
    readings,
    samples,
    get_metric_series,
)
from coldaisle.plans.scope import (
    UNRESTRICTED_SCOPE,
    LAST_FOUR_DAYS,
    LAST_SIX_HOURS,
    Scope,
    TimeRange,
    filter_by_period,
)
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.sources.estate import Estate
from coldaisle.streaming.vm_metrics import extract_vm_samples

SUMMED_MEASURES = ("power_consumption_watts", "error_rate_per_minute")
AVERAGED_MEASURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_read_iops",
    "disk_write_iops",
    "disk_latency_ms",
    "network_latency_ms",
    "bandwidth_utilization_percent",
    "packet_loss_percent",
    "temperature_celsius",
    "humidity_percent",
    "airflow_cfm",
    "pue",
    "uptime_percent",
)
HEADLINE_MEASURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "pue",
    "uptime_percent",
)
CHARTED_MEASURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_utilization_percent",
    "network_latency_ms",
    "packet_loss_percent",
)
BASELINED_MEASURES = ("cpu_utilization_percent", "network_latency_ms")

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_SCOPE_KEYS = ("site_key", "rack_key", "server_key")


def _avg_exprs(*measures: str) -> list[str]:
    return [f"avg({name}) AS {name}" for name in measures]


def _get_fleet_servers(estate: Estate, scope: Scope) -> DataFrame:
    return scope.narrow(get_racked_servers(estate), *_SCOPE_KEYS).selectExpr(
        "server_key", "site_key"
    )


def _get_scoped_metrics(
    estate: Estate, scope: Scope, period: TimeRange | None
) -> DataFrame:
    """Filter server metrics by scope and time range.

    Server and timestamp form the sample key, so both filters can be pushed down to the scan before deduplication.
    """
    return filter_by_period(scope.narrow(estate.server_metrics, "server_key"), period)


def _get_fleet_metrics(
    estate: Estate, scope: Scope, period: TimeRange | None
) -> DataFrame:
    """Return the messages of racked servers, hash-partitioned by server unless the scope restricts the fleet.

    Deduplication then runs on one shuffle partition at a time, rather than on all rows that a task decodes from its
    files. It reuses the join's shuffle, and Spark can still split a skewed server's partition.
    """
    servers_df = _get_fleet_servers(estate, scope)
    if not any(map(scope.chosen, _SCOPE_KEYS)):
        servers_df = servers_df.hint("shuffle_hash")
    return _get_scoped_metrics(estate, scope, period).join(
        servers_df, "server_key", "left_semi"
    )


def fleet_metric_series(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all sixteen dashboard measures across racked servers into a time series, in a single pass."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    return aggregate(
        samples(
            _get_fleet_metrics(estate, scope, period),
            "storage_free_bytes",
            *SUMMED_MEASURES,
            *AVERAGED_MEASURES,
        ),
        ["observed_at"],
        "count(*) AS servers",
        "sum(CAST(storage_free_bytes AS decimal(28,0))) AS storage_free_bytes",
        *(f"sum({name}) AS {name}" for name in SUMMED_MEASURES),
        *_avg_exprs(*AVERAGED_MEASURES),
    )


def fleet_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return mean CPU, memory, PUE and uptime at the single latest timestamp, per site and overall.

    Any sample at that timestamp is also its server's latest, so only one row per server is needed.
    """
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    latest_per_server_df = newest_per_server(
        readings(_get_scoped_metrics(estate, scope, None), *HEADLINE_MEASURES)
    )
    site_samples_df = latest_per_server_df.join(
        _get_fleet_servers(estate, scope), "server_key"
    ).selectExpr("*", "explode(array(site_key, NULL)) AS site")
    averages_df = aggregate(
        site_samples_df,
        ["site", "observed_at"],
        "count(*) AS servers",
        *_avg_exprs(*HEADLINE_MEASURES),
    )
    latest_per_site_df = last_per_key(averages_df, ["site"], "observed_at")
    return latest_per_site_df.selectExpr(
        f"coalesce(site, '{TOTAL_KEY}') AS site_key", "* EXCEPT (site)"
    )


def server_metric_series(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange = LAST_FOUR_DAYS,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return a long-format time series per racked server and measure: CPU, memory, disk, latency and packet loss."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    site_samples_df = samples(
        _get_scoped_metrics(estate, scope, period), *CHARTED_MEASURES
    ).join(_get_fleet_servers(estate, scope), "server_key")
    return unpivot_measures(
        site_samples_df, CHARTED_MEASURES, "site_key", "server_key", "observed_at"
    )


def server_series_summary(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_FOUR_DAYS,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return the min, max, mean and latest value per server and measure in a time range, for chart legends."""
    return aggregate(
        get_metric_series(
            period.narrow(
                load_estate_with_stores(spark, data_dir, from_stores).server_metrics
            ),
            CHARTED_MEASURES,
        ),
        ["server_key", "metric_name"],
        "count(*) AS points",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "max_by(value, observed_at) AS latest_value",
        "max(observed_at) AS latest_at",
    )


def approx_metric_percentiles(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Estimate daily baseline percentiles of CPU utilization and network latency, per site and overall."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    site_samples_df = samples(
        _get_scoped_metrics(estate, scope, period), *BASELINED_MEASURES
    ).join(_get_fleet_servers(estate, scope), "server_key")
    dated_df = site_samples_df.selectExpr(
        "*", f"{utc_date('observed_at')} AS observed_date"
    )
    percentile_args = f"array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}"
    percentile_structs = ", ".join(
        f"struct('{name}' AS metric_name, count({name}) AS value_count, percentile_approx({name}, {percentile_args}) AS at)"
        for name in BASELINED_MEASURES
    )
    # Aggregate the few overall groups separately from the many per-site ones, so they can stay in hash aggregation.
    aggregated_dfs = (
        aggregate(
            dated_df,
            [site_expr, "observed_date"],
            f"array({percentile_structs}) AS measures",
        )
        for site_expr in ("site_key", f"'{TOTAL_KEY}' AS site_key")
    )
    return (
        union_by_name(*aggregated_dfs)
        .selectExpr("site_key", "observed_date", "inline(measures)")
        .where("value_count > 0")
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p95", "at[2] AS p99")
    )


def latest_vm_metrics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = UNRESTRICTED_SCOPE,
    period: TimeRange = LAST_SIX_HOURS,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid sample for each VM in a time range, with its host and site."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    vm_samples_df = extract_vm_samples(
        period.narrow(estate.topic_events), estate.virtual_machines
    )
    vms_df = scope.narrow(placed_vms(estate), *_SCOPE_KEYS, "vm_key")
    return (
        last_per_key(vm_samples_df, ["vm_key"], "observed_at", "msg_offset")
        .join(vms_df, "vm_key")
        .selectExpr(
            "vm_key",
            "server_key",
            "site_key",
            "observed_at",
            *(
                f"{resource}_utilization_percent"
                for resource in ("cpu", "memory", "storage")
            ),
            "uptime_percent",
            "source",
        )
    )
