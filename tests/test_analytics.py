"""Test the accuracy of approximate aggregates and trained models, and incident diagnosis on injected faults."""

import bisect
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from coldaisle import Estate, Store
from coldaisle.analytics.baselines import DEFAULT_CUTOFF, learned_cpu_baseline
from coldaisle.analytics.diagnosis import incident_diagnosis
from coldaisle.analytics.incidents import incident_service_impact
from coldaisle.analytics.isolation_forest import (
    FEATURES,
    HAS_ALL_FEATURES,
    isolation_forest_scores,
    train_forests,
)
from coldaisle.analytics.live_scoring import LiveScorer, live_anomaly_scoring
from coldaisle.ingest.health import approx_reporting_assets
from coldaisle.plain_sql import build_job_sql
from coldaisle.plans.samples import samples
from coldaisle.sources.topics import subscribe
from coldaisle.streaming.findings import ANOMALIES, FindingConsumer
from coldaisle.telemetry.fleet import approx_metric_percentiles
from tests.builders import (
    DataFolder,
    alert,
    at,
    device,
    event,
    metric,
    nic,
    rack,
    server,
    site,
)
from tests.support import assert_same_rows, read_table, rows_of, run_sql, collect_values


@pytest.fixture(scope="module")
def known_samples(data_dir) -> dict:
    latest_first = sorted(
        read_table(data_dir, "server_metrics"), key=lambda row: -row["msg_offset"]
    )
    return {
        (row["server_key"], row["observed_at"]): row["metrics"] for row in latest_first
    }


def test_approx_percentile_rank_error_is_within_half_a_percent(
    spark, data_dir, known_samples
):
    site_by_rack = {
        rack["rack_id"]: row["site_key"]
        for row in read_table(data_dir, "sites")
        for rack in row["racks"]
    }
    site_by_server = {
        row["server_key"]: site_by_rack.get(row["rack_id"])
        for row in read_table(data_dir, "servers")
    }
    groups = defaultdict(list)
    for (key, time), metrics in known_samples.items():
        for name in ("cpu_utilization_percent", "network_latency_ms"):
            if site_by_server.get(key) and metrics[name] is not None:
                for scope in (site_by_server[key], "All"):
                    bisect.insort(groups[scope, time.date(), name], metrics[name])

    estimates = rows_of(approx_metric_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row["site_key"], row["observed_date"], row["metric_name"]]
        assert row["value_count"] == len(values)
        for quantile, estimate in (
            (0.5, row["p50"]),
            (0.95, row["p95"]),
            (0.99, row["p99"]),
        ):
            assert estimate in values
            assert bisect.bisect_right(values, estimate) >= (quantile - 0.005) * len(
                values
            )
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.005) * len(
                values
            )


def test_distinct_asset_estimates_are_within_five_percent(spark, data_dir, folder):
    bulk_events = [
        event(
            10**9 + n,
            "logs.system",
            {},
            asset_id=f"a{n % 15_001}",
            observed_at=at(days=-(n % 9)),
        )
        for n in range(30_000)
    ]
    events = (
        read_table(data_dir, "topic_events")
        + bulk_events
        + [event(10**10, "rca.events", {}, observed_at=at(days=-99))]
    )
    offsets = defaultdict(set)
    assets = defaultdict(set)
    for row in events:
        offsets[row["topic"], row["observed_at"].date()].add(row["msg_offset"])
        assets[row["topic"], row["observed_at"].date()].update(
            {row.get("asset_id")} - {None}
        )

    estimates = rows_of(approx_reporting_assets(spark, folder.add(topic_events=events)))
    assert {
        (row["topic"], row["observed_date"]): row["deliveries"] for row in estimates
    } == {
        topic_date: len(distinct_offsets)
        for topic_date, distinct_offsets in offsets.items()
    }
    for row in estimates:
        daily_assets = [
            assets[row["topic"], row["observed_date"] - timedelta(days=days_ago)]
            for days_ago in range(7)
        ]
        for estimate, exact in (
            (row["assets_day"], len(daily_assets[0])),
            (row["assets_week"], len(set().union(*daily_assets))),
        ):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_isolation_forest_detects_degraded_samples_and_is_reproducible(
    spark, data_dir, store_dir, known_samples
):
    result_df = isolation_forest_scores(spark, data_dir, store_dir)
    scored = sorted(
        rows_of(result_df),
        key=lambda row: (-row["anomaly_score"], not row["is_anomaly"]),
    )
    complete_keys = {
        key
        for key, metrics in known_samples.items()
        if all(metrics[name] is not None for name in FEATURES)
    }
    ranked_keys = [(row["server_key"], row["observed_at"]) for row in scored]
    assert sorted(ranked_keys) == sorted(complete_keys)
    assert 0 < scored[-1]["anomaly_score"] < scored[0]["anomaly_score"] < 1
    anomaly_count = math.ceil(len(scored) / 100)
    assert [row["is_anomaly"] for row in scored] == [True] * anomaly_count + [False] * (
        len(scored) - anomaly_count
    )

    degraded_keys = {
        key
        for key in complete_keys
        if known_samples[key]["network_latency_ms"] >= 80
        and known_samples[key]["packet_loss_percent"] >= 3
    }
    assert (
        len(degraded_keys & set(ranked_keys[: len(ranked_keys) // 10]))
        >= 0.9 * len(degraded_keys)
        > 0
    )

    features_df = (
        samples(Estate(spark, data_dir).server_metrics, *FEATURES)
        .where(HAS_ALL_FEATURES)
        .repartition(5)
    )
    saved_forest_df = Store(spark, store_dir).snapshots("forest").read()
    assert sorted(
        train_forests(features_df.selectExpr("*", "0 AS version")).collect()
    ) == sorted(saved_forest_df.collect())
    assert {sum(sizes) for sizes in collect_values(saved_forest_df, "leaf_sizes")} == {
        len(complete_keys)
    }
    assert_same_rows(
        rows_of(isolation_forest_scores(spark, data_dir, store_dir, retrain=False)),
        scored,
    )


def test_identical_samples_get_same_score_and_only_one_percent_are_flagged(
    spark, folder
):
    folder.add(server_metrics=[metric(n, "s", at(seconds=-n)) for n in range(1000)])
    scored = rows_of(isolation_forest_scores(spark, folder.path))
    assert len({row["anomaly_score"] for row in scored}) == 1
    assert sum(row["is_anomaly"] for row in scored) == 10


def test_cpu_baseline_outperforms_hourly_means_on_holdout_day(
    spark, data_dir, store_dir, known_samples
):
    train_by_server, train_by_hour, holdout = defaultdict(list), defaultdict(list), {}
    for (key, time), metrics in known_samples.items():
        if (value := metrics["cpu_utilization_percent"]) is None:
            continue
        if time < DEFAULT_CUTOFF:
            train_by_server[key].append(value)
            train_by_hour[key, time.hour].append(value)
        else:
            holdout[key, time] = value
    holdout = {
        (key, time): value
        for (key, time), value in holdout.items()
        if len(train_by_server[key]) >= 96
    }
    hourly_mean_mae = statistics.fmean(
        abs(
            value
            - statistics.fmean(train_by_hour[key, time.hour] or train_by_server[key])
        )
        for (key, time), value in holdout.items()
    )

    rows = rows_of(learned_cpu_baseline(spark, data_dir, store_dir))
    assert {
        (row["server_key"], row["observed_at"]): row["actual_value"] for row in rows
    } == holdout
    assert all(
        row["lower_bound"] <= row["expected_value"] <= row["upper_bound"]
        for row in rows
    )
    model_mae = statistics.fmean(
        abs(row["actual_value"] - row["expected_value"]) for row in rows
    )
    assert model_mae <= hourly_mean_mae
    assert (
        0.9
        <= statistics.fmean(
            row["lower_bound"] <= row["actual_value"] <= row["upper_bound"]
            for row in rows
        )
        <= 0.985
    )

    report = (
        Store(spark, store_dir)
        .snapshots("cpu_baseline_errors")
        .read()
        .where("server_key = 'All'")
        .first()
    )
    assert (report.mean_absolute_error, report.hour_mean_error) == pytest.approx(
        (model_mae, hourly_mean_mae)
    )


def test_cpu_baseline_learns_daily_spike_and_ignores_readings_after_cutoff(
    spark, folder
):
    times = [DEFAULT_CUTOFF + timedelta(minutes=15 * n) for n in range(-288, 96)]
    seasonal_values = [90.0 if time.hour == 3 else 10.0 for time in times]
    readings = seasonal_values[:288] + [55.0] * 96
    folder.add(
        server_metrics=[
            metric(n, "s", times[n], cpu_utilization_percent=value)
            for n, value in enumerate(readings)
        ]
    )
    predicted = [
        value
        for _, value in collect_values(
            learned_cpu_baseline(spark, folder.path), "observed_at", "expected_value"
        )
    ]
    assert predicted == pytest.approx(seasonal_values[288:], abs=0.1)


def test_live_scoring_retrains_on_drift_and_schedule_regardless_of_batch_boundaries(
    spark, tmp_path
):
    rng = random.Random(2)
    # All features shift upward for one hour. Later samples mix both means, matching the second model's training data.
    means_by_hour = {
        0: [20] * 400,
        1: [20] * 150,
        2: [30] * 150,
        **dict.fromkeys((3, 30, 31), [20, 20, 20, 20, 30] * 30),
    }
    metric_rows = [
        metric(
            1000 * hours + n,
            f"s{n}",
            at(hours=hours),
            **{name: rng.gauss(mean, 1) for name in FEATURES},
        )
        for hours in means_by_hour
        for n, mean in enumerate(means_by_hour[hours])
    ]
    spike = metric(
        1999,
        "spiky",
        at(hours=1),
        **{**dict.fromkeys(FEATURES, 24.0), "network_latency_ms": 60.0},
    )
    messages = [
        *sorted([*metric_rows, spike], key=lambda row: row["msg_offset"]),
        spike,
    ]

    def run_in_batches(num_batches: int):
        folder = DataFolder(tmp_path / f"data-{num_batches}")
        store_dir = str(tmp_path / f"store-{num_batches}")
        for batch in itertools.batched(
            messages, math.ceil(len(messages) / num_batches)
        ):
            findings_df = live_anomaly_scoring(
                spark, folder.add(server_metrics=batch), store_dir
            )
        return findings_df, LiveScorer(Store(spark, store_dir))

    with ThreadPoolExecutor() as pool:
        runs = list(pool.map(run_in_batches, (1, 3, 9)))
    for findings_df, scorer in runs:
        expected_models = [
            (1, "first_model", 400),
            (2, "drift", 701),
            (3, "schedule", 1001),
        ]
        assert (
            collect_values(scorer.cards.read(), "version", "reason", "samples")
            == expected_models
        )
        assert_same_rows(rows_of(findings_df), rows_of(runs[0][0]))
    assert collect_values(
        findings_df.where("server_key = 'spiky'"), "metric_name", "severity"
    ) == [("network_latency_ms", "critical")]
    # The drifted hour is scored by the previous model, so retraining on that hour cannot mask its anomalies.
    finding_counts = Counter(collect_values(findings_df, "observed_at", "model_name"))
    assert (
        finding_counts.pop((at(hours=2), "isolation-forest-v1")) == 150
        and finding_counts.total() < 15
    )

    store = Store(spark, tmp_path / "findings")
    FindingConsumer(store, [ANOMALIES]).run(
        "follower", subscribe(spark, scorer.topics.folder.uri, [ANOMALIES.topic])
    )
    assert collect_values(ANOMALIES.stored(store), "event_id") == collect_values(
        findings_df, "message_id"
    )


def test_small_live_model_flags_outliers_and_is_retrained_with_enough_samples(
    spark, folder, store_dir
):
    rng = random.Random(3)
    normal_rows = [
        metric(
            1000 * hours + n,
            f"s{n}",
            at(hours=hours),
            **{name: rng.gauss(20, 1) for name in FEATURES},
        )
        for hours, count in enumerate((40, 39, 20, 20, 20))
        for n in range(count)
    ]
    spike = metric(1999, "spiky", at(hours=1), **dict.fromkeys(FEATURES, 35.0))
    findings_df = live_anomaly_scoring(
        spark, folder.add(server_metrics=[*normal_rows, spike]), store_dir
    )
    assert collect_values(findings_df.where("server_key = 'spiky'"), "model_name") == [
        "isolation-forest-v1"
    ]
    assert findings_df.count() < 10
    model_cards_df = LiveScorer(Store(spark, store_dir)).cards.read()
    assert collect_values(model_cards_df, "version", "reason", "samples") == [
        (1, "first_model", 40),
        (2, "enough_samples", 100),
    ]


def test_diagnosis_identifies_injected_root_cause(spark, folder):
    names = ["leak", "lossy", "cut", "noisy", "quiet", "core"]
    nics_by_server = {"cut": [nic("eth0", "dead-switch")]}
    folder.add(
        sites=[site(name, racks=[rack(name)]) for name in names],
        servers=[
            server(name, rack_id=name, nics=nics_by_server.get(name, []))
            for name in names
        ],
        network_devices=[
            device("dead-switch", status="failed"),
            device("core-edge-fw-01", status="failed"),
        ],
        alerts=[alert("server", name) for name in names],
        server_metrics=[
            metric(1, "leak", at(minutes=-20), memory_utilization_percent=97.0),
            metric(
                2,
                "lossy",
                at(minutes=-5),
                packet_loss_percent=6.0,
                cpu_utilization_percent=99.0,
            ),
            metric(3, "quiet", at(hours=-5), memory_utilization_percent=97.0),
        ],
        topic_events=[
            event(
                1,
                "logs.system",
                {"severity": "error", "message": "worker died"},
                asset_id="noisy",
            )
        ],
    )
    findings = {
        row["site_key"]: row for row in rows_of(incident_diagnosis(spark, folder.path))
    }
    assert {name: finding["probable_cause"] for name, finding in findings.items()} == {
        "leak": "Memory exhaustion",
        "lossy": "Packet loss",
        "cut": "Loss of server connectivity",
        "noisy": "Software errors",
        "quiet": "Undetermined",
        "core": "Core network device failure",
    }
    assert "Peak memory_utilization_percent: 97.0" in findings["leak"]["evidence"]
    assert any("worker died" in line for line in findings["noisy"]["evidence"])
    assert all(finding["recommendation"] for finding in findings.values())


def test_diagnosis_includes_servers_in_racks_and_sites_and_ignores_post_alert_data(
    spark, folder
):
    names = ["hot", "noisy", "later"]
    folder.add(
        sites=[site(name, racks=[rack(name)]) for name in names],
        servers=[server(name, rack_id=name) for name in names],
        alerts=[alert("rack", "hot"), alert("site", "noisy"), alert("server", "later")],
        server_metrics=[
            metric(1, "hot", at(minutes=-5), temperature_celsius=80.0),
            metric(2, "hot", at(minutes=-5), packet_loss_percent=9.0),
            metric(3, "later", at(minutes=5), temperature_celsius=80.0),
        ],
        topic_events=[event(1, "logs.system", {"severity": "error"}, asset_id="noisy")],
    )
    assert collect_values(
        incident_diagnosis(spark, folder.path),
        "site_key",
        "probable_cause",
        "confidence",
    ) == [
        ("hot", "Overheating", 0.9),
        ("later", "Undetermined", 0.1),
        ("noisy", "Software errors", 0.6),
    ]


def test_every_incident_gets_one_diagnosis(spark, data_dir):
    incidents = run_sql(build_job_sql(incident_service_impact), data_dir)
    diagnoses_df = incident_diagnosis(spark, data_dir).selectExpr(
        "* EXCEPT (confidence)", "root_confidence AS confidence"
    )
    assert_same_rows(rows_of(diagnoses_df.select(*incidents[0])), incidents)
