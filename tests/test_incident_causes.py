"""Test non-alerting root causes and recurring alert sequences with synthetic cases and brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from coldaisle.analytics.alert_patterns import alert_sequence_patterns
from coldaisle.analytics.computed_findings import computed_findings_report
from coldaisle.analytics.silent_causes import silent_root_causes
from coldaisle.operators.graph import personalized_pagerank
from coldaisle.operators.patterns import frequent_sequences
from tests.builders import alert, at, device, nic, rack, server, site, vm
from tests.support import rows_of, collect_values


def test_non_alerting_switch_and_host_rank_above_alerting_dependents(spark, folder):
    nics = [nic("eth0", "edge"), nic("eth1", "edge")]
    servers = [server(key, rack_id="r1", nics=nics) for key in "abc"]
    servers.append(server("host", rack_id="r1", hypervisor_key="h"))
    alerts = [
        *(alert("server", key) for key in "abc"),
        *(alert("vm", key, at(days=-1)) for key in "uv"),
    ]
    folder.add(
        sites=[site("hq", racks=[rack("r1")])],
        servers=servers,
        virtual_machines=[vm(key, hypervisor_key="h") for key in "uvw"],
        network_devices=[device("edge")],
        alerts=[*alerts, alert("rack", "r1"), alert("site", "hq", at(days=-2))],
    )
    causes = silent_root_causes(spark, folder.path)
    assert collect_values(
        causes,
        "started_at",
        "cause_rank",
        "asset_type",
        "asset_key",
        "alerting",
        "score",
    ) == [
        (at(days=-1), 1, "server", "host", False, pytest.approx(0.85 / 1.85)),
        *(
            (at(days=-1), rank, "vm", key, True, pytest.approx(1 / 2 / 1.85))
            for rank, key in enumerate("uv", 2)
        ),
        (at(), 1, "network_device", "edge", False, pytest.approx(0.85 / 1.85)),
        *(
            (at(), rank, "server", key, True, pytest.approx(1 / 3 / 1.85))
            for rank, key in enumerate("abc", 2)
        ),
    ]


def test_pagerank_on_cyclic_graph_matches_stationary_distribution(spark):
    edges = [
        (0, 1, 1.0),
        (1, 0, 1.0),
        (1, 2, 3.0),
        (2, 2, 1.0),
        (2, 3, 1.0),
        (4, 0, 1.0),
    ]
    seed_sets = {"one": [0], "two": [2, 5, 5]}
    damping = 0.25
    scores = personalized_pagerank(
        spark.createDataFrame(edges, "source int, target int, weight double"),
        spark.createDataFrame(
            [(name, seed) for name, seeds in seed_sets.items() for seed in seeds],
            "name string, vertex int",
        ),
        ["name"],
        damping,
        tolerance=1e-4,
    )
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    transitions = damping * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    for name, seeds in seed_sets.items():
        restarts = np.outer(
            1 - transitions.sum(axis=1), np.isin(range(6), seeds) / len(set(seeds))
        )
        stationary = np.linalg.matrix_power(transitions + restarts, 500)[seeds[0]]
        actual = dict(
            collect_values(scores.where(scores.name == name), "vertex", "score")
        )
        assert actual == pytest.approx(
            {vertex: prob for vertex, prob in enumerate(stationary) if prob}, abs=1e-4
        )


def test_frequent_sequences_match_brute_force(scattered):
    rng = random.Random(7)
    sequences = [
        sorted((rng.randrange(7), rng.choice("aabc")) for _ in range(rng.randrange(10)))
        for _ in range(60)
    ]
    counts = Counter()
    for events in sequences:
        subseqs = (
            subseq
            for size in range(1, len(events) + 1)
            for subseq in itertools.combinations(events, size)
        )
        counts.update(
            {
                tuple(item for _, item in subseq)
                for subseq in subseqs
                if len(dict(subseq)) == len(subseq)
            }
        )
    rows = [
        (key, at(seconds=second), item)
        for key, events in enumerate(sequences)
        for second, item in events
    ]
    events = scattered.createDataFrame(rows, "key int, at timestamp, item string")
    actual = rows_of(frequent_sequences(events, ["key"], "at", "item", min_count=4))
    assert sorted(
        (tuple(row["pattern"]), row["sequences"], row["prefix_sequences"])
        for row in actual
    ) == sorted(
        (pattern, count, counts.get(pattern[:-1]))
        for pattern, count in counts.items()
        if count >= 4
    )
    assert max(len(row["pattern"]) for row in actual) >= 4


def test_recurring_sequence_reports_support_and_confidence(spark, folder):
    def make_incident(day: int, *steps: tuple[int, str | None]) -> list[dict]:
        return [
            alert("site", "hq", at(days=-day, minutes=minute), metric_name=name)
            for minute, name in steps
        ]

    assert alert_sequence_patterns(spark, folder.add(sites=[site("hq")])).isEmpty()
    recurring = [
        row
        for day in range(3)
        for row in make_incident(day, (0, "heat"), (1, f"noise {day}"), (2, None))
    ]
    folder.add(
        alerts=[
            *recurring,
            *make_incident(3, (0, "heat"), (0, None)),
            *make_incident(4, (0, None)),
        ]
    )
    patterns = alert_sequence_patterns(spark, folder.path)
    assert collect_values(patterns, *patterns.columns) == [
        (["site:heat", "site:"], 2, 3, 3 / 5, 3 / 4)
    ]


def test_late_alert_merges_incidents_and_removes_superseded_findings(
    spark, folder, store_dir
):
    def run_with_alerts(*minutes: int) -> list[tuple]:
        folder.add(
            alerts=[alert("site", "hq", at(minutes=minute)) for minute in minutes]
        )
        findings = computed_findings_report(spark, folder.path, store_dir)
        return collect_values(findings, "finding_type", "found_at", "event_count")

    folder.add(sites=[site("hq")])
    assert len(run_with_alerts(-30, 0)) == 4
    assert run_with_alerts(-15) == [
        ("incident", at(minutes=-30), 3),
        ("root_cause", at(minutes=-30), None),
    ]
