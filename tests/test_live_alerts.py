"""Tests for streaming incidents and silence alerts, using worked examples and a sequential reference implementation."""

import json
import random
from datetime import timedelta

from coldaisle import Store
from coldaisle.analytics.incident_lifecycle import incident_lifecycle_stream
from coldaisle.sources.topics import subscribe
from coldaisle.streaming.findings import INCIDENTS, FindingConsumer
from coldaisle.streaming.silence import server_silence_alerts
from tests.builders import at, event, message_id, metric
from tests.support import assert_same_rows, rows_of, collect_values


def make_alert_event(
    offset: int, minute: float, site_id: str = "hq", **overrides
) -> dict:
    base_fields = {"site_id": site_id, "observed_at": at(minutes=minute)}
    return event(
        offset,
        "alerts.events",
        {},
        event_type="alert.opened",
        **base_fields | overrides,
    )


def correlate_incidents_brute_force(signals: list[dict]) -> list[dict]:
    incidents, merged_into, site_by_id = {}, {}, {}
    for signal in signals:
        if signal["message_id"] in site_by_id:
            continue
        site_by_id[signal["message_id"]] = signal["site_id"]
        matching_ids = [
            incident_id
            for incident_id, members in incidents.items()
            if site_by_id[incident_id] == signal["site_id"]
            and any(
                abs(member["observed_at"] - signal["observed_at"])
                <= timedelta(minutes=15)
                for member in members
            )
        ]
        target_id, *merged_ids = matching_ids or [signal["message_id"]]
        incidents.setdefault(target_id, []).extend(
            [signal, *(member for key in merged_ids for member in incidents.pop(key))]
        )
        merged_into = {
            key: target_id if parent_id in merged_ids else parent_id
            for key, parent_id in merged_into.items()
        }
        merged_into |= dict.fromkeys(merged_ids, target_id)

    def build_row(incident_id: str, members: list[dict]) -> dict:
        times = [member["observed_at"] for member in members]
        assets = {member["asset_id"] for member in members} - {None}
        return {
            "incident_id": incident_id,
            "site_id": site_by_id[incident_id],
            "state": "current" if members else "merged",
            "merged_into": merged_into.get(incident_id),
            "started_at": min(times, default=None),
            "last_signal_at": max(times, default=None),
            "signal_count": len(members) or None,
            "asset_count": len(assets) if members else None,
        }

    return [
        build_row(incident_id, incidents.get(incident_id, []))
        for incident_id in (*incidents, *merged_into)
    ]


def test_incidents_match_brute_force_on_out_of_order_signals(
    scattered, folder, store_dir
):
    rng = random.Random(3)
    signals = [
        make_alert_event(
            offset,
            -5 * rng.randrange(300),
            rng.choice("ab"),
            message_id=message_id(rng.randrange(1500)),
            asset_id=rng.choice([None, *"stuvwxyz"]),
        )
        for offset in range(400)
    ]
    for end in (60, 160, 400):
        incidents_df = incident_lifecycle_stream(
            scattered, folder.add(topic_events=signals[:end]), store_dir
        )
        assert_same_rows(
            rows_of(incidents_df), correlate_incidents_brute_force(signals[:end])
        )


def test_late_signal_merges_two_incidents_and_retracts_newer_one(
    spark, folder, store_dir, tmp_path
):
    def run_stream(*events: dict) -> list[tuple]:
        published = []
        folder.add(topic_events=events)
        incident_lifecycle_stream(
            spark,
            folder.path,
            store_dir,
            sink=lambda df, _: published.extend(rows_of(df)),
        )
        assert {(record["topic"], record["key"]) for record in published} == {
            ("ai.findings", "hq")
        }
        payloads = (json.loads(record["value"])["payload"] for record in published)
        fields = ("incident_key", "change", "merged_into", "correlated_event_count")
        return sorted(tuple(map(payload.get, fields)) for payload in payloads)

    first_id = message_id(1)
    second_id = message_id(2)
    midpoint = {"site_id": "hq", "observed_at": at(minutes=-15)}
    ignored_events = [
        event(3, "logs.system", {"severity": "warning"}, **midpoint),
        event(4, "network.metrics", {"oper_status": "DOWN"}, **midpoint),
        make_alert_event(5, -15, site_id=None),
    ]
    port_failure = event(
        2,
        "network.metrics",
        {"oper_status": "down"},
        site_id="hq",
        observed_at=at(minutes=-30),
    )
    assert run_stream(make_alert_event(1, 0), port_failure, *ignored_events) == [
        (first_id, "opened", None, 1),
        (second_id, "opened", None, 1),
    ]
    late_events = [
        make_alert_event(6, -15, message_id=message_id(3)),
        event(7, "logs.security", {"severity": "Error"}, **midpoint),
    ]
    assert run_stream(*late_events) == [
        (first_id, "changed", None, 3),
        (second_id, "retracted", first_id, 0),
    ]

    consumer_store = Store(spark, tmp_path / "follower")
    FindingConsumer(consumer_store, [INCIDENTS]).run(
        "follower", subscribe(spark, f"{store_dir}/topics", [INCIDENTS.topic])
    )
    assert collect_values(
        INCIDENTS.stored(consumer_store), "incident_key", "status"
    ) == [(first_id, "open"), (second_id, "merged")]


def test_silence_alert_opens_as_event_time_advances_and_late_rows_split_and_retract_it(
    spark, folder, store_dir
):
    def run_stream(**minutes_by_server: list[float]) -> list[tuple]:
        rows = [
            metric(0, key, at(minutes=minute))
            for key, minutes in minutes_by_server.items()
            for minute in minutes
        ]
        alerts_df = server_silence_alerts(
            spark, folder.add(server_metrics=rows), store_dir
        )
        return collect_values(
            alerts_df,
            "server_key",
            "opened_at",
            "resolved_at",
            "status",
            "silent_seconds",
        )

    assert run_stream(steady=[0, 20], occasional=[-30, 40]) == []
    assert run_stream(other=[40.51]) == [("steady", at(minutes=40), None, "open", 1230)]
    assert run_stream(steady=[90]) == [
        ("steady", at(minutes=40), at(minutes=90), "resolved", 4200)
    ]
    assert run_stream(steady=[20, 50, 55]) == [
        ("steady", at(minutes=40), at(minutes=50), "resolved", 1800),
        ("steady", at(minutes=75), at(minutes=90), "resolved", 2100),
    ]
    assert run_stream(steady=[35, 70], occasional=[30]) == [
        ("occasional", at(minutes=60), None, "open", 3000)
    ]
