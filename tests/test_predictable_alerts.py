"""Tests for separating predictable follow-up alerts from novel ones, using synthetic incidents with a known cause."""

from coldaisle import Store
from coldaisle.analytics.alert_patterns import predictable_alerts
from coldaisle.plain_sql import build_job_sql
from tests.builders import alert, at, site
from tests.support import assert_same_rows, rows_of, run_sql, collect_values


def incident(days: int, *metrics: str, **fields) -> list[dict]:
    return [
        alert("site", "s", at(days=days, minutes=n), metric_name=name, **fields)
        for n, name in enumerate(metrics)
    ]


def test_rules_are_learned_from_earlier_incidents_and_evaluated_on_later_ones(
    spark, folder, store_dir
):
    training = [
        *(incident(days, "fan", "heat") for days in (-20, -19, -18)),
        incident(-17, "fan"),
    ]
    # The heat -> power pattern is frequent only in the held-out incidents, so it is never learned.
    held_out = [
        incident(-5, "fan", "heat", "heat", "power"),
        incident(-4, "heat", "power", "fan"),
        incident(-3, "fan", "heat", "power", severity="critical"),
    ]
    folder.add(
        sites=[site("s")],
        alerts=[row for alerts in training + held_out for row in alerts],
    )
    classified_df = predictable_alerts(spark, folder.path, store_dir)

    assert classified_df.count() == 17
    predicted_df = classified_df.where(
        "is_held_out AND (follows IS NOT NULL OR NOT needs_attention)"
    )
    assert collect_values(
        predicted_df, "opened_at", "kind", "follows", "confidence", "needs_attention"
    ) == [
        (at(days=-5, minutes=1), "site:heat", ["site:fan"], 0.75, False),
        (at(days=-3, minutes=1), "site:heat", ["site:fan"], 0.75, True),
    ]
    rules_df = Store(spark, store_dir).snapshots("alert_rules").read()
    assert collect_values(
        rules_df, "pattern", "incidents", "held_out_trials", "held_out_confidence"
    ) == [(["site:fan", "site:heat"], 3, 3, 2 / 3)]


def test_every_alert_needs_attention_without_training_history(spark, folder):
    folder.add(
        sites=[site("s")],
        alerts=[row for days in (-3, -2, -1) for row in incident(days, "fan", "heat")],
    )
    assert (
        collect_values(predictable_alerts(spark, folder.path), "needs_attention")
        == [True] * 6
    )


def test_highest_confidence_rule_matches_sql_at_low_threshold(spark, data_dir):
    low_threshold_sql = build_job_sql(predictable_alerts).replace(
        "2 * incidents >=", "16 * incidents >="
    )
    classified_rows = rows_of(
        predictable_alerts(spark, data_dir, min_confidence=1 / 16)
    )
    assert any(row["follows"] for row in classified_rows)
    assert_same_rows(classified_rows, run_sql(low_threshold_sql, data_dir))
