"""Sequential pattern mining on alerts, used to separate predictable follow-up alerts from unexpected ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics.incidents import ENTITY_KEY, INCIDENT_KEY, INCIDENT_GAP
from coldaisle.functions.text import literal
from coldaisle.functions.times import time_bucket
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.patterns import (
    FrequentPatterns,
    frequent_sequences,
    mine_sequences,
)
from coldaisle.operators.relational import aggregate, join_aggregate
from coldaisle.operators.sequences import with_session_start
from coldaisle.plans.placement import get_entity_ancestors
from coldaisle.plans.scope import DEFAULT_AS_OF
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate

DEFAULT_TRAINING_CUTOFF = DEFAULT_AS_OF - timedelta(days=7)

_OCCURRENCE_KEY = [*INCIDENT_KEY, "opened_at", "kind"]


def _get_incident_alert_kinds(estate: Estate, *extra_columns: str) -> DataFrame:
    site_alerts = estate.alerts.join(
        get_entity_ancestors(estate), ENTITY_KEY
    ).selectExpr(
        "site_key",
        "opened_at",
        f"{time_bucket('opened_at', INCIDENT_GAP)} AS bucket",
        "concat(entity_type, ':', coalesce(metric_name, '')) AS kind",
        *extra_columns,
    )
    return with_session_start(
        materialize(site_alerts), "site_key", "opened_at", "opened_at", INCIDENT_GAP
    )


def _min_support_count(
    total_incidents: int, min_incidents: int, min_support: float
) -> int:
    return max(
        1, min_incidents, math.ceil(Fraction(str(min_support)) * total_incidents)
    )


def _build_sequence_rules(
    patterns: FrequentPatterns, is_held_out: str, min_confidence: float
) -> DataFrame:
    """Build ``follows`` -> ``kind`` rules that meet ``min_confidence`` and evaluate them on held-out incidents."""
    rules = patterns.counts.selectExpr(
        "pattern",
        "slice(pattern, 1, size(pattern) - 1) AS follows",
        "element_at(pattern, -1) AS kind",
        "sequences AS incidents",
        "sequences / prefix_sequences AS confidence",
    ).where(f"confidence >= {literal(min_confidence)}")
    held_out_counts = materialize(
        aggregate(
            patterns.matches.where(is_held_out), ["pattern"], "count(*) AS fulfilled"
        )
    )
    prefix_counts = held_out_counts.selectExpr(
        "pattern AS follows", "fulfilled AS tried"
    )
    return (
        rules.join(held_out_counts, "pattern", "left")
        .join(prefix_counts, "follows", "left")
        .selectExpr(
            *rules.columns,
            "coalesce(tried, 0) AS held_out_trials",
            "coalesce(fulfilled, 0) / tried AS held_out_confidence",
        )
    )


def alert_sequence_patterns(
    spark: SparkSession,
    data_dir: str,
    min_incidents: int = 3,
    min_support: float = 0.01,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Find sequences of two or more alert kinds that recur across incidents, with their support and confidence.

    A kind is an entity type and a metric, such as ``server:cpu``. ``support`` is the fraction of all incidents that
    contain the pattern. ``confidence`` is that fraction among incidents containing its prefix (all but the last kind).
    """
    alerts = _get_incident_alert_kinds(
        load_estate_with_stores(spark, data_dir, from_stores)
    )
    total_incidents = alerts.select(*INCIDENT_KEY).distinct().count()
    min_count = _min_support_count(total_incidents, min_incidents, min_support)
    return (
        frequent_sequences(alerts, INCIDENT_KEY, "opened_at", "kind", min_count)
        .where("size(pattern) > 1")
        .selectExpr(
            "pattern",
            "size(pattern) AS pattern_length",
            "sequences AS incidents",
            f"try_divide(sequences, {total_incidents}) AS support",
            "sequences / prefix_sequences AS confidence",
        )
    )


def predictable_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    learned_before: datetime = DEFAULT_TRAINING_CUTOFF,
    min_confidence: float = 0.5,
    min_incidents: int = 3,
    min_support: float = 0.01,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Classify each alert as unexpected or as predicted by earlier alerts in the same incident.

    Rules are mined from incidents that started before ``learned_before``. An alert is predicted if it is the first in
    its incident to complete a rule. ``follows`` and ``confidence`` come from the highest-confidence such rule, with
    ties going to the shortest. ``needs_attention`` is true for all unpredicted alerts and all critical alerts.

    Writes the rules to the ``alert_rules`` snapshot, including their confidence on the later, held-out incidents.
    """
    alerts = materialize(
        _get_incident_alert_kinds(
            load_estate_with_stores(spark, data_dir, from_stores),
            "alert_key",
            "severity",
        )
    )
    is_held_out = f"started_at >= {literal(learned_before)}"
    training_count = (
        alerts.where(f"NOT {is_held_out}").select(*INCIDENT_KEY).distinct().count()
    )
    min_count = _min_support_count(training_count, min_incidents, min_support)
    patterns = mine_sequences(
        alerts,
        INCIDENT_KEY,
        "opened_at",
        "kind",
        min_count,
        learned_from=f"NOT {is_held_out}",
    )
    rules = (
        Store(spark, store_dir)
        .snapshots("alert_rules")
        .save(_build_sequence_rules(patterns, is_held_out, min_confidence))
    )
    rule_matches = patterns.matches.join(rules, "pattern").selectExpr(
        *INCIDENT_KEY, "ends_at AS opened_at", "kind", "follows", "confidence"
    )
    best_matches = first_per_key(
        rule_matches, _OCCURRENCE_KEY, "-confidence", "size(follows)", "follows"
    )
    return join_aggregate(alerts, best_matches, _OCCURRENCE_KEY).selectExpr(
        "alert_key",
        *_OCCURRENCE_KEY,
        f"{is_held_out} AS is_held_out",
        "follows",
        "confidence",
        "follows IS NULL OR severity = 'critical' AS needs_attention",
    )
