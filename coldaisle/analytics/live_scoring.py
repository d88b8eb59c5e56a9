"""Anomaly scoring of streaming telemetry, with automatic model retraining.

The first sample delivered for each event-time period triggers a *review*, which may retrain the model. A model is
trained only on samples delivered before its review, and scores only those delivered from then on. This prevents data
leakage from scoring into training and makes the results independent of micro-batch boundaries.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from coldaisle.analytics.isolation_forest import (
    ANOMALY_SHARE,
    FEATURES,
    HAS_ALL_FEATURES,
    ForestConfig,
    train_forests,
    with_anomaly_scores,
)
from coldaisle.functions.text import composite_key, literal, stable_uuid
from coldaisle.functions.times import time_bucket
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.operators.sequences import with_running_max
from coldaisle.plans.samples import SAMPLE_KEY, readings
from coldaisle.session import materialize
from coldaisle.sinks.tables import AppendOnlyTable, Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import RecordSink, encode, with_broker_streams
from coldaisle.streaming.findings import ANOMALIES
from coldaisle.streaming.partitions import with_global_offsets
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

SOURCE_SYSTEM = "live-anomaly-scoring"

_CRITICAL_SHARE = ANOMALY_SHARE / 10
# Minimum sample count for the top 1% to contain at least one sample.
_MIN_THRESHOLD_SAMPLES = round(1 / ANOMALY_SHARE)
_MAX_MODELS_PER_PASS = 64
# A profile holds the row count and each feature's sum and sum of squares. Profiles merge by element-wise addition.
_PROFILE_EXPR = f"array(count(*), {', '.join(f'sum(pow({name}, {power}))' for power in (1, 2) for name in FEATURES)})"
_RETRAINING_SCHEMA = pa.schema(
    {
        "version": pa.int32(),
        "reason": pa.string(),
        "review": pa.int64(),
        "period": pa.int64(),
    }
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Controls when a review retrains the model and which data it trains on.

    The model is retrained when event time has moved by ``every``, or when the samples since the last training have
    *drifted*: some feature's mean differs from its training mean by more than ``drift_deviations`` training standard
    deviations, plus a margin for sampling error. The training window covers the previous ``memory`` model versions.
    A model trained on too few samples for a percentile threshold is replaced at the first review that has enough.
    """

    review_every: timedelta = timedelta(hours=1)
    every: timedelta = timedelta(days=1)
    drift_deviations: float = 1.0
    memory: int = 7
    forest: ForestConfig = ForestConfig(trees=50)

    def has_drifted(
        self, training_profile: np.ndarray, recent_profile: np.ndarray
    ) -> bool:
        (means, mean_squares), (recent_means, _) = (
            profile[1:].reshape(2, -1) / profile[0]
            for profile in (training_profile, recent_profile)
        )
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0)) + 1e-6
        return bool(
            (
                np.abs(recent_means - means)
                > stddevs * (self.drift_deviations + 3 / np.sqrt(recent_profile[0]))
            ).any()
        )

    def retrainings(
        self, segments: Iterable[Row], current_model: Row | None
    ) -> Iterator[dict]:
        """Yield the retrainings due, given the segments between reviews with their ``profile`` and most common ``period``.

        Segments that started in an earlier batch already have a ``version``. Every other one starts with a new review.
        """
        version, trained_period = (
            (current_model.version, current_model.period)
            if current_model
            else (0, None)
        )
        profiles, period = defaultdict(int), None
        for segment in segments:
            if segment.version is None and period is not None:
                training_profile = sum(
                    profiles[prior_version]
                    for prior_version in range(version - self.memory, version)
                )
                available_profile = sum(
                    profiles[prior_version + 1]
                    for prior_version in range(version - self.memory, version)
                )
                if reason := self._reason(
                    trained_period,
                    period,
                    training_profile,
                    profiles[version],
                    available_profile,
                ):
                    version, trained_period = version + 1, period
                    yield {
                        "version": version,
                        "reason": reason,
                        "review": segment.review,
                        "period": period,
                    }
            profiles[
                version if segment.version is None else segment.version
            ] += np.array(segment.profile)
            period = segment.period

    def _reason(
        self,
        trained_period: int | None,
        period: int,
        training_profile: np.ndarray,
        recent_profile: np.ndarray,
        available_profile: np.ndarray,
    ) -> str | None:
        if trained_period is None:
            return "first_model"
        if self.has_drifted(training_profile, recent_profile):
            return "drift"
        if training_profile[0] < _MIN_THRESHOLD_SAMPLES <= available_profile[0]:
            return "enough_samples"
        # Use the absolute difference so that far-future timestamps from a skewed clock cannot stall the schedule.
        return (
            "schedule"
            if abs(period - trained_period) >= self.every / self.review_every
            else None
        )


DEFAULT_RETRAINING_POLICY = RetrainingPolicy()


class LiveScorer:
    """Batch handler that scores each new sample once and publishes the anomalies.

    A model is a forest plus a model card with its score thresholds and feature baselines. Versions start at 1;
    samples that arrive before the first model are assigned version 0 and are not scored.
    """

    def __init__(
        self,
        store: Store,
        policy: RetrainingPolicy = DEFAULT_RETRAINING_POLICY,
        sink: RecordSink | None = None,
    ):
        self.policy, self.sink = policy, sink
        self.samples = store.daily_log("samples", sort_by=["server_key"])
        self.reviews = store.log("reviews")
        self.history = store.log("feature_history")
        self.profiles = store.snapshots("recent_profiles")
        self.forests = store.log("forests")
        self.cards = store.log("model_cards")
        self.findings = store.log("findings")
        self.topics = store.log("topics", partition_by=["topic"])

    def __call__(self, flat_readings: DataFrame, batch_id: int) -> None:
        spark = flat_readings.sparkSession
        model_batch_ids = self.cards.batches(batch_id)[-1:]
        current_model = (
            self.cards.added_by(model_batch_ids[0])
            .orderBy("version", ascending=False)
            .first()
            if model_batch_ids
            else None
        )
        first_version = current_model.version if current_model else 0
        stored_profiles = self.profiles.before(batch_id)
        points = self._with_reviews(flat_readings, stored_profiles, batch_id)

        profiles = aggregate(
            points, ["review", "period"], f"{_PROFILE_EXPR} AS profile"
        )
        profiles = extend(profiles, version="CAST(NULL AS int)")
        profiles = _sum_profiles(
            (
                profiles
                if stored_profiles is None
                else union_by_name(stored_profiles, profiles)
            ),
            "review",
            "period",
        )
        retrainings = list(
            self.policy.retrainings(
                _aggregate_by_review(profiles).toLocalIterator(), current_model
            )
        )
        versions = range(first_version, first_version + len(retrainings) + 1)
        version_expr = _version_at(
            "review",
            [retraining["review"] for retraining in retrainings],
            first_version,
        )
        versioned_profiles = extend(
            profiles, version=f"coalesce(version, {version_expr})"
        )
        self.profiles.save(
            versioned_profiles.where(f"version >= {versions[-1] - self.policy.memory}"),
            batch_id,
        )
        self.history.append(extend(points, version=version_expr), batch_id)
        if retrainings:
            self._train(spark, retrainings, batch_id)
            model_batch_ids.append(batch_id)
        self._publish(self._findings(versions, model_batch_ids, batch_id), batch_id)

    def _with_reviews(
        self, flat_readings: DataFrame, stored_profiles: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Return the new samples that have all features, each with the offset of the latest ``review`` at or before it."""
        self.samples.append_unseen(flat_readings, SAMPLE_KEY, "msg_offset", batch_id)
        points = (
            self.samples.added_by(batch_id)
            .where(HAS_ALL_FEATURES)
            .drop("observed_date")
        )
        points = extend(
            points, period=time_bucket("observed_at", self.policy.review_every)
        )
        self.reviews.append_unseen(
            points.select("period", "msg_offset"), ["period"], "msg_offset", batch_id
        )
        triggers = self.reviews.added_by(batch_id).selectExpr(
            "msg_offset", "msg_offset AS opens"
        )
        with_review = with_running_max(
            points.join(triggers, "msg_offset", "left"),
            [],
            "msg_offset",
            "opens",
            "review",
        )
        previous_review = (
            None
            if stored_profiles is None
            else stored_profiles.selectExpr("max(review)").first()[0]
        )
        return materialize(
            extend(
                with_review, review=f"coalesce(review, {literal(previous_review)})"
            ).drop("opens")
        )

    def _train(
        self, spark: SparkSession, retrainings: list[dict], batch_id: int
    ) -> None:
        history = self.history.added_by(batch_id)
        columns = ["version", *SAMPLE_KEY, *FEATURES]
        if (stored_history := self.history.before(batch_id)) is not None:
            recent_history = stored_history.where(
                f"version >= {retrainings[0]['version'] - self.policy.memory}"
            )
            history = union_by_name(
                recent_history.select(*columns), history.select(*columns)
            )
        target_versions_expr = (
            f"explode(sequence(version + 1, version + {self.policy.memory})) AS version"
        )
        repartitioned = history.repartition(
            spark.sparkContext.defaultParallelism, *SAMPLE_KEY
        ).sortWithinPartitions("version")
        training_data = repartitioned.selectExpr(
            *SAMPLE_KEY, *FEATURES, target_versions_expr
        )

        forests, cards = [], []
        for chunk in itertools.batched(retrainings, _MAX_MODELS_PER_PASS):
            points = training_data.where(
                f"version BETWEEN {chunk[0]['version']} AND {chunk[-1]['version']}"
            )
            forests.append(materialize(train_forests(points, self.policy.forest)))
            reasons = spark.createDataFrame(
                pa.Table.from_pylist(list(chunk), _RETRAINING_SCHEMA)
            )
            cards.append(
                reasons.join(
                    _build_model_cards(with_anomaly_scores(points, forests[-1])),
                    "version",
                )
            )
        self.forests.append(union_by_name(*forests), batch_id)
        self.cards.append(union_by_name(*cards), batch_id)

    def _findings(
        self, versions: range, model_batch_ids: list[int], batch_id: int
    ) -> DataFrame:
        """Return this batch's anomalous samples, scored with the models written by the batches in ``model_batch_ids``."""

        def read_model_batches(table: AppendOnlyTable) -> DataFrame:
            return union_by_name(*map(table.added_by, model_batch_ids))

        points = self.history.added_by(batch_id).where("version > 0")
        if not model_batch_ids:
            empty_df = extend(points.limit(0), anomaly_score="0D")
            return _explain_anomalies(
                empty_df.join(_build_model_cards(empty_df), "version")
            )
        predicates = (
            f"version BETWEEN {chunk[0]} AND {chunk[-1]}"
            for chunk in itertools.batched(versions, _MAX_MODELS_PER_PASS)
        )
        scored = union_by_name(
            *(
                with_anomaly_scores(
                    points.where(predicate),
                    read_model_batches(self.forests).where(predicate),
                )
                for predicate in predicates
            )
        )
        return _explain_anomalies(
            scored.join(
                read_model_batches(self.cards).drop("review", "period"), "version"
            )
        )

    def _publish(self, findings: DataFrame, batch_id: int) -> None:
        self.findings.append(findings, batch_id)
        with_asset_ids = extend(
            self.findings.added_by(batch_id),
            asset_id="server_key",
            site_id="CAST(NULL AS string)",
        )
        self.topics.append(
            encode(ANOMALIES.envelopes(with_asset_ids, SOURCE_SYSTEM), "position"),
            batch_id,
        )
        if self.sink:
            self.sink(
                self.topics.added_by(batch_id).select("topic", "key", "value"), batch_id
            )


def _sum_profiles(profiles: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    element_sums = ", ".join(f"sum(profile[{i}])" for i in range(1 + 2 * len(FEATURES)))
    extra_exprs = (f"{expr} AS {name}" for name, expr in extra_aggs.items())
    return materialize(
        aggregate(
            profiles,
            keys,
            f"array({element_sums}) AS profile",
            "max(version) AS version",
            *extra_exprs,
        )
    )


def _aggregate_by_review(profiles: DataFrame) -> DataFrame:
    return _sum_profiles(
        profiles, "review", period="max_by(period, struct(profile[0], period))"
    ).orderBy("review")


def _version_at(
    offset_col: str, retrain_offsets: Sequence[int], first_version: int
) -> str:
    """Build a SQL expression that finds the model version active at an offset by binary search."""
    if not retrain_offsets:
        return str(first_version)
    mid = len(retrain_offsets) // 2
    left_expr = _version_at(offset_col, retrain_offsets[:mid], first_version)
    right_expr = _version_at(
        offset_col, retrain_offsets[mid + 1 :], first_version + mid + 1
    )
    return f"IF({offset_col} < {retrain_offsets[mid]}, {left_expr}, {right_expr})"


def _build_model_cards(scored: DataFrame) -> DataFrame:
    """Compute feature baselines and score thresholds per version, rounding scores up to make exact percentiles cheap.

    With too few samples for a percentile, the maximum score is used as the threshold.
    """

    def threshold_expr(top_fraction: float) -> str:
        quantized_score = "ceil(anomaly_score * 1e4)"
        return f"IF(count(*) >= {_MIN_THRESHOLD_SAMPLES}, percentile({quantized_score}, {1 - top_fraction}), max({quantized_score})) / 1e4"

    return aggregate(
        scored,
        ["version"],
        "count(*) AS samples",
        f"array({', '.join(f'round(avg({name}), 6)' for name in FEATURES)}) AS means",
        f"array({', '.join(f'round(stddev_pop({name}), 6)' for name in FEATURES)}) AS deviations",
        f"{threshold_expr(ANOMALY_SHARE)} AS warning_score",
        f"{threshold_expr(_CRITICAL_SHARE)} AS critical_score",
    )


def _explain_anomalies(scored: DataFrame) -> DataFrame:
    """Return the samples above their model's warning threshold, each with the feature with the largest absolute z-score."""
    z_score_structs = ", ".join(
        f"struct(abs({name} - means[{i}]) / coalesce(nullif(deviations[{i}], 0), 1) AS distance, "
        f"'{name}' AS metric_name, {name} AS actual_value, means[{i}] AS baseline_value)"
        for i, name in enumerate(FEATURES)
    )
    message_id = stable_uuid(
        composite_key(literal(SOURCE_SYSTEM), "server_key", "unix_micros(observed_at)")
    )
    return (
        scored.where("anomaly_score > warning_score")
        .selectExpr("*", f"array_max(array({z_score_structs})) AS suspect")
        .selectExpr(
            f"{message_id} AS message_id",
            *SAMPLE_KEY,
            "is_simulated",
            "suspect.metric_name",
            "suspect.actual_value",
            "suspect.baseline_value",
            "anomaly_score",
            "IF(anomaly_score > critical_score, 'critical', 'warning') AS severity",
            "concat('isolation-forest-v', version) AS model_name",
        )
    )


def live_anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    policy: RetrainingPolicy = DEFAULT_RETRAINING_POLICY,
    *,
    records: DataFrame | None = None,
    sink: RecordSink | None = None,
) -> DataFrame:
    """Score streaming telemetry with the latest model, retraining on schedule or on drift; return the findings.

    Broker ``records`` are not ordered across partitions, so within each batch they are merged by timestamp. Records
    without a parseable server or timestamp are not scored.
    """
    store = Store(spark, store_dir)
    scorer = LiveScorer(store, policy, sink)
    metrics = with_broker_streams(Estate(spark, data_dir), records).stream(
        "server_metrics", pace.files_per_batch
    )
    flat_readings = readings(metrics, "is_simulated", *FEATURES).dropna(
        subset=SAMPLE_KEY
    )
    consume(
        "live_scoring",
        flat_readings,
        scorer if records is None else with_global_offsets(store, scorer),
        store,
        pace,
    )
    return scorer.findings.read()
