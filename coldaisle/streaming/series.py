"""Order-dependent streaming state: port flaps and sustained threshold breaches.

A late reading can change any result, and the data is skewed: one series can be a third of the stream. Each series is
therefore split into time buckets, and large buckets into slices, which are summarized independently. A micro-batch
recomputes only the buckets it touches, then merges the compact summaries of the affected series.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.json_text import parse_json_fields
from coldaisle.functions.times import time_bucket
from coldaisle.operators.relational import (
    aggregate,
    extend,
    with_expensive_columns,
    union_by_name,
    sum_exprs,
)
from coldaisle.operators.sequences import number_segments, with_range_slices
from coldaisle.plans.samples import SAMPLE_KEY, readings
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

# Divides a day evenly, so all readings in a bucket fall in the same date partition.
BUCKET_WIDTH = timedelta(hours=1)


class SeriesTracker(ABC):
    """Incrementally maintains ``results`` for each series identified by ``keys``."""

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        piece_keys: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.slice_keys = [*keys, "bucket", "slice"]
        self.history = store.daily_log("readings", sort_by=keys, grain=BUCKET_WIDTH)
        self.summaries = store.keyed(
            "bucket_summaries", [*self.slice_keys, *piece_keys]
        )
        self.results = store.keyed(name, [*keys, *piece_keys])

    @abstractmethod
    def summarize(self, sliced_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates that ``stitch`` needs for each slice of readings."""

    @abstractmethod
    def stitch(self, summaries_df: DataFrame) -> DataFrame:
        """Merge all slice summaries of each given series into its final results."""

    def add(self, new_readings_df: DataFrame, batch_id: int) -> None:
        """Append readings and update the results. The readings must not have appeared in an earlier batch."""
        batch_df = extend(
            new_readings_df, bucket=time_bucket("observed_at", BUCKET_WIDTH)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.history.append(batch_df, batch_id),
            lambda: self._refresh(batch_df, batch_id),
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.selectExpr(*self.keys, "bucket").distinct()
        series_df = batch_df.selectExpr(*self.keys).distinct()
        history_df = self.history.rivals(batch_df, batch_id)
        combined_df = (
            batch_df
            if history_df is None
            else union_by_name(
                batch_df, history_df.join(buckets_df, buckets_df.columns, "left_semi")
            )
        )
        sliced_df = with_range_slices(
            combined_df, *self.keys, "observed_at", "msg_offset"
        )
        self.summaries.replace(self.summarize(sliced_df), buckets_df, batch_id)
        summaries_df = self.summaries.before(batch_id + 1)
        affected_df = (
            summaries_df
            if history_df is None
            else summaries_df.join(series_df, self.keys, "left_semi")
        )
        self.results.replace(self.stitch(affected_df), series_df, batch_id)


class PortTracker(SeriesTracker):
    """Counts readings and state transitions per port. Input messages must already be deduplicated."""

    def __init__(self, store: Store):
        super().__init__(store, "port_states", ["device_key", "interface_name"])

    def __call__(self, events_df: DataFrame, batch_id: int) -> None:
        is_port_reading = "asset_id IS NOT NULL AND sent.interface IS NOT NULL AND sent.oper_status IN ('up', 'down')"
        port_readings_df = (
            with_expensive_columns(events_df, sent=parse_json_fields("payload"))
            .where(is_port_reading)
            .selectExpr(
                "asset_id AS device_key",
                "sent.interface AS interface_name",
                "observed_at",
                "sent.oper_status = 'down' AS is_down",
                "msg_offset",
            )
        )
        self.add(materialize(port_readings_df), batch_id)

    def summarize(self, sliced_df: DataFrame) -> DataFrame:
        slice_window = f"OVER (PARTITION BY {', '.join(self.slice_keys)} ORDER BY observed_at, msg_offset)"
        return aggregate(
            extend(
                sliced_df,
                flapped=f"is_down <> lag(is_down) {slice_window}",
                nth=f"row_number() {slice_window}",
            ),
            self.slice_keys,
            "count(*) AS readings",
            "count_if(is_down) AS down_readings",
            "count_if(flapped) AS flaps",
            "max(observed_at) FILTER (WHERE flapped) AS last_flap_at",
            "min(observed_at) AS first_at",
            "min_by(is_down, nth) AS starts_down",
            "max_by(is_down, nth) AS ends_down",
        )

    def stitch(self, summaries_df: DataFrame) -> DataFrame:
        prev_ends_down = "lag(ends_down) OVER (PARTITION BY device_key, interface_name ORDER BY bucket, slice)"
        return aggregate(
            extend(summaries_df, opens_with_flap=f"starts_down <> {prev_ends_down}"),
            self.keys,
            *sum_exprs("readings", "down_readings"),
            "sum(flaps) + count_if(opens_with_flap) AS flaps",
            "max(coalesce(last_flap_at, IF(opens_with_flap, first_at, NULL))) AS last_flap_at",
            "IF(max_by(ends_down, struct(bucket, slice)), 'down', 'up') AS current_status",
        )


@dataclass(frozen=True)
class BreachRule:
    """Alert rule that fires on the ``min_samples``-th consecutive sample at or above the threshold."""

    measure: str = "memory_utilization_percent"
    threshold: float = 85
    min_samples: int = 3


HIGH_MEMORY = BreachRule()


class BreachTracker(SeriesTracker):
    """Maintains one alert per sustained run of readings at or above the threshold.

    Each slice is summarized as segments (the ``piece`` column): consecutive breaching samples plus the
    below-threshold sample that ends them, if any. Only a slice's first segment and its unresolved last
    segment can be part of a longer run, so only those two are compared with the server's other slices.
    """

    def __init__(self, store: Store, rule: BreachRule = HIGH_MEMORY):
        super().__init__(
            store, "breach_alerts", ["server_key"], piece_keys=["started_at"]
        )
        self.rule = rule

    def __call__(self, readings_df: DataFrame, batch_id: int) -> None:
        self.add(
            materialize(
                self.history.unseen(readings_df, SAMPLE_KEY, "msg_offset", batch_id)
            ),
            batch_id,
        )

    def summarize(self, sliced_df: DataFrame) -> DataFrame:
        measure = self.rule.measure
        flagged_df = extend(
            sliced_df.where(f"{measure} IS NOT NULL"),
            is_high=f"{measure} >= {self.rule.threshold}",
        )
        # Keep a below-threshold sample only if it can end a run: it follows a breach or is first in its slice.
        may_end_run = "lag(is_high, 1, true) OVER (PARTITION BY server_key, bucket, slice ORDER BY observed_at)"
        relevant_df = extend(flagged_df, may_end_run=may_end_run).where(
            "is_high OR may_end_run"
        )
        segmented_df = number_segments(
            relevant_df, self.slice_keys, "observed_at", "NOT is_high", "piece"
        )
        row_number_expr = "row_number() OVER (PARTITION BY server_key, bucket, slice, piece ORDER BY observed_at)"
        return aggregate(
            extend(segmented_df, nth=row_number_expr),
            [*self.slice_keys, "piece"],
            "min(observed_at) AS started_at",
            f"sort_array(collect_list(IF(is_high AND nth <= {self.rule.min_samples}, observed_at, NULL))) AS earliest",
            "max(observed_at) FILTER (WHERE is_high) AS last_breach_at",
            "max(observed_at) FILTER (WHERE NOT is_high) AS resolved_at",
            "count_if(is_high) AS sample_count",
            f"max({measure}) FILTER (WHERE is_high) AS peak_value",
        )

    def stitch(self, summaries_df: DataFrame) -> DataFrame:
        keyed_df = extend(
            summaries_df,
            lane="IF(piece = 0 OR resolved_at IS NULL, NULL, struct(bucket, slice))",
        )
        numbered_df = number_segments(
            keyed_df,
            ["server_key", "lane"],
            "started_at",
            "resolved_at IS NOT NULL",
            "run",
        )
        row_number_expr = (
            "row_number() OVER (PARTITION BY server_key, lane, run ORDER BY started_at)"
        )
        runs_df = aggregate(
            extend(
                numbered_df,
                earliest=f"IF({row_number_expr} <= {self.rule.min_samples}, earliest, NULL)",
            ),
            ["server_key", "lane", "run"],
            "min(started_at) AS started_at",
            f"try_element_at(sort_array(flatten(collect_list(earliest))), {self.rule.min_samples}) AS opened_at",
            "max(last_breach_at) AS last_breach_at",
            "max(resolved_at) AS resolved_at",
            *sum_exprs("sample_count"),
            "max(peak_value) AS peak_value",
        )
        return runs_df.where(f"sample_count >= {self.rule.min_samples}").drop(
            "lane", "run"
        )


def interface_flap_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Track each network port's state and flap count, applying late readings in event-time order."""
    store = Store(spark, store_dir)
    tracker = PortTracker(store)
    events_df = with_broker_streams(Estate(spark, data_dir), records).stream(
        "topic_events", pace.files_per_batch
    )
    projected_df = events_df.selectExpr(
        "message_id",
        "msg_offset",
        "asset_id",
        "observed_at",
        "IF(topic = 'network.metrics', payload, NULL) AS payload",
    )
    consume("port_states", *deduplicate_stream(projected_df, tracker), store, pace)
    return tracker.results.read()


def sustained_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    rule: BreachRule = HIGH_MEMORY,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Open one alert per sustained threshold breach (high memory usage by default).

    A late sample can split or extend a run. Broker records without a parseable server key or timestamp are dropped.
    """
    store = Store(spark, store_dir)
    tracker = BreachTracker(store, rule)
    metrics_df = with_broker_streams(Estate(spark, data_dir), records).stream(
        "server_metrics", pace.files_per_batch
    )
    consume(
        "breach_alerts",
        readings(metrics_df, rule.measure).dropna(subset=SAMPLE_KEY),
        tracker,
        store,
        pace,
    )
    return tracker.results.read()
