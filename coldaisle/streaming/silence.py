"""Heartbeat timeout alerts for servers that stop reporting, where there is no incoming row to trigger an alert.

Spark's event-time timeouts require a watermark, which would drop the late rows that could invalidate an alert. State is
therefore kept in a table of sessions (``stretches``): intervals in which a server's heartbeat gaps never exceed the
timeout (``patience``). A closed session with more than one heartbeat produces an alert. Heartbeats are pre-aggregated
to the first and last timestamp per time bucket before sorting, so duplicates need no deduplication state and a
high-volume server costs no more than a low-volume one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.times import interval, to_micros, time_bucket
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
)
from coldaisle.operators.sequences import with_chain_start
from coldaisle.plans.samples import SAMPLE_KEY
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import with_broker_streams
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

HEARTBEAT_TIMEOUT = timedelta(minutes=20)


class HeartbeatMonitor:
    """Incrementally maintains ``alerts``, using the latest heartbeat across all servers as the current event time."""

    def __init__(self, store: Store, patience: timedelta = HEARTBEAT_TIMEOUT):
        self.patience = patience
        self.stretches = store.keyed(
            "reporting_stretches", ["server_key", "first_heard_at"]
        )
        self.alerts = store.keyed("silence_alerts", ["server_key", "last_heard_at"])

    def __call__(self, heartbeats_df: DataFrame, batch_id: int) -> None:
        group_keys = [
            "server_key",
            f"{time_bucket('observed_at', self.patience)} AS bucket",
        ]
        bound_exprs = (
            "min(observed_at) AS first_heard_at",
            "max(observed_at) AS last_heard_at",
        )
        new_intervals_df = materialize(
            aggregate(heartbeats_df, group_keys, *bound_exprs)
        )
        stale_df = self._outdated(new_intervals_df, batch_id)
        sessions_df = materialize(
            self._joined(union_by_name(new_intervals_df, stale_df))
        )
        run_concurrently(
            heartbeats_df.sparkSession,
            lambda: self.stretches.replace(
                sessions_df, stale_df.select(*self.stretches.keys), batch_id
            ),
            lambda: self.alerts.replace(
                self._alerts(sessions_df), stale_df.select(*self.alerts.keys), batch_id
            ),
        )

    def _outdated(self, new_intervals_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that must be recomputed.

        These are each server's sessions from its earliest new heartbeat onward, plus every server's last session,
        because the current event time advances.
        """
        if (stored_df := self.stretches.before(batch_id)) is None:
            return new_intervals_df.limit(0)
        earliest_per_server_df = aggregate(
            new_intervals_df, ["server_key"], "min(first_heard_at) AS since"
        )
        batch_min_time = new_intervals_df.selectExpr("min(first_heard_at)").scalar()
        recent_df = stored_df.where(
            stored_df.next_heard_at.isNull()
            | (stored_df.next_heard_at >= batch_min_time)
        )
        return materialize(
            join_aggregate(recent_df, earliest_per_server_df, "server_key").where(
                "next_heard_at IS NULL OR next_heard_at >= since"
            )
        )

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        sessionized_df = with_chain_start(
            intervals_df, "server_key", "first_heard_at", "last_heard_at", self.patience
        )
        sessions_df = aggregate(
            sessionized_df,
            ["server_key", "chain_start AS first_heard_at"],
            "max(last_heard_at) AS last_heard_at",
        )
        next_session_start = "lead(first_heard_at) OVER (PARTITION BY server_key ORDER BY first_heard_at)"
        return extend(sessions_df, next_heard_at=next_session_start)

    def _alerts(self, sessions_df: DataFrame) -> DataFrame:
        with_max_time_df = sessions_df.withColumn(
            "clock", sessions_df.selectExpr("max(last_heard_at)").scalar()
        )
        gaps_df = extend(
            with_max_time_df,
            silence="unix_micros(coalesce(next_heard_at, clock)) - unix_micros(last_heard_at)",
        )
        return gaps_df.where(
            f"first_heard_at < last_heard_at AND silence > {to_micros(self.patience)}"
        ).selectExpr(
            "server_key",
            "last_heard_at",
            f"last_heard_at + {interval(self.patience)} AS opened_at",
            "next_heard_at AS resolved_at",
            "IF(next_heard_at IS NULL, 'open', 'resolved') AS status",
            f"silence DIV {to_micros(timedelta(seconds=1))} AS silent_seconds",
        )


def server_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    patience: timedelta = HEARTBEAT_TIMEOUT,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Open an alert when a regularly reporting server times out, and resolve it when reporting resumes.

    Every sample counts as a heartbeat, valid or not. There is no lateness limit: a late sample can retract,
    shorten, split or add an alert.
    """
    estate = with_broker_streams(Estate(spark, data_dir), records)
    store = Store(spark, store_dir)
    monitor = HeartbeatMonitor(store, patience)
    heartbeats_df = (
        estate.stream("server_metrics", pace.files_per_batch)
        .select(*SAMPLE_KEY)
        .dropna()
    )
    consume("silence_alerts", heartbeats_df, monitor, store, pace)
    return monitor.alerts.read()
