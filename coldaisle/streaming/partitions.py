"""Partitioned topics and the consumer groups that read them independently.

An offset only orders records within one partition of one topic. Progress is therefore tracked per group, topic and
partition, and offsets are never compared across partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.text import literal, is_in
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.ordering import number_rows, number_rows_per_group
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    coalesce_zero_exprs,
    union_by_name,
)
from coldaisle.operators.sequences import with_running_max
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.sources.topics import FINDING_TOPICS, decode, encode
from coldaisle.streaming.memory import deduplicate_stream
from coldaisle.streaming.runner import CATCH_UP, Consumer, Pace, consume

PARTITIONS_PER_TOPIC = 3

_PARTITION_KEY = ["topic", "partition"]
_GROUP_PARTITION_KEY = ["consumer_group", *_PARTITION_KEY]
_RECORD_COLUMNS = [*_PARTITION_KEY, "offset", "key", "value", "timestamp"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsumerGroup:
    """A named subscription to topics. ``start`` selects the earliest offset, or the latest when the group joins."""

    name: str
    topics: Sequence[str]
    start: str = "earliest"

    def __post_init__(self):
        if self.start not in ("earliest", "latest") or not self.topics:
            raise ValueError(
                f"the group {self.name} needs topics, and has to start at 'earliest' or 'latest'"
            )


STANDARD_GROUPS = (
    ConsumerGroup("inventory", ("inventory.events",)),
    ConsumerGroup("server_metrics", ("server.metrics",)),
    ConsumerGroup("findings", FINDING_TOPICS),
    ConsumerGroup("infrastructure", ("server.metrics", "vm.metrics"), start="latest"),
)


class PartitionedLog:
    """Stores records with the columns of Spark's Kafka source and tracks each partition's ``end_offset``."""

    def __init__(self, store: Store, partitions: int = PARTITIONS_PER_TOPIC):
        self.partitions = partitions
        self.records = store.log("records", partition_by=["topic"])
        self.ends = store.snapshots("end_offsets")

    def publish(self, events: DataFrame, batch_id: int) -> None:
        """Append topic events, hash-partitioned by asset, with offsets continuing from each partition's end.

        The events must already be deduplicated.
        """
        messages = encode(
            events, "asset_id", "message_id", "msg_offset", "received_at AS timestamp"
        )
        keyed_df = extend(
            messages, key="coalesce(nullif(asset_id, ''), message_id)"
        ).drop("asset_id", "message_id")
        partitioned_df = materialize(
            extend(keyed_df, partition=f"CAST(crc32(key) % {self.partitions} AS int)")
        )
        numbered_df = self._with_ends(
            number_rows_per_group(
                partitioned_df, _PARTITION_KEY, ["msg_offset"], "nth"
            ),
            batch_id,
        )
        self._append(extend(numbered_df, offset="end_offset + nth - 1"), batch_id)

    def mirror(self, records: DataFrame, batch_id: int) -> None:
        """Append broker records at their original offsets, timestamped by ``received_at`` or else the broker's time.

        A broker delivers each partition in order, so a record below the end offset is a redelivery and is dropped.
        """
        timestamp_expr = "timestamp" if "timestamp" in records.columns else "NULL"
        decoded_df = decode(
            records,
            "struct(topic, partition, offset, key, value) AS record",
            f"{timestamp_expr} AS stamp",
        )
        timestamped_df = decoded_df.selectExpr(
            "record.*", "coalesce(received_at, stamp) AS timestamp"
        )
        new_records = self._with_ends(timestamped_df, batch_id).where(
            "offset >= end_offset"
        )
        self._append(
            first_per_key(new_records, [*_PARTITION_KEY, "offset"], "timestamp"),
            batch_id,
        )

    def _with_ends(self, records: DataFrame, batch_id: int) -> DataFrame:
        if (end_offsets := self.ends.before(batch_id)) is None:
            return extend(records, end_offset="0L")
        return extend(
            records.join(
                _broadcast_partition_metadata(end_offsets), _PARTITION_KEY, "left"
            ),
            end_offset="coalesce(end_offset, 0)",
        )

    def _append(self, records: DataFrame, batch_id: int) -> None:
        self.records.append(
            records.selectExpr(*_RECORD_COLUMNS, f"{batch_id}L AS appended_in"),
            batch_id,
        )
        end_offsets = self.records.added_by(batch_id).selectExpr(
            *_PARTITION_KEY, "offset + 1L AS end_offset"
        )
        if (previous_offsets := self.ends.before(batch_id)) is not None:
            end_offsets = union_by_name(end_offsets, previous_offsets)
        self.ends.save(
            aggregate(end_offsets, _PARTITION_KEY, "max(end_offset) AS end_offset"),
            batch_id,
        )


class ConsumerGroupCoordinator:
    """Tracks consumer group offsets in a log and dispatches records to each group's handler, in order per partition.

    A poll persists the offset ranges it will read, dispatches them and then commits. After a crash, handlers receive
    the same records with the same batch ID, which gives an idempotent handler exactly-once processing. If a handler
    fails, its range stays pending (the ``owed_*`` columns) and is replayed the same way, while other groups continue.
    """

    def __init__(
        self,
        store: Store,
        log: PartitionedLog,
        groups: Sequence[ConsumerGroup] = STANDARD_GROUPS,
        handlers: Mapping[str, Consumer] | None = None,
    ):
        names = [group.name for group in groups]
        if (
            not names
            or len(set(names)) < len(names)
            or not set(handlers or ()) <= set(names)
        ):
            raise ValueError(
                f"groups need names of their own and each handler its group, but the groups are {names}"
            )
        self.spark = store.spark
        self.log = log
        self.groups = groups
        self.handlers = handlers or {}
        self.polls = store.snapshots("polls")
        self.progress = store.keyed("progress", _GROUP_PARTITION_KEY)

    def poll(
        self, joined_at: datetime | None = None, paused_at: datetime | None = None
    ) -> None:
        """Read each partition up to its first record received at or after ``paused_at``, or else to its end.

        A group that starts at the latest offset seeks to ``joined_at``, resolved the same way. Only log batches with
        unread records are scanned. A handler's exception is re-raised after the other groups have committed.
        """
        if not (log_batch_ids := self.log.ends.batches()):
            return
        failures, is_behind = {}, True
        while is_behind:
            is_behind = self._hand_out(
                log_batch_ids[-1] + 1, joined_at, paused_at, failures
            )
        if failures:
            raise next(iter(failures.values()))

    def _hand_out(
        self,
        next_log_batch_id: int,
        joined_at: datetime | None,
        paused_at: datetime | None,
        failures: dict[str, Exception],
    ) -> bool:
        """Dispatch one batch to each group not in ``failures``, and return whether any replayed an earlier poll."""
        poll_id = self.progress.next_batch()
        was_interrupted = poll_id in self.polls.batches()
        positions = materialize(
            self._positions(self.log.ends.before(next_log_batch_id))
        )
        offset_ranges = self.polls.save(
            self._ranges(positions, poll_id, joined_at, paused_at), poll_id
        )
        group_poll_ids = dict(
            offset_ranges.select("consumer_group", "number").distinct().collect()
        )
        records = self._unread(offset_ranges)
        for name in [
            name
            for name in self.handlers
            if name in group_poll_ids and name not in failures
        ]:
            group_records = records.where(
                f"consumer_group = {literal(name)} AND offset < until"
            )
            try:
                self.handlers[name](
                    group_records.select(*_RECORD_COLUMNS).orderBy(
                        *_PARTITION_KEY, "offset"
                    ),
                    group_poll_ids[name],
                )
            except Exception as error:
                _log.exception("the handler of the consumer group %s failed", name)
                failures[name] = error
        self.progress.upsert(
            _compute_committed_offsets(
                offset_ranges,
                records,
                is_in("consumer_group", failures),
                next_log_batch_id,
            ),
            poll_id,
        )
        return was_interrupted or any(
            group_poll_id < poll_id
            for name, group_poll_id in group_poll_ids.items()
            if name not in failures
        )

    def lag(self) -> DataFrame:
        """Return the offsets, lag and oldest unread timestamp per group, topic and partition."""
        positions = materialize(self._positions(self.log.ends.read()))
        agg_exprs = ("count(*) AS lag", "min(timestamp) AS oldest_waiting_at")
        backlog = aggregate(self._unread(positions), _GROUP_PARTITION_KEY, *agg_exprs)
        return positions.join(backlog, _GROUP_PARTITION_KEY, "left").selectExpr(
            "consumer_group",
            "topic",
            "CAST(partition AS int) AS partition_id",
            "start_offset",
            "committed_offset",
            "end_offset",
            *coalesce_zero_exprs("consumed", "lag"),
            "oldest_waiting_at",
        )

    def _positions(self, end_offsets: DataFrame) -> DataFrame:
        """Return the end offset and stored progress of every subscribed partition, including empty ones."""
        subscription_rows = [
            {
                "consumer_group": group.name,
                "topic": topic,
                "skips": group.start == "latest",
            }
            for group in self.groups
            for topic in dict.fromkeys(group.topics)
        ]
        subscriptions = self.spark.createDataFrame(
            pa.Table.from_pylist(subscription_rows)
        )
        expected_partitions = subscriptions.selectExpr(
            "topic", f"explode(sequence(0, {self.log.partitions - 1})) AS partition"
        )
        partitions = aggregate(
            union_by_name(expected_partitions, end_offsets),
            _PARTITION_KEY,
            "coalesce(max(end_offset), 0) AS end_offset",
        )
        positions = subscriptions.join(partitions, "topic")
        stored_progress = self.progress.before(None)
        defaults = {
            **dict.fromkeys(("start_offset", "committed_offset", "consumed"), "0L"),
            **dict.fromkeys(("owed_until", "owed_number"), "CAST(NULL AS bigint)"),
            "has_started": "NOT skips",
            "resume_batch": "-1L",
        }
        if stored_progress is None:
            return extend(positions, **defaults)
        coalesce_exprs = {
            name: f"coalesce({name}, {value})" for name, value in defaults.items()
        }
        return extend(
            positions.join(stored_progress, _GROUP_PARTITION_KEY, "left"),
            **coalesce_exprs,
        )

    def _unread(self, positions: DataFrame) -> DataFrame:
        """Return one row per record for each subscribed group that has not committed past it."""
        topics = sorted({topic for group in self.groups for topic in group.topics})
        records = self.log.records.since(
            positions.selectExpr("min(resume_batch)").first()[0]
        )
        subscribed_records = records.where(records.topic.isin(topics))
        return subscribed_records.join(
            _broadcast_partition_metadata(positions), _PARTITION_KEY
        ).where("offset >= committed_offset")

    def _ranges(
        self,
        positions: DataFrame,
        poll_id: int,
        joined_at: datetime | None,
        paused_at: datetime | None,
    ) -> DataFrame:
        """Return a poll's starting positions, with the exclusive end offset (``until``) and poll ID (``number``).

        A group that starts at the latest offset keeps seeking to the end of a partition until it has a record at or
        after ``joined_at``. Without ``joined_at``, the group joins on its first poll and reads any partition that
        appears later from the beginning.
        """
        first_offset_exprs = (
            f"min(offset) FILTER (WHERE timestamp >= {literal(timestamp)} AND offset < end_offset) AS {name}"
            for name, timestamp in (("joins", joined_at), ("pauses", paused_at))
        )
        group_window = "OVER (PARTITION BY consumer_group)"
        joins_now = joined_at is None
        boundaries = extend(
            positions.join(
                aggregate(
                    self._unread(positions), _GROUP_PARTITION_KEY, *first_offset_exprs
                ),
                _GROUP_PARTITION_KEY,
                "left",
            ),
            has_started=f"has_started OR {joins_now} AND any(has_started) OVER (PARTITION BY consumer_group, topic)",
            number=f"coalesce(max(owed_number) {group_window}, {poll_id})",
        )
        offset_columns = ("start_offset", "committed_offset")
        start_positions = extend(
            boundaries,
            **{
                name: f"IF(has_started, {name}, coalesce(joins, end_offset))"
                for name in offset_columns
            },
            has_started=f"has_started OR joins IS NOT NULL OR {joins_now}",
        )
        range_end_expr = (
            f"IF(number < {poll_id}, owed_until, coalesce(pauses, end_offset))"
        )
        return extend(
            start_positions, until=f"greatest(committed_offset, {range_end_expr})"
        )


def _compute_committed_offsets(
    offset_ranges: DataFrame,
    records: DataFrame,
    has_failed: str,
    next_log_batch_id: int,
) -> DataFrame:
    """Advance each committed offset to the end of its range, or leave the range pending if the handler failed."""
    is_consumed = f"(offset < until AND NOT {has_failed})"
    read_stats = aggregate(
        records,
        _GROUP_PARTITION_KEY,
        f"count_if({is_consumed}) AS taken",
        f"min(appended_in) FILTER (WHERE NOT {is_consumed}) AS next",
    )
    return offset_ranges.join(read_stats, _GROUP_PARTITION_KEY, "left").selectExpr(
        *_GROUP_PARTITION_KEY,
        "start_offset",
        "has_started",
        f"IF({has_failed}, committed_offset, until) AS committed_offset",
        "coalesce(consumed, 0) + coalesce(taken, 0) AS consumed",
        f"coalesce(next, {next_log_batch_id}) AS resume_batch",
        *(
            f"IF({has_failed}, {name}, NULL) AS owed_{name}"
            for name in ("until", "number")
        ),
    )


def with_global_offsets(
    store: Store, consumer: Consumer, time_column: str = "observed_at"
) -> Consumer:
    """Wrap a consumer that needs a total order over broker records, making ``msg_offset`` a global sequence from 1.

    Within a batch, partitions are interleaved by their running maximum of ``time_column``, which preserves each one's
    order and keeps them aligned in time. Records without offsets are ordered by send time, then by ``time_column``.
    """
    record_counts = store.snapshots("records_counted")

    def assign_offsets(records: DataFrame, batch_id: int) -> None:
        if "offset" in records.schema["msg_offset"].dataType.names:
            position_exprs = {
                "_partition": "struct(msg_offset.topic, msg_offset.partition)",
                "_offset": "msg_offset.offset",
            }
            with_sort_key = with_running_max(
                extend(records, **position_exprs),
                ["_partition"],
                "_offset",
                time_column,
                "_reached",
            )
        else:
            with_sort_key = extend(
                records, _reached=f"struct(msg_offset.sent_at, {time_column})"
            )
        numbered_df = number_rows(with_sort_key, ["_reached", "msg_offset"], "_nth")
        previous_snapshot = record_counts.before(batch_id)
        base_offset = (
            0 if previous_snapshot is None else previous_snapshot.first().records
        )
        record_counts.save(
            numbered_df.selectExpr(f"{base_offset} + count(*) AS records"), batch_id
        )
        consumer(
            extend(numbered_df, msg_offset=f"{base_offset} + _nth").select(
                *records.columns
            ),
            batch_id,
        )

    return assign_offsets


def _broadcast_partition_metadata(metadata_df: DataFrame) -> DataFrame:
    size_exprs = (
        f"octet_length({name})"
        for name, dtype in metadata_df.dtypes
        if dtype == "string"
    )
    return broadcast_if_small(metadata_df, " + ".join(size_exprs))


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = CATCH_UP,
    groups: Sequence[ConsumerGroup] = STANDARD_GROUPS,
    joined_at: datetime | None = datetime(2025, 3, 1, tzinfo=UTC),
    paused_at: datetime | None = datetime(2025, 3, 31, tzinfo=UTC),
    partitions: int = PARTITIONS_PER_TOPIC,
    *,
    records: DataFrame | None = None,
    handlers: Mapping[str, Consumer] | None = None,
) -> DataFrame:
    """Run consumer groups over partitioned topics until ``paused_at``, and return each group's lag per partition.

    The input is either the events in ``data_dir``, including resends, hashed by key into ``partitions``, or a stream of
    broker ``records`` with ``topic``, ``partition``, ``offset``, ``key`` and ``value``. When rerun with a later
    ``paused_at``, or none, the groups resume from their committed offsets.
    """
    store = Store(spark, store_dir)
    log = PartitionedLog(store, partitions)
    coordinator = ConsumerGroupCoordinator(store, log, groups, handlers)

    def poll() -> None:
        coordinator.poll(joined_at, paused_at)

    if records is None:
        events = Estate(spark, data_dir).stream("topic_events", pace.files_per_batch)
        consume(
            "partitioned_events",
            *deduplicate_stream(events, log.publish, ["msg_offset"]),
            store,
            pace,
            poll=poll,
        )
    else:
        consume("partitioned_records", records, log.mirror, store, pace, poll=poll)
    poll()
    return coordinator.lag()
