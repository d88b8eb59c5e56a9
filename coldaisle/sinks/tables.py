"""Idempotent Parquet output for batch jobs and ``foreachBatch`` streams.

A table is a directory of ``batch=N`` partitions. Each is written to a hidden staging directory, committed by rename
and never rewritten: a retried batch skips the write if its partition exists. A batch reads the table as it was *before*
that batch, so retrying a partially committed batch computes the same rows for the tables it has not yet written.
"""

from __future__ import annotations

import heapq
import itertools
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldaisle.folders import Folder, escape_glob
from coldaisle.functions.text import literal, is_in
from coldaisle.functions.times import to_micros, time_bucket, utc_date
from coldaisle.operators.dedupe import first_per_key, last_per_key, filter_to_batch_keys
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.session import materialize, get_shared_dir

_BATCH_PARTITION_PREFIX = "batch="
_SCHEMA_FILE = "_schema.json"
_FULL_COPY_FILE = "_FULL"
_RETAINED_FROM_PREFIX = "_kept_from_"

BATCHES_PER_FULL_COPY = 16
MAX_TIME_RANGES_PER_FILTER = 16
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


class _Table:
    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._written_here: list[Folder] = []

    def batches(self, before: int | None = None) -> list[int]:
        batch_ids = (
            int(name.removeprefix(_BATCH_PARTITION_PREFIX))
            for name in self.folder.names()
            if name.startswith(_BATCH_PARTITION_PREFIX)
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        """Return the next batch ID, for use by non-streaming jobs."""
        return max(self.batches(), default=-1) + 1

    def before(self, batch_id: int | None) -> DataFrame | None:
        """Return the table as it was before ``batch_id``, or ``None`` if nothing had been written yet."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        rows = self.before(None)
        if rows is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.uri}")
        return rows

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PARTITION_PREFIX}{batch_id}"

    def _write(
        self, rows: DataFrame, batch_id: int, is_full_copy: bool = False
    ) -> None:
        target_dir = self._batch_folder(batch_id)
        if target_dir.exists():
            return
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        rows.write.save(
            staging_dir.uri, self.file_format, partitionBy=self.partition_by or None
        )
        staging_dir.write_text(_SCHEMA_FILE, rows.schema.json())
        if is_full_copy:
            staging_dir.write_text(_FULL_COPY_FILE, "")
        staging_dir.rename_to(target_dir)
        self._written_here.append(target_dir)

    def _scan(self, batch_ids: Sequence[int], *extra_columns: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._batch_folder(batch_ids[-1]).read_text(_SCHEMA_FILE))
        )
        columns = schema.fieldNames()
        paths = [
            escape_glob(self._batch_folder(batch_id).uri) for batch_id in batch_ids
        ]
        rows = self.folder.spark.read.load(
            paths,
            self.file_format,
            schema.add("batch", "long"),
            basePath=self.folder.uri,
        )
        return rows.selectExpr(*columns, *extra_columns)


class AppendOnlyTable(_Table):
    """An append-only table."""

    def before(self, batch_id: int | None) -> DataFrame | None:
        batch_ids = self.batches(batch_id)
        return self._scan(batch_ids) if batch_ids else None

    def added_by(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id])

    def since(self, batch_id: int) -> DataFrame:
        """Return the rows from ``batch_id`` onward without scanning earlier batches."""
        batch_ids = self.batches()
        selected_ids = [
            candidate_id for candidate_id in batch_ids if candidate_id >= batch_id
        ]
        return (
            self._scan(selected_ids)
            if selected_ids
            else self._scan(batch_ids[-1:]).limit(0)
        )

    def partitions_of(self, batch_id: int) -> set[str]:
        """Return the partition values written by a batch."""
        return {
            name.partition("=")[2]
            for name in self._batch_folder(batch_id).names()
            if "=" in name
        }

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._write(rows, self.next_batch() if batch_id is None else batch_id)

    def unseen(
        self, rows: DataFrame, keys: Sequence[str], order: str, batch_id: int
    ) -> DataFrame:
        """Deduplicate ``rows`` to the first row per key by ``order``, dropping keys written by any earlier batch.

        This is an anti join against ``rivals``. To deduplicate a stream by message ID, use ``streaming.memory`` instead.
        """
        deduplicated = first_per_key(rows, keys, order)
        stored = self.rivals(rows, batch_id)
        if stored is None:
            return deduplicated
        return deduplicated.join(
            filter_to_batch_keys(rows, stored.select(*keys), keys),
            list(keys),
            "left_anti",
        )

    def append_unseen(
        self, rows: DataFrame, keys: Sequence[str], order: str, batch_id: int
    ) -> None:
        self.append(self.unseen(rows, keys, order, batch_id), batch_id)

    def rivals(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Return rows from earlier batches that may share keys with ``rows``. By default, this is all of them."""
        return self.before(batch_id)


class OffsetKeyedTable(AppendOnlyTable):
    """An append-only table keyed by ``msg_offset``. Offsets increase, so Parquet statistics prune most older files."""

    def rivals(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        if (stored := self.before(batch_id)) is None:
            return None
        return stored.where(
            stored.msg_offset >= rows.selectExpr("min(msg_offset)").scalar()
        )


class DatePartitionedTable(AppendOnlyTable):
    """An append-only table partitioned by ``observed_date``, the UTC date of ``observed_at``, which is in every key."""

    def __init__(
        self,
        folder: Folder,
        sort_by: Sequence[str] = (),
        grain: timedelta = TIMESTAMP_RESOLUTION,
    ):
        super().__init__(folder, ["observed_date"])
        self.sort_by, self.grain = sort_by, grain

    def before(self, batch_id: int | None) -> DataFrame | None:
        rows = super().before(batch_id)
        cutoff_date = self.kept_from()
        if rows is None or cutoff_date is None:
            return rows
        return rows.where(f"observed_date >= {literal(cutoff_date)}")

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        # Rebalance to split large date partitions across files and avoid many small files in small partitions.
        rebalanced = extend(rows, observed_date=utc_date("observed_at")).hint(
            "rebalance", "observed_date"
        )
        super().append(
            rebalanced.sortWithinPartitions(
                "observed_date", *self.sort_by, "observed_at"
            ),
            batch_id,
        )

    def rivals(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Return rows from earlier batches within the time ranges of ``rows``, widened to ``grain`` boundaries.

        Partition pruning skips other dates, and Parquet statistics skip non-overlapping files within a date. A batch
        of newer samples therefore reads no stored rows, regardless of how many were written earlier that day.
        """
        if (stored := self.before(batch_id)) is None:
            return None
        bucket_expr = time_bucket("observed_at", self.grain)
        grain_micros = to_micros(self.grain)
        hourly_bounds = aggregate(
            rows.where("observed_at IS NOT NULL"),
            [
                f"{utc_date('observed_at')} AS day",
                time_bucket("observed_at", timedelta(hours=1)),
            ],
            f"min({bucket_expr}) * {grain_micros} AS since",
            f"(max({bucket_expr}) + 1) * {grain_micros} AS until",
        ).collect()
        time_filter = " OR ".join(
            f"observed_at >= timestamp_micros({start}) AND observed_at < timestamp_micros({end})"
            for start, end in coalesce_ranges(
                [(row.since, row.until) for row in hourly_bounds],
                MAX_TIME_RANGES_PER_FILTER,
            )
        )
        return stored.where(
            is_in("observed_date", sorted({row.day for row in hourly_bounds}))
        ).where(time_filter or "false")

    def kept_from(self) -> date | None:
        marker_dates = [
            name.removeprefix(_RETAINED_FROM_PREFIX)
            for name in self.folder.names()
            if name.startswith(_RETAINED_FROM_PREFIX)
        ]
        return max(map(date.fromisoformat, marker_dates), default=None)

    def expire(self, cutoff_date: date) -> list[str]:
        """Permanently expire the partitions before ``cutoff_date``, leaving all others unchanged.

        Partitions written by this instance are deleted. Those from earlier runs are only hidden from readers;
        their paths are returned for storage-level cleanup.
        """
        if (self.kept_from() or date.min) < cutoff_date:
            self.folder.write_text(f"{_RETAINED_FROM_PREFIX}{cutoff_date}", "")
        for batch_dir in self._written_here:
            for partition in _list_partitions_before(batch_dir, cutoff_date):
                partition.remove()
        batch_dirs = map(self._batch_folder, self.batches())
        return [
            partition.uri
            for batch_dir in batch_dirs
            for partition in _list_partitions_before(batch_dir, cutoff_date)
        ]


def coalesce_ranges(
    spans: Sequence[tuple[int, int]], limit: int
) -> list[tuple[int, int]]:
    """Merge ``spans`` into at most ``limit`` ranges, splitting at the widest gaps. Input spans must not be nested."""
    spans = sorted(spans)
    split_indices = heapq.nlargest(
        limit - 1, range(1, len(spans)), key=lambda i: spans[i][0] - spans[i - 1][1]
    )
    bounds = sorted({0, *split_indices, len(spans)})
    return [
        (spans[start][0], spans[end - 1][1])
        for start, end in itertools.pairwise(bounds)
    ]


def _list_partitions_before(batch_dir: Folder, day: date) -> list[Folder]:
    return [
        batch_dir / name
        for name in batch_dir.names()
        if "observed_date=" < name < f"observed_date={day}"
    ]


class SnapshotTable(_Table):
    """A table where each run writes a full snapshot. Earlier versions stay on disk."""

    def before(self, batch_id: int | None) -> DataFrame | None:
        batch_ids = self.batches(batch_id)
        return self._scan(batch_ids[-1:]) if batch_ids else None

    def save(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a new snapshot and return it as read back from disk."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        self._write(rows, batch_id)
        return self._scan([batch_id])


class KeyedTable(_Table):
    """A merge-on-read table with one current row per non-null key, seeded from ``initial``.

    Each batch writes a delta of changed rows. Periodically a batch compacts the table into a full copy instead, so
    a read merges at most one full copy and a bounded number of deltas.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], initial: DataFrame | None = None
    ):
        super().__init__(folder)
        self.keys = list(keys)
        self.initial = initial

    def before(self, batch_id: int | None) -> DataFrame | None:
        batch_ids = self._since_full_copy(batch_id)
        if not batch_ids:
            return self.initial
        full_copy = self._scan(batch_ids[:1])
        if len(batch_ids) == 1:
            return full_copy
        changes = last_per_key(
            self._scan(batch_ids[1:], "batch"), self.keys, "batch"
        ).drop("batch")
        return self._changed(full_copy, changes)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``, which must not also appear in ``rows``."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        changes = rows.selectExpr("*", "false AS _removed")
        if removed is not None:
            changes = union_by_name(
                changes, removed.selectExpr(*self.keys, "true AS _removed")
            )
        if self._is_due_for_full_copy(batch_id):
            stored = self.before(batch_id)
            self._write(
                rows if stored is None else self._changed(stored, changes),
                batch_id,
                is_full_copy=True,
            )
        else:
            self._write(changes, batch_id)

    def start(self, batch_id: int) -> None:
        """Write the initial rows if no earlier batch exists."""
        if not self.batches(batch_id):
            self._write(self.initial, batch_id, is_full_copy=True)

    def merge(
        self,
        source: DataFrame,
        assignments: Mapping[str, str],
        batch_id: int,
        condition: str = "true",
    ) -> None:
        """Update or insert a row for each key in ``source``, like SQL MERGE. Source keys must be unique.

        ``assignments`` and ``condition`` can reference the stored columns (null for new keys) and source struct ``new``.
        """
        stored = self.before(batch_id)
        is_full_copy = self._is_due_for_full_copy(batch_id)
        merge_condition = f"new IS NOT NULL AND ({condition})"
        target = (
            stored if is_full_copy else filter_to_batch_keys(source, stored, self.keys)
        )
        joined = source.selectExpr(*self.keys, "struct(*) AS new").join(
            target.selectExpr("*", "true AS _is_stored"),
            self.keys,
            "full" if is_full_copy else "left",
        )
        select_exprs = [
            (
                f"IF({merge_condition}, {assignments[column]}, {column}) AS {column}"
                if column in assignments
                else column
            )
            for column in stored.columns
        ]
        if is_full_copy:
            self._write(
                joined.where(f"_is_stored OR {merge_condition}").selectExpr(
                    *select_exprs
                ),
                batch_id,
                is_full_copy,
            )
        else:
            self._write(
                joined.where(merge_condition).selectExpr(
                    *select_exprs, "false AS _removed"
                ),
                batch_id,
            )

    def fold(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Aggregate ``rows`` into the table; ``combine`` reduces rows with the table's schema to one per key."""
        updates = combine(rows)
        stored = self.before(batch_id)
        if stored is not None:
            updates = materialize(updates)
            updates = combine(
                union_by_name(updates, filter_to_batch_keys(updates, stored, self.keys))
            )
        self.upsert(updates, batch_id)

    def replace(self, rows: DataFrame, replace_keys: DataFrame, batch_id: int) -> None:
        """Replace the stored rows that match ``replace_keys`` on its columns with ``rows``, writing only the diff."""
        stored = self.before(batch_id)
        if stored is None:
            self.upsert(rows, batch_id)
            return
        rows = materialize(rows)
        matched = stored.join(
            replace_keys, replace_keys.columns, "left_semi"
        ).selectExpr(*rows.columns)
        self.upsert(
            rows.exceptAll(matched),
            batch_id,
            removed=matched.join(rows, self.keys, "left_anti"),
        )

    def _is_due_for_full_copy(self, batch_id: int) -> bool:
        return not 0 < len(self._since_full_copy(batch_id)) < BATCHES_PER_FULL_COPY

    def _since_full_copy(self, batch_id: int | None) -> list[int]:
        batch_ids = []
        for previous_id in reversed(self.batches(batch_id)):
            batch_ids.insert(0, previous_id)
            if (self._batch_folder(previous_id) / _FULL_COPY_FILE).exists():
                break
        return batch_ids

    def _changed(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = stored.join(changes.selectExpr(*self.keys), self.keys, "left_anti")
        return union_by_name(unchanged, changes.where("NOT _removed").drop("_removed"))


class Store:
    """The root directory for a job's tables and streaming checkpoint.

    Rerunning a job with the same path resumes it. Without a path, the job starts from scratch in a new directory
    under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, path or f"{get_shared_dir(spark)}/store-{uuid.uuid4().hex}"
        )

    def log(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / name, partition_by, file_format)

    def delivery_log(self, name: str) -> OffsetKeyedTable:
        return OffsetKeyedTable(self.folder / name)

    def daily_log(
        self,
        name: str,
        sort_by: Sequence[str] = (),
        grain: timedelta = TIMESTAMP_RESOLUTION,
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / name, sort_by, grain)

    def snapshots(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.folder / name)

    def keyed(
        self, name: str, keys: Sequence[str], initial: DataFrame | None = None
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, keys, initial)
