"""Tests for stored tables under retries, failures and long sequences of batches."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from coldaisle import Store, TimeRange
from coldaisle.sinks import tables
from coldaisle.streaming.server_metrics import server_metric_ingest
from coldaisle.telemetry.retention import telemetry_retention
from tests.builders import NOW, at, metric, server
from tests.support import get_executed_plan, rows_of, collect_values


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, v int"
    )


def test_batch_append_is_idempotent_and_atomic(spark, store, pairs):
    log = store.log("log")
    log.append_unseen(pairs(a=1), ["key"], "v", 0)
    with pytest.raises(PySparkException):
        log.append(pairs(b=0).selectExpr("key", "CAST(1 div v AS int) AS v"), 1)
    assert collect_values(log.read(), "key") == ["a"]
    for _ in range(2):
        log.append_unseen(pairs(a=0, b=2), ["key"], "v", 1)
    assert collect_values(log.read(), "key", "v") == [("a", 1), ("b", 2)]
    assert collect_values(log.before(1), "key") == ["a"]
    assert collect_values(spark.read.parquet(log.folder.uri), "key", "batch") == [
        ("a", 0),
        ("b", 1),
    ]


@pytest.mark.parametrize("kind", [Store.log, Store.daily_log, Store.delivery_log])
def test_late_duplicates_are_detected_among_candidate_rows(spark, store, kind):
    def make_samples(*days: int):
        return spark.createDataFrame(
            pa.table(
                {"observed_at": [at(days=day) for day in days], "msg_offset": days}
            )
        )

    log = kind(store, "log")
    for batch_id in range(3):
        log.append(make_samples(2 * batch_id, 2 * batch_id + 1), batch_id)
    late_df = make_samples(2, 5, 6)
    assert collect_values(
        log.unseen(late_df, ["observed_at", "msg_offset"], "msg_offset", 3),
        "msg_offset",
    ) == [6]
    expected_candidates = {
        Store.log: [0, 1, 2, 3, 4, 5],
        Store.daily_log: [2, 5],
        Store.delivery_log: [2, 3, 4, 5],
    }
    assert (
        collect_values(log.rivals(late_df, 3), "msg_offset")
        == expected_candidates[kind]
    )


def test_duplicate_lookup_skips_files_outside_batch_time_range(
    spark, folder, store_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    folder.add(servers=[server("s")])
    for hours in range(3):
        folder.add(
            server_metrics=[
                metric(10 * hours + n, "s", at(hours=hours, minutes=n))
                for n in range(10)
            ]
        )
        server_metric_ingest(session, folder.path, store_dir)

    def count_scanned_and_matched(*timestamps) -> tuple[int, int]:
        batch_df = session.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "observed_at timestamp"
        )
        candidates_df = (
            Store(session, store_dir).daily_log("server_telemetry").rivals(batch_df, 3)
        )
        match_count = len(candidates_df.collect())
        scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value(), match_count

    new_timestamp = at(hours=2, minutes=10)
    assert count_scanned_and_matched(new_timestamp, None) == (0, 0)
    assert count_scanned_and_matched(new_timestamp, at(minutes=9)) == (10, 1)


def test_coalesce_ranges_merges_smallest_gaps_first():
    ranges = [(40, 41), (0, 2), (3, 5), (20, 22), (-9, -8)]
    assert tables.coalesce_ranges(ranges, 3) == [(-9, 5), (20, 22), (40, 41)]
    assert tables.coalesce_ranges(ranges, 1) == [(-9, 41)]
    assert tables.coalesce_ranges(ranges, 9) == sorted(ranges)
    assert tables.coalesce_ranges([], 3) == []


def test_keyed_table_merges_deltas_with_full_snapshots(store, pairs, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_FULL_COPY", 3)
    table, expected = store.keyed("table", ["key"], initial=pairs(a=0, b=0)), {
        "a": 0,
        "b": 0,
    }
    batches = [
        ({"a": 1}, ""),
        ({"c": None}, "b"),
        ({"b": 3}, "a"),
        ({"d": 4}, "c"),
        ({}, "d"),
        ({"b": None}, ""),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(
            pairs(**upserts), batch_id, removed=pairs(**dict.fromkeys(deleted_keys))
        )
        expected = {
            key: v for key, v in (expected | upserts).items() if key not in deleted_keys
        }
        assert dict(collect_values(table.read(), "key", "v")) == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
        "batch=5",
    }


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.snapshots("missing").read()


def test_time_range_prunes_date_partitions(spark, store):
    log = store.daily_log("days")
    log.append(
        spark.createDataFrame(
            [(at(days=-n),) for n in range(5)], "observed_at timestamp"
        )
    )
    recent_df = TimeRange.last(timedelta(days=1)).narrow(log.read())
    assert recent_df.count() == 2
    assert "PartitionFilters: [isnotnull(observed_date" in get_executed_plan(recent_df)


def test_retention_deletes_current_run_partitions_and_soft_deletes_earlier_ones(
    spark, folder, store_dir
):
    timestamps = [at(days=-30, microseconds=-1), at(days=-30), at(days=-29)]
    folder.add(
        server_metrics=[
            metric(n, "s", timestamp) for n, timestamp in enumerate(timestamps)
        ]
    )
    report_df = telemetry_retention(spark, folder.path, store_dir)
    first_rows = rows_of(report_df.orderBy("observed_date"))
    retained_rows = [(date(2025, 3, 2), False, 1), (date(2025, 3, 3), False, 1)]
    assert collect_values(report_df, "observed_date", "expired", "samples_after") == [
        (date(2025, 3, 1), True, 0),
        *retained_rows,
    ]
    assert not list(Path(store_dir).rglob("observed_date=2025-03-01"))
    assert (
        rows_of(
            telemetry_retention(spark, folder.path, store_dir).orderBy("observed_date")
        )
        == first_rows
    )

    later_report_df = telemetry_retention(
        spark, folder.path, store_dir, NOW + timedelta(days=1, hours=5)
    )
    assert collect_values(
        later_report_df, "observed_date", "samples_before", "expired", "samples_after"
    ) == [
        (date(2025, 3, 1), 1, True, 0),
        (date(2025, 3, 2), 1, True, 0),
        (date(2025, 3, 3), 1, False, 1),
    ]
    store = Store(spark, store_dir)
    assert collect_values(
        store.daily_log("server_samples").read(), "observed_date"
    ) == [date(2025, 3, 3)]
    (reclaimable_path,) = collect_values(
        store.snapshots("reclaimable_folders").read(), "path"
    )
    assert (
        reclaimable_path.endswith("observed_date=2025-03-02")
        and Path(reclaimable_path).exists()
    )
