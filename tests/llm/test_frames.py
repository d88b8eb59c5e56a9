"""Tests for the DataFrame utilities shared by several operators."""

import threading

import pyarrow as pa
import pytest

from coldaisle.llm.frames import materialize_bucketed, with_input_prefetch, probe
from tests.support import get_executed_plan, collect_values


def test_prefetches_input_while_output_is_blocked():
    second_batch_requested = threading.Event()

    def input_batches():
        yield pa.record_batch({"n": [0]})
        second_batch_requested.set()
        yield from (pa.record_batch({"n": [n]}) for n in (1, 2, 3))

    results = with_input_prefetch(lambda batches: batches, patience=0.01)(
        input_batches()
    )
    first = next(results)
    assert second_batch_requested.wait(timeout=30)
    assert pa.concat_batches([first, *results])["n"].to_pylist() == [0, 1, 2, 3]


def test_prefetch_error_is_propagated_not_treated_as_end_of_input():
    failed = threading.Event()

    def input_batches():
        yield pa.record_batch({"n": [0]})
        failed.set()
        raise MemoryError

    results = with_input_prefetch(lambda batches: batches, patience=0.01)(
        input_batches()
    )
    next(results)
    assert failed.wait(timeout=30)
    with pytest.raises(MemoryError):
        next(results)


def test_probe_matches_targets_by_key_across_batches_and_drops_unmatched_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    targets = session.range(0, 6, 2).selectExpr("id AS key", "100 * id AS base")
    probes = session.range(60).selectExpr("id % 6 AS key", "id AS step")

    def make_adder(target):
        return lambda batch: (
            (target["base"].as_py() + row["step"],) for row in batch.to_pylist()
        )

    sums = collect_values(
        probe(targets, probes, ["key"], make_adder, "total bigint"), "total"
    )
    assert sums == sorted(100 * (n % 6) + n for n in range(0, 60, 2))


def test_materialize_bucketed_avoids_group_by_shuffle_and_drops_temp_table(spark):
    counts = (
        materialize_bucketed(spark.range(10).selectExpr("id % 2 AS key"), "key")
        .groupBy("key")
        .count()
    )
    assert collect_values(counts, "key", "count") == [
        (0, 5),
        (1, 5),
    ] and "Exchange" not in get_executed_plan(counts)
    assert not spark.catalog.listTables(pattern="bucketed*")
