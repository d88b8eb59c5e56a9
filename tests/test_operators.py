"""Tests for the generic DataFrame operators, with inputs that span partition, chunk and block boundaries."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from coldaisle.operators import relational
from coldaisle.operators.dedupe import first_per_key, last_per_key
from coldaisle.operators.graph import shortest_paths, connected_components
from coldaisle.operators.ordering import number_rows, number_rows_per_group, top_rows
from coldaisle.operators.relational import (
    aggregate,
    aggregate_with_total,
    join_aggregate,
)
from coldaisle.operators.rolling import detect_rolling_outliers
from coldaisle.operators.sequences import with_preceding_and_following_sums
from tests.support import assert_same_rows, get_executed_plan, rows_of, collect_values


@pytest.mark.parametrize("value_type", ["double", "string"])
def test_first_and_last_per_key_preserve_nulls(spark, value_type):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 5), ("a", 3, None), ("b", 9, None)],
        "key string, n int, v int",
    )
    df = df.selectExpr("key", "n", f"CAST(v AS {value_type}) AS v")
    assert collect_values(first_per_key(df, ["key"], "n"), "key", "n", "v") == [
        ("a", 1, None),
        ("b", 9, None),
    ]
    assert collect_values(last_per_key(df, ["key"], "n"), "key", "n", "v") == [
        ("a", 3, None),
        ("b", 9, None),
    ]


def test_aggregate_includes_total_row_even_for_empty_input(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2)], "key string, v int")
    for input_df, expected in (
        (df, [("All", 2), ("a", 2), ("b", 1)]),
        (df.limit(0), [("All", 0)]),
    ):
        assert (
            collect_values(
                aggregate_with_total(input_df, "key", "count(DISTINCT v) AS n"),
                "key",
                "n",
            )
            == expected
        )


def test_rows_are_numbered_across_partitions(scattered):
    df = scattered.range(5000).selectExpr("id", "IF(id % 3 = 0, 0, id % 7) AS key")
    assert collect_values(number_rows(df, [F.desc("id")], "n"), "id", "n") == [
        (i, 5000 - i) for i in range(5000)
    ]
    assert collect_values(top_rows(df, [F.desc("id")], 2, "n"), "id", "n") == [
        (4998, 2),
        (4999, 1),
    ]
    assert number_rows(df.limit(0), ["id"], "n").isEmpty()

    numbered_rows = collect_values(
        number_rows_per_group(df, ["key"], ["id"], "n"), "key", "id", "n", "group_size"
    )
    for _, group_rows in itertools.groupby(numbered_rows, key=lambda row: row[0]):
        positions = [row[2:] for row in group_rows]
        assert positions == [(n + 1, len(positions)) for n in range(len(positions))]


@pytest.mark.parametrize("partitions, rows_per_batch", [(1, 1000), (3, 2), (40, 7)])
def test_rolling_outliers_match_window_function_reference(
    scattered, partitions, rows_per_batch
):
    scattered.conf.set("spark.sql.shuffle.partitions", partitions)
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    metric_exprs = {
        "dense": "sin(id * id)",
        "sparse": "IF(id % 22 = 0, cos(id * id), NULL)",
        "flat": "IF(id % 30 = 0, 9D, 0.1D)",
    }
    df = scattered.range(600).selectExpr(
        "IF(id % 2 = 0, 0, id % 90) AS key",
        "id AS t",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
    )
    window = "OVER (PARTITION BY key, metric_name ORDER BY t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"
    expected_df = (
        df.unpivot(["key", "t"], None, "metric_name", "value")
        .dropna()
        .selectExpr(
            "*",
            f"avg(value) {window} AS mean",
            f"stddev(value) {window} AS spread",
            f"count(*) {window} AS n",
        )
        .where("n = 5 AND abs(value - mean) > spread AND spread > 0")
        .selectExpr("* EXCEPT (spread, n)", "abs(value - mean) / spread AS score")
    )
    assert_same_rows(
        rows_of(detect_rolling_outliers(df, "key", "t", list(metric_exprs), 5, 1.0)),
        rows_of(expected_df),
    )


def test_preceding_and_following_sums_span_partitions_within_group(scattered):
    df = scattered.range(300).selectExpr("id < 250 AS key", "id AS t", "id AS v")
    expected = [
        (t, sum(range(start, t)), sum(range(t + 1, end)))
        for start, end in ((0, 250), (250, 300))
        for t in range(start, end)
    ]
    assert (
        collect_values(
            with_preceding_and_following_sums(df, ["key"], ["t"], ["v"]),
            "t",
            "v_earlier",
            "v_later",
        )
        == expected
    )


def test_join_aggregate_allows_skew_join_optimization(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    facts_df = session.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "hash(id) AS v"
    )
    joined_df = join_aggregate(
        facts_df, aggregate(facts_df, ["key"], "count(*) AS size"), "key"
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_connected_components_handle_long_chain_large_hub_and_loops(spark):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(2000)]
    star = [("z-hub", f"s{n:04}") for n in range(5000)]
    degenerate_edges = [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    edges_df = spark.createDataFrame(
        chain + star + degenerate_edges, "source string, target string"
    )
    components = [
        set(itertools.chain(*edges)) for edges in (chain, star, degenerate_edges[:1])
    ]
    expected = sorted(
        (min(component), vertex) for component in components for vertex in component
    )
    assert (
        collect_values(connected_components(edges_df), "component", "vertex")
        == expected
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_connected_components_match_label_propagation_on_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(230)]
    labels = {vertex: vertex for edge in edges if edge[0] != edge[1] for vertex in edge}
    for source, target in edges * 100:
        if source != target:
            labels[source] = labels[target] = min(labels[source], labels[target])
    components_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    assert collect_values(components_df, "vertex", "component") == sorted(
        labels.items()
    )


@pytest.mark.parametrize("broadcast_limit", [0, relational.BROADCAST_LIMIT_BYTES])
def test_shortest_paths_match_bellman_ford(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    edges = [
        (f"v{rng.randrange(25)}", f"v{rng.randrange(25)}", rng.randrange(4))
        for _ in range(80)
    ]
    distances = {"v0": (0, 0)}
    for source, target, cost in edges * 25:
        if source in distances:
            candidate = (distances[source][0] + cost, distances[source][1] + 1)
            distances[target] = min(candidate, distances.get(target, candidate))
    edges_df = spark.createDataFrame(edges, "source string, target string, cost bigint")
    paths = collect_values(shortest_paths(edges_df, "v0"), "vertex", "cost", "hops")
    assert len(distances) > 15 and paths == sorted(
        (vertex, *distance) for vertex, distance in distances.items()
    )


def test_shortest_paths_handle_long_chain_into_large_hub(spark):
    chain = [(f"c{n}", f"c{n + 1}", 1) for n in range(24)]
    spokes = [("c24", f"s{n}", 2) for n in range(5000)]
    edges_df = spark.createDataFrame(
        [*chain, *spokes, ("c0", "c24", 25)],
        "source string, target string, cost bigint",
    )
    expected = [(f"c{n}", n, n) for n in range(25)] + [
        (target, 26, 25) for _, target, _ in spokes
    ]
    assert collect_values(
        shortest_paths(edges_df, "c0"), "vertex", "cost", "hops"
    ) == sorted(expected)
