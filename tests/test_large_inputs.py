"""Tests that query plans keep per-task memory and the number of passes over an input bounded."""

from coldaisle import Scope
from coldaisle.operators.dedupe import first_per_key, last_per_key
from coldaisle.telemetry.fleet import fleet_metric_series
from tests.builders import NOW, metric, rack, server, site
from tests.support import get_executed_plan, collect_values

CPU = "cpu_utilization_percent"


def test_deduplicating_wide_rows_uses_single_min_by_aggregate(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 5.0), ("a", None, 7.0)], "key string, n int, v double"
    )
    wide_df = df.selectExpr("key", "n", *(f"v AS v{i}" for i in range(16)))
    first_df = first_per_key(wide_df, ["key"], "n")
    assert get_executed_plan(first_df).count("partial_min_by") == 1
    assert collect_values(first_df, "n", "v0", "v15") == [(1, None, None)]
    assert collect_values(last_per_key(wide_df, ["key"], "n"), "n", "v0", "v15") == [
        (2, 5, 5)
    ]


def test_fleet_series_repartitions_by_server_before_deduplicating(spark, folder):
    folder.add(
        sites=[site("hq", racks=[rack("r")])],
        servers=[server(key, rack_id="r") for key in "ab"],
    )
    readings = [
        (2, "a", 90.0),
        (1, "a", 10.0),
        (1, "a", 10.0),
        (3, "b", 30.0),
        (4, "stranger", 99.0),
    ]
    folder.add(
        server_metrics=[
            metric(offset, key, NOW, **{CPU: cpu}) for offset, key, cpu in readings
        ]
    )
    series_df = fleet_metric_series(spark, folder.path)
    dedupe_input_plan = get_executed_plan(series_df).rpartition("partial_min_by")[2]
    assert (
        "Exchange hashpartitioning(server_key"
        in dedupe_input_plan.partition("FileScan")[0]
    )
    assert collect_values(series_df, "servers", CPU) == [(2, 20)]
    assert collect_values(
        fleet_metric_series(spark, folder.path, Scope(server_key="a")), "servers", CPU
    ) == [(1, 10)]
