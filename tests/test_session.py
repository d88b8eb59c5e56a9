"""Tests for checkpoint directory selection, skew join settings and error handling in concurrent actions."""

import threading
from unittest.mock import Mock

import pytest

from coldaisle import Estate
from coldaisle.session import SKEW_SETTINGS, run_concurrently, get_shared_dir


def make_mock_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


@pytest.mark.parametrize("current", [None, "hdfs://cluster/shared-by-others/1"])
def test_uses_configured_checkpoint_dir(current):
    session = make_mock_session("yarn", "hdfs://cluster/shared", current)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared"
    )


def test_reuses_existing_checkpoint_dir_under_configured_path():
    session = make_mock_session("yarn", "hdfs:///shared/", "hdfs://cluster/shared/1")
    assert get_shared_dir(session) == "hdfs://cluster/shared/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


@pytest.mark.parametrize("opted_out", [False, True])
def test_caller_session_optimizes_skewed_join_unless_opted_out(spark, opted_out):
    session = spark.newSession()
    samples_df = session.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS server", "xxhash64(id) AS reading"
    )
    servers_df = session.range(30_000).selectExpr("id AS server")
    for setting in SKEW_SETTINGS:
        session.conf.unset(setting)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    if opted_out:
        session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")

    estate = Estate(session, server_metrics=samples_df, servers=servers_df)
    peaks_df = (
        estate.server_metrics.join(estate.servers, "server")
        .groupBy("server")
        .max("reading")
    )
    assert len(peaks_df.collect()) == 20_001
    assert (
        "skew=true" in peaks_df._jdf.queryExecution().executedPlan().toString()
    ) != opted_out


def test_run_concurrently_raises_only_after_other_actions_finish(spark):
    finished = threading.Event()

    def slow_action():
        finished.wait(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished.is_set()
