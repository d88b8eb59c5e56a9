from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from coldaisle import build_session
from coldaisle.sources import blocks
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("coldaisle tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """A session with AQE partition coalescing disabled, so small shuffles still span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def splitting(spark, monkeypatch):
    """A session that reads even small files as multiple input splits, each with multiple chunks of lines."""
    monkeypatch.setattr(blocks, "LINES_PER_PIECE", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    """A data directory of empty source tables for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="module")
def ahead_of_time(request):
    """A function that submits ``run_case(case)`` to a thread pool for each of the module's selected cases.

    It returns futures keyed by case. Small Spark jobs mostly wait, so running them concurrently speeds up the suite.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    selected = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in selected
        if "case" in item.callspec.params
    )
    yield lambda run_case: {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
