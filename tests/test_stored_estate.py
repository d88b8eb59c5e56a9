"""Tests that jobs return the same rows whether they read from stores or from copies in the data folder."""

import inspect
import os

import pytest

from coldaisle.catalog import discover_jobs
from coldaisle.inventory.upserts import inventory_merge_stream
from coldaisle.plain_sql import build_job_sql
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import run_concurrently
from coldaisle.streaming.server_metrics import server_metric_ingest
from tests.builders import DataFolder
from tests.support import assert_same_rows, read_table, rows_of, run_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "from_stores" in inspect.signature(job).parameters
}
INVENTORY_TABLES = (
    "sites",
    "servers",
    "network_devices",
    "virtual_machines",
    "owner_directory",
    "rack_details",
)


@pytest.fixture(scope="module")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def stores(spark, small_dir, tmp_path_factory) -> list[str]:
    inventory_dir, telemetry_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("inventory", "telemetry")
    )
    run_concurrently(
        spark,
        lambda: inventory_merge_stream(spark, small_dir, inventory_dir),
        lambda: server_metric_ingest(spark, small_dir, telemetry_dir),
    )
    return [inventory_dir, telemetry_dir]


@pytest.fixture(scope="module")
def copied_dir(spark, small_dir, stores, tmp_path_factory) -> str:
    estate = load_estate_with_stores(spark, small_dir, stores)
    folder = DataFolder(tmp_path_factory.mktemp("copied"))
    tables = {name: rows_of(estate.table(name)) for name in INVENTORY_TABLES}
    tables["server_metrics"] = [
        row | {"msg_offset": n} for n, row in enumerate(rows_of(estate.server_metrics))
    ]
    assert all(
        len(tables[name]) != len(read_table(small_dir, name))
        for name in ("servers", "server_metrics")
    )
    folder.copy_from(small_dir, leave_out=tables)
    return folder.add(**tables)


@pytest.fixture(scope="module")
def results(ahead_of_time, spark, small_dir, stores, copied_dir):
    def run_job(job_name: str) -> tuple[list[dict], list[dict]]:
        job = JOBS[job_name]
        sql = build_job_sql(JOBS[job_name])
        expected = run_sql(sql, copied_dir) if sql else rows_of(job(spark, copied_dir))
        return rows_of(job(spark, small_dir, from_stores=stores)), expected

    return ahead_of_time(run_job)


@pytest.mark.parametrize("case", JOBS)
def test_job_reads_stored_inventory_and_telemetry(case, results):
    assert_same_rows(*results[case].result())
