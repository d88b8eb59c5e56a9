"""Test data builders for the source tables. Each builder supplies defaults that a test can override."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldaisle.plans.scope import DEFAULT_AS_OF as NOW
from coldaisle.sources.schemas import COUNTER_MEASURES, DOUBLE_MEASURES, SCHEMAS
from tests.support import read_table


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


class DataFolder:
    """A directory of Parquet tables. Each ``add`` call appends one file to each given table."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        for table in SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)

    def add(self, **tables: Iterable[dict]) -> str:
        for table, rows in tables.items():
            table_dir = self.root / f"{table}.parquet"
            file = table_dir / f"delivery-{len(list(table_dir.iterdir())):04}.parquet"
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            temp_file = file.with_name(f"_{file.name}")
            pq.write_table(
                pa.Table.from_pylist(list(rows), _arrow_schema(table)), temp_file
            )
            temp_file.rename(file)
        return self.path

    def replace(self, **tables: Iterable[dict]) -> str:
        for table in tables:
            for file in (self.root / f"{table}.parquet").iterdir():
                file.unlink()
        return self.add(**tables)

    def copy_from(self, data_dir: str, leave_out: Iterable[str] = ()) -> str:
        return self.add(
            **{
                table: read_table(data_dir, table)
                for table in SCHEMAS
                if table not in leave_out
            }
        )


class FakeBroker:
    """A fake Kafka broker backed by Parquet files with the columns of Spark's Kafka connector."""

    _SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.path = spark, str(root)

    def add(self, *records: tuple[str, int, int, object]) -> None:
        """Publish records given as ``(topic, partition, offset, message)`` tuples."""
        rows = [
            (*metadata, None, json.dumps(message, default=datetime.isoformat).encode())
            for *metadata, message in records
        ]
        schema = to_arrow_schema(StructType.fromDDL(self._SCHEMA))
        pq.write_to_dataset(pa.table(list(zip(*rows)), schema=schema), self.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._SCHEMA).parquet(self.path)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to the default as-of time."""
    return NOW + timedelta(**offset)


def message_id(number: int) -> str:
    return str(uuid.UUID(int=number))


def site(key: str, **fields) -> dict:
    defaults = {
        "site_type": "data_center",
        "status": "active",
        "environment": "production",
        "health_status": "healthy",
    }
    return {
        "site_key": key,
        "name": key.title(),
        **defaults,
        "attributes": "{}",
        "racks": [],
        "vlans": [],
        **fields,
    }


def rack(rack_id: str, **fields) -> dict:
    location = {
        "room_key": "hall",
        "row_key": "a",
        "rack_key": rack_id,
        "name": rack_id.title(),
    }
    defaults = {
        "rack_units": 48,
        "used_rack_units": 0,
        "current_power_watts": 0,
        "status": "active",
    }
    return {
        "rack_id": rack_id,
        **location,
        **defaults,
        "health_status": "healthy",
        **fields,
    }


def server(key: str, **fields) -> dict:
    defaults = {
        "server_type": "physical",
        "status": "active",
        "health_status": "healthy",
        "environment": "production",
    }
    monitoring = {
        "criticality": "medium",
        "monitoring_status": "monitored",
        "last_seen_at": NOW,
        "attributes": "{}",
    }
    components = {
        name: [] for name in ("cpus", "memory_modules", "gpus", "disks", "nics")
    }
    identifiers = {
        "server_key": key,
        "hostname": f"{key}.example",
        "serial_number": f"serial-{key}",
    }
    return {**identifiers, **defaults, **monitoring, **components, **fields}


def nic(name: str, switch_key: str, **fields) -> dict:
    cabling = {
        "switch_key": switch_key,
        "switch_interface": "p1",
        "status": "up",
        "redundancy_role": "primary",
    }
    return {"interface_name": name, "ip_addresses": [], **cabling, **fields}


def vm(key: str, **fields) -> dict:
    resources = {"vcpu_count": 2, "memory_bytes": 2**33, "ip_addresses": []}
    defaults = {
        "status": "running",
        "health_status": "healthy",
        "monitoring_status": "monitored",
    }
    utilization = {
        f"{resource}_utilization_pct": Decimal(10)
        for resource in ("cpu", "memory", "storage")
    }
    reliability = {
        "uptime_pct": Decimal(100),
        "backup_status": "protected",
        "last_seen_at": at(days=-1),
    }
    return {
        "vm_key": key,
        "name": key.title(),
        **resources,
        **defaults,
        **utilization,
        **reliability,
        **fields,
    }


def device(key: str, **fields) -> dict:
    defaults = {
        "device_type": "switch",
        "status": "active",
        "attributes": "{}",
        "interfaces": [],
        "links": [],
    }
    return {"device_key": key, "hostname": key, **defaults, **fields}


def link(key: str, target: str | None, **fields) -> dict:
    defaults = {
        "link_type": "fiber",
        "bandwidth_bps": 10**10,
        "utilization_pct": Decimal(1),
        "latency_ms": Decimal(1),
    }
    return {
        "link_key": key,
        "target_device_key": target,
        **defaults,
        "status": "up",
        **fields,
    }


def application(key: str, **fields) -> dict:
    defaults = {
        "environment": "production",
        "criticality": "medium",
        "status": "active",
    }
    array_fields = {"hosting": [], "components": [], "service_keys": []}
    return {
        "application_key": key,
        "name": key.title(),
        **defaults,
        **array_fields,
        **fields,
    }


def cluster(key: str, **fields) -> dict:
    array_fields = {"namespaces": ["main"], "nodes": [], "workloads": [], "pods": []}
    return {
        "cluster_key": key,
        "name": key.title(),
        "status": "active",
        **array_fields,
        **fields,
    }


def node(uid: str, **fields) -> dict:
    return {"node_uid": uid, "name": uid, "status": "ready", **fields}


def pod(uid: str, application_index: str | None = None, **fields) -> dict:
    labels = (
        {} if application_index is None else {"application_index": application_index}
    )
    defaults = {"namespace": "main", "phase": "Running", "containers": []}
    return {"pod_uid": uid, "name": uid, "labels": labels, **defaults, **fields}


def alert(
    entity_type: str, entity_key: str, opened_at: datetime = NOW, **fields
) -> dict:
    target = {
        "entity_type": entity_type,
        "entity_key": entity_key,
        "opened_at": opened_at,
    }
    defaults = {"severity": "warning", "status": "open", "title": "Something is off"}
    return {
        "alert_key": f"{entity_type}/{entity_key}/{opened_at}",
        **target,
        **defaults,
        **fields,
    }


def metric(offset: int, server_key: str, observed_at: datetime, **measures) -> dict:
    defaults = {
        **dict.fromkeys(DOUBLE_MEASURES, 1.0),
        **dict.fromkeys(COUNTER_MEASURES, 1),
        "available": True,
    }
    metadata = {
        "msg_offset": offset,
        "event_id": message_id(offset),
        "source": "probe",
        "is_simulated": False,
    }
    return {
        **metadata,
        "server_key": server_key,
        "observed_at": observed_at,
        "metrics": {**defaults, **measures},
    }


def event(offset: int, topic: str, payload: dict, **fields) -> dict:
    metadata = {
        "msg_offset": offset,
        "message_id": message_id(offset),
        "source_type": "api",
        "source_system": "probe",
    }
    defaults = {
        "event_type": "test.event",
        "observed_at": NOW,
        "received_at": NOW,
        "is_simulated": False,
        "labels": "{}",
    }
    return {
        **metadata,
        "topic": topic,
        **defaults,
        "payload": json.dumps(payload),
        **fields,
    }


def landing_file(
    file_id: int, folder: str, name: str, content: str | bytes, **fields
) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {
        "file_id": file_id,
        "arrived_at": NOW,
        "folder": folder,
        "file_name": name,
        "content": data,
        **fields,
    }


def write_landing_files(folder: Path, files: dict[str, bytes]) -> list[str]:
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return [str(folder / name) for name in files]


def row_message(offset: int, entity_type: str, data: dict, **fields) -> dict:
    metadata = {
        "msg_offset": offset,
        "message_id": f"m{offset}",
        "file_run_id": f"run-{offset}",
        "file_name": "f.csv",
    }
    defaults = {"row_number": 2, "received_at": at(seconds=offset)}
    return {**metadata, "entity_type": entity_type, **defaults, "data": data, **fields}
