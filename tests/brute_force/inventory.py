"""Reference implementation of inventory ingestion: applies uploads and row messages sequentially to dictionaries."""

from __future__ import annotations

import hashlib
import ipaddress
import json
import re
import uuid
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from coldaisle.inventory.cells import Cell
from coldaisle.inventory.entities import ENTITIES, Entity
from tests.brute_force.events import parse_csv_rows
from tests.support import read_table


def validate_uploads(files: list[dict]) -> list[dict]:
    """Return each inventory CSV upload with its status, parsed ``rows`` and validation ``errors``."""
    uploads = [
        file
        for file in files
        if file["folder"] == "inventory" and file["file_name"].endswith(".csv")
    ]
    seen, results = set(), []
    for file in sorted(
        uploads,
        key=lambda file: (file["arrived_at"], file["file_name"], file["file_id"]),
    ):
        stem = file["file_name"][:-4].lower() + "_"
        entity_type = next(
            (name for name in ENTITIES if stem.startswith(name + "_")), "unsupported"
        )
        dedup_key = (entity_type, hashlib.sha256(file["content"]).hexdigest())
        rows, errors = (
            ([], [])
            if dedup_key in seen
            else _read_upload(entity_type, file["content"])
        )
        status = (
            "duplicate" if dedup_key in seen else "rejected" if errors else "published"
        )
        seen.add(dedup_key)
        results.append(
            {
                **file,
                "entity_type": dedup_key[0],
                "sha256": dedup_key[1],
                "status": status,
                "rows": rows,
                "errors": errors,
            }
        )
    return results


def _read_upload(entity_type: str, content: bytes) -> tuple[list[dict], list[tuple]]:
    if entity_type not in ENTITIES:
        return [], [(None, "UNSUPPORTED_FILE", [], [])]
    try:
        header, *records = parse_csv_rows(content) or [[]]
    except UnicodeDecodeError:
        return [], [(None, "INVALID_CSV", [], [])]
    expected = ENTITIES[entity_type].columns
    if set(header) != set(expected):
        return [], [
            (
                1,
                "INVALID_HEADERS",
                *(
                    [n for n in a if n not in b]
                    for a, b in ((expected, header), (header, expected))
                ),
            ),
        ]
    if malformed := [
        (n + 2, "MALFORMED_ROW", [], [])
        for n, cells in enumerate(records)
        if len(cells) != len(header)
    ]:
        return [], malformed
    rows = [
        dict(zip(header, map(str.strip, cells)))
        for cells in records
        if "".join(cells).strip()
    ]
    return rows, [] if rows else [(None, "EMPTY_FILE", [], [])]


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _parse_ip(text: str) -> str:
    ipaddress.ip_interface(text)
    return text


def _parse_cell(cell: Cell, raw_value: str | None):
    text = (raw_value or "").strip() or cell.default
    if cell.kind == "ip list":
        return [
            _parse_ip(item.strip()) for item in (text or "").split(";") if item.strip()
        ]
    if text is None or cell.kind == "text":
        return text
    if bits := {"short": 15, "int": 31, "long": 63}.get(cell.kind):
        _require(
            re.fullmatch("[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
        )
        return int(text)
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", cell.kind):
        precision, scale = map(int, decimal_match.groups())
        _require(
            re.fullmatch(r"[-+.0-9eE]+", text) and abs(float(text)) < 10**precision
        )
        rounded = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        _require(abs(rounded) < 10 ** (precision - scale))
        return rounded
    if cell.kind == "date":
        _require(re.fullmatch(r"\d{4}-\d\d-\d\d", text))
        return date.fromisoformat(text)
    if cell.kind == "mac":
        octets = re.split("[:-]", text.lower())
        _require([len(bytes.fromhex(octet)) for octet in octets] == [1] * 6)
        return ":".join(octets)
    return (
        _parse_ip(text)
        if cell.kind == "ip"
        else bool(["false", "true"].index(text.lower()))
    )


def _satisfies_limit(constraint: str, value, row: dict) -> bool:
    match constraint.split():
        case ["IN", *_]:
            return value in re.findall("'(.*?)'", constraint)
        case ["BETWEEN", low, "AND", high]:
            return int(low) <= value <= int(high)
        case [">", bound]:
            return value > int(bound)
        case [">=", bound]:
            return value >= int(row.get(bound, bound))
    raise NotImplementedError(constraint)


def parse_row(entity: Entity, data: dict) -> dict | None:
    """Parse a row into typed values, or return ``None`` if any value fails validation."""
    row = {}
    try:
        for cell in entity.cells:
            value = row[cell.name] = _parse_cell(cell, data.get(cell.name))
            _require(
                not cell.is_required
                if value is None
                else not cell.limit or _satisfies_limit(cell.limit, value, row)
            )
    except ValueError:
        return None
    return row


class Inventory:
    """The fourteen inventory tables, held in memory as dictionaries indexed by primary key."""

    def __init__(self, data_dir: str):
        self.tables = {name: {} for name in ENTITIES}
        self.holders = defaultdict(set)
        for site in read_table(data_dir, "sites"):
            self._store("sites", site)
            for rack in site["racks"]:
                self._store("racks", {"site_key": site["site_key"], **rack})
                for name in ("rooms", "rows"):
                    self._store(
                        name,
                        {
                            column: {**site, **rack}[column]
                            for column in ENTITIES[name].key
                        },
                    )
        component_columns = {
            "server_cpus": "cpus",
            "server_memory": "memory_modules",
            "server_gpus": "gpus",
            "server_storage": "disks",
        }
        for server in read_table(data_dir, "servers"):
            self._store("servers", server)
            for name, column in component_columns.items():
                for component in server[column]:
                    self._store(name, {"server_key": server["server_key"], **component})
            for nic in server["nics"]:
                self._store(
                    "network_interfaces",
                    {
                        "parent_type": "server",
                        "parent_key": server["server_key"],
                        **nic,
                    },
                )
            if server["hypervisor_key"] is not None:
                self._store(
                    "hypervisors",
                    {
                        n: server[n]
                        for n in ("hypervisor_key", "server_key", "hypervisor_type")
                    },
                )
        for device in read_table(data_dir, "network_devices"):
            self._store("network_devices", device)
            parent = {
                "parent_type": "network_device",
                "parent_key": device["device_key"],
            }
            for interface in device["interfaces"]:
                self._store("network_interfaces", {**parent, **interface})
        for vm in read_table(data_dir, "virtual_machines"):
            self._store("virtual_machines", vm)

    def _store(self, entity_type: str, row: dict) -> None:
        entity = ENTITIES[entity_type]
        self.tables[entity_type][self._key(entity, row)] = {"applied": 0, **row}
        self._holders(entity, row).add(self._key(entity, row))

    @staticmethod
    def _key(entity: Entity, row: dict) -> tuple:
        return tuple(row[column] for column in entity.key)

    def _holders(self, entity: Entity, row: dict) -> set:
        return (
            self.holders[entity.name, *(row[column] for column in entity.unique)]
            if entity.unique
            else set()
        )

    def _has_parent(self, entity: Entity, row: dict) -> bool:
        if "parent_type" in row:
            return (row["parent_key"],) in self.tables[row["parent_type"] + "s"]
        return all(
            self._key(ENTITIES[name], row) in self.tables[name]
            for name in entity.parents
        )

    def apply(self, entity_type: str, data: dict, received_at) -> bool:
        """Validate and upsert one row, and return whether it was applied."""
        entity = ENTITIES.get(entity_type)
        row = entity and parse_row(entity, data)
        if not row:
            return False
        key = self._key(entity, row)
        if not self._has_parent(entity, row):
            if entity_type != "virtual_machines":
                return False
            row["hypervisor_key"] = None
        if entity.is_racked:
            lookup_key = (row.pop("site_key"), row.pop("rack_key"))
            matches = [
                rack["rack_id"]
                for rack_pk, rack in self.tables["racks"].items()
                if rack_pk[::3] == lookup_key
            ]
            if len(matches) > 1:
                return False
            row["rack_id"] = matches[0] if matches else None
        if self._holders(entity, row) - {key}:
            return False
        existing = self.tables[entity_type].get(key) or {
            **row,
            "created_at": received_at,
            "applied": 0,
        }
        if entity_type == "racks" and "rack_id" not in existing:
            key_json = json.dumps(key, separators=(",", ":"), ensure_ascii=False)
            existing["rack_id"] = str(
                uuid.UUID(hashlib.md5(key_json.encode()).hexdigest())
            )
        audit_fields = {
            "updated_at": received_at,
            "last_seen_at": received_at,
            "source_key": "customer-csv",
            "is_simulated": False,
        }
        immutable_fields = {name: existing[name] for name in entity.fixed}
        self._store(
            entity_type,
            {
                **existing,
                **row,
                **immutable_fields,
                **audit_fields,
                "applied": existing["applied"] + 1,
            },
        )
        return True

    def consume(
        self, messages: list[dict], retry_rejected: bool = True
    ) -> dict[str, bool]:
        """Apply messages in offset order and return a mapping from message id to whether it was applied."""
        outcomes = {}
        for _, message in sorted(
            {message["msg_offset"]: message for message in messages}.items()
        ):
            previous_outcome = outcomes.get(message["message_id"])
            if previous_outcome is None or (retry_rejected and not previous_outcome):
                outcomes[message["message_id"]] = self.apply(
                    message["entity_type"], message["data"], message["received_at"]
                )
        return outcomes

    def rows(self, entity_type: str, columns: list[str]) -> list[dict]:
        return [
            {column: row.get(column) for column in columns}
            for row in self.tables[entity_type].values()
        ]
