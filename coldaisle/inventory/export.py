"""Exports the inventory as CSV."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from coldaisle.folders import Folder, escape_glob
from coldaisle.functions.json_text import to_compact_json
from coldaisle.functions.times import ISO_FORMAT
from coldaisle.operators.relational import (
    TOTAL_KEY,
    aggregate_with_total,
    union_by_name,
)
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store

EXPORTED_TABLES = (
    "applications",
    "k8s_clusters",
    "network_devices",
    "servers",
    "sites",
    "virtual_machines",
)
TOTAL = "TOTAL"

# RFC 4180 quoting that preserves surrounding whitespace. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_FORMAT,
}


def inventory_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Export the inventory to a new folder as sorted CSV datasets, and return the export manifest."""
    estate = load_estate_with_stores(spark, data_dir, from_stores)
    export = Store(spark, store_dir).folder / f"export-{uuid.uuid4().hex}"
    table_summaries = run_concurrently(
        spark,
        *(
            partial(_export_table, estate.table(name), name, export)
            for name in EXPORTED_TABLES
        ),
    )
    manifest = materialize(
        aggregate_with_total(
            union_by_name(*table_summaries),
            "table_name",
            "sum(row_count) AS row_count",
            *(
                f"IF(grouping_id() = 0, max({name}), NULL) AS {name}"
                for name in ("first_key", "last_key")
            ),
        ).replace(TOTAL_KEY, TOTAL, "table_name")
    )
    # The manifest has one row per table, so it is small enough to sort and write in a single partition.
    sorted_manifest = manifest.coalesce(1).sortWithinPartitions(
        F.expr(f"table_name = '{TOTAL}'"), "table_name"
    )
    sorted_manifest.write.options(**CSV_OPTIONS).csv((export / "manifest").uri)
    return manifest


def _export_table(rows: DataFrame, name: str, export: Folder) -> DataFrame:
    """Write a table globally sorted by its first column, then read it back to build its manifest row."""
    sort_key = rows.columns[0]
    output_uri = (export / name).uri
    column_exprs = (
        (
            f"{to_compact_json(_with_sorted_keys(field.name, field.dataType))} AS {field.name}"
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
            else field.name
        )
        for field in rows.schema
    )
    rows.orderBy(sort_key).selectExpr(*column_exprs).write.options(**CSV_OPTIONS).csv(
        output_uri
    )
    schema = ", ".join(f"{column} string" for column in rows.columns)
    exported = rows.sparkSession.read.options(**CSV_OPTIONS, multiLine="true").csv(
        escape_glob(output_uri), schema
    )
    row_position = "struct(_metadata.file_name, monotonically_increasing_id()) AS place"
    return exported.selectExpr(
        f"coalesce({sort_key}, '') AS key", row_position
    ).selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        "min_by(key, place) AS first_key",
        "max_by(key, place) AS last_key",
    )


def _with_sorted_keys(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Return a SQL expression that recursively sorts the struct fields and map keys of ``expr``."""
    lambda_var = f"item_{depth}"
    match data_type:
        case StructType():
            field_exprs = (
                f"{_with_sorted_keys(f'{expr}.{name}', data_type[name].dataType, depth)} AS {name}"
                for name in sorted(data_type.fieldNames())
            )
            return f"IF({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
        case ArrayType():
            return f"transform({expr}, {lambda_var} -> {_with_sorted_keys(lambda_var, data_type.elementType, depth + 1)})"
        case MapType():
            sorted_keys = f"sort_array(map_keys({expr}))"
            value_expr = _with_sorted_keys(
                f"{expr}[{lambda_var}]", data_type.valueType, depth + 1
            )
            return f"map_from_arrays({sorted_keys}, transform({sorted_keys}, {lambda_var} -> {value_expr}))"
    return expr
