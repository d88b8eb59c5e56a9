"""Row numbering and top-N selection without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldaisle.operators.relational import aggregate, extend, join_aggregate
from coldaisle.session import materialize

SortOrder = Sequence[Column | str]


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Number all rows from 1 by ``order_by``, which must break every tie.

    The rows are range-partitioned, sorted and materialized. Each partition's local row numbers are then offset
    by the sizes of the preceding partitions, which collects only one small record per partition to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _local",
        )
    )
    partition_stats = aggregate(
        sorted_df, ["_slice"], "min(_local) AS first_local", "count(*) AS size"
    ).collect()
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    preceding_rows = 0
    for partition_id, first_local_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_local_id
        preceding_rows += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(
        "* EXCEPT (_slice, _local)", f"_local + {offset_expr} AS {output_col}"
    )


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 and add ``group_size``. A large group spans many partitions."""
    numbered = number_rows(df, [*keys, *order_by], output_col)
    group_stats = aggregate(
        numbered, keys, f"min({output_col}) - 1 AS _before", "count(*) AS group_size"
    )
    return extend(
        join_aggregate(numbered, group_stats, list(keys), "inner"),
        **{output_col: f"{output_col} - _before"},
    ).drop("_before")


def top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, output_col: str = "list_position"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered. Each task keeps only its local top N, so the window sees ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
