"""Deduplication by key.

These operators use aggregates rather than window functions, so rows are partially aggregated before the shuffle
and a hot key with millions of duplicates costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from coldaisle.operators.relational import aggregate

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
# A hash aggregate buffers the ordering value once per column. Above this limit, a sort uses much less memory per row.
_MAX_UNPACKED_COLUMNS = 8


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def filter_to_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the rows whose keys occur in a batch.

    An outer or anti join from the batch would shuffle the whole table every time. With a semi join, Spark can
    broadcast the batch's keys if they are few, and the table is only scanned.
    """
    return stored_df.join(
        batch_df.selectExpr(*keys).distinct(), list(keys), "left_semi"
    ).selectExpr(*stored_df.columns)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = {
        field.name: field.dataType for field in df.schema if field.name not in keys
    }
    if not value_columns:
        return df.selectExpr(*keys).distinct()
    has_single_sort_column = len(order_by) == 1 and order_by[0] in value_columns
    can_hash_aggregate = has_single_sort_column and all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_columns.values()
    )
    if can_hash_aggregate and len(value_columns) <= _MAX_UNPACKED_COLUMNS:
        # Aggregating fixed-width columns individually allows a hash aggregate, avoiding both sorts of a sort aggregate.
        return aggregate(
            df,
            keys,
            *(f"{agg_func}({name}, {order_by[0]}) AS {name}" for name in value_columns),
        )
    sort_key = order_by[0] if can_hash_aggregate else f"struct({', '.join(order_by)})"
    row_expr = f"{agg_func}(struct({', '.join(value_columns)}), {sort_key}) AS _chosen"
    return aggregate(df, keys, row_expr).selectExpr(*keys, "_chosen.*")
