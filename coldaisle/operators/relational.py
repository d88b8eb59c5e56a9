"""Aggregation, union and join helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.functions.text import literal

TOTAL_KEY = "All"
BROADCAST_LIMIT_BYTES = 16 << 20

_ELEMENTS_PER_SPLIT = 1024


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``; both may be written as ``expression AS name``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def sum_exprs(*columns: str) -> list[str]:
    """Return expressions that sum each column under its own name, defaulting to 0 if there are no values."""
    return [f"coalesce(sum({column}), 0) AS {column}" for column in columns]


def coalesce_zero_exprs(*columns: str) -> list[str]:
    """Return expressions that replace nulls with 0, such as missing counts after an outer join."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def with_child_counts(
    parents: DataFrame, children: DataFrame, key: str, *measures: str
) -> DataFrame:
    """Add counts over each parent's children, written ``expression AS name``. Parents without children get 0."""
    aliases = [measure.rpartition(" AS ")[2] for measure in measures]
    joined = parents.join(aggregate(children, [key], *measures), key, "left")
    return joined.selectExpr(
        f"* EXCEPT ({', '.join(aliases)})", *coalesce_zero_exprs(*aliases)
    )


def aggregate_with_total(df: DataFrame, key: str, *measures: str) -> DataFrame:
    """Aggregate per non-null ``key`` and, in the same pass, compute a grand total under the key ``All``.

    A rollup of empty input has no total row, so one all-null row is added. Measures must therefore count a
    column, never ``*``.
    """
    padded = union_by_name(df, df.sparkSession.range(0, 1, 1, 1).select())
    return (
        padded.rollup(key)
        .agg(F.expr("grouping_id() = 1 AS _is_total"), *map(F.expr, measures))
        .where(f"_is_total OR {key} IS NOT NULL")
        .withColumn(key, F.expr(f"coalesce({key}, {literal(TOTAL_KEY)})"))
        .drop("_is_total")
    )


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_expensive_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns that are expensive to compute, such as parsed documents.

    Catalyst inlines a plain projection into every filter that references it, and from there into inferred
    constraints. It does not inline through a generator, so with a one-row generator each value is computed once per
    row and plans stay small.
    """
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in columns.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({struct_args})))")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames of counts into one row."""
    unioned = union_by_name(*totals)
    return unioned.selectExpr(*sum_exprs(*unioned.columns))


def explode_structs_sql(nested: str, /, *fields: str, **aliased_fields: str) -> str:
    """Return a SQL expression that explodes an array of structs, reading only the named fields from disk."""
    field_by_alias = {**{field: field for field in fields}, **aliased_fields}
    zip_args = ", ".join(f"{nested}.{field}" for field in field_by_alias.values())
    return f"inline(arrays_zip({zip_args})) AS ({', '.join(field_by_alias)})"


def join_aggregate(
    facts: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join fact rows to an aggregate with one row per join key, allowing skew join optimization.

    Adaptive query execution splits a skewed partition only when both sides of a join come straight from a shuffle,
    and an aggregate on the join key would reuse its partitioning. Rebalancing the summary makes the split possible.
    """
    return facts.join(summary.hint("rebalance"), on, how)


def broadcast_within_limit(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if ``size``, in bytes, is within the limit. A larger DataFrame is left to be shuffled."""
    return F.broadcast(df) if size <= BROADCAST_LIMIT_BYTES else df


def broadcast_if_small(df: DataFrame, variable_bytes: str = "0") -> DataFrame:
    """Estimate the size of a materialized DataFrame and add a broadcast hint if it is within the limit.

    ``variable_bytes`` is a SQL expression for the size of a row's strings and arrays.
    """
    row_bytes = f"{8 + 8 * len(df.columns)} + coalesce({variable_bytes}, 0)"
    return broadcast_within_limit(
        df, df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    )


def explode_and_repartition(
    df: DataFrame, key: str, array_col: str, name: str, start_index: str = "0"
) -> DataFrame:
    """Explode an array into column ``name``, with position ``nth`` from ``start_index``, and spread it across tasks."""
    exploded = df.selectExpr(
        f"* EXCEPT ({array_col})", f"posexplode({array_col}) AS (nth, {name})"
    )
    return extend(exploded, nth=f"nth + {start_index}").repartition(
        key, F.expr(f"nth DIV {_ELEMENTS_PER_SPLIT}")
    )
