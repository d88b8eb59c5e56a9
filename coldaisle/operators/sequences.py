"""Order-dependent operations on series that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from coldaisle.functions.times import to_micros
from coldaisle.operators.relational import aggregate, extend
from coldaisle.session import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows by ``order_by`` into roughly equal parts and add the partition ID as ``slice``.

    Including ``slice`` in a window's partition keys spreads a skewed group evenly across tasks.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS slice"
    )


def with_preceding_and_following_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<value>_earlier`` and ``<value>_later``, the sums of the preceding and following rows in each group.

    Each is a running sum within the row's slice plus the totals of the group's preceding or following slices.
    No subtraction is used, so a very large value on one side cannot cause precision loss on the other.
    """
    keys_sql = ", ".join(keys)

    def running_sum_exprs(
        partition_by: str, sort_columns: Sequence[str], suffix: str
    ) -> list[str]:
        windows = {
            "earlier": f"PARTITION BY {partition_by} ORDER BY {', '.join(sort_columns)}",
            "later": f"PARTITION BY {partition_by} ORDER BY {', '.join(f'{name} DESC' for name in sort_columns)}",
        }
        return [
            f"sum({column}) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS {column}_{side}{suffix}"
            for side, window in windows.items()
            for column in value_columns
        ]

    sliced = materialize(with_range_slices(df, *keys, *order_by))
    slice_totals = aggregate(
        sliced,
        [*keys, "slice"],
        *(f"sum({column}) AS {column}" for column in value_columns),
    )
    within_slice = sliced.selectExpr(
        "*", *running_sum_exprs(f"{keys_sql}, slice", order_by, "_near")
    )
    across_slices = slice_totals.selectExpr(
        *keys, "slice", *running_sum_exprs(keys_sql, ["slice"], "_far")
    )
    sum_columns = (
        f"{column}_{side}" for side in ("earlier", "later") for column in value_columns
    )
    return within_slice.join(across_slices, [*keys, "slice"]).selectExpr(
        *df.columns,
        *(
            f"coalesce({name}_near, 0) + coalesce({name}_far, 0) AS {name}"
            for name in sum_columns
        ),
    )


def with_session_start(
    intervals: DataFrame, key: str, start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Sessionize intervals that are at most ``max_gap`` apart and add the session start as ``started_at``.

    Each interval must lie within one ``bucket`` of width ``max_gap``. A bucket therefore never spans two sessions,
    and only one row per key and bucket has to be sorted, regardless of the number of intervals.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY bucket)"
    is_same_session = f"unix_micros(_from) - unix_micros(lag(_until) {window}) <= {to_micros(max_gap)}"
    session_starts = (
        aggregate(
            intervals,
            [key, "bucket"],
            f"min({start}) AS _from",
            f"max({end}) AS _until",
        )
        .selectExpr(key, "bucket", f"IF({is_same_session}, NULL, _from) AS _opens")
        .selectExpr(key, "bucket", f"max(_opens) {window} AS started_at")
    )
    return intervals.join(session_starts, [key, "bucket"])


def with_chain_start(
    intervals: DataFrame, key: str, start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Add ``chain_start``, the start of each run of intervals at most ``max_gap`` apart. Intervals may overlap or nest.

    The window does not handle skew, so each key must have few intervals, for example one per time bucket.
    """
    window = f"PARTITION BY {key} ORDER BY {start}, {end}"
    is_same_chain = f"unix_micros({start}) - unix_micros(max({end}) OVER ({window} {_PRECEDING_ROWS_FRAME})) <= {to_micros(max_gap)}"
    with_boundaries = extend(
        intervals, chain_start=f"IF({is_same_chain}, NULL, {start})"
    )
    return extend(with_boundaries, chain_start=f"max(chain_start) OVER ({window})")


def number_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    end_condition: str,
    output_column: str,
) -> DataFrame:
    """Add a zero-based segment number, where each segment ends with a row that satisfies ``end_condition``.

    The window does not handle skew, so ``keys`` must bound the group size, for example by including a slice.
    """
    preceding_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}"
    )
    return extend(
        df, **{output_column: f"count_if({end_condition}) OVER ({preceding_window})"}
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, value: str, output_column: str
) -> DataFrame:
    """Add the running maximum of ``value`` per group, combining the row's own slice with the preceding slices."""
    sliced = materialize(with_range_slices(df, *keys, order_by))
    slice_maxima = aggregate(sliced, [*keys, "slice"], f"max({value}) AS _top")
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    across_slices = slice_maxima.selectExpr(
        *keys,
        "slice",
        f"max(_top) OVER ({partition_clause} ORDER BY slice {_PRECEDING_ROWS_FRAME}) AS _far",
    )
    within_slice = extend(
        sliced,
        _near=f"max({value}) OVER (PARTITION BY {', '.join([*keys, 'slice'])} ORDER BY {order_by})",
    )
    return within_slice.join(across_slices, [*keys, "slice"]).selectExpr(
        *df.columns, f"greatest(_near, _far) AS {output_column}"
    )


def with_floored_sum(
    df: DataFrame, keys: Sequence[str], time_column: str, delta: str
) -> DataFrame:
    """Add ``floored_sum``, the running sum of integer ``delta`` values per group, clamped at 0 after each row.

    ``last_zero`` is the latest timestamp so far at which the sum was 0, or null. The clamped sum is the ordinary running
    sum minus its running minimum, if negative. Both are computed per slice, then combined with the preceding slices.
    """
    keys_sql = ", ".join(keys)
    slice_window = f"PARTITION BY {keys_sql}, slice ORDER BY {time_column}"
    preceding_window = f"PARTITION BY {keys_sql} ORDER BY slice {_PRECEDING_ROWS_FRAME}"

    def min_candidate_sql(level: str, age: str) -> str:
        """Build a struct that sorts by level, breaking ties in favor of the later timestamp."""
        return f"struct(CAST({level} AS decimal(38)) AS level, CAST({age} AS bigint) AS age)"

    sliced = materialize(with_range_slices(df, *keys, time_column))
    within_slice = extend(
        sliced, _sum=f"sum(CAST({delta} AS decimal(19))) OVER ({slice_window})"
    )
    within_slice = materialize(
        extend(
            within_slice,
            _low=f"min({min_candidate_sql('_sum', f'-unix_micros({time_column})')}) OVER ({slice_window})",
        )
    )
    adjusted_min = min_candidate_sql("_base + _low.level", "_low.age")
    slice_stats = aggregate(
        within_slice,
        [*keys, "slice"],
        f"max_by(_sum, {time_column}) AS _sum",
        "min(_low) AS _low",
    )
    across_slices = extend(
        slice_stats, _base=f"coalesce(sum(_sum) OVER ({preceding_window}), 0)"
    ).selectExpr(
        *keys,
        "slice",
        "_base",
        f"min({adjusted_min}) OVER ({preceding_window}) AS _far_low",
    )
    return extend(
        within_slice.join(across_slices, [*keys, "slice"]),
        _low=f"least({adjusted_min}, _far_low)",
    ).selectExpr(
        *df.columns,
        "_base + _sum - least(_low.level, 0) AS floored_sum",
        "IF(_low.level <= 0, timestamp_micros(-_low.age), NULL) AS last_zero",
    )
