"""Rolling z-score outlier detection for series of any length.

A window per series would put a hot key in a single task, and Spark recomputes a sliding frame for every row.
Instead, the rows are range-partitioned and sorted, which splits long series across partitions, and each task streams
its rows through NumPy. A task lacks the history to score its first few values, so it emits them along with its last
few. These boundary values, a fixed number per partition, are then scored with an ordinary window function.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from coldaisle.operators.relational import aggregate, union_by_name
from coldaisle.session import materialize, register_module_by_value

register_module_by_value(__name__)


def detect_rolling_outliers(
    df: DataFrame,
    key: str,
    order_col: str,
    measures: Sequence[str],
    lookback: int,
    min_score: float,
) -> DataFrame:
    """Return values more than ``min_score`` standard deviations from the mean of the preceding ``lookback`` values.

    A series is the non-null values of one double measure for one key, sorted by ``order_col``, which must have no
    ties. A value with too few predecessors, or whose predecessors are all equal, is never an outlier. The result has
    the key, the order column, ``metric_name``, ``value``, ``mean`` and ``score``.
    """
    dtypes = dict(df.dtypes)
    schema = f"{key} {dtypes[key]}, {order_col} {dtypes[order_col]}, value double, mean double, score double, "
    scan = partial(
        _scan_partition, measures=list(measures), lookback=lookback, min_score=min_score
    )
    sorted_df = df.selectExpr(key, order_col, *measures).orderBy(key, order_col)
    scanned = materialize(
        sorted_df.mapInArrow(scan, schema + "metric_name string, role string")
    )

    point_columns = (key, order_col, "metric_name", "value")
    window_frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    over_clause = (
        f"OVER (PARTITION BY {key}, metric_name ORDER BY {order_col} {window_frame})"
    )
    boundary_scores = aggregate(
        scanned.where("role <> 'outlier'"),
        point_columns,
        "any(role = 'head') AS is_unjudged",
    ).selectExpr(
        "*",
        f"count(value) {over_clause} AS known",
        f"avg(value) {over_clause} AS mean",
        f"try_divide(abs(value - avg(value) {over_clause}), stddev_samp(value) {over_clause}) AS score",
    )
    outliers = union_by_name(
        scanned.where("role = 'outlier'"),
        boundary_scores.where(
            f"is_unjudged AND known = {lookback} AND score > {min_score}"
        ),
    )
    return outliers.selectExpr(*point_columns, "mean", "score")


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    measures: list[str],
    lookback: int,
    min_score: float,
) -> Iterator[pa.RecordBatch]:
    """Yield outliers and boundary points, buffering only one batch plus the last ``lookback`` points per measure."""
    history_by_measure: dict[str, pa.Table] = {}
    for batch in batches:
        for measure in measures:
            new_points = (
                pa.table(batch)
                .select([0, 1])
                .append_column("value", batch[measure])
                .drop_null()
            )
            history = history_by_measure.get(measure, new_points[:0])
            points = pa.concat_tables([history, new_points]).combine_chunks()
            yield from _label_points(points[len(history) : lookback], measure, "head")
            if len(points) > lookback:
                yield from _detect_outliers(points, measure, lookback, min_score)
            history_by_measure[measure] = points[-lookback:]
    for measure, points in history_by_measure.items():
        yield from _label_points(points, measure, "tail")


def _detect_outliers(
    points: pa.Table, measure: str, lookback: int, min_score: float
) -> list[pa.RecordBatch]:
    values = points["value"].to_numpy()
    keys = points.column(0)
    windows = sliding_window_view(values[:-1], lookback)
    # Subtract each window's first value so that a constant window has a standard deviation of exactly 0.
    means = windows.mean(axis=1)
    stddevs = (windows - windows[:, :1]).std(axis=1, ddof=1)
    is_valid_window = pc.equal(keys[:-lookback], keys[lookback:]).to_numpy() & (
        stddevs > 0
    )
    scores = np.abs(values[lookback:] - means) / np.where(
        is_valid_window, stddevs, np.nan
    )
    outlier_indices = np.flatnonzero(scores > min_score)
    return _label_points(
        points.take(outlier_indices + lookback),
        measure,
        "outlier",
        means[outlier_indices],
        scores[outlier_indices],
    )


def _label_points(
    points: pa.Table,
    measure: str,
    role: str,
    means: np.ndarray | None = None,
    scores: np.ndarray | None = None,
) -> list[pa.RecordBatch]:
    for column, values in (("mean", means), ("score", scores)):
        points = points.append_column(
            column, pa.nulls(len(points), pa.float64()) if values is None else [values]
        )
    for column, label in (("metric_name", measure), ("role", role)):
        points = points.append_column(column, pa.repeat(label, len(points)))
    return points.to_batches()
