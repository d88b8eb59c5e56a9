"""Exact quantiles and median regression for groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.functions.text import literal
from coldaisle.operators.relational import (
    aggregate,
    broadcast_within_limit,
    extend,
    union_by_name,
)
from coldaisle.operators.sequences import with_preceding_and_following_sums
from coldaisle.session import materialize, register_module_by_value

register_module_by_value(__name__)

_CELLS = 128
_LINE_TYPE = "struct<intercept: double, slope: double>"
# Decimal sums are exact, so results do not depend on the order in which tasks finish.
_EXACT, _LARGEST = "decimal(28,12)", 1e15
# Slopes are searched on an asinh scale: linear below the minimum nonzero slope and logarithmic above it.
_FLATTEST = 1e-9
_SCALE_LIMIT = 90.0
_HALVINGS = 52


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: float,
    weight: str = "1",
) -> DataFrame:
    """Return the exact weighted ``quantile`` of ``value_col`` per group, or the midpoint if it falls between two values.

    Spark's ``percentile`` holds a group's distinct values in one task. Here they are range-partitioned and sorted.
    """
    value_weights = aggregate(
        df.where(f"{value_col} IS NOT NULL"),
        [*keys, value_col],
        f"sum({weight}) AS _weight",
    )
    cumulative = with_preceding_and_following_sums(
        value_weights, keys, [value_col], ["_weight"]
    )
    target_weight = f"{quantile} * (_weight_earlier + _weight + _weight_later)"
    quantile_rows = cumulative.where(
        f"{target_weight} BETWEEN _weight_earlier AND _weight_earlier + _weight"
    )
    return aggregate(
        quantile_rows,
        keys,
        f"min({value_col}) / 2 + max({value_col}) / 2 AS {value_col}",
    )


def fit_median_regression(
    points: DataFrame, keys: Sequence[str], x: str, y: str, tolerance: float = 0.001
) -> DataFrame:
    """Fit the ``intercept`` and ``slope`` that minimize each group's mean absolute residual, within ``tolerance``.

    The solver sees only the centroids of a few hundred clusters per group. Replacing points with their centroid cannot
    increase any line's loss, so the best fit to the centroids gives a lower bound on the optimal loss. Each iteration
    splits the clusters along the previous line, which makes that line's loss exact, until the gap is small enough (Park
    and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality in machine learning", 2016).

    Coordinates must not be null. They are rounded to 12 decimals and clamped to a magnitude of 1e15. Slopes with a
    magnitude below 1e-9 are returned as 0.
    """
    clamped_exprs = (
        f"CAST(greatest(least({name}, {_LARGEST}), -{_LARGEST}) AS {_EXACT})"
        for name in (x, y)
    )
    exact_points = extend(
        points.select(*keys, x, y), **dict(zip(("_exact_x", "_exact_y"), clamped_exprs))
    ).drop(x, y)
    exact_points = materialize(
        extend(exact_points, _x="double(_exact_x)", _y="double(_exact_y)")
    )
    pending = extend(
        aggregate(
            exact_points,
            keys,
            "count(*) AS _points",
            "min(_x) AS _from",
            "max(_x) AS _until",
        ),
        _lines=f"CAST(array() AS array<{_LINE_TYPE}>)",
        _clusters="0",
    )
    converged = []
    while True:
        refined = materialize(_refine_clusters(exact_points, pending, keys, tolerance))
        converged.append(
            refined.where("_result IS NOT NULL").select(*keys, "_result.*")
        )
        pending = refined.where("_result IS NULL").drop("_result")
        (pending_bytes,) = pending.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        if not pending_bytes:
            return union_by_name(*converged)
        pending = broadcast_within_limit(pending, pending_bytes)


def _refine_clusters(
    exact_points: DataFrame, pending: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Run one iteration. A cluster holds the points in one x bucket that lie on the same side of every fitted line."""
    bucket_expr = f"width_bucket(_x, _from, _until, {_CELLS}) AS _cell"
    sides_expr = "xxhash64(transform(_lines, line -> _y > line.intercept + line.slope * _x)) AS _sides"
    mean_exprs = ", ".join(
        f"double(sum(_exact_{axis})) / count(*) AS {axis}" for axis in "xy"
    )
    centroid_expr = f"struct({mean_exprs}, count(*) AS weight) AS _centre"
    clusters = aggregate(
        exact_points.join(pending, list(keys)),
        [*keys, bucket_expr, sides_expr],
        centroid_expr,
    )
    groups = aggregate(
        clusters, keys, "sort_array(collect_list(_centre)) AS _centres"
    ).join(pending, list(keys))
    fitted = groups.withColumn(
        "_best", F.arrow_udf(_fit_lad_lines, _LINE_TYPE)("_centres")
    )

    def loss_sql(line_col: str) -> str:
        residual = f"centre.y - {line_col}.intercept - {line_col}.slope * centre.x"
        return f"aggregate(_centres, 0D, (total, centre) -> total + centre.weight * abs({residual}))"

    # If the previous line split no cluster, it is optimal for the points as well as for their centroids.
    has_converged = f"size(_centres) = _clusters OR {loss_sql('_last')} - {loss_sql('_best')} <= {literal(tolerance)} * _points"
    return extend(
        extend(fitted, _last="try_element_at(_lines, -1)"),
        _result=f"CASE WHEN size(_centres) = _points THEN _best WHEN {has_converged} THEN _last END",
        _lines="array_append(_lines, _best)",
        _clusters="size(_centres)",
    ).drop("_centres", "_best", "_last")


def _fit_lad_lines(centres: pa.Array) -> pa.Array:
    """Fit a weighted least absolute deviations line to each group's centroids, vectorized over all groups.

    The minimum loss is convex in the slope, so bisection on the sign of its gradient finds the optimum.
    """
    x, y, weights = (column.to_numpy() for column in centres.flatten().flatten())
    group_ids = centres.value_parent_indices().to_numpy()
    group_weights = np.bincount(group_ids, weights)
    median_positions = np.cumsum(group_weights) - group_weights / 2
    order = np.arange(len(group_ids))

    def sort_residuals(slopes: np.ndarray) -> np.ndarray:
        """Return the residuals in ascending order within each group, updating ``order`` in place.

        Complex numbers sort by their real part (the group) first, and the previous order is already nearly sorted.
        """
        order[:] = order[
            np.argsort(
                group_ids + 1j * (y - slopes[group_ids] * x)[order], kind="stable"
            )
        ]
        return (y - slopes[group_ids] * x)[order]

    scaled_slopes = np.zeros(len(centres))
    for iteration in range(1, _HALVINGS + 1):
        sort_residuals(_FLATTEST * np.sinh(scaled_slopes))
        weight_above = np.clip(
            np.cumsum(weights[order]) - median_positions[group_ids], 0, weights[order]
        )
        scaled_slopes += (
            np.sign(
                np.bincount(group_ids, (2 * weight_above - weights[order]) * x[order])
            )
            * _SCALE_LIMIT
            / 2**iteration
        )
    slopes = np.where(
        np.abs(np.sinh(scaled_slopes)) < 1, 0, _FLATTEST * np.sinh(scaled_slopes)
    )
    residuals = sort_residuals(slopes)
    cumulative_weights = np.cumsum(weights[order])
    lower, upper = (
        residuals[np.searchsorted(cumulative_weights, median_positions, side)]
        for side in ("left", "right")
    )
    return pa.StructArray.from_arrays(
        [(lower + upper) / 2, slopes], ["intercept", "slope"]
    )
