"""Measure what each filter in a cleaning pipeline removes, for every possible filter order.

A filter late in the pipeline can look harmless because earlier filters have already removed the rows it would reject.
To expose this, the corpus is scanned once and aggregated by part and *failure mask*: the exact set of filters that a
document fails. The rows remaining after a step depend only on which filters have been applied, not on their order. A
Gray code therefore enumerates all filter subsets, toggling one filter at a time, and each step of each order is
computed as the difference between the stored counts of two subsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.llm.frames import left_join_as_struct
from coldaisle.operators.relational import aggregate, extend

# Eight filters have 40,320 permutations, which produce 322,560 rows per part.
MAX_FILTERS = 8


def flag_duplicates(
    documents: DataFrame, digest: str, output_col: str = "is_copy"
) -> DataFrame:
    """Add ``output_col``, true if a row with a smaller ``doc_id`` has the same ``digest`` (a column or expression).

    Null digests compare equal. Rows with the same id are not duplicates of each other, and a row with a null id is
    neither a duplicate nor an original. The join key includes the id, so a large duplicate group does not cause skew.
    """
    originals_df = aggregate(
        documents, [f"{digest} AS digest"], "min(doc_id) AS doc_id"
    )
    joined_df, original_col = left_join_as_struct(
        documents, originals_df, doc_id="doc_id", digest=digest
    )
    return extend(
        joined_df, **{output_col: f"{original_col} IS NULL AND doc_id IS NOT NULL"}
    ).drop(original_col)


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, str],
    part: str = "''",
    classes: Mapping[str, str] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including steps with zero counts.

    ``filters`` maps names to SQL predicates that are true when a row fails. ``classes`` maps names to predicates for
    rows whose removal should be tracked separately. ``filter_order`` is the filter names joined by ``separator``. The
    row counts for each step's ``filter`` are:

    * ``kept``: remaining after the step; ``removed``: removed by it; ``<class>_lost``: removed and in that class;
    * ``redundant``: fail the filter but were removed earlier; ``unique_fails``: fail this filter and no other;
    * ``shapley``: removed by the filter summed over all orders, i.e. its Shapley value times the number of orders.

    A null predicate is treated as false, and a null part as the empty string. Duplicate rows are each counted. Empty
    input has no parts and so returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes from 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    filter_names = list(filters)
    loss_predicates = {
        f"{name}_lost": predicate for name, predicate in (classes or {}).items()
    }
    count_predicates = {"removed": "true", **loss_predicates}
    mask_expr = " + ".join(
        f"if({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(filters.values())
    )
    flagged_df = documents.selectExpr(
        f"coalesce(CAST({part} AS string), '') AS part",
        f"{mask_expr} AS mask",
        *(f"{predicate} AS {name}" for name, predicate in count_predicates.items()),
    )
    mask_counts_df = aggregate(
        flagged_df,
        ["part", "mask"],
        *(f"count_if({name}) AS {name}" for name in count_predicates),
    )

    def audit_part(group: pa.Table) -> pa.Table:
        counts = np.column_stack([group[name].to_numpy() for name in count_predicates])
        steps = _build_filter_steps_table(
            count_survivors_by_subset(
                group["mask"].to_numpy(), counts, len(filter_names)
            ),
            filter_names,
            list(loss_predicates),
            separator,
        )
        return steps.add_column(0, "part", pa.repeat(group["part"][0], len(steps)))

    metric_fields = ", ".join(
        f"{name} bigint"
        for name in (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *loss_predicates,
            "shapley",
        )
    )
    schema = (
        f"part string, filter_order string, step int, {metric_fields}, filter string"
    )
    return mask_counts_df.groupBy("part").applyInArrow(audit_part, schema)


def count_survivors_by_subset(
    masks: np.ndarray, counts: np.ndarray, n_filters: int
) -> np.ndarray:
    """For each filter subset, indexed by bitmask, sum the ``counts`` of the groups that pass all of its filters."""
    failure_counts = np.zeros(len(masks), np.int8)
    survivors = counts.sum(axis=0)
    active_mask = 0
    subset_counts = np.tile(survivors, (1 << n_filters, 1))
    for step in range(1, 1 << n_filters):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        fails_filter = masks & toggled_bit != 0
        if active_mask & toggled_bit:
            survivors -= counts[fails_filter & (failure_counts == 0)].sum(axis=0)
            failure_counts[fails_filter] += 1
        else:
            failure_counts[fails_filter] -= 1
            survivors += counts[fails_filter & (failure_counts == 0)].sum(axis=0)
        subset_counts[active_mask] = survivors
    return subset_counts


def _build_filter_steps_table(
    subset_counts: np.ndarray,
    filter_names: list[str],
    loss_cols: list[str],
    separator: str,
) -> pa.Table:
    orders = np.array(list(itertools.permutations(range(len(filter_names)))))
    filter_ids = orders.ravel()
    applied_masks = np.cumsum(1 << orders, axis=1).ravel()
    filter_bits = 1 << filter_ids
    full_mask = len(subset_counts) - 1
    kept = subset_counts[:, 0]
    removed, *losses = (
        subset_counts[applied_masks ^ filter_bits] - subset_counts[applied_masks]
    ).T
    shapley = np.array(
        [
            removed[filter_ids == filter_id].sum()
            for filter_id in range(len(filter_names))
        ]
    )
    return pa.table(
        {
            "filter_order": np.repeat(
                list(map(separator.join, itertools.permutations(filter_names))),
                len(filter_names),
            ),
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orders)
            ),
            "kept": kept[applied_masks],
            "removed": removed,
            "redundant": kept[0] - kept[filter_bits] - removed,
            "unique_fails": kept[full_mask ^ filter_bits] - kept[full_mask],
            **dict(zip(loss_cols, losses)),
            "shapley": shapley[filter_ids],
            "filter": np.array(filter_names)[filter_ids],
        }
    )
