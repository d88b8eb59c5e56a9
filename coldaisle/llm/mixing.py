"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always sampled and the fractional part is an inclusion probability. The flight phase updates these probabilities with
a random walk that preserves the source's expected word and document counts, until all but two are 0 or 1. The landing
phase rounds those two. A source therefore misses its target by at most half a document regardless of its size, whereas
the error of independent sampling grows with the square root of its size.

Large sources are hash-partitioned into pools of bounded size. The flight phase runs on each pool and is repeated on
the remaining undecided documents until only one pool is left.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.functions.text import literal
from coldaisle.llm.frames import left_join_as_struct
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    union_by_name,
)
from coldaisle.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOCUMENT_KEY = "xxhash64(doc_id IS NULL, doc_id, source IS NULL, source, text)"
_REPEATS_PER_ROW = 4096


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern`` in code point order, nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights_sql = ", ".join(literal(float(weight)) for weight in pattern)
    return sources.selectExpr(
        "source",
        f"array({weights_sql})[CAST((place - 1) % {len(pattern)} AS int)] AS weight",
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    pool_size: int = 8192,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total word count is split across sources by ``weight``. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed to the other sources. Returns one row per input row with
    ``doc_id``, ``source``, ``document_key``, ``size`` in words, ``source_size``, ``target`` and ``copies``. The plan
    does not depend on the input partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null or blank text has
    size 0. Copies are split evenly across duplicate rows (same id, source and text, with nulls comparing equal).
    """
    if pool_size < 4:
        raise ValueError("a pool must hold the leftovers of at least two others")
    size_sql = f"CAST(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0) AS bigint) AS size"
    doc_sizes = documents.selectExpr(
        "doc_id", "source", f"{_DOCUMENT_KEY} AS document_key", size_sql
    )
    unique_docs = materialize(
        aggregate(doc_sizes, doc_sizes.columns, "count(*) AS repeats")
    )
    sources = _allocate_source_targets(
        _join_source_weights(unique_docs, weights), budget, max_epochs
    )
    unique_docs, source_col = left_join_as_struct(
        unique_docs,
        broadcast_if_small(sources, "octet_length(source)"),
        source="source",
    )
    unique_docs = unique_docs.selectExpr(
        f"* EXCEPT ({source_col})",
        f"{source_col}.source_size",
        f"{source_col}.target",
        f"ceil({source_col}.units / {pool_size}) AS pools",
        f"repeats * coalesce(try_divide({source_col}.target, {source_col}.source_size), 0) AS expected",
    )
    undecided_df = extend(unique_docs, chance="expected - floor(expected)")
    decided_dfs = []
    for iteration in itertools.count():
        pooled_df = extend(
            undecided_df,
            pool=f"pmod(xxhash64('pool', {seed}, {iteration}, document_key), pools)",
            draw=f"shiftrightunsigned(xxhash64('draw', {seed}, {iteration}, document_key), 11) / pow(2, 53)",
        )
        sampled_df = materialize(
            pooled_df.groupBy("source", "pool").applyInArrow(
                _sample_pool, pooled_df.schema
            )
        )
        decided_dfs.append(sampled_df.where("chance IN (0, 1)"))
        undecided_df = extend(
            sampled_df.where("chance NOT IN (0, 1)"),
            pools=f"ceil(2 * pools / {pool_size})",
        )
        if undecided_df.isEmpty():
            return _expand_duplicate_rows(
                extend(
                    union_by_name(*decided_dfs),
                    copies="floor(expected) + CAST(chance AS bigint)",
                )
            )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the ``plan`` computed for these documents.

    Rows with the same id, source and text are deduplicated first, keeping the one that sorts first when cast to string.
    """
    keyed_df = documents.selectExpr(
        f"struct(doc_id, {_DOCUMENT_KEY} AS document_key) AS key",
        "struct(*) AS document",
        "CAST(struct(* EXCEPT (text)) AS string) AS spelling",
    )
    selected_df = plan.where("copies > 0").selectExpr(
        "struct(doc_id, document_key) AS key", "copies"
    )
    joined_df = aggregate(
        keyed_df, ["key"], "min_by(document, spelling) AS document"
    ).join(selected_df, "key")
    return joined_df.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def run_flight_phase(
    probabilities: list[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[int]:
    """Update ``probabilities`` in place, three documents at a time, and return the undecided indices (at most two)."""
    undecided: list[int] = []
    for index, draw in enumerate(draws):
        if 0 < probabilities[index] < 1:
            undecided.append(index)
        if len(undecided) < 3:
            continue
        # The cross product of (1, 1, 1) and the sizes spans the null space of the two constraints.
        a, b, c = (sizes[k] for k in undecided)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        components = [(k, delta) for k, delta in zip(undecided, direction) if delta]
        max_forward = min(
            ((delta > 0) - probabilities[k]) / delta for k, delta in components
        )
        max_backward = min(
            (probabilities[k] - (delta < 0)) / delta for k, delta in components
        )
        # Choose the shorter step more often, so that each probability is unchanged in expectation.
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for k, delta in components:
            updated = probabilities[k] + step * delta
            probabilities[k] = (
                updated if 1e-9 < updated < 1 - 1e-9 else float(round(updated))
            )
        undecided = [k for k in undecided if 0 < probabilities[k] < 1]
    return undecided


def run_landing_phase(
    probabilities: list[float], sizes: Sequence[int], undecided: Sequence[int]
) -> None:
    """Round the undecided probabilities in place, minimising the word count error, then the document count error."""

    def rounding_error(rounding: tuple[float, ...]) -> tuple[float, float]:
        deltas = [rounded - probabilities[k] for k, rounded in zip(undecided, rounding)]
        return round(
            abs(sum(delta * sizes[k] for k, delta in zip(undecided, deltas))), 6
        ), abs(sum(deltas))

    for k, rounded in zip(
        undecided,
        min(itertools.product((0.0, 1.0), repeat=len(undecided)), key=rounding_error),
    ):
        probabilities[k] = rounded


def _sample_pool(pool: pa.Table) -> pa.Table:
    # Process large documents first, so that those left for the landing phase tend to be small.
    pool = pool.sort_by([("size", "descending"), ("document_key", "ascending")])
    probabilities, sizes, draws = (
        pool[name].to_numpy().tolist() for name in ("chance", "size", "draw")
    )
    undecided = run_flight_phase(probabilities, sizes, draws)
    if pool["pools"][0].as_py() == 1:
        run_landing_phase(probabilities, sizes, undecided)
    return pool.set_column(
        pool.column_names.index("chance"), "chance", pa.array(probabilities)
    )


def _join_source_weights(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    sources = aggregate(
        unique_docs,
        ["source"],
        "sum(size * repeats) AS source_size",
        "count(*) AS units",
    )
    sources, weights_col = left_join_as_struct(
        sources,
        aggregate(weights, ["source"], "max(weight) AS weight"),
        source="source",
    )
    return materialize(
        extend(sources, weight=f"greatest({weights_col}.weight, 0D)").drop(weights_col)
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    cap_sql = f"{literal(float(max_epochs))} * source_size"
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"{cap_sql} <= {literal(words_per_weight)} * weight"
        totals = sources.selectExpr(
            f"count_if({is_capped}) AS full",
            "sum(source_size) AS size",
            f"sum(if({is_capped}, source_size, 0)) AS full_size",
            f"sum(CAST(if({is_capped}, 0, weight) AS decimal(38, 18))) AS open_weight",
        ).first()
        if totals.full <= prev_capped_count or not totals.open_weight:
            return extend(
                sources,
                target=f"least({cap_sql}, {literal(words_per_weight)} * weight)",
            )
        words_per_weight = max(
            words_per_weight,
            (budget * totals.size - max_epochs * totals.full_size)
            / float(totals.open_weight),
        )
        prev_capped_count = totals.full


def _expand_duplicate_rows(unique_docs: DataFrame) -> DataFrame:
    """Restore one row per duplicate, exploding in two steps to spread heavily duplicated rows across tasks."""
    chunks = unique_docs.selectExpr(
        "*", f"explode(sequence(0, repeats - 1, {_REPEATS_PER_ROW})) AS first"
    )
    repeat_index_sql = f"explode(sequence(first, least(first + {_REPEATS_PER_ROW}, repeats) - 1)) AS repeat"
    expanded_df = chunks.repartition("document_key", "first").selectExpr(
        "*", repeat_index_sql
    )
    copies_sql = "(copies + repeat) DIV repeats AS copies"
    return expanded_df.selectExpr(
        "doc_id", "source", "document_key", "size", "source_size", "target", copies_sql
    )
