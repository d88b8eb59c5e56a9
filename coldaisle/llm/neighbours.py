"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

For each curve, the vectors are projected onto a few random axes, shifted by a random offset and sorted by Hilbert key.
Spark range-partitions the vectors and queries together and assigns each a position. A query's candidates are the rows
within a window around its position on each curve; these are merged and reranked by exact distance. Curves are
processed in small batches, so adding curves does not increase the disk space used for the vectors.

The required window size depends on the data: small for clustered vectors, and a large fraction of the table for
unstructured ones. It is therefore calibrated on a bounded sample of the queries, whose exact neighbours are computed by
brute force. The window is set just large enough to reach the target recall on that sample. A second, held-out sample
estimates the recall of the remaining queries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.llm.arrays import slice_by_size
from coldaisle.llm.frames import materialize_and_clean_shuffles, probe
from coldaisle.llm.vectors import (
    matrix_to_lists,
    lists_to_matrix,
    dimensions,
    filter_valid_vectors,
)
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.operators.sequences import with_preceding_and_following_sums
from coldaisle.session import materialize

_AXES, _BITS = 10, 6
_CURVES_PER_PASS = 2
_QUERIES_PER_MATMUL = 64
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double, window_rows bigint, audited_recall double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_curves: int = 8,
    target_recall: float = 0.96,
    min_window: int = 32,
    audit_queries: int = 256,
    fit_rows: int = 4096,
    page_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, 1-based ``rank``, ``vec_id``, ``score`` (Euclidean distance in double precision) and
    ``window_rows``, the number of rows searched on each side, calibrated on a sample of ``audit_queries`` queries.
    ``audited_recall`` is measured on a held-out sample of the same size; if there are too few queries for that, it is
    the exact recall over all queries. The curves are fitted on ``fit_rows`` sampled vectors and applied to all vectors.

    A query only matches vectors of the same dimension and never its own id. Ties are broken by the smaller id.
    See ``filter_valid_vectors`` for how both inputs are validated and how duplicate ids are handled. Other columns are
    ignored. The result is empty if there are no valid rows.
    """
    search_args = (
        k,
        num_curves,
        target_recall,
        min_window,
        audit_queries,
        fit_rows,
        page_rows,
        seed,
    )
    inputs_by_dim = (
        (filter_valid_vectors(vectors, dim), filter_valid_vectors(queries, dim))
        for dim in dimensions(vectors)
    )
    return union_by_name(*(_search(*inputs, *search_args) for inputs in inputs_by_dim))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_curves: int,
    target_recall: float,
    min_window: int,
    audit_queries: int,
    fit_rows: int,
    page_rows: int,
    seed: int,
) -> DataFrame:
    # Among identical vectors, only the first k + 1 by id can appear in a result, so drop the rest.
    corpus = extend(
        vectors, copy="row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"
    )
    corpus = materialize_and_clean_shuffles(
        corpus.where(f"copy <= {k + 1}").drop("copy")
    )
    queries = materialize(queries)
    audit_sample = _sample_vectors(queries, 2 * audit_queries)
    if not len(audit_sample):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    curves = ShiftedCurves.fit(
        lists_to_matrix(_sample_vectors(corpus, fit_rows)["embedding"]),
        num_curves,
        seed,
    )
    positions = _places(
        union_by_name(extend(queries, is_row="false"), extend(corpus, is_row="true")),
        curves,
    )
    required_windows = _compute_required_windows(corpus, audit_sample, positions, k)
    calibration_ids = set(audit_sample["vec_id"][:audit_queries].to_pylist())
    calibration_windows = sorted(
        gap for query_id, gap in required_windows if query_id in calibration_ids
    )
    window = max(
        [
            min_window,
            k + 1,
            *calibration_windows[: math.ceil(target_recall * len(calibration_windows))],
        ]
    )
    all_audited = len(audit_sample) < 2 * audit_queries
    in_window = [
        gap <= window
        for query_id, gap in required_windows
        if all_audited or query_id not in calibration_ids
    ]
    recall = sum(in_window) / len(in_window) if in_window else 1.0

    corpus, queries = _with_curve_positions(
        corpus, positions.where("is_row")
    ), _with_curve_positions(queries, positions.where("NOT is_row"))
    window_pages_sql = f"explode(sequence(greatest(place - {window}, 0) DIV {page_rows}, (place + {window}) DIV {page_rows}))"

    def search_curves(curve_ids: tuple[int, ...]) -> DataFrame:
        select_exprs = (
            "vec_id",
            "embedding",
            f"inline(slice(places, {curve_ids[0] + 1}, {len(curve_ids)}))",
        )
        pages = aggregate(
            corpus.selectExpr(*select_exprs),
            ["curve", f"place DIV {page_rows} AS page"],
            "collect_list(struct(place, vec_id, embedding)) AS rows",
        )
        page_queries = extend(queries.selectExpr(*select_exprs), page=window_pages_sql)
        make_searcher = partial(_make_page_searcher, window=window, k=k)
        return materialize_and_clean_shuffles(
            _merge_top_k_hits(
                probe(
                    pages, page_queries, ["curve", "page"], make_searcher, _HITS_SCHEMA
                ),
                k,
            )
        )

    hits = union_by_name(
        *map(search_curves, itertools.batched(range(num_curves), _CURVES_PER_PASS))
    )
    return extend(
        _merge_top_k_hits(hits, k),
        window_rows=f"{window}L",
        audited_recall=f"{recall}D",
    )


@dataclass(frozen=True)
class ShiftedCurves:
    """Projection axes and grid offsets for a set of randomly shifted Hilbert curves."""

    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> ShiftedCurves:
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        axes = np.linalg.qr(rng.normal(size=(num_curves, sample.shape[1], _AXES))).Q
        scales = np.abs((sample - centre) @ axes).mean(axis=1, keepdims=True)
        return cls(
            centre,
            axes / np.where(scales > 0, scales, 1),
            rng.uniform(0, 1, scales.shape),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on every curve, bounding coordinates with tanh so outliers fit the grid."""
        unit_coords = (
            np.tanh((vectors - self.centre) @ self.axes) + 1 + self.shifts
        ) / 3
        return np.column_stack(
            [
                hilbert_keys((coords * 2**_BITS).astype(np.int64), _BITS)
                for coords in unit_coords
            ]
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Decode the interleaved bits as a Gray code: each bit of the key is the parity of the bits so far.
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()


def _places(points: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Compute each point's position (``place``) on each ``curve`` using a range-partitioned sort.

    The position is the number of preceding corpus rows. Queries are not counted, so a dense cluster of queries cannot
    push candidates out of their windows. Each query sorts just before the corpus rows with the same key.
    """

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        return matrix_to_lists(curves.keys(lists_to_matrix(embeddings)))

    keyed_df = points.select(
        "vec_id",
        "is_row",
        F.arrow_udf(compute_keys, "array<bigint>")("embedding").alias("keys"),
    )
    exploded_df = materialize(keyed_df).selectExpr(
        "* EXCEPT (keys)", "int(is_row) AS n", "posexplode(keys) AS (curve, key)"
    )
    running_counts = with_preceding_and_following_sums(
        exploded_df, ["curve"], ["key", "is_row", "vec_id"], ["n"]
    )
    return materialize_and_clean_shuffles(
        running_counts.selectExpr("vec_id", "is_row", "curve", "n_earlier AS place")
    )


def _with_curve_positions(points: DataFrame, positions: DataFrame) -> DataFrame:
    """Add a ``places`` array with each point's positions, sorted by curve."""
    positions_by_id = aggregate(
        positions,
        ["vec_id"],
        "sort_array(collect_list(struct(curve, place))) AS places",
    )
    return materialize_and_clean_shuffles(points.join(positions_by_id, "vec_id"))


def _compute_required_windows(
    corpus: DataFrame, audit_sample: pa.Table, positions: DataFrame, k: int
) -> list[tuple[int, int]]:
    """Return (query id, smallest window that finds it on some curve) for each true neighbour of a sampled query."""
    broadcast_sample = corpus.sparkSession.sparkContext.broadcast(
        (audit_sample["vec_id"].to_numpy(), lists_to_matrix(audit_sample["embedding"]))
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries = broadcast_sample.value
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            if hits := list(
                _nearest(
                    query_ids,
                    queries,
                    vec_ids,
                    lists_to_matrix(batch["embedding"]),
                    k,
                    lambda _: True,
                )
            ):
                yield pa.record_batch(list(zip(*hits)), ["query_id", "vec_id", "score"])

    # Both broadcasts are bounded by the sample size: k rows per query and curve.
    ground_truth = F.broadcast(
        _merge_top_k_hits(corpus.mapInArrow(brute_force_search, _HITS_SCHEMA), k)
    )
    query_positions = positions.where("NOT is_row").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    pairs = positions.where("is_row").join(
        F.broadcast(query_positions.join(ground_truth, "query_id")), ["vec_id", "curve"]
    )
    min_gaps = aggregate(
        pairs, ["query_id", "vec_id"], "min(abs(place - origin)) AS gap"
    )
    return [(row.query_id, row.gap) for row in min_gaps.collect()]


def _make_page_searcher(
    page: pa.StructScalar, window: int, k: int
) -> Callable[[pa.StructArray], Iterator[tuple]]:
    def unpack_points(points: pa.StructArray) -> tuple[np.ndarray, ...]:
        return (
            points.field("place").to_numpy(),
            points.field("vec_id").to_numpy(),
            lists_to_matrix(points.field("embedding")),
        )

    positions, vec_ids, vectors = unpack_points(page["rows"].values)

    def search_page(query_batch: pa.StructArray) -> Iterator[tuple]:
        query_positions, query_ids, queries = unpack_points(query_batch)
        return _nearest(
            query_ids,
            queries,
            vec_ids,
            vectors,
            k,
            lambda chunk: abs(positions - query_positions[chunk, None]) <= window,
        )

    return search_page


def _nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    get_candidate_mask: Callable[[slice], np.ndarray | bool],
) -> Iterator[tuple]:
    """Yield each query's ``k`` nearest candidates, prefiltered by a matrix product with a rounding error tolerance."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    for chunk in slice_by_size(len(queries), _QUERIES_PER_MATMUL):
        query_block = queries[chunk]
        is_candidate = get_candidate_mask(chunk) & (vec_ids != query_ids[chunk, None])
        sq_norm_sums = (
            squared_norms + np.einsum("ij,ij->i", query_block, query_block)[:, None]
        )
        approx_sq_dist = np.where(
            is_candidate, sq_norm_sums - 2 * query_block @ vectors.T, np.inf
        )
        tolerance = 1e-12 * sq_norm_sums
        kth = min(k, len(vec_ids)) - 1
        query_idx, vec_idx = np.nonzero(
            is_candidate
            & (
                approx_sq_dist - tolerance
                <= np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
            )
        )
        # Sum from left to right so that every task computes exactly the same distance for a given pair.
        distances = np.sqrt(
            np.cumsum((query_block[query_idx] - vectors[vec_idx]) ** 2, axis=1)[:, -1]
        )
        top_k = np.lexsort((vec_ids[vec_idx], distances, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield from zip(
            query_ids[chunk][query_idx[top_k]].tolist(),
            vec_ids[vec_idx[top_k]].tolist(),
            distances[top_k].tolist(),
        )


def _merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark applies the limit before the shuffle, and duplicates share a rank."""
    rank_sql = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return (
        hits.selectExpr("query_id", rank_sql, "vec_id", "score")
        .where(f"rank <= {k}")
        .distinct()
    )
