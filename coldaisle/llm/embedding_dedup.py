"""Near-duplicate detection for embeddings, using a per-shard HNSW index and connected components.

Identical vectors are deduplicated, and the distinct vectors are hash-partitioned into shards of bounded size. Each
shard's index is built once. Every vector then queries every shard: a task takes two shards and searches each with the
other's vectors, so an edge found from either endpoint is counted once for both. The task first measures recall against
brute force and doubles its beam width until recall is high enough. It emits edge counts and a spanning forest, never
the full edge list.

The number of searches is the number of distinct vectors times the number of shards. Shard pairs are scheduled
round-robin, a few rounds at a time, so the number of index copies on executor disks does not grow with the shard count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.llm.arrays import slice_by_size, union_sets
from coldaisle.llm.frames import materialize_and_clean_shuffles
from coldaisle.llm.small_world import HnswIndex
from coldaisle.llm.vectors import lists_to_matrix, dimensions, filter_valid_vectors
from coldaisle.operators.graph import connected_components
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    extend,
    join_aggregate,
    union_by_name,
)
from coldaisle.session import apply_skew_defaults

_SEARCH_RESULT_SCHEMA = (
    "vertex bigint, anchor bigint, n_links bigint, beam bigint, recall double"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for building and searching the HNSW indexes.

    Each shard is limited to roughly ``shard_rows`` vectors and ``shard_values`` vector elements, and there are at least
    ``min_shards`` shards. Nodes get ``links`` neighbours, selected with a beam width of ``build_beam``. Searches start
    at a beam width of ``first_beam``. Recall is measured on ``audit_queries`` real queries and the same number of
    synthetic queries placed right at the similarity threshold.
    """

    shard_rows: int = 32_768
    shard_values: int = 1 << 22
    min_shards: int = 4
    links: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audit_queries: int = 256
    target_recall: float = 0.98
    seed: int = 0


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Group ``embedding`` vectors by linking the pairs found with a cosine similarity of at least ``threshold``.

    For each input row, returns ``vec_id``, ``n_links`` (the number of other directly linked ids), ``component_id`` (the
    smallest id in its connected component) and ``kept``, plus the run's maximum ``beam`` and minimum ``audited_recall``.

    Only vectors of the same dimension are compared. Vectors rejected by ``filter_valid_vectors`` have no links and are
    kept; a null id is its own component. Rows with the same id count as one vector and get the same result. Other
    columns are ignored.
    """
    apply_skew_defaults(vectors.sparkSession)
    result_dfs, audit_dfs = zip(
        *(
            _group_vectors(vectors, dimension, threshold, search)
            for dimension in dimensions(vectors)
        )
    )
    beam, recall = (
        union_by_name(*audit_dfs).selectExpr("max(beam)", "min(recall)").first()
    )
    return (
        vectors.select("vec_id")
        .join(union_by_name(*result_dfs), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
        .withColumns(
            {
                "beam": F.lit(beam).cast("bigint"),
                "audited_recall": F.lit(recall).cast("double"),
            }
        )
    )


def _group_vectors(
    vectors: DataFrame, dimension: int, threshold: float, search: GraphSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the link count and component of each vector of the given dimension, and the raw search results."""
    valid_df = materialize_and_clean_shuffles(filter_valid_vectors(vectors, dimension))
    distinct_df = materialize_and_clean_shuffles(
        aggregate(
            valid_df, ["embedding"], "min(vec_id) AS vertex", "count(*) AS copies"
        )
    )
    rows_per_shard = max(
        1, min(search.shard_rows, search.shard_values // max(dimension, 1))
    )
    shards = max(search.min_shards, math.ceil(distinct_df.count() / rows_per_shard))

    sharded_df = extend(
        distinct_df,
        shard=f"pmod(xxhash64(vertex), {shards})",
        order=f"xxhash64({search.seed}, vertex)",
    )
    graphs = sharded_df.repartitionByRange(shards, "shard").groupBy("shard")
    graphs = materialize_and_clean_shuffles(
        graphs.applyInArrow(
            lambda shard: _build_shard_graph(shard, search), _Shard.COLUMNS
        )
    )
    # Each round has one task per two shards. Batch enough rounds together to give every core a task.
    rounds_per_batch = math.ceil(
        2 * vectors.sparkSession.sparkContext.defaultParallelism / shards
    )
    round_batches = itertools.batched(range(shards), rounds_per_batch)
    search_df = union_by_name(
        *(
            _search_shard_pairs(graphs, shards, rounds, threshold, search)
            for rounds in round_batches
        )
    )

    degrees_df = aggregate(search_df, ["vertex"], "sum(n_links) AS n_links")
    components_df = connected_components(
        search_df.selectExpr("vertex AS source", "anchor AS target")
    )
    result_df = join_aggregate(
        _assign_vertices(valid_df, distinct_df),
        degrees_df.join(components_df, "vertex", "full"),
        "vertex",
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component, vertex) AS component",
    )
    return result_df, search_df


def _assign_vertices(valid_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Map each ``vec_id`` to its ``vertex`` and ``copies``. Unique vectors are their own vertex and skip the join."""
    duplicated_df = broadcast_if_small(
        distinct_df.where("copies > 1"), "8 * size(embedding)"
    )
    unique_df = distinct_df.where("copies = 1").selectExpr(
        "vertex AS vec_id", "vertex", "copies"
    )
    return union_by_name(
        unique_df, valid_df.join(duplicated_df, "embedding").drop("embedding")
    )


def _search_shard_pairs(
    graphs: DataFrame,
    shards: int,
    rounds: Sequence[int],
    threshold: float,
    search: GraphSearchConfig,
) -> DataFrame:
    """Search the shard pairs of consecutive round-robin rounds.

    Each round pairs the shards whose ids sum to the round number modulo ``shards``. A shard may be paired with itself.
    """
    rounds_df = extend(graphs, turn=f"explode(sequence({rounds[0]}L, {rounds[-1]}))")
    pairings_df = extend(rounds_df, other=f"pmod(turn - shard, {shards})")
    tasks_per_round = shards // 2 + 1
    # Paired shards are equidistant from half the round number, so that distance identifies their task.
    distance_expr = f"pmod(2 * shard - turn, {2 * shards})"
    task_id_expr = f"(turn - {rounds[0]}) * {tasks_per_round} + least({distance_expr}, {2 * shards} - {distance_expr}) DIV 2"
    pairs = (
        extend(pairings_df, pair=f"int({task_id_expr})")
        .repartitionById(len(rounds) * tasks_per_round, "pair")
        .groupBy("pair")
    )
    return materialize_and_clean_shuffles(
        pairs.applyInArrow(
            lambda pair: _link_shard_pair(pair, threshold, search),
            _SEARCH_RESULT_SCHEMA,
        )
    )


@dataclass(frozen=True)
class _Shard:
    """A shard and its index, serialized with the original vectors and the smallest dtype that fits the node ids."""

    COLUMNS = "shard long, ids array<long>, copies array<long>, dtype string, vectors binary, layers array<binary>"

    ids: np.ndarray
    copies: np.ndarray
    graph: HnswIndex

    @classmethod
    def from_row(cls, row: pa.StructScalar, search: GraphSearchConfig) -> _Shard:
        ids, copies = (row[name].values.to_numpy() for name in ("ids", "copies"))
        flat_layers = (
            np.frombuffer(layer, np.min_scalar_type(len(ids)))
            for layer in row["layers"].as_py()
        )
        layers = [
            layer.astype(np.int32).reshape(-1, 2 * search.links)
            for layer in flat_layers
        ]
        raw_vectors = np.frombuffer(
            row["vectors"].as_py(), row["dtype"].as_py()
        ).reshape(len(ids), -1)
        return cls(
            ids,
            copies,
            HnswIndex(_normalize_rows(raw_vectors.astype(np.float64)), layers),
        )


def _build_shard_graph(shard: pa.Table, search: GraphSearchConfig) -> pa.Table:
    shard = shard.sort_by("order")
    graph = HnswIndex.build(
        _normalize_rows(lists_to_matrix(shard["embedding"])),
        search.links,
        search.build_beam,
    )
    raw_vectors = shard["embedding"].combine_chunks().flatten().to_numpy()
    row = {
        "shard": shard["shard"][0].as_py(),
        "ids": shard["vertex"].to_numpy(),
        "copies": shard["copies"].to_numpy(),
        "dtype": raw_vectors.dtype.str,
        "vectors": raw_vectors.tobytes(),
        "layers": [
            layer.astype(np.min_scalar_type(len(shard))).tobytes()
            for layer in graph.layers
        ],
    }
    return pa.Table.from_pylist([row])


def _link_shard_pair(
    pair: pa.Table, threshold: float, search: GraphSearchConfig
) -> pa.Table:
    """Search each of two shards with the other's vectors, or a self-paired shard with its own."""
    rows = pair.sort_by("shard").to_struct_array()
    left = _Shard.from_row(rows[0], search)
    right = _Shard.from_row(rows[-1], search)
    is_self_pair = rows[0]["shard"] == rows[0]["other"]
    # Both shards share one index range. A shard paired with an empty shard has nothing to search.
    offset = 0 if is_self_pair else len(left.ids)
    searches = [(left, 0, right, offset), (right, offset, left, 0)][
        : 1 if is_self_pair else 2 * (len(rows) - 1)
    ]
    ids = np.append(left.ids[:offset], right.ids)
    copies = np.append(left.copies[:offset], right.copies)

    edge_bitmap = np.zeros((len(left.ids), len(right.ids) // 8 + 1), np.uint8)
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    calibrations = [(0, 1.0)]
    for query_shard, query_offset, index_shard, node_offset in searches:
        calibrations.append(
            calibrate_beam_width(
                index_shard.graph,
                query_shard.graph.vectors,
                threshold,
                search,
                is_self_pair,
            )
        )
        for query, node in index_shard.graph.within(
            query_shard.graph.vectors, threshold, calibrations[-1][0]
        ):
            endpoints = np.sort([query + query_offset, node + node_offset], axis=0)
            low, high = np.divmod(
                np.unique(endpoints[0] * len(ids) + endpoints[1]), len(ids)
            )
            byte = (high - offset) // 8
            bit = (1 << (high - offset) % 8).astype(np.uint8)
            is_new = (low != high) & (edge_bitmap[low, byte] & bit == 0)
            np.bitwise_or.at(edge_bitmap, (low[is_new], byte[is_new]), bit[is_new])
            np.add.at(degrees, low[is_new], copies[high[is_new]])
            np.add.at(degrees, high[is_new], copies[low[is_new]])
            union_sets(roots, low[is_new], high[is_new])

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    # Always emit the first vector, so that a pair with no edges still reports its beam width and recall.
    output_indices = np.union1d([0], np.flatnonzero(degrees))
    beams, recalls = zip(*calibrations)
    columns = {
        "vertex": ids,
        "anchor": min_ids[roots],
        "n_links": degrees,
        "beam": max(beams),
        "recall": min(recalls),
    }
    return pa.table(
        {
            name: np.broadcast_to(values, len(ids))[output_indices]
            for name, values in columns.items()
        }
    )


def calibrate_beam_width(
    graph: HnswIndex,
    queries: np.ndarray,
    threshold: float,
    search: GraphSearchConfig,
    exclude_self: bool = False,
) -> tuple[int, float]:
    """Double the beam width until real and synthetic queries reach the target recall; return it and the lower recall.

    Real queries may have few neighbours, or only easy ones, so synthetic queries are made by rotating indexed vectors
    until they barely meet the threshold. Set ``exclude_self`` when the queries are the graph's own vectors, whose
    trivial self-matches would inflate recall.
    """
    rng = np.random.default_rng(search.seed)
    sampled_vectors = graph.vectors[
        rng.integers(len(graph.vectors), size=search.audit_queries)
    ]
    noise = rng.normal(size=sampled_vectors.shape)
    orthogonal = _normalize_rows(
        noise - sampled_vectors * np.einsum("ij,ij->i", noise, sampled_vectors)[:, None]
    )
    angle = 0.999 * math.acos(threshold)
    synthetic_queries = math.cos(angle) * sampled_vectors + math.sin(angle) * orthogonal
    query_indices = rng.permutation(len(queries))[: search.audit_queries]

    eval_queries = np.vstack([queries[query_indices], synthetic_queries])
    ground_truth = np.vstack(
        [
            eval_queries[batch] @ graph.vectors.T >= threshold
            for batch in slice_by_size(len(eval_queries), 64)
        ]
    )
    if exclude_self:
        ground_truth[np.arange(len(query_indices)), query_indices] = False
    expected_hits = np.add.reduceat(ground_truth.sum(axis=1), [0, len(query_indices)])
    beam = search.first_beam
    while True:
        hits = np.zeros(2)
        for query, node in graph.within(eval_queries, threshold, beam):
            hits += np.bincount(
                query >= len(query_indices), ground_truth[query, node], 2
            )
        recall = float(
            np.where(expected_hits > 0, hits / np.maximum(expected_hits, 1), 1).min()
        )
        if recall >= search.target_recall or beam >= len(graph.vectors):
            return beam, recall
        beam *= 2


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest magnitude to avoid overflow. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
