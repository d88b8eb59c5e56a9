"""Tests for embedding near-duplicate detection, checked against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from coldaisle.llm.embedding_dedup import (
    GraphSearchConfig,
    calibrate_beam_width,
    group_similar_embeddings,
)
from coldaisle.llm.queries import embedding_near_duplicates
from coldaisle.llm.small_world import HnswIndex
from tests.llm.support import (
    INVALID_VECTORS,
    embeddings,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import read_table, collect_values

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def deduplicate_brute_force(vectors: dict) -> list[tuple]:
    ids = list(vectors)
    points = l2_normalize(np.array(list(vectors.values()), float))
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = find_connected_components(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    return sorted(
        (key, degree, component_ids[key], component_ids[key] == key)
        for key, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_job_matches_brute_force(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(data_dir, "embeddings")
    }
    assert collect_values(
        embedding_near_duplicates(spark, data_dir), *COLUMNS
    ) == deduplicate_brute_force(vectors)


def test_finds_borderline_pairs_chains_and_dense_clusters_across_shards(spark):
    rng = np.random.default_rng(0)
    base_points = rng.normal(size=(1200, 16))
    borderline = 3 * (base_points[:200] + 0.32 * rng.normal(size=(200, 16)))
    chain = [
        np.cos(0.3 * step) * np.eye(16)[0] + np.sin(0.3 * step) * np.eye(16)[1]
        for step in range(12)
    ]
    near_duplicates = base_points[300] + 0.02 * rng.normal(size=(600, 16))
    duplicates = np.tile(base_points[0], (400, 1))
    points = rng.permutation(
        np.vstack([base_points, borderline, chain, near_duplicates, duplicates])
    ).astype(np.float32)
    vectors = dict(enumerate(points.tolist(), -50))
    result = group_similar_embeddings(
        embeddings(spark, vectors.items()),
        search=GraphSearchConfig(shard_rows=400, target_recall=1),
    )
    assert collect_values(result, *COLUMNS) == deduplicate_brute_force(vectors)


def test_calibration_widens_beam_until_sparse_index_meets_target_recall():
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(2000, 48)))
    index = HnswIndex.build(points, links=4, beam=8)
    queries = l2_normalize(points + 0.03 * rng.normal(size=points.shape))
    assert [len(layer) for layer in index.layers] == [1, 7, 31, 125, 500, 2000]

    def true_recall(beam_width: int) -> float:
        return sum(
            len(query_ids) for query_ids, _ in index.within(queries, 0.95, beam_width)
        ) / len(queries)

    beam_width, recall = calibrate_beam_width(
        index, queries, 0.95, GraphSearchConfig(first_beam=4)
    )
    assert recall >= 0.98 and true_recall(beam_width) >= 0.96 and true_recall(4) < 0.8


def test_invalid_vectors_are_unmatched_and_duplicate_rows_get_same_result(spark):
    valid = [
        (2, [1e30] * 16),
        (1, [1e-30] * 16),
        (1, [1e-30] * 16),
        (3, [-1.0] * 16),
        (None, [1.0] * 16),
    ]
    invalid = list(enumerate(INVALID_VECTORS * 2, 10))
    df = with_conflicting_columns(
        embeddings(spark, valid + invalid), "n_links", "shard", "component"
    )
    expected = [
        (None, 0, None, True),
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert collect_values(group_similar_embeddings(df), *COLUMNS) == expected + [
        (key, 0, key, True) for key, _ in invalid
    ]
    assert group_similar_embeddings(df.limit(0)).isEmpty()


def test_vectors_with_less_common_dimension_match_each_other(spark):
    df = embeddings(spark, enumerate([[1, 0], [0, 1], [-1, 0], [1, 2, 3], [2, 4, 6]]))
    singletons = [(key, 0, key, True) for key in range(3)]
    assert collect_values(group_similar_embeddings(df), *COLUMNS) == [
        *singletons,
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]


@pytest.mark.parametrize("shards", [1, 7, 10])
def test_each_shard_pair_is_compared_exactly_once_across_passes(spark, shards):
    near_duplicates = 1 + 0.01 * np.random.default_rng(shards).normal(size=(25, 8))
    df = spark.createDataFrame(
        enumerate(near_duplicates.tolist()), "vec_id bigint, embedding array<double>"
    )
    result = group_similar_embeddings(
        df, search=GraphSearchConfig(min_shards=shards, target_recall=1)
    )
    assert collect_values(result, *COLUMNS) == [
        (key, 24, 0, key == 0) for key in range(25)
    ]
