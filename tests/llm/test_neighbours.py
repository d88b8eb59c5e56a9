"""Tests for Hilbert-curve nearest-neighbour search, validated against brute force."""

import itertools
import math

import numpy as np
import pytest

from coldaisle.llm.neighbours import hilbert_keys, find_nearest_neighbours
from coldaisle.llm.queries import embedding_neighbours
from tests.llm.support import INVALID_VECTORS, embeddings, with_conflicting_columns
from tests.support import read_table, rows_of, collect_values


def compute_recall(rows: list[dict], vectors: dict, query_ids: list[int]) -> float:
    """Return recall@10, asserting that every query has ten correctly ranked results with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            (row for row in rows if row["query_id"] == query_id),
            key=lambda row: (row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert [row["score"] for row in neighbours] == pytest.approx(
            [distances[row["vec_id"]] for row in neighbours], rel=1e-13
        )
        hits += len(
            {row["vec_id"] for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_achieves_reported_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(data_dir, "embeddings")
    }
    rows = rows_of(embedding_neighbours(spark, data_dir))
    assert (
        compute_recall(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        == rows[0]["audited_recall"]
        >= 0.9
    )


def test_narrow_window_reaches_recall_on_clustered_vectors_including_unaudited_queries(
    spark,
):
    rng = np.random.default_rng(0)
    points = (
        1000
        + rng.normal(size=(150, 32))[rng.integers(150, size=6000)]
        + 0.1 * rng.normal(size=(6000, 32))
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    rows = rows_of(
        find_nearest_neighbours(
            df, df.where("vec_id % 20 = 0"), audit_queries=50, page_rows=100
        )
    )
    assert compute_recall(rows, vectors, list(range(0, 6000, 20))) >= 0.9
    assert rows[0]["window_rows"] < 100


def test_reported_recall_uses_queries_held_out_from_window_tuning(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).normal(size=(1500, 32)).astype(np.float32).tolist()
        )
    )
    df = embeddings(spark, vectors.items())
    queries = df.where("vec_id % 20 = 0")
    ids_in_hash_order = [
        vec_id
        for _, vec_id in sorted(
            queries.selectExpr("xxhash64(vec_id)", "vec_id").collect()
        )
    ]
    rows = rows_of(
        find_nearest_neighbours(df, queries, target_recall=0.7, audit_queries=20)
    )
    tuning_recall, held_out_recall = (
        compute_recall(
            [row for row in rows if row["query_id"] in query_ids], vectors, query_ids
        )
        for query_ids in (ids_in_hash_order[:20], ids_in_hash_order[20:40])
    )
    assert rows[0]["audited_recall"] == held_out_recall != tuning_recall >= 0.7


def test_ties_among_duplicate_vectors_break_by_smallest_id(spark):
    df = embeddings(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(3000)] + [(3000, [1.0, 5.0])]
    )
    neighbours = find_nearest_neighbours(df, df.where("vec_id IN (1, 2500, 3000)"), k=2)
    assert collect_values(neighbours, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (2500, 1, 0, 0.0),
        (2500, 2, 1, 0.0),
        (3000, 1, 0, 3.0),
        (3000, 2, 1, 3.0),
    ]


def test_narrow_window_finds_neighbours_for_many_identical_queries(spark):
    df = embeddings(
        spark, [(vec_id, [1.0, 2.0 + max(vec_id - 999, 0)]) for vec_id in range(1200)]
    )
    neighbours = find_nearest_neighbours(df, df.where("vec_id BETWEEN 2 AND 999"), k=2)
    assert collect_values(
        neighbours.groupBy("vec_id", "window_rows").count(),
        "vec_id",
        "window_rows",
        "count",
    ) == [
        (0, 32, 998),
        (1, 32, 998),
    ]


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_vector_rows = [
        (0, [1.0] * 16),
        (0, [1.0] * 16),
        (1, [2.0] * 16),
        (1, [9.0] * 16),
        (None, [1.0] * 16),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_vector_rows, *enumerate(INVALID_VECTORS, 10)]),
        "score",
        "copy",
        "is_row",
    )
    assert collect_values(
        find_nearest_neighbours(df, df), "query_id", "vec_id", "score"
    ) == [(0, 1, 4.0), (1, 0, 4.0)]
    single_id_df = df.where("vec_id = 0")
    assert find_nearest_neighbours(single_id_df, single_id_df).isEmpty()
    assert (
        find_nearest_neighbours(df.limit(0), df).dtypes
        == find_nearest_neighbours(single_id_df, single_id_df).dtypes
    )


def test_searches_each_dimensionality_separately(spark):
    df = embeddings(
        spark, enumerate([[1, 0], [2, 0], [4, 0], [1, 1, 1], [1, 1, 3], [5]])
    )
    neighbours = collect_values(
        find_nearest_neighbours(df, df, k=1), "query_id", "vec_id", "score"
    )
    assert neighbours == [
        (0, 1, 1.0),
        (1, 0, 1.0),
        (2, 1, 2.0),
        (3, 4, 2.0),
        (4, 3, 2.0),
    ]
