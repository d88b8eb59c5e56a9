"""Tests for the quality classifier: each step against its reference formula, and end-to-end held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from coldaisle.llm import quality
from coldaisle.llm.quality import (
    STATISTICS,
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    with_statistics,
)
from coldaisle.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, rows_of, collect_values


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatureMap.draw(np.full(3, 2.0), 20_000, seed=0)(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 15)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 15))
    _, levels = fit_isotonic_regression(list(zip(range(15), positives, counts))[::-1])
    expected = [
        max(
            min(positives[i:j].sum() / counts[i:j].sum() for j in range(k + 1, 16))
            for i in range(k + 1)
        )
        for k in range(15)
    ]
    assert levels == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_on_nonlinear_problem(
    spark, monkeypatch
):
    monkeypatch.setattr("coldaisle.llm.quality._EXAMPLES_PER_TASK", 100)
    points = np.pad(
        np.random.default_rng(2).normal(size=(600, 2)),
        ((0, 0), (0, len(STATISTICS) - 2)),
    )
    labels = ((points**2).sum(axis=1) < 1.4).astype(int)
    examples = spark.createDataFrame(
        pa.table({"statistics": points[:400].tolist(), "label": labels[:400]})
    )
    model = fit_quality_model(
        examples.repartition(4), features=100, bandwidth=1.0, ridge=0.1
    )
    features = model.features(points[:400])
    assert model.weights == pytest.approx(
        np.linalg.solve(
            features.T @ features + 0.1 * np.eye(101), features.T @ labels[:400]
        )
    )
    assert np.mean((model.score(points[400:]) >= 0.5) == labels[400:]) >= 0.95


def test_predicts_held_out_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(data_dir, "labels")}
    rows = rows_of(document_quality(spark, data_dir))
    assert len(rows) == len(read_table(data_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_edge_case_rows_using_full_text(spark):
    # Synthetic low-quality text: prose with a run of symbols after every word.
    texts = [
        prose(seed, 20 * seed + 20).replace(" ", " " if seed % 2 else "$$$ ")
        for seed in range(40)
    ]
    examples = with_statistics(
        make_corpus(spark, [*texts, None, {"doc_id": None, "text": "x"}])
    )
    model = fit_quality_model(examples.selectExpr("*", "doc_id % 2 AS label"))
    low_quality_with_clean_prefix = texts[1] + " " + texts[38]
    rows = [
        texts[3],
        low_quality_with_clean_prefix,
        *[{"doc_id": None, "text": texts[3]}] * 2,
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
    ]
    scored_df = score_quality(
        with_statistics(
            with_conflicting_columns(
                make_corpus(spark, rows), "statistics", "score", "raw"
            )
        ),
        model,
    )
    scores = collect_values(scored_df, "doc_id", "score", "raw")
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 and raw == "raw" for _, score, raw in scores
    )
    assert scores[0][1] == scores[1][1] == scores[2][1] > 0.9 and scores[3][1] < 0.3
    assert (
        collect_values(scored_df.where("text IS NULL OR text = ''"), "statistics")
        == [[0.0] * len(STATISTICS)] * 2
    )
    assert score_quality(with_statistics(make_corpus(spark, [])), model).isEmpty()


@pytest.mark.parametrize(
    ("label", "score"), [("NULL", 0.5), ("7", 0.5), ("0", 0.0), ("1", 1.0)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, label, score):
    statistics_df = with_statistics(make_corpus(spark, EDGE_CASE_TEXTS))
    model = fit_quality_model(
        statistics_df.selectExpr("statistics", f"CAST({label} AS int) AS label")
    )
    assert set(collect_values(score_quality(statistics_df, model), "score")) == {score}


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels.selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(
        rows_of(document_quality(spark, str(tmp_path))),
        rows_of(document_quality(spark, data_dir)),
    )


def test_calibration_uses_leave_one_out_scores(spark):
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(30, 4))
    labels = rng.integers(2, size=30).astype(float)
    ridge = np.eye(4)

    def fit_ridge(rows: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            features[rows].T @ features[rows] + ridge, features[rows].T @ labels[rows]
        )

    examples = spark.createDataFrame(
        pa.table({"statistics": features.tolist(), "label": labels})
    )
    inverse = np.linalg.inv(features.T @ features + ridge)
    bins = sorted(
        quality._bin_leave_one_out_scores(
            examples, np.asarray, fit_ridge(np.arange(30)), inverse
        )
    )
    scores = np.sort(
        [features[row] @ fit_ridge(np.arange(30) != row) for row in range(30)]
    )
    binned_scores = np.split(scores, np.cumsum([count for _, _, count in bins])[:-1])
    assert [mean for mean, _, _ in bins] == pytest.approx(
        [bin_scores.mean() for bin_scores in binned_scores]
    )
