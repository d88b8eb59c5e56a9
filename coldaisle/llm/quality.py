"""A quality classifier: kernel ridge regression on document statistics, calibrated into probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a small linear
system whose normal equations are accumulated per partition. Isotonic regression then maps raw scores to the fraction
of good documents. It is fitted on leave-one-out scores, which avoid the optimistic bias of in-sample scores.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.llm.arrays import classify_code_points, to_code_points
from coldaisle.llm.frames import map_text_chunks, sum_arrays
from coldaisle.llm.vectors import matrix_to_lists, lists_to_matrix
from coldaisle.operators.relational import aggregate
from coldaisle.session import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "prose_mark",
    "other_mark",
    "symbol",
    "unprintable",
)
WORD_AND_LINE_STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "vocabulary_growth",
    "top_word_share",
    "log_line_length",
    "sentence_line_share",
    "repeated_line_share",
)
STATISTICS = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    *WORD_AND_LINE_STATISTICS,
)

_CALIBRATION_BINS = 200
_EXAMPLES_PER_TASK = 50_000


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, the ``STATISTICS`` values for the full text (all 0 for null or empty text)."""
    return documents.withColumn(
        "statistics", map_text_chunks(_compute_text_statistics, "array<double>")
    )


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features that approximate a Gaussian kernel, plus a trailing constant for the intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, features: int, seed: int
    ) -> FourierFeatureMap:
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(bandwidths), features)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(
            statistics @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a calibration curve from ascending raw scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.raw_scores,
            self.probabilities,
        ).round(6)


def fit_quality_model(
    examples: DataFrame,
    features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows with non-null ``statistics`` and a ``label`` of 0 or 1, including duplicate rows.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. If the training set has only one class,
    the model always predicts that class. If it is empty, the model always predicts 0.5.
    """
    training_df = examples.where("label IN (0, 1) AND statistics IS NOT NULL")
    training_df = materialize(
        training_df.selectExpr("statistics", "CAST(label AS double) AS label")
    )
    exploded_df = training_df.selectExpr("posexplode(statistics) AS (place, value)")
    stddevs = np.ones(len(STATISTICS))
    num_examples = 0
    for index, stddev, num_examples in aggregate(
        exploded_df, ["place"], "stddev_pop(value)", "count(*)"
    ).collect():
        stddevs[index] = max(stddev, 0.01)
    training_df = training_df.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)

    feature_map = FourierFeatureMap.draw(bandwidth * stddevs, features, seed)
    gram, moments = _build_normal_equations(training_df, feature_map)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    weights = inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_regression(
            _bin_leave_one_out_scores(training_df, feature_map, weights, inverse)
        ),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, using the column added by ``with_statistics``.

    Every row gets a score between 0 and 1, including null and empty texts. Identical texts get identical scores.
    """

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(lists_to_matrix(statistics)))

    return documents.withColumn(
        "score", F.arrow_udf(score_batch, "double")("statistics")
    )


def fit_isotonic_regression(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ``(score, positives, examples)`` bins and return their scores and fitted rates."""
    bins = sorted(bins) or [(0.0, 1.0, 2)]
    pools: list[np.ndarray] = []
    for _, positives, examples in bins:
        pool = np.array([positives, examples, 1], float)
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positives, examples, bins_per_pool = np.transpose(pools)
    return np.array([score for score, _, _ in bins]), np.repeat(
        positives / examples, bins_per_pool.astype(int)
    )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> tuple[np.ndarray, np.ndarray]:
    shape = (len(feature_map.phases) + 1, len(feature_map.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = feature_map(lists_to_matrix(batch["statistics"]))
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch({"values": [total.ravel()]})

    sums = sum_arrays(
        examples.mapInArrow(sum_partition, "values array<double>"), []
    ).toArrow()
    augmented_matrix = np.zeros(shape)
    augmented_matrix.flat[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple]:
    """Compute each example's leave-one-out score from its leverage, without refitting, and bin the scores."""

    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(lists_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        return pa.array(
            ((features @ weights - leverage * labels.to_numpy()) / (1 - leverage)).clip(
                0, 1
            )
        )

    scored_df = examples.withColumn(
        "raw", F.arrow_udf(score_leave_one_out, "double")("statistics", "label")
    )
    bins = aggregate(
        scored_df,
        [f"floor(raw * {_CALIBRATION_BINS}) AS bin"],
        "avg(raw)",
        "sum(label)",
        "count(*)",
    )
    return list(map(tuple, bins.drop("bin").collect()))


def _compute_text_statistics(encoded: list[bytes]) -> pa.Array:
    texts = [text.decode(errors="replace") for text in encoded]
    code_points, text_indices = to_code_points(texts)
    num_classes = len(CHARACTER_CLASSES)
    class_ids = classify_code_points(
        code_points,
        lambda character: CHARACTER_CLASSES.index(_classify_character(character)),
    )
    counts = np.bincount(
        text_indices * num_classes + class_ids, minlength=len(texts) * num_classes
    ).reshape(-1, num_classes)
    class_fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return matrix_to_lists(
        np.column_stack(
            [class_fractions, list(map(_compute_word_and_line_statistics, texts))]
        )
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in ".,":
        return "prose_mark"
    if character.isupper():
        return "upper"
    class_by_category = {
        "L": "lower",
        "M": "lower",
        "N": "digit",
        "P": "other_mark",
        "S": "symbol",
    }
    return class_by_category.get(unicodedata.category(character)[0], "unprintable")


def _compute_word_and_line_statistics(text: str) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(WORD_AND_LINE_STATISTICS)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / len(words)),
        np.count_nonzero(word_lengths <= 3) / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        math.log1p(len(words) / len(lines)),
        sum(line[-1] in '.!?"' for line in lines) / len(lines),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    ]
