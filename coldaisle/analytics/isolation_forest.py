"""Multivariate anomaly scores from an isolation forest (Liu, Ting and Zhou, 2008).

As in the paper, each tree's splits are built from a small subsample. All samples are then run through every tree and
counted per leaf, and those counts are used to estimate the remaining path length below each leaf. Subsamples are
selected by hash and splits are seeded, so a forest does not depend on how the data is partitioned.

Each sample carries the ``version`` of the forest it belongs to, so that multiple forests can share the same Spark jobs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from coldaisle.functions.text import literal
from coldaisle.operators.ordering import number_rows
from coldaisle.operators.relational import aggregate, extend
from coldaisle.plans.samples import SAMPLE_KEY, samples
from coldaisle.plans.stored import load_estate_with_stores
from coldaisle.session import materialize, register_module_by_value
from coldaisle.sinks.tables import Store

register_module_by_value(__name__)

FEATURES = (
    "cpu_utilization_percent",
    "memory_utilization_percent",
    "disk_utilization_percent",
    "temperature_celsius",
    "network_latency_ms",
    "packet_loss_percent",
)
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

ANOMALY_SHARE = 0.01

# Each tree is stored as a 1-indexed binary heap: node n has children 2n and 2n + 1.
_TREE_SCHEMA = (
    "version int, tree_id int, split_features array<int>, split_values array<double>"
)
_TREES_PER_TASK = 25


@dataclass(frozen=True)
class ForestConfig:
    """Number of trees and tree depth for a forest. Each tree is built from a subsample of ``2 ** depth`` samples.

    These alone determine the model size (half a megabyte by default), regardless of the amount of training data.
    """

    trees: int = 100
    depth: int = 8


DEFAULT_FOREST_CONFIG = ForestConfig()


def train_forests(
    points: DataFrame, config: ForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Train one forest per ``version`` and return one row per tree. Features must be non-null."""
    hashed = points.selectExpr(
        "version", *FEATURES, f"xxhash64({', '.join(SAMPLE_KEY)}) AS draw"
    )
    # Taking the lowest hashes per hash bucket lets each task limit its rows before the shuffle.
    row_number_expr = f"row_number() OVER (PARTITION BY version, pmod(draw, {config.trees}) ORDER BY draw)"
    sample_pool = extend(hashed, nth=row_number_expr).where(f"nth <= {2**config.depth}")
    task_samples = extend(
        sample_pool,
        first_tree=f"explode(sequence(0, {config.trees - 1}, {_TREES_PER_TASK}))",
    )
    task_samples = task_samples.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "version", "first_tree"
    )
    trees = task_samples.groupBy("version", "first_tree").applyInArrow(
        lambda table: _build_trees(table, config), _TREE_SCHEMA
    )
    trees = materialize(trees)
    forests = _broadcast_forests(trees)

    def count_leaf_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for version, _, features in (
            group for batch in batches for group in _split_by_version(batch)
        ):
            leaves_by_tree = _find_leaves(features, forests.value[version])
            totals[version] += np.array(
                [
                    np.bincount(leaf_ids, minlength=2**config.depth)
                    for leaf_ids in leaves_by_tree
                ]
            )
        for version, sizes in totals.items():
            yield pa.record_batch(
                {
                    "version": [version] * len(sizes),
                    "tree": range(len(sizes)),
                    "sizes": list(sizes),
                }
            )

    partial_counts = points.select("version", *FEATURES).mapInArrow(
        count_leaf_samples, "version long, tree long, sizes array<long>"
    )
    leaf_counts = partial_counts.selectExpr(
        "version", "tree AS tree_id", "posexplode(sizes) AS (leaf, size)"
    )
    leaf_counts = aggregate(
        leaf_counts, ["version", "tree_id", "leaf"], "sum(size) AS size"
    )
    leaf_sizes = aggregate(
        leaf_counts,
        ["version", "tree_id"],
        "sort_array(collect_list(struct(leaf, size))).size AS leaf_sizes",
    )
    return trees.join(leaf_sizes, ["version", "tree_id"])


def with_anomaly_scores(points: DataFrame, trees: DataFrame) -> DataFrame:
    """Add an ``anomaly_score`` between 0 and 1. Samples that take fewer splits to isolate score higher."""
    forests = _broadcast_forests(trees)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(len(batch))
            for version, row_mask, features in _split_by_version(batch):
                scores[row_mask] = _compute_scores(features, forests.value[version])
            yield batch.append_column("anomaly_score", pa.array(scores))

    return points.mapInArrow(
        score_batches,
        StructType([*points.schema, StructField("anomaly_score", DoubleType())]),
    )


def isolation_forest_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    retrain: bool = True,
    config: ForestConfig = DEFAULT_FOREST_CONFIG,
    from_stores: Sequence[str] = (),
) -> DataFrame:
    """Train and save an isolation forest on server telemetry, score every sample and flag the top 1% as anomalies.

    If ``retrain`` is false, the samples are scored with the forest most recently saved to the store.
    """
    metrics = load_estate_with_stores(spark, data_dir, from_stores).server_metrics
    all_samples = extend(samples(metrics, "event_id", *FEATURES), version="0")
    points = materialize(all_samples.where(HAS_ALL_FEATURES))
    forest_snapshots = Store(spark, store_dir).snapshots("forest")
    forest = (
        forest_snapshots.save(train_forests(points, config))
        if retrain
        else forest_snapshots.read()
    )
    scored = materialize(
        with_anomaly_scores(points, forest).selectExpr(
            *SAMPLE_KEY, "event_id", "anomaly_score"
        )
    )

    # Prefilter with an approximate percentile, then rank the remaining rows to find the exact cutoff and break ties.
    sample_count, min_score = scored.selectExpr(
        "count(*)", f"percentile_approx(anomaly_score, {1 - 2 * ANOMALY_SHARE})"
    ).first()
    candidates = scored.where(f"anomaly_score >= {literal(min_score)}")
    ranked = number_rows(candidates, [F.desc("anomaly_score"), *SAMPLE_KEY], "place")
    sort_key = f"struct(-anomaly_score AS score, {', '.join(SAMPLE_KEY)})"
    cutoff = ranked.where(
        f"place <= {math.ceil(sample_count * ANOMALY_SHARE)}"
    ).selectExpr(f"max({sort_key})")
    return scored.withColumn("is_anomaly", F.expr(sort_key) <= cutoff.scalar())


def _broadcast_forests(trees: DataFrame) -> Broadcast:
    """Broadcast the forests by version, converting each array column to a matrix with one row per tree."""
    table = trees.toArrow().sort_by("tree_id")
    forests = {}
    for version in set(table["version"].to_pylist()):
        version_trees = table.filter(
            table["version"].to_numpy() == version
        ).drop_columns(["version", "tree_id"])
        forests[version] = {
            name: np.stack(version_trees[name].to_numpy())
            for name in version_trees.column_names
        }
    return trees.sparkSession.sparkContext.broadcast(forests)


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in FEATURES])


def _split_by_version(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    versions = batch["version"].to_numpy()
    features = _to_feature_matrix(batch)
    for version in np.unique(versions).tolist():
        yield version, versions == version, features[versions == version]


def _build_trees(sample_pool: pa.Table, config: ForestConfig) -> pa.Table:
    version = sample_pool["version"][0].as_py()
    first_tree_id = sample_pool["first_tree"][0].as_py()
    points = _to_feature_matrix(sample_pool.sort_by("draw"))
    tree_ids = np.arange(
        first_tree_id,
        min(first_tree_id + _TREES_PER_TASK, config.trees),
        dtype=np.int32,
    )
    features, thresholds = zip(
        *(
            _build_tree(points, config.depth, np.random.default_rng(tree_id))
            for tree_id in tree_ids
        )
    )
    return pa.table(
        {
            "version": np.full_like(tree_ids, version),
            "tree_id": tree_ids,
            "split_features": features,
            "split_values": thresholds,
        }
    )


def _build_tree(
    sample_pool: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree level by level. A node with identical samples keeps an infinite threshold, so all samples go left."""
    points = rng.choice(sample_pool, min(len(sample_pool), 2**depth), replace=False)
    features = np.zeros(2**depth, np.int32)
    thresholds = np.full(2**depth, np.inf)
    node_ids = np.ones(len(points), np.intp)
    for _ in range(depth):
        order = np.argsort(node_ids)
        active_nodes, starts = np.unique(node_ids[order], return_index=True)
        low, high = np.minimum.reduceat(points[order], starts), np.maximum.reduceat(
            points[order], starts
        )
        features[active_nodes] = ((low < high) + rng.random(low.shape)).argmax(axis=1)
        low, high = (
            bound[np.arange(len(active_nodes)), features[active_nodes]]
            for bound in (low, high)
        )
        weights = rng.random(len(active_nodes))
        thresholds[active_nodes] = np.where(
            low < high, weights * low + (1 - weights) * high, np.inf
        )
        node_ids = 2 * node_ids + (
            points[np.arange(len(points)), features[node_ids]] >= thresholds[node_ids]
        )
    return features, thresholds


def _find_leaves(
    points: np.ndarray, forest: dict[str, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every sample, one array per tree."""
    flat_points = points.ravel()
    row_offsets = np.arange(len(points)) * len(FEATURES)
    for features, thresholds in zip(forest["split_features"], forest["split_values"]):
        node_ids = np.ones(len(points), np.intp)
        for _ in range(len(thresholds).bit_length() - 1):
            node_ids = 2 * node_ids + (
                flat_points[row_offsets + features[node_ids]] >= thresholds[node_ids]
            )
        yield node_ids - len(thresholds)


def _expected_depth(size: np.ndarray) -> np.ndarray:
    """Return the average path length to isolate one of ``size`` samples, using the harmonic number approximation."""
    count = np.maximum(size, 2)
    return np.where(size > 1, 2 * (np.log(count) + np.euler_gamma - 1) + 1 / count, 0)


def _compute_scores(points: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    leaf_sizes = forest["leaf_sizes"]
    is_split = np.isfinite(forest["split_values"])
    num_leaves = leaf_sizes.shape[1]
    leaf_depths = sum(
        is_split[:, (num_leaves + np.arange(num_leaves)) >> levels_up]
        for levels_up in range(1, num_leaves.bit_length())
    )
    path_lengths = (leaf_depths + _expected_depth(leaf_sizes)) / max(
        1.0, _expected_depth(leaf_sizes[0].sum())
    )
    return 0.5 ** (
        sum(
            lengths[leaf_ids]
            for lengths, leaf_ids in zip(path_lengths, _find_leaves(points, forest))
        )
        / len(path_lengths)
    )
