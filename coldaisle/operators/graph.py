"""Connected components, shortest paths and personalized PageRank over an edge table.

Each algorithm iterates joins and aggregates until convergence. A vertex's edges are only aggregated or joined,
never collected into a list, so a high-degree vertex is spread across tasks like any other hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldaisle.functions.text import literal
from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import (
    aggregate,
    broadcast_within_limit,
    extend,
    join_aggregate,
    union_by_name,
)
from coldaisle.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` linked to another by an undirected ``(source, target)`` edge.

    A component's id is its smallest vertex. Each iteration reconnects the larger and then the smaller neighbours of
    every vertex to the minimum of its neighbourhood, until only stars remain. This halves a chain in every iteration
    (large-star and small-star: Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoint_exprs = (
        "greatest(source, target) AS high",
        "least(source, target) AS low",
    )
    edges = edges.where("source <> target").selectExpr(*endpoint_exprs)
    while True:
        adjacency = materialize(edges.distinct()).selectExpr(
            "stack(2, high, low, low, high) AS (vertex, neighbour)"
        )
        labels = materialize(
            aggregate(
                adjacency,
                ["vertex"],
                "least(vertex, min(neighbour)) AS component",
                "count(*) AS degree",
            )
        )
        if labels.where("component < vertex AND degree > 1").isEmpty():
            return labels.select("vertex", "component")
        large_star = adjacency.where("neighbour > vertex").join(labels, "vertex")
        edges = _small_star(
            large_star.selectExpr("neighbour AS high", "component AS low")
        )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate(edges, ["high"], "min(low) AS lowest")
    return join_aggregate(edges, min_neighbours, "high", "inner").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """Return the minimum ``cost`` from ``origin`` to each reachable ``vertex``, and the fewest ``hops`` at that cost.

    Edges are directed ``(source, target, cost)`` with non-negative integer costs. Each iteration relaxes only the
    outgoing edges of vertices improved by the previous one, so the iteration count follows the largest hop count.
    While that frontier is small it is broadcast, and the edges are scanned but not shuffled.
    """
    edges = aggregate(
        edges.where("source <> target"),
        ["source AS vertex", "target"],
        "min(cost) AS step",
    )
    edges = materialize(edges)
    distances = edges.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"{literal(origin)} AS vertex", "0L AS cost", "0 AS hops", "true AS improved"
    )
    while frontier_bytes := distances.selectExpr(
        "sum(if(improved, 32 + octet_length(vertex), 0))"
    ).first()[0]:
        frontier_edges = edges.join(
            broadcast_within_limit(distances.where("improved"), frontier_bytes),
            "vertex",
        )
        candidates = union_by_name(
            distances.selectExpr("vertex", "cost", "hops", "false AS improved"),
            frontier_edges.selectExpr(
                "target AS vertex",
                "cost + step AS cost",
                "hops + 1 AS hops",
                "true AS improved",
            ),
        )
        distances = materialize(
            first_per_key(candidates, ["vertex"], "cost", "hops", "improved")
        )
    return distances.drop("improved")


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """For each group of seeds, return the ``score`` and ``is_seed`` flag of every reachable ``vertex``.

    With probability ``damping`` a random walk follows an outgoing ``(source, target, weight)`` edge, chosen by weight.
    Otherwise, or at a dangling vertex, it restarts at one of its group's seeds. The score is the stationary probability.

    Scores are proportional to the expected visits between restarts, which are propagated one hop per iteration, for all
    groups at once and only to reachable vertices. On an acyclic graph, iteration ends with the longest path and scores
    are exact. With cycles, it ends once the remaining visits are bounded by ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping has to lie between 0 and 1, not at {damping}")
    out_weights = aggregate(edges, ["source"], "sum(weight) AS total")
    edges_with_totals = join_aggregate(edges, out_weights, "source", "inner")
    transitions = materialize(
        edges_with_totals.selectExpr(
            "source AS vertex", "target", "weight / total AS chance"
        )
    )
    steps = [
        materialize(
            extend(
                seeds.select(*keys, "vertex").distinct(), visits="1D", is_seed="true"
            )
        )
    ]
    while damping ** len(steps) > tolerance * (1 - damping) and not steps[-1].isEmpty():
        visits_expr = f"sum(visits * chance) * {literal(damping)} AS visits"
        steps.append(
            materialize(
                aggregate(
                    steps[-1].join(transitions, "vertex"),
                    [*keys, "target AS vertex"],
                    visits_expr,
                )
            )
        )
    visits = aggregate(
        union_by_name(*steps),
        [*keys, "vertex"],
        "sum(visits) AS visits",
        "count(is_seed) > 0 AS is_seed",
    )
    visits = materialize(visits)
    return join_aggregate(
        visits, aggregate(visits, keys, "sum(visits) AS total"), list(keys), "inner"
    ).selectExpr(*keys, "vertex", "is_seed", "visits / total AS score")
