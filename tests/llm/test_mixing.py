"""Tests for source mixing: targets against a reference implementation, and balanced, unbiased sampling."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from coldaisle.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    plan_mix,
)
from coldaisle.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import read_table, rows_of, collect_values


def compute_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets, excess, uncapped = (
        dict.fromkeys(sizes, 0),
        Fraction(3, 2) * sum(sizes.values()),
        set(sizes),
    )
    while excess:
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, uncapped))
            )
        capped = {source for source in uncapped if targets[source] > 2 * sizes[source]}
        excess, uncapped = (
            sum(targets[source] - 2 * sizes[source] for source in capped),
            uncapped - capped,
        )
        targets.update({source: 2 * sizes[source] for source in capped})
    return targets


def assert_balanced(plan: list[dict], documents: list[dict]) -> None:
    sizes_by_source = defaultdict(list)
    plan_by_source = defaultdict(list)
    for document in documents:
        sizes_by_source[document["source"]].append(
            len((document["text"] or "").encode().split())
        )
    for row in plan:
        plan_by_source[row["source"]].append(row)
    for source, target in compute_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes_by_source.items()}
    ).items():
        doc_sizes, rows = sizes_by_source[source], plan_by_source[source]
        rate = target / max(sum(doc_sizes), 1)
        assert sorted(row["size"] for row in rows) == sorted(doc_sizes)
        assert all(
            (row["source_size"], row["target"])
            == (sum(doc_sizes), pytest.approx(float(target)))
            for row in rows
        )
        assert all(abs(row["copies"] - rate) < 1 for row in rows)
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - target)
            <= max(doc_sizes) / 2
        )
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 2


def test_job_meets_every_target_within_half_a_document(spark, data_dir):
    plan = rows_of(source_mix(spark, data_dir))
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"] for row in plan
    )
    assert_balanced(plan, read_table(data_dir, "documents"))


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(0)
    sizes = [90, 50, 50, 50, 20, 7, 3, 0]
    initial_probs = [0.2, 0.5, 0.5, 0.5, 0.9, 1.0, 0.35, 0.6]
    outcomes = [list(initial_probs) for _ in range(4000)]
    for probs in outcomes:
        undecided = run_flight_phase(probs, sizes, [rng.random() for _ in sizes])
        assert len(undecided) == sum(0 < prob < 1 for prob in probs) <= 2
        assert (sum(probs), np.dot(probs, sizes)) == pytest.approx(
            (sum(initial_probs), np.dot(initial_probs, sizes))
        )
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_probs, abs=0.03)


def test_plan_is_balanced_and_partition_independent_with_skew_and_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["Z", "a", "", "é", "\N{GRINNING FACE}", "￮", None]
    rows = [
        {"text": "w " * rng.randrange(60), "source": rng.choice(sources)}
        for _ in range(900)
    ]
    rows += [{"text": text, "source": "a"} for text in EDGE_CASE_TEXTS] + [
        {"text": None, "source": "silent"}
    ]
    rows += [{"doc_id": None, "text": "repeated row", "source": "Z"}] * 5000

    def build_plan(num_partitions: int):
        documents = with_conflicting_columns(
            make_corpus(spark, rows, num_partitions),
            "size",
            "weight",
            "_match",
            "copies",
        )
        return plan_mix(
            documents, assign_cyclic_weights(documents, [5, 2, 1]), 1.5, 2, pool_size=32
        )

    single_partition_plan = build_plan(1)
    assert_balanced(rows_of(single_partition_plan), rows)
    assert collect_values(single_partition_plan, "doc_id", "copies") == collect_values(
        build_plan(5), "doc_id", "copies"
    )


def test_mix_replicates_whole_rows_and_excludes_unweighted_sources(spark):
    long_text = "word " * 300_000
    rows = [
        *[{"doc_id": None, "text": "twice twice", "source": None}] * 2,
        {"doc_id": 1, "text": long_text, "source": "books"},
        {"doc_id": 1, "text": "same id", "source": "unlisted"},
        {"doc_id": 2, "text": "no weight", "source": "unwanted"},
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "key", "document", "copies"
    )
    weights = spark.createDataFrame(
        [(None, 1.0), ("books", 1.0), ("unwanted", None)],
        "source string, weight double",
    )
    mixed = apply_mix(documents, plan_mix(documents, weights, budget=9, max_epochs=2))
    assert mixed.columns == documents.columns
    expected = [(None, "twice twice", "copies")] * 4 + [(1, long_text, "copies")] * 2
    assert collect_values(mixed, "doc_id", "text", "copies") == expected


def test_empty_input_returns_empty_mix(spark):
    documents = make_corpus(spark, [])
    assert apply_mix(
        documents, plan_mix(documents, assign_cyclic_weights(documents, [1]))
    ).isEmpty()


@pytest.mark.parametrize("notes", ["abc", "cba", "bca"])
def test_picks_deterministic_representative_for_rows_differing_only_in_extra_columns(
    spark, notes
):
    rows = [(1, "two words", "web", {"note": note}) for note in notes]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, `a.b` map<string, string>"
    )
    mixed = apply_mix(
        documents,
        plan_mix(
            documents,
            assign_cyclic_weights(documents, [1.0]),
            budget=1.0,
            max_epochs=2.0,
        ),
    )
    assert [row["a.b"] for row in rows_of(mixed)] == [{"note": "a"}] * 3
