"""Tests for periodic run detection, validated against a brute-force search over all periods."""

import itertools
import random

import pytest

from coldaisle.llm.periodic_runs import collapse_periodic_runs
from coldaisle.llm.queries import collapsed_repetitions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    find_runs_brute_force,
    with_conflicting_columns,
    remove_repetitions,
)
from tests.support import get_executed_plan, read_table, collect_values


def found(result) -> list[tuple[list[tuple], str]]:
    rows = collect_values(result, "doc_id", "runs", "text")
    return [([tuple(run.values()) for run in runs], text) for _, runs, text in rows]


def assert_matches_brute_force(result, texts: list[str], min_length: int = 12) -> None:
    for text, (runs, collapsed) in zip(texts, found(result), strict=True):
        words = text.encode().split()
        assert runs == find_runs_brute_force(words, min_length), text
        assert collapsed.encode().split() == remove_repetitions(words, runs)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats, some truncated, so that a run's prefix recurs at many offsets."""
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 2))
    repeat_unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (repeat_unit * 9)[
        : rng.randint(len(repeat_unit), len(repeat_unit) * (9 if depth == 1 else 3))
    ]


def test_matches_brute_force_on_short_texts_with_two_word_vocabulary(spark):
    texts = [
        " ".join(words)
        for length in (1, 2, 3, 12)
        for words in itertools.product("ab", repeat=length)
    ]
    assert_matches_brute_force(
        collapse_periodic_runs(make_corpus(spark, texts), 2), texts, 2
    )


@pytest.mark.parametrize("min_length", [2, 12])
def test_matches_brute_force_on_nested_and_overlapping_runs(spark, min_length):
    rng, previous, fibonacci = random.Random(min_length), "a", "ab"
    for _ in range(12):
        previous, fibonacci = fibonacci, fibonacci + previous
    squares = [
        ("a" * before + "b" + "a" * after) * 2
        for before in range(0, 40, 3)
        for after in range(0, 40, 3)
    ]
    texts = [
        " ".join(words)
        for words in (
            fibonacci,
            *squares,
            *(generate_nested_repeats(rng, 3) for _ in range(400)),
        )
    ]
    assert_matches_brute_force(
        collapse_periodic_runs(make_corpus(spark, texts), min_length), texts, min_length
    )


def test_collapses_run_to_first_period_without_crossing_document_boundaries(spark):
    texts = [
        "Well:\n" + "I am\tstuck. " * 4 + "I am free.\n",
        "no " * 11,
        "no " * 11,
        "No " + "no " * 12,
    ]
    assert found(collapse_periodic_runs(make_corpus(spark, texts, 1))) == [
        ([(1, 14, 3)], "Well:\nI am\tstuck. free.\n"),
        ([], texts[1]),
        ([], texts[2]),
        ([(1, 12, 1)], "No no "),
    ]


def test_handles_very_long_texts_and_periods(spark):
    passage = prose(1, 70_001)
    assert found(
        collapse_periodic_runs(
            make_corpus(spark, [f"Intro {passage} {passage} End", "la " * 200_000])
        )
    ) == [
        ([(1, 140_002, 70_001)], f"Intro {passage} End"),
        ([(0, 200_000, 1)], "la "),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = make_corpus(
        spark, [*EDGE_CASE_TEXTS, *[{"doc_id": None, "text": "é " * 12}] * 2]
    )
    result = collapse_periodic_runs(
        with_conflicting_columns(documents, "_found", "runs", "start")
    )
    assert found(result) == [([(0, 12, 1)], "é ")] * 2 + [
        ([], text) for text in EDGE_CASE_TEXTS
    ]
    assert set(collect_values(result, "_found", "start")) == {("_found", "start")}
    assert found(collapse_periodic_runs(make_corpus(spark, [None]))) == [([], None)]
    assert collapse_periodic_runs(make_corpus(spark, [])).isEmpty()


def test_job_matches_brute_force_without_shuffle(spark, data_dir):
    documents = sorted(read_table(data_dir, "documents"), key=lambda row: row["doc_id"])
    result = collapsed_repetitions(spark, data_dir)
    assert_matches_brute_force(result, [row["text"] for row in documents])
    assert "Exchange" not in get_executed_plan(result)
