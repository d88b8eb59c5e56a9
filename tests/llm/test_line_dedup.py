"""Tests for line deduplication: synthetic duplicates, and invariants on a full corpus."""

import itertools
import random

import pytest

from coldaisle.llm import line_dedup
from coldaisle.llm.line_dedup import Source, drop_repeated_lines, find_repeated_blocks
from coldaisle.llm.queries import deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import read_table, collect_values

A, B, C, D, NEW, FOOTER = (prose(seed, 12) for seed in range(6))


def run_line_dedup(spark, *documents: list[str]) -> list[list[str]]:
    result = drop_repeated_lines(make_corpus(spark, map("\n".join, documents)))
    return [
        text.split("\n") if text else []
        for _, text in collect_values(result, "doc_id", "text")
    ]


def test_patience_diff_anchors_on_unique_lines_and_matches_gaps():
    earlier = ["}", "}", "}", "a", "-", "b"]
    later = ["a", "-", "b", "}", "}", "}", "-"]
    assert Source(earlier).patience_diff(later, 0, len(later)) == [
        (0, 3),
        (1, 4),
        (2, 5),
    ]


def test_patience_diff_returns_maximal_common_subsequence():
    rng = random.Random(0)
    for _ in range(500):
        earlier, later = (rng.choices("abcdefg", k=rng.randrange(14)) for _ in range(2))
        matches = Source(earlier).patience_diff(later, 0, len(later))
        assert all(
            later[index] == earlier[source_index] for index, source_index in matches
        )
        for (i, p), (j, q) in itertools.pairwise(
            [(-1, -1), *matches, (len(later), len(earlier))]
        ):
            assert (
                i < j and p < q and not set(later[i + 1 : j]) & set(earlier[p + 1 : q])
            )


def test_removes_blocks_from_later_document_and_keeps_incidental_matches(spark):
    first, second = [A, "Yes.", B, C], [D, "No."]
    assert run_line_dedup(
        spark,
        first,
        second,
        first,
        [A, "Yes.", NEW, C],
        [C, A, "", f"  {D}\r", "No.", B, C],
        ["Yes.", FOOTER, "No.", FOOTER],
    ) == [first, second, [], [NEW], [], ["Yes.", FOOTER, "No.", FOOTER]]


def test_rarest_line_identifies_source_document(spark):
    # Each short line first occurs in another document and is too short to be removed on its own.
    poem = ["Rain.", "A rare line.", "Wind.", "Snow."]
    documents = make_corpus(
        spark, ["Rain.", "Wind.", "Snow.", "\n".join(poem), "\n".join([NEW, *poem])]
    )
    assert collect_values(
        find_repeated_blocks(documents),
        "doc_id",
        "source_id",
        "first_line",
        "last_line",
    ) == [(4, 3, 1, 4)]


def test_removes_short_headers_and_footers(spark):
    unique_lines = [prose(seed, 9) for seed in range(100, 105)]
    documents = [
        ["Read more", *(["Yes."] if n < 2 else []), line, "Advertisement"]
        for n, line in enumerate(unique_lines)
    ]
    assert run_line_dedup(spark, *documents) == [
        documents[0],
        ["Yes.", unique_lines[1]],
        *([line] for line in unique_lines[2:]),
    ]


@pytest.mark.parametrize("count", [5, 5000])
def test_keeps_common_short_lines_regardless_of_document_frequency(spark, count):
    def make_code_lines(n: int) -> list[str]:
        return [
            f"int f{n}(int x)",
            "{",
            f"if (x) return {n};",
            "else",
            f"return -{n};",
            "}",
        ]

    def make_interview_lines(n: int) -> list[str]:
        return [
            f"Interview {n}",
            f"Are you number {n}?",
            "Yes.",
            f"Thank you, {n}.",
            f"End of part {n}",
        ]

    for documents in (
        list(map(make_code_lines, range(count))),
        list(map(make_interview_lines, range(count))),
    ):
        assert run_line_dedup(spark, *documents) == documents


def test_removes_only_lines_matched_by_diff(spark, monkeypatch):
    documents = [
        ["Read more", A, prose(seed, 9), "Home page", "Products", "Contact"]
        for seed in (7, 7, 8, 9, 10)
    ]
    assert run_line_dedup(spark, *documents) == [
        documents[0],
        [],
        *([lines[2]] for lines in documents[2:]),
    ]
    monkeypatch.setattr(
        line_dedup, "Source", type("Blind", (Source,), {"patience_diff": lambda *_: []})
    )
    assert run_line_dedup(spark, *documents) == documents


def test_removes_short_line_blocks_regardless_of_where_each_line_first_occurs(spark):
    menu = ["Home page", "Products", "Contact"]
    earlier = [[A, menu[0]], [B, menu[1]], [C, menu[2], "End."], menu]
    assert run_line_dedup(
        spark, *earlier, menu, [A, "End."], [A, "End.", NEW], ["Hi."], ["Hi."]
    ) == [*earlier, [], ["End."], [NEW], ["Hi."], []]


def test_repeated_blocks_match_brute_force_on_random_documents(spark):
    rng = random.Random(1)
    lines = [
        letter * length
        for letter, length in zip("abcdefghij", (1, 2, 3, 4, 6, 8, 11, 15, 19, 24))
    ]
    documents = [tuple(rng.choices(lines, k=rng.randint(1, 16))) for _ in range(200)]
    expected, seen_blocks = set(), set()
    for doc_id, document in enumerate(documents):
        blocks = {
            (i, j): document[i:j]
            for i, j in itertools.combinations(range(len(document) + 1), 2)
        }
        for (i, j), block in blocks.items():
            if block in seen_blocks and (
                sum(map(len, block)) >= 20 or document in documents[:doc_id]
            ):
                expected.update((doc_id, line_number) for line_number in range(i, j))
        seen_blocks.update(blocks.values())
    repeated_blocks = find_repeated_blocks(
        make_corpus(spark, map("\n".join, documents))
    )
    spans = collect_values(repeated_blocks, "doc_id", "first_line", "last_line")
    assert {
        (doc_id, line_number)
        for doc_id, first, last in spans
        for line_number in range(first, last + 1)
    } == expected


def test_keeps_one_copy_of_heavily_duplicated_document_and_shared_footer(spark):
    unique_lines = [prose(seed, 9) for seed in range(100, 1600)]
    result = run_line_dedup(
        spark, *([line, FOOTER] for line in unique_lines), *[[A, B, FOOTER]] * 1500
    )
    assert result == [
        [unique_lines[0], FOOTER],
        *([line] for line in unique_lines[1:]),
        [A, B],
        *[[]] * 1499,
    ]


def test_handles_long_documents_with_reversed_or_repeated_source_lines(spark):
    lines = [f"This is the line with the number {number}." for number in range(8000)]
    assert run_line_dedup(
        spark, lines, [*lines[::-1], NEW], [D, *[lines[9]] * 8000]
    ) == [lines, [NEW], [D]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *[{"doc_id": 10, "text": f"{A}\n{B}"}] * 2,
        {"doc_id": 10, "text": B},
        *[{"doc_id": 11, "text": f"{A}\n{NEW}"}] * 2,
        {"doc_id": None, "text": A},
    ]
    result = drop_repeated_lines(
        with_conflicting_columns(
            make_corpus(spark, rows), "_match", "lines", "number", "lines_removed"
        )
    )
    unchanged_rows = [
        (None, A),
        *enumerate(EDGE_CASE_TEXTS),
        *sorted([(10, f"{A}\n{B}")] * 2 + [(10, B)]),
    ]
    expected = [(*row, 0, "lines") for row in unchanged_rows] + [
        (11, NEW, 1, "lines")
    ] * 2
    assert (
        collect_values(result, "doc_id", "text", "lines_removed", "lines") == expected
    )
    assert drop_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_job_removes_long_duplicate_lines_and_keeps_first_occurrences(spark, data_dir):
    result = dict(collect_values(deduplicated_lines(spark, data_dir), "doc_id", "text"))
    seen_lines = set()
    for row in sorted(read_table(data_dir, "documents"), key=lambda row: row["doc_id"]):
        before, after = (
            [line.strip() for line in text.splitlines()]
            for text in (row["text"], result[row["doc_id"]])
        )
        assert [line for line in after if line not in seen_lines] == [
            line for line in before if line not in seen_lines
        ]
        assert not any(len(line) >= 20 and line in seen_lines for line in after)
        seen_lines.update(before)
