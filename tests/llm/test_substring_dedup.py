"""Test substring deduplication against a brute-force comparison of all word windows."""

import random

import numpy as np
import pytest

from coldaisle.llm.queries import deduplicated_substrings
from coldaisle.llm.recompression import HashedSegments, Recompression
from coldaisle.llm.substring_dedup import drop_repeated_substrings
from coldaisle.plain_sql import build_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, run_sql, collect_values

PASSAGE = prose(0, 13)


def removed_by_brute_force(texts: list[str], window: int) -> list[list[int]]:
    seen_windows, removed_positions = set(), []
    for words in (tuple(text.split()) for text in texts):
        windows = [
            words[start : start + window] for start in range(len(words) - window + 1)
        ]
        starts = [start for start, ngram in enumerate(windows) if ngram in seen_windows]
        removed_positions.append(
            sorted({start + offset for start in starts for offset in range(window)})
        )
        seen_windows.update(windows)
    return removed_positions


def removed(
    spark, texts: list[str], window: int = 13, partitions: int = 3
) -> list[list[int]]:
    rows = collect_values(
        drop_repeated_substrings(make_corpus(spark, texts, partitions), window),
        "doc_id",
        "removed_spans",
    )
    return [
        [position for span in spans for position in range(span["start"], span["end"])]
        for _, spans in rows
    ]


def generate_overlapping_texts(
    rng: random.Random, count: int, vocabulary: str
) -> list[str]:
    """Generate texts by concatenating random words, repeated patterns and slices of previously generated texts."""
    texts = [rng.choices(vocabulary, k=300)]
    while len(texts) < count:
        words = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            length = rng.choice([5, 12, 13, 14, 30, 200])
            start = rng.randrange(len(source) + 1)
            pattern = rng.choices(vocabulary, k=rng.randint(1, 3))
            words += rng.choice(
                [
                    source[start : start + length],
                    rng.choices(vocabulary, k=length),
                    pattern * length,
                ]
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def get_window_ids(segments: HashedSegments, text_index: int) -> dict[int, int]:
    text_segments = zip(
        *(
            column[segments.owner == text_index]
            for column in (segments.first, segments.end, segments.name)
        )
    )
    return {
        start: segment_id
        for first, end, segment_id in text_segments
        for start in range(first, end)
    }


@pytest.mark.parametrize(
    ("window", "vocabulary", "partitions"),
    [
        (13, "ab", 1),
        (13, "abcdefghijkl", 16),
        (1, "abcdefghijkl", 3),
        (4, "abcdefghijkl", 3),
        (50, "abc", 5),
    ],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, window, vocabulary, partitions
):
    texts = generate_overlapping_texts(random.Random(window), 150, vocabulary)
    assert removed(spark, texts, window, partitions) == removed_by_brute_force(
        texts, window
    )


def test_identical_windows_have_same_core_regardless_of_context():
    texts = generate_overlapping_texts(random.Random(1), 200, "abc")
    core_by_window = {}
    recompression = Recompression([text.encode() for text in texts], 13)
    segments = recompression.cores(recompression.levels())
    for text_index, words in enumerate(tuple(text.split()) for text in texts):
        window_ids = get_window_ids(segments, text_index)
        assert sorted(window_ids) == list(range(len(words) - 12))
        assert all(
            core_by_window.setdefault(words[start : start + 13], core_id) == core_id
            for start, core_id in window_ids.items()
        )


def test_top_level_symbols_match_inside_long_duplicate_and_cores_are_sparse():
    passage = prose(1, 5000)
    recompression = Recompression(
        [f"{prose(2, 40)} {passage}".encode(), f"{passage} {prose(3, 40)}".encode()], 13
    )
    levels = recompression.levels()
    first_ids, second_ids = (
        get_window_ids(recompression.phrases(levels[-1]), text_index)
        for text_index in (0, 1)
    )
    assert np.isin(list(second_ids.values()), list(first_ids.values())).mean() > 0.95
    assert len(set(second_ids.values())) < 5000 / 13 and len(
        recompression.cores(levels).name
    ) < 0.3 * len(recompression.names)


def test_matching_ignores_whitespace_and_preserves_remaining_formatting(spark):
    reflowed = PASSAGE.replace(" ", "\t\r\n")
    truncated = PASSAGE.rpartition(" ")[0]
    texts = [
        PASSAGE,
        f" Before:\n\n{reflowed}  and\tafter.\n",
        truncated,
        PASSAGE.lower(),
        PASSAGE,
    ]
    result_df = drop_repeated_substrings(make_corpus(spark, texts))
    assert [text for _, text in collect_values(result_df, "doc_id", "text")] == [
        PASSAGE,
        " Before:\n\nand\tafter.\n",
        truncated,
        PASSAGE.lower(),
        "",
    ]


def test_handles_thousands_of_duplicates_and_very_long_texts(spark):
    long_text = prose(4, 120_000)
    texts = [
        *(f"{prose(seed, 3)} {PASSAGE}" for seed in range(10, 1500)),
        *[PASSAGE] * 1500,
        long_text,
        f"New {long_text}",
    ]
    texts += ["la " * 50_000, "la " * 40_001]
    assert removed(spark, texts) == removed_by_brute_force(texts, 13)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    other_passage = prose(5, 13)
    duplicate_id_rows = [(10, PASSAGE), (10, PASSAGE), (10, f"{PASSAGE} Too.")]
    unchanged_rows = [
        (None, PASSAGE),
        (None, other_passage),
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (11, other_passage),
    ]
    rows = [*unchanged_rows, *[(12, f"{PASSAGE} New.")] * 2, (12, f"Old. {PASSAGE}")]
    documents_df = make_corpus(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    documents_df = with_conflicting_columns(
        documents_df, "_match", "_cut", "text_hash", "proven", "removed_spans"
    )
    result_df = drop_repeated_substrings(documents_df)
    assert result_df.columns == documents_df.columns
    expected = [*unchanged_rows, (12, "New."), (12, "New."), (12, "Old. ")]
    assert sorted(
        collect_values(result_df, "doc_id", "text", "_cut"), key=repr
    ) == sorted(((*row, "_cut") for row in expected), key=repr)
    assert drop_repeated_substrings(make_corpus(spark, [])).isEmpty()
    assert collect_values(
        drop_repeated_substrings(make_corpus(spark, [None, ""])), "removed_spans"
    ) == [[], []]
    with pytest.raises(ValueError, match="window"):
        drop_repeated_substrings(documents_df, 0)


def test_job_matches_reference_sql(spark, data_dir):
    rows = rows_of(deduplicated_substrings(spark, data_dir))
    assert any(0 < row["n_removed"] < row["n_words"] for row in rows)
    assert_same_rows(
        rows, run_sql(build_job_sql(deduplicated_substrings), data_dir, ["documents"])
    )
