"""Detect and collapse periodic repetition in text, such as looping model output or scraped tickers.

A *run* is a maximal span of words with smallest period q and length at least 2q. Runs are found with a dictionary of
basic factors, which assigns IDs to the spans of 1, 2, 4, ... words (Karp, Miller and Rosenberg, 1972). If a run's
period is between L and 2L, its first L words recur at that offset. Their occurrences in that range form an arithmetic
progression, which yields at most three candidate periods. The dictionary then extends each candidate in log n steps.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.llm.frames import map_text_chunks, unique_column_name
from coldaisle.llm.words import EncodedWords, remove_word_spans
from coldaisle.operators.relational import extend

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"
)


def collapse_periodic_runs(
    documents: DataFrame, min_length: int = 12, runs_col: str = "runs"
) -> DataFrame:
    """List runs of at least ``min_length`` words in ``runs_col`` and remove their repetitions from ``text``.

    Each run has a ``start`` word index, a ``length`` and a ``period``; the list is sorted by start, then period. Runs
    may overlap and nest. A word and its trailing whitespace are removed if it is past the first period of any run.

    Rows are processed independently on their full text, so there is no shuffle and duplicate rows get the same result.
    Other columns are preserved. Null or blank text has no runs and is left unchanged. Empty input gives empty output.
    """
    result_col = unique_column_name(documents, "found")
    result_df = documents.withColumn(
        result_col,
        map_text_chunks(
            partial(_find_and_collapse_runs, min_length=min_length), _RESULT_SCHEMA
        ),
    )
    output_exprs = {
        "text": f"coalesce(CAST({result_col}.text AS string), text)",
        runs_col: f"{result_col}.runs",
    }
    return extend(result_df, **output_exprs).drop(result_col)


class BasicFactors:
    """Dictionary of IDs for the factors (substrings) of each power-of-two length.

    Factors that occur only once get ID 0 and are not extended. ``positions`` gives the position of each symbol in
    ascending order. Omitted positions, which must include ``size - 1``, act as separators and never match.
    """

    def __init__(self, symbols: np.ndarray, positions: np.ndarray, size: int):
        self.size = size
        self.names = []
        self.occurrences = []
        while len(positions):
            order = np.argsort(symbols, kind="stable")
            is_group_start = np.diff(symbols[order], prepend=-1, append=-1) != 0
            is_repeated = ~(is_group_start[:-1] & is_group_start[1:])
            positions = positions[order][is_repeated]
            group_ids = np.cumsum(is_group_start[:-1])[is_repeated]
            factor_ids = np.zeros(size, np.int32)
            factor_ids[positions] = group_ids
            right_half_ids = factor_ids[positions + (1 << len(self.names))]
            self.names.append(factor_ids)
            self.occurrences.append(positions)
            symbols = (group_ids * size + right_half_ids)[right_half_ids > 0]
            positions = positions[right_half_ids > 0]

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names))):
            lengths[self._agree(level, left + lengths, right + lengths)] += 1 << level
        return lengths

    def runs(self, min_length: int) -> np.ndarray:
        """Return one (start, length, period) row per run, sorted by start, then period."""
        candidates = [
            pair for level in range(len(self.names)) for pair in self._proposals(level)
        ]
        if not candidates:
            return np.empty((0, 3), np.int64)
        starts, periods = map(np.concatenate, zip(*candidates))
        lengths = periods + self.common_length(starts, starts + periods)
        runs = np.column_stack([starts, lengths, periods])[
            lengths >= np.maximum(min_length, 2 * periods)
        ]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        # Multiples of a run's period cover the same span, so deduplicate by span and keep the smallest period.
        return runs[
            np.sort(
                np.unique(runs[:, 0] * self.size + runs[:, 1], return_index=True)[1]
            )
        ]

    def _agree(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        factor_ids = self.names[level]
        return (factor_ids[left] == factor_ids[right]) & (factor_ids[left] > 0)

    def _proposals(self, level: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return candidate starts and periods for runs with a period between one and two factor lengths."""
        factor_length = 1 << level
        positions = self.occurrences[level]
        # The composite key preserves distances between equal factors and keeps different factors out of search range.
        sort_keys = (
            self.names[level][positions].astype(np.int64)
            * (self.size + 2 * factor_length)
            + positions
        )
        current = np.flatnonzero(np.diff(sort_keys) < 2 * factor_length)
        first, end = (
            np.searchsorted(sort_keys, sort_keys[current] + offset)
            for offset in (factor_length, 2 * factor_length)
        )
        current, first, last = (
            index[first < end] for index in (current, first, end - 1)
        )

        # A factor with more than two successors is itself periodic. Unless that period continues through all of them,
        # a longer period must align the position where the periodicity breaks with the position where it breaks again.
        strides = (positions[last] - positions[first]) // np.maximum(last - first, 1)
        has_break = (last - first > 1) & (
            (first - current) * strides != positions[first] - positions[current]
        )
        current_pos = positions[current[has_break]]
        successor_pos = positions[first[has_break]]
        strides = strides[has_break]
        aligned_pos = (
            successor_pos
            + self.common_length(successor_pos, successor_pos + strides)
            - self.common_length(current_pos, current_pos + strides)
        )
        in_range = (successor_pos < aligned_pos) & (
            aligned_pos < positions[last[has_break]]
        )

        pairs = (
            (positions[current], positions[first]),
            (positions[current], positions[last]),
            (current_pos[in_range], aligned_pos[in_range]),
        )
        return [self._unextendable(starts, successors) for starts, successors in pairs]

    def _unextendable(
        self, starts: np.ndarray, successors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep only left-maximal candidates. The others are redundant with the candidate at the start of their run."""
        is_start = ~self._agree(0, starts - 1, successors - 1)
        return starts[is_start], (successors - starts)[is_start]


def _find_and_collapse_runs(texts: list[bytes], min_length: int) -> pa.Array:
    """Process a batch with one shared dictionary. Each text has its own symbol range and ends with a separator."""
    words = EncodedWords.of(texts)
    text_ids = words.owners()
    text_offsets = words.bounds + np.arange(len(texts) + 1)
    symbols = text_ids.astype(np.int64) * len(words.vocabulary) + words.codes
    runs = BasicFactors(
        symbols,
        np.arange(len(text_ids), dtype=np.int32) + text_ids,
        int(text_offsets[-1]),
    ).runs(min_length)
    run_offsets = np.searchsorted(runs[:, 0], text_offsets)
    runs[:, 0] -= np.repeat(text_offsets[:-1], np.diff(run_offsets))

    def collapse_text(text: bytes, text_runs: np.ndarray) -> bytes | None:
        starts, lengths, periods = text_runs.T
        return (
            remove_word_spans(text, starts + periods, starts + lengths)[0]
            if len(text_runs)
            else None
        )

    run_lists = pa.ListArray.from_arrays(
        run_offsets.astype(np.int32),
        pa.StructArray.from_arrays(list(runs.T), _RUN_FIELDS),
    )
    collapsed_texts = pa.array(
        map(collapse_text, texts, np.split(runs, run_offsets[1:-1])), pa.binary()
    )
    return pa.StructArray.from_arrays([run_lists, collapsed_texts], ["runs", "text"])
