"""Recompression: locally consistent parsing, so that identical passages get the same symbols at any position.

The initial symbols are words. A *pair* round partitions the symbols into left and right sets and merges each left
symbol with a right symbol that follows it. A *run* round merges identical adjacent symbols, which a pair round cannot
do. Both depend only on adjacent symbols, so two copies of a passage are parsed identically except near their boundaries
(Jez, "Recompression: a simple and powerful technique for word equations", 2016).

A symbol is identified by a 64-bit hash of its children (its ``name``), and one bit of that hash assigns it to the left
or right set. All tasks in a cluster therefore compute the same identifiers without a shared dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from coldaisle.llm.words import EncodedWords

_PAIR_ROUNDS_PER_RUN_ROUND = 3
# A pair round merges a quarter of all adjacent pairs on average.
_GROWTH_PER_PAIR_ROUND = 4 / 3
# The two multipliers of the SplitMix64 generator.
_NAME_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SEAL_FACTOR = np.uint64(0x94D049BB133111EB)

# A symbol's priority packs its length (top 16 bits), part of its hash, and its offset in a window (low bits).
_POSITION_BITS = 16
MAX_WINDOW = 1 << _POSITION_BITS


class HashedSegments(NamedTuple):
    """Hashed text segments. Each represents the windows that start at word offsets ``[first, end)`` of text ``owner``.

    ``name`` is the primary hash and ``seal`` is an additional 64-bit verification hash. Matching hashes are only
    trusted to imply equal content for segments that have a verification hash.
    """

    owner: np.ndarray
    first: np.ndarray
    end: np.ndarray
    name: np.ndarray
    seal: np.ndarray


class ParseLevel(NamedTuple):
    """One level of a parse. A symbol is produced wherever its context, the words in ``[low, high)``, occurs."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Recompression:
    """Parses a batch of texts into hashed segments used to match their windows against those of all other texts."""

    def __init__(self, texts: Sequence[bytes], window: int):
        words = EncodedWords.of(texts)
        self.window = window
        self.bounds = words.bounds
        self.owners = words.owners()
        self.names = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )[words.codes]

    def levels(self) -> list[ParseLevel]:
        """Return the word level and the level after each round. Top-level symbols are about two windows long."""
        positions = np.arange(len(self.names), dtype=np.int32)
        levels = [
            ParseLevel(self.names, positions, positions + 1, positions, positions + 1)
        ]
        for round_number in range(
            1, 1 + round(math.log(2 * self.window, _GROWTH_PER_PAIR_ROUND))
        ):
            levels.append(self._join_pairs(levels[-1], round_number))
            if round_number % _PAIR_ROUNDS_PER_RUN_ROUND == 0:
                levels.append(self._join_runs(levels[-1]))
        return levels

    def phrases(self, top_level: ParseLevel) -> HashedSegments:
        """Return a segment per top-level symbol, using the last window that starts in it as the verification hash.

        A matching segment therefore contains every window that starts in the symbol.
        """
        ends = np.minimum(
            top_level.end,
            self.bounds[self.owners[top_level.start] + 1] - self.window + 1,
        )
        has_windows = top_level.start < ends
        starts = top_level.start[has_windows]
        ends = ends[has_windows]
        hashes = _combine_hashes(
            top_level.name[has_windows], (ends - starts).astype(np.uint64)
        )
        return self._pieces(
            starts, ends, hashes, self._spelled(ends - 1, self.window, _SEAL_FACTOR)
        )

    def cores(self, levels: Sequence[ParseLevel]) -> HashedSegments:
        """Return each window's core, the longest symbol whose context fits in half a window, keyed by that half's hash.

        The selection depends only on the window's contents, so identical windows have identical cores. Most adjacent
        windows also share a core.
        """
        half_window = (self.window + 1) // 2
        priorities = np.zeros(len(self.names), np.uint64)
        for level in levels:
            eligible = np.flatnonzero(
                (level.high - level.low <= half_window) & (level.low >= 0)
            )
            lengths = (level.end[eligible] - level.start[eligible]).astype(np.uint64)
            np.maximum.at(
                priorities,
                level.low[eligible],
                (lengths << 32 | level.name[eligible] >> 32) << _POSITION_BITS,
            )
        max_priorities = np.zeros(max(len(priorities) - self.window + 1, 0), np.uint64)
        for offset in range(self.window - half_window + 1):
            np.maximum(
                max_priorities,
                priorities[offset : offset + len(max_priorities)] | offset,
                out=max_priorities,
            )

        window_starts = np.flatnonzero(
            self.owners[: len(max_priorities)] == self.owners[self.window - 1 :]
        )
        core_starts = window_starts + (
            max_priorities[window_starts] % MAX_WINDOW
        ).astype(np.int64)
        first_indices, last_indices = (
            np.flatnonzero(np.diff(core_starts, **{side: -1}))
            for side in ("prepend", "append")
        )
        hashes = self._spelled(core_starts[first_indices], half_window, _NAME_FACTOR)
        return self._pieces(
            window_starts[first_indices],
            window_starts[last_indices] + 1,
            hashes,
            np.zeros_like(hashes),
        )

    def windows(self, starts: np.ndarray) -> HashedSegments:
        """Return a segment with a verification hash for each window. ``starts`` are word offsets across all texts."""
        hashes, verification_hashes = (
            self._spelled(starts, self.window, factor)
            for factor in (_NAME_FACTOR, _SEAL_FACTOR)
        )
        return self._pieces(starts, starts + 1, hashes, verification_hashes)

    def _join_pairs(self, symbols: ParseLevel, round_number: int) -> ParseLevel:
        is_left = symbols.name & (1 << round_number) != 0
        return self._joined(
            symbols,
            is_left[:-1] & ~is_left[1:],
            looks_back=~is_left,
            looks_ahead=is_left,
        )

    def _join_runs(self, symbols: ParseLevel) -> ParseLevel:
        return self._joined(
            symbols,
            symbols.name[:-1] == symbols.name[1:],
            looks_back=True,
            looks_ahead=True,
        )

    def _joined(
        self,
        symbols: ParseLevel,
        merge_mask: np.ndarray,
        looks_back: np.ndarray | bool,
        looks_ahead: np.ndarray | bool,
    ) -> ParseLevel:
        """Merge adjacent symbols within each text, extending each symbol's context to the neighbours it inspected."""
        hashes, start, end, low, high = symbols
        if not len(hashes):
            return symbols
        text_indices = self.owners[start]
        boundaries = np.flatnonzero(
            ~merge_mask | (text_indices[:-1] != text_indices[1:])
        )
        first_indices = np.append(0, boundaries + 1)
        last_indices = np.append(boundaries, len(hashes) - 1)
        new_hashes = hashes[first_indices]
        merged = np.flatnonzero(first_indices < last_indices)
        new_hashes[merged] = _combine_hashes(
            _combine_hashes(
                new_hashes[merged],
                (last_indices - first_indices)[merged].astype(np.uint64),
            ),
            hashes[last_indices[merged]],
        )
        low = np.where(looks_back, np.insert(low[:-1], 0, -1), low)
        high = np.where(
            looks_ahead, np.insert(high[1:], len(high) - 1, len(self.names) + 1), high
        )
        return ParseLevel(
            new_hashes,
            start[first_indices],
            end[last_indices],
            low[first_indices],
            high[last_indices],
        )

    def _spelled(
        self, starts: np.ndarray, length: int, factor: np.uint64
    ) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = _combine_hashes(hashes, self.names[offset:][starts], factor)
        return hashes

    def _pieces(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
        verification_hashes: np.ndarray,
    ) -> HashedSegments:
        text_indices = self.owners[starts]
        local_starts, local_ends = (
            (positions - self.bounds[text_indices]).astype(np.int32)
            for positions in (starts, ends)
        )
        return HashedSegments(
            text_indices,
            local_starts,
            local_ends,
            hashes.view(np.int64),
            verification_hashes.view(np.int64),
        )


def _combine_hashes(
    hashes: np.ndarray, next_values: np.ndarray, factor: np.uint64 = _NAME_FACTOR
) -> np.ndarray:
    mixed = (hashes * factor + next_values) * factor
    return mixed ^ mixed >> 32
