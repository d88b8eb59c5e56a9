"""Tokenization for the word-level operators. Words are delimited by ASCII whitespace and indexed from 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coldaisle.functions.text import literal
from coldaisle.llm.arrays import offsets

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words_sql(text: str) -> str:
    """Return a SQL expression that splits ``text`` into an array of words. Null gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(_WORD_PATTERN)}, 0)"


@dataclass(frozen=True)
class EncodedWords:
    """Words of concatenated texts, dictionary-encoded as ``codes`` into ``vocabulary``. Text n starts at ``bounds[n]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> EncodedWords:
        data = np.frombuffer(b" ".join(texts), np.uint8)
        word_mask = _is_word_byte(data)
        starts, ends = stretches(word_mask)
        buffers = [
            None,
            pa.py_buffer(offsets(ends - starts)),
            pa.py_buffer(data[word_mask]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any span. Spans are half-open and may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def remove_word_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove spans of words with their trailing whitespace. Return the remaining text and the merged, sorted spans."""
    word_offsets = np.append(
        stretches(_is_word_byte(np.frombuffer(text, np.uint8)))[0], len(text)
    )
    starts, ends = stretches(covered(len(word_offsets) - 1, starts, ends))
    retained_ranges = zip(
        [0, *word_offsets[ends].tolist()], [*word_offsets[starts].tolist(), len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges), list(
        zip(starts.tolist(), ends.tolist())
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
