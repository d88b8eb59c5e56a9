"""Synthetic corpora, embedding tables and brute-force reference helpers shared by the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "1234 5678 !!",
    "ÉCOLE École\N{NO-BREAK SPACE}İstanbul ß 漢字 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT}\0end",
    "It's  two   spaces\r\n\r\nand\x1cseparators\x85here  ",
]

# Null, empty, zero and non-finite vectors, which operators exclude from their computations.
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [1.0] * 15 + [np.nan],
    [1.0] * 15 + [-np.inf],
]


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a sentence of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[str | None | dict], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the zero-based row index."""
    records = [
        {"doc_id": n, **(row if isinstance(row, dict) else {"text": row})}
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own name, to check that an operator handles name collisions and preserves them."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def find_connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {vertex: min(component) for vertex, component in components.items()}


def find_runs_brute_force(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run by comparing the sequence with itself at every lag."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = codes[period:] == codes[:-period]
        if np.count_nonzero(matches) >= period:
            for start, end in (
                np.flatnonzero(np.diff(matches, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= max(period, min_length - period):
                    periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_repetitions(words: list, runs: Iterable[tuple[int, int, int]]) -> list:
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped]
