"""Near-duplicate text detection with SimHash, using an inverted index of positional bytes and a count filter.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each distinct
fingerprint is indexed under its ``(position, byte)`` terms. Tasks count the terms shared by each pair in a posting
list, keep the pairs that reach the minimum and verify their Hamming distance.

Three optimisations bound the cost without missing a match. A pair's first shared byte is among the first ``d + 1``, so
only those posting lists are shuffled. A list that is too large for one task is intersected with the lists of later
positions, and split into tiles if it is still too large. Each task emits a spanning forest instead of all its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from coldaisle.llm.arrays import (
    slice_by_size,
    offsets,
    concat_ranges,
    slice_by_budget,
    union_sets,
)
from coldaisle.llm.frames import map_text_chunks
from coldaisle.operators.graph import connected_components
from coldaisle.operators.relational import (
    aggregate,
    broadcast_if_small,
    join_aggregate,
    union_by_name,
)
from coldaisle.session import materialize

HASH_SEED = 42
_FINGERPRINT_BYTES = 8


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace ``fingerprint``, the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text shorter than ``shingle_words`` is a single shingle. Null or
    blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return documents.withColumn(
        "fingerprint", map_text_chunks(compute_fingerprints, "bigint")
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` per row, plus ``text_hash`` to disambiguate ids.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Null and
    blank texts match each other. Duplicate input rows produce duplicate output rows. A row with a null id is matched
    like any other, but ``component_id`` is null only if every id in the component is null. If several texts in a
    component share the smallest id, only one of them is kept.
    """
    fingerprints_df = fingerprints(
        documents.selectExpr("doc_id", "text", "xxhash64(text) AS text_hash"),
        shingle_words,
    )
    fingerprints_df = materialize(fingerprints_df.drop("text"))
    edges = build_fingerprint_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()),
        max_distance,
        max_list,
    )
    components = broadcast_if_small(connected_components(edges)).withColumnRenamed(
        "vertex", "fingerprint"
    )
    members = fingerprints_df.join(components, "fingerprint", "left").selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
    )
    representatives = aggregate(
        members,
        ["component"],
        "min(struct(doc_id IS NULL, doc_id, text_hash)) AS first",
    )
    return join_aggregate(members, representatives, "component", "inner").selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one row per near-duplicate group, as selected by ``simhash_groups``, with all input columns."""
    groups = simhash_groups(documents, shingle_words, max_distance)
    representative_keys = (
        groups.where("kept").selectExpr("struct(doc_id, text_hash) AS key").distinct()
    )
    keyed_df = documents.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS key", "struct(*) AS document"
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(representative_keys, "key")
        .select("document.*")
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, max_list: int
) -> DataFrame:
    """Return ``(source, target)`` edges over distinct fingerprints, with the same components as all matching pairs."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"fingerprints are only sure to share a byte at distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    # A posting list is keyed by a mask of the byte positions where its members match and the bytes at those positions.
    postings = fingerprints_df.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    posting_dfs = []
    for depth in range(_FINGERPRINT_BYTES - max_distance):
        positions_sql = (
            f"explode(sequence(position + 1, {max_distance + depth})) AS position"
        )
        postings = (
            postings.selectExpr("fingerprint", "mask", positions_sql)
            .selectExpr(
                "fingerprint",
                "position",
                "mask | shiftleft(255L, 8 * position) AS mask",
            )
            .selectExpr("*", "fingerprint & mask AS bytes")
        )
        list_sizes = aggregate(postings, ["mask", "bytes"], "count(*) AS size")
        oversized_lists = materialize(list_sizes.where(f"size > {max_list}"))
        postings = postings.join(
            broadcast_if_small(oversized_lists), ["mask", "bytes"], "left"
        )
        posting_dfs.append(
            postings.where("size IS NULL").selectExpr(
                "mask", "bytes", "0L AS tile", "fingerprint"
            )
        )
        if oversized_lists.isEmpty():
            break
        postings = materialize(postings.where("size IS NOT NULL"))
    else:
        posting_dfs.append(_tile_posting_lists(postings, max_list))
    posting_lists = aggregate(
        union_by_name(*posting_dfs),
        ["mask", "bytes", "tile"],
        "sort_array(collect_list(fingerprint)) AS members",
    )
    find_edges = partial(
        _link_posting_lists, max_distance=max_distance, max_list=max_list
    )
    return (
        posting_lists.where("size(members) > 1")
        .select("members")
        .mapInArrow(find_edges, "source bigint, target bigint")
    )


def _tile_posting_lists(postings: DataFrame, max_list: int) -> DataFrame:
    """Hash each list into buckets of about ``max_list / 2``, one tile per bucket pair, so any two members share a tile."""
    return (
        postings.selectExpr("*", f"ceil(2 * size / {max_list}) AS parts")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .where("part <> other")
        .selectExpr(
            "mask",
            "bytes",
            "least(part, other) * parts + greatest(part, other) AS tile",
            "fingerprint",
        )
    )


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int, max_list: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in slice_by_budget(list_sizes, max_list):
            simhashes = batch["members"][row_slice].flatten().to_numpy()
            left, right = _find_candidate_pairs(
                simhashes, list_sizes[row_slice], _FINGERPRINT_BYTES - max_distance
            )
            is_match = (
                np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
                <= max_distance
            )
            roots = np.arange(len(simhashes))
            union_sets(roots, left[is_match], right[is_match])
            is_non_root = simhashes[roots] != simhashes
            if is_non_root.any():
                yield pa.record_batch(
                    {
                        "source": simhashes[is_non_root],
                        "target": simhashes[roots[is_non_root]],
                    }
                )


def _find_candidate_pairs(
    simhashes: np.ndarray, list_sizes: np.ndarray, min_shared_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within each concatenated posting list that share ``min_shared_bytes`` or more positional bytes."""
    count = len(simhashes)
    list_ids = np.repeat(np.arange(len(list_sizes)), list_sizes)
    next_indices = np.arange(1, count + 1)
    shared_byte_counts = np.zeros(count * count, np.uint8)
    for position in range(_FINGERPRINT_BYTES):
        terms = list_ids * 256 + ((simhashes >> 8 * position) & 255)
        order = np.argsort(terms, kind="stable")
        pair_counts = (
            np.searchsorted(terms[order], terms[order], "right") - next_indices
        )
        shared_byte_counts[
            np.repeat(order * count, pair_counts)
            + order[concat_ranges(next_indices, pair_counts)]
        ] += 1
    return np.divmod(np.flatnonzero(shared_byte_counts >= min_shared_bytes), count)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    normalised_text = b" ".join(words)
    word_starts = offsets(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    spans = zip(word_starts.tolist(), (word_starts[shingle_size:] - 1).tolist())
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(normalised_text[start:end], HASH_SEED) for start, end in spans], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for chunk in slice_by_size(len(hashes), np.iinfo(np.uint16).max):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
