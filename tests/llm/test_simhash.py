"""Tests for SimHash: fingerprints against a reference implementation, and groups against an all-pairs comparison."""

import itertools
import random
import re

import pytest
import xxhash

from coldaisle.llm.queries import text_near_duplicates
from coldaisle.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    fingerprints,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import read_table, collect_values

MASK_64_BITS = 2**64 - 1


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def cluster_fingerprints(simhashes: dict, max_distance: int) -> dict:
    pairs = itertools.combinations(simhashes, 2)
    return find_connected_components(
        simhashes,
        (
            p
            for p in pairs
            if (simhashes[p[0]] ^ simhashes[p[1]]).bit_count() <= max_distance
        ),
    )


def test_job_matches_brute_force(spark, data_dir):
    simhashes = {
        row["doc_id"]: simhash(row["text"]) for row in read_table(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(cluster_fingerprints(simhashes, 4).items())
    ]
    assert (
        collect_values(
            text_near_duplicates(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four five",
        "again " * 70_000 + prose(1, 70_001),
    ]
    actual = collect_values(
        fingerprints(
            with_conflicting_columns(make_corpus(spark, texts), "fingerprint")
        ),
        "doc_id",
        "fingerprint",
    )
    assert [fingerprint & MASK_64_BITS for _, fingerprint in actual] == list(
        map(simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "max_list"), [(4, 2048), (4, 40), (7, 40), (1, 40)]
)
def test_edges_preserve_components_when_posting_lists_are_intersected_or_tiled(
    spark, distance, max_list
):
    rng = random.Random(distance)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(
            1 << (8 * byte + rng.randrange(8)) for byte in rng.sample(range(8), count)
        )

    base_hashes = [rng.getrandbits(64) for _ in range(300)]
    boundary_hashes = [
        flip_bits(bits, distance + n % 2) for n, bits in enumerate(base_hashes)
    ]
    skewed_hashes = [base_hashes[0] ^ rng.getrandbits(22) << 40 for _ in range(150)] + [
        flip_bits(base_hashes[1], 3) for _ in range(150)
    ]
    simhashes = {
        bits - (bits >> 63 << 64): bits
        for bits in base_hashes + boundary_hashes + skewed_hashes
    }
    df = spark.createDataFrame(
        [(signed,) for signed in simhashes], "fingerprint bigint"
    )
    edges = collect_values(
        build_fingerprint_edges(df, distance, max_list), "source", "target"
    )
    assert find_connected_components(simhashes, edges) == cluster_fingerprints(
        simhashes, distance
    )


def test_keeps_one_row_per_group_with_nulls_and_duplicate_ids(spark):
    text, other_text = prose(1, 2000), prose(2, 50)
    rows = [
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id in (None, 5, 5, *range(100, 400))
        ),
        {"doc_id": 5, "text": text.upper()},
        {"doc_id": 6, "text": text + " postscript"},
        {"doc_id": 8, "text": None},
        {"doc_id": 7, "text": " "},
        *[{"doc_id": None, "text": other_text}] * 2,
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "key", "document", "kept", "text_hash"
    )
    group_sizes = collect_values(
        simhash_groups(documents).groupBy("component_id").count(),
        "component_id",
        "count",
    )
    assert group_sizes == [(None, 2), (5, 305), (7, 2)]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_values(deduplicated_df, "doc_id", "key", "kept") == [
        (doc_id, "key", "kept") for doc_id in (None, 5, 7)
    ]


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distances"):
        simhash_groups(make_corpus(spark, []), max_distance=8)
