"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random
import struct
import unicodedata

import pytest
import tiktoken
from pyspark.sql import functions as F

from coldaisle.llm import bpe
from coldaisle.llm.bpe import Vocabulary, decode, encode, merge_bytes, round_trip
from coldaisle.llm.queries import load_corpus_vocabulary, token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, rows_of, collect_values


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merge_bytes_matches_tiktoken_on_tied_ranks(vocabulary, library_ids):
    rng = random.Random(0)
    for _ in range(3000):
        word = "".join(
            rng.choices(
                rng.choice(["a", "ab", "aeinrst", "-=*", "01", "éß漢"]),
                k=rng.randint(1, 40),
            )
        )
        assert merge_bytes(word.encode(), vocabulary.ranks) == library_ids(word)


def test_job_matches_tiktoken(spark, data_dir, library_ids):
    def expected_digests(row: dict) -> tuple:
        ids = library_ids(row["text"])
        return (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (pack_token_ids(ids), row["text"].encode())
            ),
        )

    result = token_digests(spark, data_dir)
    assert collect_values(result, *result.columns) == sorted(
        map(expected_digests, read_table(data_dir, "documents"))
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 25])
def test_edge_case_rows_round_trip(spark, vocabulary, library_ids, block_bytes):
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn", "Co")
    ]
    unicode_sample = "".join(
        f"a{character}1 {character}  "
        for character in assigned_chars[:400] + assigned_chars[::7]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        "<|endoftext|> we'll they've",
        prose(1, 100_000),
        "ab" * 10_000,
        *[""] * 600,
    ]
    duplicates = [{"doc_id": None, "text": "twice"}] * 2
    documents = with_conflicting_columns(
        make_corpus(spark, texts + duplicates), "id", "document", "decoded"
    )
    encoded = encode(
        documents, vocabulary, keep=documents.columns, block_bytes=block_bytes
    )
    rows = rows_of(decode(encoded, vocabulary))
    assert_same_rows(
        rows_of(round_trip(documents, vocabulary, documents.columns, block_bytes)), rows
    )
    assert sorted(row["text"] or "" for row in rows) == sorted(
        [*(text or "" for text in texts), "twice", "twice"]
    )
    for row in rows:
        assert row["token_ids"] == library_ids(row["text"]) and row[
            "packed_ids"
        ] == pack_token_ids(row["token_ids"])
        assert (row["decoded"].decode(), row["id"], row["document"]) == (
            row["text"] or "",
            "id",
            "document",
        )


def test_each_distinct_word_is_merged_once_per_corpus(spark, vocabulary, monkeypatch):
    merge_count = spark.sparkContext.accumulator(0)

    def merge_bytes_spy(word: bytes, ranks: dict) -> list[int]:
        merge_count.add(1)
        return merge_bytes(word, ranks)

    monkeypatch.setattr(bpe, "merge_bytes", merge_bytes_spy)
    monkeypatch.setattr(bpe, "_PACKET_BYTES_AT_ONCE", 1)
    documents = make_corpus(spark, ["one two two three two"] * 2000, partitions=5)
    assert len(rows_of(encode(documents, vocabulary, block_bytes=1))) == 2000
    assert merge_count.value == 3


def test_shard_count_scales_with_corpus_size_at_fixed_shuffle_partitions(
    spark, vocabulary, library_ids, monkeypatch
):
    shard_count = spark.sparkContext.accumulator(0)
    encode_shard = bpe._encode_shard

    def encode_shard_spy(packets, ranks: dict):
        shard_count.add(1)
        return encode_shard(packets, ranks)

    texts = [prose(seed, 200) for seed in range(10)]
    monkeypatch.setattr(bpe, "_encode_shard", encode_shard_spy)
    monkeypatch.setattr(bpe, "TEXT_BYTES_PER_SHARD", sum(map(len, texts)) / 19.5)
    encoded = collect_values(
        encode(make_corpus(spark, texts), vocabulary), "doc_id", "token_ids"
    )
    assert (
        encoded == list(enumerate(map(library_ids, texts))) and shard_count.value == 20
    )


def test_decode_does_not_depend_on_join_output_order(
    spark, vocabulary, library_ids, monkeypatch
):
    session = spark.newSession()
    original_join = bpe._blocks_with_bytes
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(bpe, "_IDS_PER_BLOCK", 300)
    monkeypatch.setattr(
        bpe,
        "_blocks_with_bytes",
        lambda *args: original_join(*args).sortWithinPartitions(F.rand(0)),
    )
    texts = ["", *(prose(seed, 100) for seed in range(12))]
    encoded = session.createDataFrame(
        enumerate(map(library_ids, texts)), "doc_id int, token_ids array<int>"
    )
    decoded = collect_values(
        decode(encoded.repartition(2), vocabulary), "doc_id", "decoded"
    )
    assert decoded == list(enumerate(text.encode() for text in texts))


def test_handles_blank_documents_and_empty_input(spark, vocabulary):
    blank = decode(encode(make_corpus(spark, [None, ""]), vocabulary), vocabulary)
    assert collect_values(blank, "doc_id", "token_ids", "decoded") == [
        (0, [], b""),
        (1, [], b""),
    ]
    assert decode(encode(make_corpus(spark, []), vocabulary), vocabulary).isEmpty()


def test_decode_handles_null_and_unknown_token_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = enumerate(
        [None, [lead_byte_id], [lead_byte_id, None], [-1], [lead_byte_id, 10**6]]
    )
    decoded = decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    assert [value for _, value in collect_values(decoded, "doc_id", "decoded")] == [
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
