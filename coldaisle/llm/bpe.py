"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

1. Tasks explode their texts into pre-tokens ("words") with positions. Documents are processed in blocks and words
   are deduplicated per block, so even the most frequent word produces a single entry per block.
2. Words are hash-partitioned into shards. All occurrences of a word reach the same task, which encodes it once.
3. The token ids are joined back to their blocks and reassembled by position.

Decoding similarly joins each block's distinct ids with the token bytes table and reassembles the bytes by position.

Shuffling one row per occurrence would take several times the size of the corpus. Instead, words and ids are shuffled
as compressed columns, with one row per block and shard, while the positions are stored in a bucketed table.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import math
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from coldaisle.llm.arrays import offsets, concat_ranges, slice_by_budget
from coldaisle.llm.frames import (
    TEXT_BYTES,
    BatchFunction,
    materialize_bucketed,
    with_input_prefetch,
    get_shuffle_partitions,
    iter_text_chunks,
)
from coldaisle.operators.relational import aggregate

# Pre-tokenizer pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_SIZE = 1_000_000
BLOCK_BYTES = 12 << 20
# The shard count scales with the input size, so the number of words per task does not grow with the corpus.
TEXT_BYTES_PER_SHARD = 512 << 20

_TOKEN_ID_SCHEMA = StructType(
    [
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("packed_ids", BinaryType()),
    ]
)
_DECODED_FIELD = StructField("decoded", BinaryType())
_SHARD_RESULT_SCHEMA = "block bigint, shard bigint, lengths binary, ids binary"
_ID_BLOCK_SCHEMA = (
    "block bigint, ids array<int>, n_slots int, cuts binary, positions binary"
)
_WORDS_PER_BATCH = 1 << 17
_IDS_PER_BLOCK = 1 << 20
_PACKET_BYTES_AT_ONCE = 4 << 20
_ROW_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pattern that splits texts into words."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len(self.ranks) > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a vocabulary is broadcast, so it may have {MAX_VOCABULARY_SIZE} tokens at most"
            )
        if len(set(self.ranks.values())) < len(self.ranks) or any(
            bytes([b]) not in self.ranks for b in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary needs distinct ranks and a token for every byte"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's full ``text``, without special tokens, and return the ``keep`` columns and the token ids.

    The ids are returned both as the array ``token_ids`` and as ``packed_ids``, the little-endian 32-bit integers that
    training data loaders read. Null or empty text produces no ids. Rows are never joined on a document key, so null
    and duplicate document ids are allowed.
    """
    return _blocks_to_rows(
        _encode_blocks(documents, vocabulary, keep, block_bytes),
        _reassemble,
        *_TOKEN_ID_SCHEMA,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes and return the ``keep`` columns and ``decoded``.

    A null or empty array decodes to empty bytes, and an array with a null or unknown id decodes to null. No shuffle
    is required.
    """
    rows = encoded_df.select(
        F.struct(*keep).alias("document"), F.col("token_ids").cast("array<int>")
    )
    blocks = _blocks_with_bytes(
        rows, _explode_ids, ArrayType(rows.schema["document"].dataType), vocabulary
    )
    return _blocks_to_rows(blocks, _concatenate_token_bytes, _DECODED_FIELD)


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``encode`` and then ``decode``, passing the ids within Python to save one Python worker per task."""
    blocks = _encode_blocks(documents, vocabulary, keep, block_bytes)
    documents_type = blocks.schema["documents"].dataType
    blocks = _blocks_with_bytes(
        blocks,
        lambda batches: _explode_ids(_reassemble(batches)),
        documents_type,
        vocabulary,
    )
    return _blocks_to_rows(
        blocks,
        partial(_concatenate_token_bytes, with_ids=True),
        *_TOKEN_ID_SCHEMA,
        _DECODED_FIELD,
    )


def _encode_blocks(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str], block_bytes: int
) -> DataFrame:
    """Return one row per block of ``documents``, with the token ids of its words in the ``answers`` column."""
    spark = documents.sparkSession
    rows = documents.select(
        F.struct(*keep).alias("document"), F.expr(TEXT_BYTES).alias("text")
    )
    document_type = rows.schema["document"].dataType
    (text_bytes,) = rows.selectExpr("coalesce(sum(length(text)), 0)").first()
    shard_count = max(
        get_shuffle_partitions(spark), math.ceil(text_bytes / TEXT_BYTES_PER_SHARD)
    )

    explode = partial(
        _explode_words,
        pattern=vocabulary.pattern,
        shards=shard_count,
        block_bytes=block_bytes,
    )
    schema = StructType.fromDDL(_Block.COLUMNS).add(
        "documents", ArrayType(document_type)
    )
    blocks = rows.mapInArrow(with_input_prefetch(explode), schema)
    blocks = materialize_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )

    broadcast_ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    words = blocks.selectExpr("block", "inline(words)").repartition(
        shard_count, "shard"
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(batches, broadcast_ranks.value)

    encoded_df = words.groupBy("shard").applyInArrow(encode_shard, _SHARD_RESULT_SCHEMA)
    shard_results = aggregate(
        encoded_df,
        ["block"],
        "sort_array(collect_list(struct(shard, lengths, ids))) AS answers",
    )
    return blocks.drop("words").join(shard_results.hint("merge"), "block", "left")


def _blocks_with_bytes(
    rows: DataFrame, explode: BatchFunction, kept: ArrayType, vocabulary: Vocabulary
) -> DataFrame:
    """Apply ``explode`` to the rows and broadcast join the token table, so that each block stays in its partition."""
    token_table = pa.table(
        {
            "id": pa.array(vocabulary.ranks.values(), pa.int32()),
            "bytes": list(vocabulary.ranks),
        }
    )
    schema = StructType.fromDDL(_ID_BLOCK_SCHEMA).add("documents", kept)
    blocks = rows.mapInArrow(with_input_prefetch(explode), schema)
    ids = blocks.selectExpr("* EXCEPT (ids)", "posexplode_outer(ids) AS (slot, id)")
    ids = ids.where("slot IS NOT NULL OR documents IS NOT NULL")
    return ids.join(
        F.broadcast(rows.sparkSession.createDataFrame(token_table)), "id", "left"
    )


def _blocks_to_rows(
    blocks: DataFrame, assemble: BatchFunction, *result_fields: StructField
) -> DataFrame:
    """Return one row per document: its passthrough columns, then the result fields, which replace same-named ones."""
    document_type = blocks.schema["documents"].dataType.elementType
    result_names = [field.name for field in result_fields]
    rows = blocks.mapInArrow(
        with_input_prefetch(assemble),
        StructType([StructField("document", document_type), *result_fields]),
    )
    passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in document_type.names
        if name.lower() not in result_names
    )
    return rows.select(*passthrough_cols, *result_names)


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties."""
    get_rank, size = ranks.get, len(word)
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    # Subwords form a linked list indexed by start offset. A heap entry is stale once its pair's end offset changes.
    ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        if ends[middle := ends[start]] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


class _Block:
    """Consecutive documents in a task, dictionary-encoded as their distinct words and a word index per position."""

    COLUMNS = (
        "word_counts binary, positions binary, shards binary, "
        "words array<struct<shard: bigint, lengths: binary, bytes: binary>>"
    )

    def __init__(self):
        self.slots = defaultdict(itertools.count().__next__)
        self.positions = array("i")
        self.word_counts = []
        self.documents = []
        self.size = 0

    def add(
        self, documents: pa.Array, texts: list[bytes], pre_tokenizer: regex.Pattern
    ) -> None:
        # Copy the array, because a slice would keep the batch's texts in memory.
        self.documents.append(pa.concat_arrays([documents]))
        for text in texts:
            words = pre_tokenizer.findall(
                text.decode(errors="replace"), concurrent=False
            )
            self.positions.extend(map(self.slots.__getitem__, words))
            self.word_counts.append(len(words))
            self.size += _ROW_BYTES + len(text)

    def as_row(self, shard_count: int) -> pa.RecordBatch:
        positions = np.frombuffer(self.positions, np.int32)
        # Index words by descending frequency so that most positions hold small integers, which compress well.
        frequency_order = np.argsort(-np.bincount(positions), kind="stable")
        words = pa.array(self.slots.keys(), pa.binary()).take(frequency_order)
        shards = (
            np.fromiter((zlib.crc32(word.encode()) for word in self.slots), np.int64)[
                frequency_order
            ]
            % shard_count
        )
        words = words.take(np.argsort(shards, kind="stable"))
        distinct_shards, counts = np.unique(shards, return_counts=True)
        packets = [
            {"shard": shard, **_pack_words(words[start:end])}
            for shard, (start, end) in zip(
                distinct_shards, itertools.pairwise(offsets(counts))
            )
        ]
        packet_type = pa.struct(
            {"shard": pa.int64(), "lengths": pa.binary(), "bytes": pa.binary()}
        )
        return pa.record_batch(
            {
                "word_counts": [_pack_ints(self.word_counts)],
                "positions": [
                    _pack_ints(np.argsort(frequency_order).astype(np.int32)[positions])
                ],
                "shards": [_pack_ints(shards)],
                "words": pa.array([packets], pa.list_(packet_type)),
                "documents": pa.ListArray.from_arrays(
                    [0, len(self.word_counts)], pa.concat_arrays(self.documents)
                ),
            }
        )


def _explode_words(
    batches: Iterator[pa.RecordBatch], pattern: str, shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = regex.compile(pattern)
    block = _Block()
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            block.add(batch["document"][rows], texts, pre_tokenizer)
            if block.size >= block_bytes:
                yield block.as_row(shards)
                block = _Block()
    if block.size:
        yield block.as_row(shards)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for each block's packed words. Only distinct words are cached, and each is encoded once."""
    cached_words, cached_ids = pa.array([], pa.large_binary()), pa.array(
        [], pa.list_(pa.int32())
    )
    for batch in batches:
        for rows in slice_by_budget(
            pc.binary_length(batch["bytes"]).to_numpy(), _PACKET_BYTES_AT_ONCE
        ):
            packets = batch[rows]
            packet_words = [_unpack_words(packet) for packet in packets.to_pylist()]
            words = pa.concat_arrays([cached_words, *packet_words]).dictionary_encode()
            new_ids = (
                merge_bytes(word.as_py(), ranks)
                for word in words.dictionary[len(cached_words) :]
            )
            bounds = itertools.pairwise(
                len(cached_words) + offsets(list(map(len, packet_words)))
            )
            cached_words, cached_ids = words.dictionary, pa.concat_arrays(
                [cached_ids, pa.array(new_ids, cached_ids.type)]
            )
            results = (
                cached_ids.take(words.indices[start:end]) for start, end in bounds
            )
            lengths, ids = zip(
                *(
                    (_pack_ints(result.value_lengths()), _pack_ints(result.flatten()))
                    for result in results
                )
            )
            yield packets.select(["block", "shard"]).append_column(
                "lengths", lengths
            ).append_column("ids", ids)


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        counts, positions, shards = (
            _unpack_ints(block[name].as_py())
            for name in ("word_counts", "positions", "shards")
        )
        shard_results = block["answers"].as_py() or []
        lengths, ids = (
            _unpack_ints(*(result[name] for result in shard_results))
            for name in ("lengths", "ids")
        )
        word_to_result_index = np.argsort(np.argsort(shards, kind="stable"))
        starts = offsets(lengths)[word_to_result_index]
        lengths = lengths[word_to_result_index]
        word_offsets = offsets(counts)
        for rows in slice_by_budget(counts, _WORDS_PER_BATCH):
            bounds = word_offsets[rows.start : rows.stop + 1]
            word_indices = positions[bounds[0] : bounds[-1]]
            token_ids = ids[concat_ranges(starts[word_indices], lengths[word_indices])]
            token_offsets = offsets(lengths[word_indices])[bounds - bounds[0]].astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "document": block["documents"].values[rows],
                    **_build_id_columns(token_offsets, token_ids),
                }
            )


def _build_id_columns(cuts: np.ndarray, ids: np.ndarray) -> dict[str, pa.Array]:
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, *map(pa.py_buffer, (4 * cuts, ids))]
    )
    return {"token_ids": pa.ListArray.from_arrays(cuts, ids), "packed_ids": packed_ids}


def _explode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield two rows per ``block``: one with its distinct token ids, one with an index into them for each position."""
    task_context = TaskContext.get()
    block_ids = itertools.count(task_context.partitionId() << 32 if task_context else 0)
    for batch in batches:
        counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for rows in slice_by_budget(counts, _IDS_PER_BLOCK):
            ids = batch["token_ids"][rows].flatten().dictionary_encode("encode")
            block = {
                "block": [next(block_ids)] * 2,
                "ids": pa.ListArray.from_arrays(
                    [0, None, len(ids.dictionary)], ids.dictionary
                ),
                "n_slots": pa.array([None, len(ids.dictionary)], pa.int32()),
                "cuts": [None, _pack_ints(offsets(counts[rows]))],
                "positions": [None, _pack_ints(ids.indices)],
                "documents": pa.ListArray.from_arrays(
                    [None, 0, rows.stop - rows.start], batch["document"][rows]
                ),
            }
            yield pa.record_batch(block)


def _concatenate_token_bytes(
    batches: Iterator[pa.RecordBatch], with_ids: bool = False
) -> Iterator[pa.RecordBatch]:
    """Decode the documents in each block by concatenating their token bytes in position order."""
    for block, tokens in _regroup_by_block(batches):
        token_offsets, positions = (
            _unpack_ints(block[name].as_py()) for name in ("cuts", "positions")
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(token_offsets, tokens["bytes"].take(positions)),
            b"",
        )
        id_columns = (
            _build_id_columns(token_offsets, tokens["id"].to_numpy()[positions])
            if with_ids
            else {}
        )
        yield pa.record_batch(
            {"document": block["documents"].values, **id_columns, "decoded": decoded}
        )


def _regroup_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch]]:
    """Yield each block with its tokens sorted by slot as soon as it is complete. The join may reorder rows."""
    blocks, tokens = {}, defaultdict(list)
    for batch in batches:
        for block_id in pc.unique(batch["block"]).to_pylist():
            in_block = pc.equal(batch["block"], block_id)
            is_token = batch["slot"].is_valid()
            tokens[block_id].append(
                batch.select(["slot", "id", "bytes"]).filter(
                    pc.and_(in_block, is_token)
                )
            )
            if (
                row_index := pc.index(pc.and_not(in_block, is_token), True).as_py()
            ) >= 0:
                blocks[block_id] = batch.to_struct_array()[row_index]
            if block_id in blocks and blocks[block_id]["n_slots"].as_py() == sum(
                map(len, tokens[block_id])
            ):
                yield blocks.pop(block_id), pa.concat_batches(
                    tokens.pop(block_id)
                ).sort_by("slot")
    if tokens:
        raise RuntimeError(
            "the token table was not broadcast, so some ids left the task that holds their block"
        )


def _pack_ints(values: Sequence[int] | np.ndarray | pa.Array) -> bytes:
    """Compress 32-bit integers after splitting them into byte planes, so that small values compress well."""
    return zstandard.compress(
        np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_ints(*buffers: bytes) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(buffer), np.uint8).reshape(4, -1)
        for buffer in buffers
    ]
    return np.hstack(planes).T.ravel().view("<i4") if planes else np.zeros(0, "<i4")


def _pack_words(words: pa.Array) -> dict[str, bytes]:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), b""
    )[0].as_py()
    return {
        "lengths": _pack_ints(pc.binary_length(words)),
        "bytes": zstandard.compress(concatenated),
    }


def _unpack_words(packet: dict) -> pa.Array:
    byte_offsets = offsets(_unpack_ints(packet["lengths"]))
    buffers = map(pa.py_buffer, (byte_offsets, zstandard.decompress(packet["bytes"])))
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, [None, *buffers]
    )
