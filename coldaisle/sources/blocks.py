"""Read a large file in parallel as blocks of complete records.

The file is first split into *chunks* on a delimiter that is common in its format, regardless of record boundaries. The
format-specific reader then finds each chunk's *head*: the leading bytes that complete an earlier record. Those bytes
are moved to the block in which the record started.

Concatenating a file's blocks in order reproduces its bytes. Each block has a ``part`` struct with the metadata needed
to parse it independently. A file that is read whole is a single block with no ``part``.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldaisle.folders import escape_glob
from coldaisle.functions.csv_text import BYTE_ORDER_MARK
from coldaisle.functions.text import literal
from coldaisle.operators.relational import aggregate, broadcast_if_small, extend
from coldaisle.session import materialize, run_concurrently, register_module_by_value

register_module_by_value(__name__)

LINES_PER_PIECE = 8192

# Record counts exclude the header. Row counts also exclude blank records.
_PART_FIELDS = {
    "block": "int",
    "sha256": "string",
    "is_text": "boolean",
    "header": "string",
    "holds_header": "boolean",
    "records_before": "int",
    "records": "int",
    "rows_before": "int",
    "rows": "int",
}
PART_SCHEMA = f"struct<{', '.join(f'{name} {data_type}' for name, data_type in _PART_FIELDS.items())}>"

CHUNK_WINDOW = "PARTITION BY path ORDER BY split, piece"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_FILE_COLUMNS = ["path", "modified", "length"]
_CHUNK_KEY = ["path", "split", "piece"]


def read_chunks(spark: SparkSession, paths: Sequence[str], line_end: str) -> DataFrame:
    """Read files as chunks of up to ``LINES_PER_PIECE`` lines, each with its ``content`` and ``size``.

    ``line_end`` can be any single character. It is also appended to the last line, and a byte-order mark is stripped.
    ``align_to_record_boundaries`` reverts both changes.
    """
    lines = spark.read.text(list(map(escape_glob, paths)), lineSep=line_end).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "unix_millis(_metadata.file_modification_time) AS modified",
        "_metadata.file_size AS length",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    content_expr = f"CAST(concat({_ordered_concat_expr('line', 'value', line_end)}, {literal(line_end)}) AS binary) AS content"
    chunks = aggregate(
        lines,
        [*_FILE_COLUMNS, "split", f"line DIV {LINES_PER_PIECE} AS piece"],
        content_expr,
    )
    return extend(chunks, size="length(content)")


def annotate_chunks(
    chunks: DataFrame, summaries: DataFrame, *annotation_exprs: str
) -> DataFrame:
    """Evaluate ``annotation_exprs`` on ``summaries`` and join the results to the chunks.

    This keeps chunk content out of the window computations.
    """
    annotations_df = materialize(summaries.selectExpr(*_CHUNK_KEY, *annotation_exprs))
    return chunks.join(
        broadcast_if_small(annotations_df, "8 + octet_length(path)"), _CHUNK_KEY
    )


def align_to_record_boundaries(chunks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each record to the chunk in which it starts. A null ``head`` means no record starts in that chunk."""
    numbered = extend(
        boundaries,
        block=f"row_number() OVER ({CHUNK_WINDOW}) - 1",
        is_last=f"lead(split) OVER ({CHUNK_WINDOW}) IS NULL",
        unread="length - sum(size) OVER (PARTITION BY path)",
    )
    # The reader strips a 3-byte byte-order mark, and the last chunk ends with a 1-byte delimiter the file may lack.
    annotated = annotate_chunks(
        chunks,
        numbered,
        "block",
        "coalesce(head, size) AS cut",
        f"max(IF(head IS NULL, NULL, block)) OVER ({CHUNK_WINDOW} {PRECEDING_ROWS_FRAME}) AS earlier_block",
        f"IF(block = 0 AND unread > 0, {literal(BYTE_ORDER_MARK)}, '') AS mark",
        "size - IF(is_last AND unread IN (-1, 2), 1, 0) AS kept",
    )
    fragments = extend(annotated, content="substring(content, 1, kept)").selectExpr(
        *_FILE_COLUMNS,
        "block AS origin",
        """stack(2,
            earlier_block, CAST(substring(content, 1, cut) AS string),
            block, concat(mark, CAST(substring(content, cut + 1) AS string))
        ) AS (block, half)""",
    )
    content_expr = (
        f"CAST({_ordered_concat_expr('origin', 'half')} AS binary) AS content"
    )
    return aggregate(
        fragments.where("half <> ''"), [*_FILE_COLUMNS, "block"], content_expr
    )


def with_block_metadata(
    blocks: DataFrame, place: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the blocks with columns ``path``, ``modified``, ``length``, ``content`` and ``part``.

    ``place`` computes every field of each block's ``part`` except the checksum.
    """
    blocks = materialize(blocks)
    metadata, checksums = run_concurrently(
        blocks.sparkSession,
        lambda: materialize(place(blocks)),
        lambda: materialize(_compute_file_checksums(blocks)),
    )
    part_expr = f"CAST(struct({', '.join(_PART_FIELDS)}) AS {PART_SCHEMA}) AS part"
    parts = materialize(
        metadata.join(checksums, "path").selectExpr("path", "block", part_expr)
    )
    row_size_expr = "200 + octet_length(path) + coalesce(octet_length(part.header), 0)"
    return blocks.join(
        broadcast_if_small(parts, row_size_expr), ["path", "block"]
    ).drop("block")


def normalize_to_blocks(files: DataFrame) -> DataFrame:
    """Normalize whole files, blocks or a mix of both to blocks with a ``block`` number and the file's ``sha256``."""
    blocks = (
        files
        if "part" in files.columns
        else extend(files, part=f"CAST(NULL AS {PART_SCHEMA})")
    )
    return extend(
        blocks,
        block="coalesce(part.block, 0)",
        sha256="coalesce(part.sha256, sha2(content, 256))",
    )


def _ordered_concat_expr(order: str, text: str, separator: str = "") -> str:
    """Build an aggregate that concatenates strings in order. Bytes are copied as is and need not be valid UTF-8."""
    return f"array_join(sort_array(collect_list(struct({order}, {text} AS text))).text, {literal(separator)})"


def _compute_file_checksums(blocks: DataFrame) -> DataFrame:
    """Compute the SHA-256 checksum of each file.

    SHA-256 cannot be parallelized, so this is the only step in which one task reads a whole file, block by block.
    """
    sorted_blocks = (
        blocks.select("path", "block", "content")
        .repartition("path")
        .sortWithinPartitions("path", "block")
    )
    return sorted_blocks.mapInArrow(_hash_file_batches, "path string, sha256 string")


def _hash_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for batch in batches
        for block in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_blocks in itertools.groupby(blocks, key=lambda block: block[0]):
        digest = hashlib.sha256()
        for _, content in file_blocks:
            digest.update(content.as_buffer())
        yield pa.record_batch({"path": [path], "sha256": [digest.hexdigest()]})
