"""Read a large CSV file in parallel as blocks of complete records.

Spark's CSV reader cannot split a file with multiline fields, because a task cannot tell whether its first line starts
inside quotes. This module splits the file into chunks of whole lines and computes each chunk's final quote state for
both possible initial states: inside and outside quotes. A window over these two flags then resolves each chunk's actual
initial state. If a chunk starts mid-record, the rest of that record is moved to the block where it started.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.csv_text import (
    BYTE_ORDER_MARK,
    split_csv_records,
    has_unclosed_quote,
    first_record,
    has_data,
    decode_utf8,
)
from coldaisle.functions.text import literal
from coldaisle.operators.relational import extend, with_expensive_columns
from coldaisle.session import materialize
from coldaisle.sources.blocks import (
    PRECEDING_ROWS_FRAME,
    CHUNK_WINDOW,
    read_chunks,
    align_to_record_boundaries,
    with_block_metadata,
)


def read_csv_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files as blocks with columns ``path``, ``modified``, ``length``, ``content`` and ``part``.

    Each file must have at least one line. A task holds a few thousand lines at a time, or one record if that is larger.
    """
    chunks = materialize(_with_quote_states(read_chunks(spark, paths, "\n")))
    return with_block_metadata(
        align_to_record_boundaries(chunks, _find_record_boundaries(chunks)), _places
    )


def parse_csv_blocks(blocks: DataFrame, condition: str) -> DataFrame:
    """Add the file's ``header_record``, if any, and the block's remaining ``records``.

    Both are null for blocks that do not match ``condition``, and for every block of a file that contains invalid UTF-8.
    """
    text_expr = (
        f"IF({condition} AND part.is_text IS NOT FALSE, {_block_text_expr()}, NULL)"
    )
    return with_expensive_columns(
        with_expensive_columns(blocks, written=split_csv_records(text_expr)),
        header_record="IF(written IS NULL, NULL, coalesce(part.header, get(written, 0)))",
        records="IF(part.holds_header IS FALSE, written, slice(written, 2, size(written)))",
    ).drop("written")


def _block_text_expr() -> str:
    """Build an expression that decodes a block's content as UTF-8.

    U+FEFF is a byte-order mark only at the start of a file, so later blocks get a dummy one for the parser to strip.
    """
    return f"concat(IF(block = 0, '', {literal(BYTE_ORDER_MARK)}), {decode_utf8('content')})"


def _with_quote_states(chunks: DataFrame) -> DataFrame:
    """Flag whether each chunk ends inside quotes: ``opens`` if it starts outside them, ``stays_open`` if inside.

    In the second case, ``head`` is the number of bytes that complete the current record, if it ends in this chunk.
    """
    # ISO-8859-1 maps each byte to one character, so lengths are byte counts and decoding never fails.
    quoted = with_expensive_columns(
        chunks, quoted="""concat('"', decode(content, 'ISO-8859-1'))"""
    )
    return extend(
        quoted,
        opens=has_unclosed_quote("substring(quoted, 2)"),
        stays_open=has_unclosed_quote("quoted"),
        head=f"nullif(length({first_record('quoted')}), 0) - 1",
    ).drop("quoted")


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    # A chunk preserves, toggles or overwrites the quote state. Each chunk that overwrites it starts a new `era` group.
    states = extend(
        chunks.drop("content"),
        era=f"count_if(opens = stays_open) OVER ({CHUNK_WINDOW})",
    )
    states = extend(
        states,
        ends_open="count_if(opens) OVER (PARTITION BY path, era ORDER BY split, piece) % 2 = 1",
    )
    return extend(states, head=f"IF(lag(ends_open) OVER ({CHUNK_WINDOW}), head, 0)")


def _places(blocks: DataFrame) -> DataFrame:
    """Compute every field of each block's ``part`` except the checksum."""
    counts = with_expensive_columns(
        blocks, written=split_csv_records(_block_text_expr())
    ).selectExpr(
        "path",
        "block",
        "get(written, 0) AS leading",
        "array_size(written) AS own_records",
        f"array_size(filter(written, record -> {has_data('record')})) AS own_rows",
    )
    over_file = "OVER (PARTITION BY path)"
    over_preceding = f"OVER (PARTITION BY path ORDER BY block {PRECEDING_ROWS_FRAME})"
    counts = extend(
        counts,
        holds_header=f"leading IS NOT NULL AND count(leading) {over_preceding} = 0",
    )
    counts = extend(
        counts,
        own_records="own_records - IF(holds_header, 1, 0)",
        own_rows=f"own_rows - IF(holds_header AND {has_data('leading')}, 1, 0)",
    )
    return counts.selectExpr(
        "path",
        "block",
        "holds_header",
        f"every(own_records IS NOT NULL) {over_file} AS is_text",
        f"max(IF(holds_header, leading, NULL)) {over_file} AS header",
        *(f"sum(own_{name}) {over_file} AS {name}" for name in ("records", "rows")),
        *(
            f"coalesce(sum(own_{name}) {over_preceding}, 0) AS {name}_before"
            for name in ("records", "rows")
        ),
    )
