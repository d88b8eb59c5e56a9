"""Read a large JSON array of records in parallel, even if it is on a single line.

The file is split into chunks after closing braces. A chunk alone does not show whether it starts inside a string, or at
what nesting depth. So each chunk reports its quote count and its depth change for both cases: starting inside and
outside a string. Running sums over these values resolve each chunk's actual initial state, which is then used to find
its first comma between two records.

Every block except the last ends with such a comma. The file is therefore valid JSON if and only if each block is a
valid array once its brackets are added, so no task needs the whole file to validate it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldaisle.functions.csv_text import decode_utf8
from coldaisle.functions.json_text import is_json, starts_with_bracket
from coldaisle.operators.relational import extend, with_expensive_columns
from coldaisle.session import materialize, register_module_by_value
from coldaisle.sources.blocks import (
    PRECEDING_ROWS_FRAME,
    CHUNK_WINDOW,
    annotate_chunks,
    read_chunks,
    align_to_record_boundaries,
    with_block_metadata,
)

register_module_by_value(__name__)

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)


def read_json_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-empty JSON files as blocks with columns ``path``, ``modified``, ``length``, ``content`` and ``part``.

    A task holds a few thousand objects at a time, or one record if that is larger.
    """
    state_deltas_udf = F.arrow_udf(
        _compute_state_deltas, "quotes bigint, from_outside bigint, from_inside bigint"
    )
    chunks = extend(
        read_chunks(spark, paths, "}"),
        opener=r"regexp_substr(decode(content, 'ISO-8859-1'), r'\S')",
    )
    chunks = materialize(chunks.withColumn("change", state_deltas_udf("content")))
    return with_block_metadata(
        align_to_record_boundaries(chunks, _find_record_boundaries(chunks)), _places
    )


def parse_json_blocks(blocks: DataFrame, condition: str) -> DataFrame:
    """Add ``listed``, the block's records as a JSON array. A non-array top-level value is treated as a single record.

    It is null for blocks that do not match ``condition``, and for every block of a file that is not valid UTF-8 JSON.
    """
    decoded = with_expensive_columns(
        blocks,
        text=f"IF({condition} AND part.is_text IS NOT FALSE, {decode_utf8('content')}, NULL)",
    )
    value_expr = f"CASE WHEN part IS NOT NULL THEN {_bracketed_block_expr()} WHEN {is_json('text')} THEN text END"
    return with_expensive_columns(
        with_expensive_columns(decoded, value=value_expr),
        listed=_as_json_array_expr("value"),
    ).drop("text", "value")


def _bracketed_block_expr() -> str:
    return r"concat(IF(block = 0, '', '['), regexp_replace(text, r',\z', ']'))"


def _as_json_array_expr(value: str) -> str:
    return f"IF({starts_with_bracket(value, '[')}, {value}, concat('[', {value}, ']'))"


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute ``head``, the offset of the first record boundary in each chunk.

    Only a top-level array can be split between records. A file that is clearly not a single JSON value keeps its
    original chunk boundaries.
    """
    over_preceding = f"OVER ({CHUNK_WINDOW} {PRECEDING_ROWS_FRAME})"
    quote_states = extend(
        chunks.drop("content"),
        in_string=f"coalesce(sum(change.quotes) {over_preceding}, 0) % 2 = 1",
    )
    depth_expr = f"coalesce(sum(IF(in_string, change.from_inside, change.from_outside)) {over_preceding}, 0) AS depth"
    delimiters = F.arrow_udf(
        _find_top_level_delimiters, "head bigint, values_closed bigint"
    )("content", "in_string", "depth")
    annotated = (
        annotate_chunks(chunks, quote_states, "in_string", depth_expr)
        .withColumn("found", delimiters)
        .drop("content")
    )
    with_file_stats = extend(
        annotated,
        is_first=f"row_number() OVER ({CHUNK_WINDOW}) = 1",
        opener=f"first(opener) OVER ({CHUNK_WINDOW})",
        values_closed="sum(found.values_closed) OVER (PARTITION BY path)",
    )
    head_expr = """CASE
        WHEN is_first THEN 0
        WHEN opener = '[' AND values_closed = 1 THEN CAST(found.head AS int)
        WHEN opener = '{' AND values_closed = 1 OR opener = '"' THEN NULL
        ELSE 0
    END"""
    return extend(with_file_stats, head=head_expr)


def _places(blocks: DataFrame) -> DataFrame:
    """Compute every field of each block's ``part`` except the checksum.

    Here ``is_text`` means that the whole file is valid JSON, which requires a record on both sides of each comma.
    """
    bracketed = with_expensive_columns(
        with_expensive_columns(blocks, text=decode_utf8("content")),
        value=_bracketed_block_expr(),
    )
    counts = bracketed.selectExpr(
        "path",
        "block",
        "endswith(text, ',') AS goes_on",
        f"IF({is_json('value')}, json_array_length({_as_json_array_expr('value')}), NULL) AS own_records",
    )
    over_file = "OVER (PARTITION BY path)"
    block_window = "PARTITION BY path ORDER BY block"
    flagged = extend(counts, is_last=f"lead(block) OVER ({block_window}) IS NULL")
    is_valid = "goes_on <> is_last AND own_records >= IF(block = 0 AND is_last, 0, 1)"
    records_before_expr = (
        f"coalesce(sum(own_records) OVER ({block_window} {PRECEDING_ROWS_FRAME}), 0)"
    )
    return flagged.selectExpr(
        "path",
        "block",
        "CAST(NULL AS string) AS header",
        "false AS holds_header",
        f"every(({is_valid}) IS TRUE) {over_file} AS is_text",
        *(f"sum(own_records) {over_file} AS {name}" for name in ("records", "rows")),
        *(f"{records_before_expr} AS {name}_before" for name in ("records", "rows")),
    )


def _scan_json_structure(
    content: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-byte arrays: the byte with escapes masked, the running quote count and the depth delta (1, -1, 0)."""
    byte_values = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", content.as_py()), np.uint8)
    depth_deltas = np.isin(byte_values, list(b"[{")).astype(np.int8) - np.isin(
        byte_values, list(b"]}")
    )
    return byte_values, np.cumsum(byte_values == ord('"'), dtype=np.int32), depth_deltas


def _compute_state_deltas(contents: pa.Array) -> pa.Array:
    def compute_delta(content: pa.BinaryScalar) -> dict:
        _, quote_counts, depth_deltas = _scan_json_structure(content)
        from_outside, from_inside = (
            int(depth_deltas[quote_counts % 2 == parity].sum()) for parity in (0, 1)
        )
        return {
            "quotes": int(quote_counts[-1]),
            "from_outside": from_outside,
            "from_inside": from_inside,
        }

    result_type = pa.struct(
        dict.fromkeys(("quotes", "from_outside", "from_inside"), pa.int64())
    )
    return pa.array(map(compute_delta, contents), result_type)


def _find_top_level_delimiters(
    contents: pa.Array, in_strings: pa.Array, depths: pa.Array
) -> pa.Array:
    """Return each chunk's offset just past the first comma at depth 1, and the number of top-level values it closes."""

    def find_delimiters(
        content: pa.BinaryScalar, in_string: bool, start_depth: int
    ) -> dict:
        byte_values, quote_counts, depth_deltas = _scan_json_structure(content)
        outside_string = quote_counts % 2 == in_string
        running_depth = start_depth + np.cumsum(
            depth_deltas * outside_string, dtype=np.int64
        )
        comma_offsets = np.flatnonzero(
            outside_string & (running_depth == 1) & (byte_values == ord(","))
        )
        values_closed = int(
            np.count_nonzero(outside_string & (running_depth == 0) & (depth_deltas < 0))
        )
        return {
            "head": int(comma_offsets[0]) + 1 if len(comma_offsets) else None,
            "values_closed": values_closed,
        }

    results = map(find_delimiters, contents, in_strings.to_pylist(), depths.to_pylist())
    return pa.array(
        results, pa.struct(dict.fromkeys(("head", "values_closed"), pa.int64()))
    )
