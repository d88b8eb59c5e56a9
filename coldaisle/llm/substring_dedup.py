"""Exact substring deduplication: remove every passage repeated from an earlier document, regardless of line boundaries.

A *window* is a word n-gram of fixed length. Shuffling all windows would take several times the corpus size, so texts
are parsed by recompression and compared by their symbols, in two distributed passes:

1. If a top-level symbol also occurs in an earlier document, all its windows are proven duplicates, which resolves the
   interior of every long repeat. Each window also has a lower-level symbol as its *core*, shared by all its copies. If
   no other document has that core, the window is ruled out.
2. The few remaining candidate windows, in short repeats and at the ends of long ones, are verified individually.

Each task pre-aggregates its batches and shuffles only the earliest document for each hash. This limits skew: a
passage shared by a third of the corpus sends just one row per batch to the task that handles its hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.llm.frames import (
    TEXT_BYTES,
    left_join_as_struct,
    materialize_and_clean_shuffles,
    unique_column_name,
    iter_text_chunks,
)
from coldaisle.llm.recompression import MAX_WINDOW, HashedSegments, Recompression
from coldaisle.llm.words import covered, remove_word_spans
from coldaisle.operators.relational import aggregate, extend

_DOCUMENT_KEY = {"doc_id": "doc_id", "text_hash": "hash(text)"}
_OCCURRENCES_SCHEMA = "name bigint, seal bigint, is_shared boolean, doc_id bigint, text_hash int, spans array<bigint>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def drop_repeated_substrings(
    documents: DataFrame, window: int = 13, spans_col: str = "removed_spans"
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are compared by 128-bit hash, without normalization and ignoring the whitespace between them. Windows are
    matched against the original input, not the deduplicated output. Each word is removed with its trailing whitespace.
    The ``spans_col`` column lists the removed spans as word indices, ``start`` inclusive and ``end`` exclusive.

    All rows and other columns are preserved. Null texts, texts shorter than a window and rows with a null id pass
    through unchanged and do not affect other rows. Rows with the same id are not deduplicated against each other, and
    a passage that repeats only within one document is kept. Empty input gives empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has from 1 to {MAX_WINDOW} words, not {window}")
    columns = (
        "CAST(doc_id AS bigint) AS doc_id",
        "hash(text) AS text_hash",
        f"{TEXT_BYTES} AS text",
    )
    texts = documents.where("doc_id IS NOT NULL").selectExpr(*columns)
    symbol_matches = materialize_and_clean_shuffles(
        _find_shared_windows(
            texts.mapInArrow(
                partial(_emit_symbol_occurrences, window=window), _OCCURRENCES_SCHEMA
            )
        )
    )

    joined, match_col = left_join_as_struct(
        documents.select("doc_id", "text"), symbol_matches, **_DOCUMENT_KEY
    )
    candidates = joined.where(f"{match_col} IS NOT NULL").selectExpr(
        *columns, f"{match_col}.proven", f"{match_col}.suspected"
    )
    window_matches = _find_shared_windows(
        candidates.mapInArrow(
            partial(_emit_window_occurrences, window=window), _OCCURRENCES_SCHEMA
        )
    )

    joined, match_col = left_join_as_struct(
        documents, window_matches.drop("suspected"), **_DOCUMENT_KEY
    )
    result_col = unique_column_name(joined, "cut")
    remove_spans_udf = _make_span_removal_udf(window)
    deduplicated = joined.withColumn(
        result_col,
        remove_spans_udf(
            F.expr(f"if({match_col} IS NULL, NULL, {TEXT_BYTES})"),
            f"{match_col}.proven",
        ),
    )
    output_exprs = {
        "text": f"coalesce(CAST({result_col}.text AS string), text)",
        spans_col: f"coalesce({result_col}.spans, array())",
    }
    return extend(deduplicated, **output_exprs).drop(match_col, result_col)


def _find_shared_windows(occurrences: DataFrame) -> DataFrame:
    """Return each document's windows ``proven`` to occur in an earlier document or ``suspected`` to occur in any other."""
    with_id_range = extend(
        occurrences,
        **{
            f"{agg_func}_id": f"{agg_func}(doc_id) OVER (PARTITION BY name, seal)"
            for agg_func in ("min", "max")
        },
    )
    shared = with_id_range.where(
        "is_shared OR min_id < if(seal IS NULL, max_id, doc_id)"
    )
    return aggregate(
        shared.selectExpr(
            *_DOCUMENT_KEY, "seal IS NOT NULL AS is_proof", "explode(spans) AS span"
        ),
        list(_DOCUMENT_KEY),
        "collect_set(span) FILTER (WHERE is_proof) AS proven",
        "collect_set(span) FILTER (WHERE NOT is_proof) AS suspected",
    )


def _emit_symbol_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_and_sort, batches):
        phrases, cores = [], []
        for row_slice, texts in iter_text_chunks(batch["text"]):
            parsed = Recompression(texts, window)
            levels = parsed.levels()
            phrases.append((row_slice, parsed.phrases(levels[-1])))
            cores.append((row_slice, parsed.cores(levels)))
        yield from _sightings(batch, _concat_segments(phrases), is_proof=True)
        yield from _sightings(batch, _concat_segments(cores), is_proof=False)


def _emit_window_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_and_sort, batches):
        windows = []
        for row_slice, texts in iter_text_chunks(batch["text"]):
            parsed = Recompression(texts, window)
            proven, suspected = (
                _spans_to_mask(batch[column][row_slice], parsed.bounds)
                for column in ("proven", "suspected")
            )
            # Proven duplicates are not needed to verify other copies either: a first occurrence is never a proven duplicate.
            windows.append(
                (row_slice, parsed.windows(np.flatnonzero(suspected & ~proven)))
            )
        yield from _sightings(batch, _concat_segments(windows), is_proof=True)
        yield _build_shared_spans_batch(
            batch, *_flatten_spans(batch["proven"]), is_proof=True
        )


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per document key, sorted by ``doc_id``."""
    keys = np.column_stack([batch[column].to_numpy() for column in _DOCUMENT_KEY])
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _concat_segments(chunks: Iterable[tuple[slice, HashedSegments]]) -> HashedSegments:
    shifted = (
        segments._replace(owner=segments.owner + row_slice.start)
        for row_slice, segments in chunks
    )
    return HashedSegments(*map(np.concatenate, zip(*shifted)))


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each span of windows into an int64 as (length, start).

    The JVM hashes a long by XORing its halves, so packing (end, start) would cancel out and cause collisions.
    """
    return (ends - starts).astype(np.int64) << 32 | starts


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths, starts = np.divmod(spans, 1 << 32)
    return starts, starts + lengths


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return spans.value_parent_indices().to_numpy(), spans.flatten().to_numpy()


def _spans_to_mask(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    row_indices, packed = _flatten_spans(spans)
    return covered(
        bounds[-1],
        *(positions + bounds[row_indices] for positions in _unpack_spans(packed)),
    )


def _sightings(
    batch: pa.RecordBatch, segments: HashedSegments, is_proof: bool
) -> Iterator[pa.RecordBatch]:
    """Emit a row for the earliest document with each hash in the batch, and mark later occurrences as shared."""
    order = np.argsort(segments.name, kind="stable")
    row_indices, starts, ends, hashes, check_hashes = (
        column[order] for column in segments
    )
    spans = _pack_spans(starts, ends)
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    is_group_start = _run_start_mask(hashes) | _run_start_mask(check_hashes)
    group_ids = np.cumsum(is_group_start) - 1
    is_duplicate = doc_ids > doc_ids[is_group_start][group_ids]
    has_duplicates = np.bincount(group_ids[is_duplicate], minlength=len(group_ids)) > 0

    unresolved = np.flatnonzero(~is_duplicate)
    span_offsets = np.flatnonzero(
        (is_group_start | _run_start_mask(row_indices))[unresolved]
    )
    first_indices = unresolved[span_offsets]
    is_shared = has_duplicates[group_ids[first_indices]] & (not is_proof)
    first_check_hashes = check_hashes[first_indices] if is_proof else None
    yield _build_occurrence_batch(
        batch,
        row_indices[first_indices],
        hashes[first_indices],
        first_check_hashes,
        is_shared,
        span_offsets,
        spans[unresolved],
    )
    yield _build_shared_spans_batch(
        batch, row_indices[is_duplicate], spans[is_duplicate], is_proof
    )


def _build_shared_spans_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, spans: np.ndarray, is_proof: bool
) -> pa.RecordBatch:
    """Build one row per document of spans known to be shared, keyed by ``doc_id`` so it matches no other document."""
    order = np.argsort(row_indices)
    unique_rows, span_offsets = np.unique(row_indices[order], return_index=True)
    doc_ids = batch["doc_id"].to_numpy()[unique_rows]
    return _build_occurrence_batch(
        batch,
        unique_rows,
        doc_ids,
        doc_ids if is_proof else None,
        np.ones(len(doc_ids), bool),
        span_offsets,
        spans[order],
    )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    hashes: np.ndarray,
    check_hashes: np.ndarray | None,
    is_shared: np.ndarray,
    span_offsets: np.ndarray,
    spans: np.ndarray,
) -> pa.RecordBatch:
    """Build occurrence rows, sorted by document so that the ids compress well in the shuffle."""
    return pa.record_batch(
        {
            "name": hashes,
            "seal": (
                pa.nulls(len(hashes), pa.int64())
                if check_hashes is None
                else check_hashes
            ),
            "is_shared": is_shared,
            **{column: batch[column].take(row_indices) for column in _DOCUMENT_KEY},
            "spans": pa.ListArray.from_arrays(
                np.append(span_offsets, len(spans)).astype(np.int32), spans
            ),
        }
    ).take(np.argsort(row_indices))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _make_span_removal_udf(window: int):
    result_type = pa.struct(
        {
            "text": pa.binary(),
            "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        }
    )

    def remove_from_text(text: pa.BinaryScalar, spans: pa.ListScalar) -> tuple:
        starts, ends = _unpack_spans(spans.values.to_numpy())
        return remove_word_spans(text.as_py(), starts, ends + window - 1)

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(text, spans) if text.is_valid else None
                for text, spans in zip(texts, span_lists)
            ],
            result_type,
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time for a filter on its result.
    return F.arrow_udf(
        remove_spans, f"text binary, spans {_SPANS_TYPE}"
    ).asNondeterministic()
