"""Cross-document line deduplication, using patience diff to align each document with earlier ones.

A line hash index records each line's frequency and the first document that contains it. In a later document, each run
of previously seen lines is traced to a source document by its rarest line, because documents that share a rare line
are more likely to share the surrounding lines too. The whole run is aligned with that source. Lines that first appear
in a different document are also aligned with that document, so even very frequent lines are detected.

The first document containing a short line may not contain the block around it. The index therefore also stores the
shortest windows that meet the minimum block length and start or end at such a line. Every line of a shared block lies
in one of these windows within the block, and is also aligned with the first document containing that window. Each line
adds at most two windows, so the number of candidate pairs is linear in the corpus size.

The index only generates candidates. A line is removed if and only if a diff matches it to a line of an earlier document.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.functions.text import literal
from coldaisle.llm.frames import left_join_as_struct, probe
from coldaisle.operators.relational import aggregate, extend
from coldaisle.session import materialize, apply_skew_defaults

_TRIM_CHARS = literal(" \t\r\v\f")
_LINES = r"split(text, '\n')"
_WORD = r"\p{L}{2}"
_RUNS_PER_SPLIT = 256
_LONG_GAP = 64


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds that distinguish a short header or footer, such as "Read more", from a common line, such as "Yes."

    A boilerplate line contains a word and appears within ``edge_lines`` of the start or end of a document in at least
    ``edge_share`` of its occurrences and ``corpus_share`` of all documents. These are ratios, so they apply at any
    corpus size once there are ``min_uses`` such occurrences. Frequency alone never makes a line boilerplate.
    """

    edge_lines: int = 2
    edge_share: float = 0.9
    corpus_share: float = 0.001
    min_uses: int = 5


def find_repeated_blocks(
    documents: DataFrame,
    min_block_chars: int = 20,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Find the blocks of lines that each document shares with an earlier document (one with a smaller id).

    Each row has ``doc_id``, ``text_hash``, ``source_id`` and the 0-based ``first_line`` and ``last_line``.
    Blocks from different sources may overlap. Lines are trimmed and compared by 64-bit hash; blank lines are skipped.
    A block shorter than ``min_block_chars`` characters is ignored as coincidental, unless it is the entire content of
    both documents or a ``boilerplate`` line.
    """
    apply_skew_defaults(documents.sparkSession)
    is_phrase_expr = f"length(line) < {min_block_chars} AND line RLIKE {literal(_WORD)}"
    line_expr = f"named_struct('number', i, 'chars', length(line), 'hash', xxhash64(line), 'is_phrase', {is_phrase_expr})"
    lines_expr = f"transform(transform({_LINES}, line -> btrim(line, {_TRIM_CHARS})), (line, i) -> {line_expr})"
    doc_lines_df = documents.where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    ).selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        f"filter({lines_expr}, line -> line.chars > 0) AS lines",
    )
    doc_lines_df = materialize(doc_lines_df.dropDuplicates(["doc_id", "text_hash"]))
    runs_df = materialize(
        _group_runs_by_source(doc_lines_df, min_block_chars, boilerplate)
    )
    join_keys = ["source_id", "source_hash", "share"]
    sources_df = doc_lines_df.selectExpr(
        "doc_id AS source_id", "text_hash AS source_hash", "lines.hash AS hashes"
    )
    return probe(
        sources_df.join(runs_df.select(*join_keys).distinct(), join_keys[:2]),
        runs_df,
        join_keys,
        partial(_make_aligner, min_block_chars=min_block_chars),
        "doc_id bigint, text_hash bigint, source_id bigint, first_line int, last_line int",
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_block_chars: int = 20,
    count_as: str = "lines_removed",
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
) -> DataFrame:
    """Remove the lines found by ``find_repeated_blocks`` from ``text`` and store their count in ``count_as``.

    All rows and other columns are preserved, and every line is kept in the first document that contains it. A fully
    duplicated document becomes blank. Rows with a null text or id are unchanged. Rows with the same id are not
    deduplicated against each other, and lines that repeat only within a single document are kept.
    """
    line_numbers_df = find_repeated_blocks(
        documents, min_block_chars, boilerplate
    ).selectExpr(
        "doc_id", "text_hash", "explode(sequence(first_line, last_line)) AS number"
    )
    removals_df = materialize(
        aggregate(
            line_numbers_df, ["doc_id", "text_hash"], "collect_set(number) AS numbers"
        )
    )
    joined_df, removal_col = left_join_as_struct(
        documents, removals_df, doc_id="doc_id", text_hash="xxhash64(text)"
    )
    kept_lines_expr = f"transform(array_except(sequence(0, size(lines) - 1), {removal_col}.numbers), number -> lines[number])"
    text_expr = rf"if({removal_col} IS NULL, text, transform(array({_LINES}), lines -> array_join({kept_lines_expr}, '\n'))[0])"
    return extend(
        joined_df,
        text=text_expr,
        **{count_as: f"coalesce(array_size({removal_col}.numbers), 0)"},
    ).drop(removal_col)


def _pieces(min_block_chars: int) -> str:
    """Build the SQL for a document's index entries: each line, plus the windows that start or end at each short line.

    An entry has a ``hash``, a ``start`` position, its ``lines`` and ``suffices`` (whether it is a block on its own).
    """

    def shortest_window_expr(step: int) -> str:
        positions = f"sequence(i, least(greatest(i + {step * min_block_chars}, 0), size(lines) - 1))"
        extended_window = "named_struct('start', least(i, j), 'end', greatest(i, j), 'chars', w.chars + lines[j].chars)"
        empty_window = "named_struct('start', i, 'end', i, 'chars', 0)"
        return f"aggregate({positions}, {empty_window}, (w, j) -> if(w.chars >= {min_block_chars}, w, {extended_window}))"

    def entry_expr(digest: str, start: str, lines: str, is_block: str) -> str:
        return f"named_struct('hash', {digest}, 'start', {start}, 'lines', {lines}, 'suffices', {is_block})"

    short_line_indices = f"filter(transform(lines, (line, i) -> i), i -> lines[i].chars < {min_block_chars})"
    windows = f"flatten(transform({short_line_indices}, i -> array({shortest_window_expr(1)}, {shortest_window_expr(-1)})))"
    windows = f"filter({windows}, w -> w.chars >= {min_block_chars} OR w.end - w.start + 1 = size(lines))"
    window_lines = "transform(sequence(w.start, w.end), j -> lines[j])"
    line_entry = entry_expr(
        "line.hash", "i", "array(line)", f"line.chars >= {min_block_chars}"
    )
    window_entry = entry_expr(
        f"xxhash64({window_lines}.hash)", "w.start", window_lines, "true"
    )
    return f"concat(transform(lines, (line, i) -> {line_entry}), transform({windows}, w -> {window_entry}))"


def _build_hash_index(
    doc_lines_df: DataFrame, entries_expr: str, boilerplate: BoilerplateConfig
) -> DataFrame:
    """Index the hashes that occur in more than one document.

    Each has its count (``uses``), its ``first`` document, its position there (``place``) and ``is_boilerplate``.
    """
    entries_df = doc_lines_df.selectExpr(
        "struct(doc_id, text_hash) AS holder",
        "size(lines) AS height",
        f"inline({entries_expr})",
    )
    at_edge_expr = f"least(start, height - 1 - start) < {boilerplate.edge_lines}"
    hash_stats_df = aggregate(
        entries_df,
        ["hash"],
        "count(*) AS uses",
        f"count_if(NOT suffices AND lines[0].is_phrase AND {at_edge_expr}) AS edge_uses",
        "min(struct(holder AS first, start AS place)) AS earliest",
        "max(holder.doc_id) AS last_id",
    )
    min_edge_uses = max(
        boilerplate.min_uses, boilerplate.corpus_share * doc_lines_df.count()
    )
    return hash_stats_df.where("earliest.first.doc_id < last_id").selectExpr(
        "hash",
        "uses",
        "earliest.*",
        f"edge_uses >= greatest({min_edge_uses}, {boilerplate.edge_share} * uses) AS is_boilerplate",
    )


def _group_runs_by_source(
    doc_lines_df: DataFrame, min_block_chars: int, boilerplate: BoilerplateConfig
) -> DataFrame:
    """Collect the lines to align for each run of previously seen lines and each of its candidate sources.

    Hot sources are salted with ``share`` to limit skew. ``leads`` holds the seed matches: index entries that are a
    block on their own, with their indexed position in that source.
    """
    entries_expr = _pieces(min_block_chars)
    index_df = materialize(_build_hash_index(doc_lines_df, entries_expr, boilerplate))
    matched_df = doc_lines_df.selectExpr(
        "doc_id", "text_hash", f"inline({entries_expr})"
    ).join(index_df, "hash")
    seed_match_expr = (
        "if(suffices OR is_boilerplate, array(start, size(lines), place), NULL) AS lead"
    )
    seen_lines_df = matched_df.where("first.doc_id < doc_id").selectExpr(
        "*", seed_match_expr, "posexplode(lines) AS (nth, line)"
    )
    seen_lines_df = extend(seen_lines_df, ordinal="start + nth")
    runs_df = extend(
        seen_lines_df,
        run="ordinal - dense_rank() OVER (PARTITION BY doc_id, text_hash ORDER BY ordinal)",
    )
    with_rarest_df = extend(
        runs_df,
        rarest="min(struct(uses, first)) OVER (PARTITION BY doc_id, text_hash, run)",
    )
    return aggregate(
        extend(
            with_rarest_df, source="explode(array_distinct(array(rarest.first, first)))"
        ),
        ["doc_id", "text_hash", "run", "source"],
        "sort_array(collect_set(struct(ordinal, line.number, line.chars, line.hash))) AS lines",
        "min(uses) FILTER (WHERE first = source) AS uses",
        "collect_set(lead) FILTER (WHERE first = source) AS leads",
    ).selectExpr(
        "source.doc_id AS source_id",
        "source.text_hash AS source_hash",
        f"pmod(xxhash64(doc_id, text_hash), ceil(uses / {_RUNS_PER_SPLIT})) AS share",
        "array(doc_id, text_hash, source.doc_id) AS pair",
        "lines.ordinal AS ordinals",
        "lines.number AS numbers",
        "lines.chars AS chars",
        "lines.hash AS hashes",
        "leads",
    )


class Source:
    """An earlier document, indexed by line so that the cost of a diff scales with the later lines being aligned."""

    def __init__(self, lines: Sequence):
        self.lines = lines
        self._places = defaultdict(list)
        for position, line in enumerate(lines):
            self._places[line].append(position)

    def patience_diff(
        self, later: Sequence, start: int, end: int, low: int = 0
    ) -> list[tuple[int, int]]:
        """Align ``later[start:end]`` with ``self.lines[low:]``, returning ascending ``(index, position)`` pairs."""
        matches = []
        stack = [(start, end, low, len(self.lines))]
        while stack:
            start, end, low, high = stack.pop()
            while start < end and low < high and later[start] == self.lines[low]:
                matches.append((start, low))
                start, low = start + 1, low + 1
            while start < end and low < high and later[end - 1] == self.lines[high - 1]:
                end, high = end - 1, high - 1
                matches.append((end, high))
            if anchors := _longest_increasing_subsequence(
                self._anchor_candidates(later, start, end, low, high)
            ):
                matches += anchors
                gap_bounds = itertools.pairwise(
                    [(start - 1, low - 1), *anchors, (end, high)]
                )
                stack += [
                    (i + 1, j, p + 1, q)
                    for (i, p), (j, q) in gap_bounds
                    if j > i + 1 and q > p + 1
                ]
        return sorted(matches)

    def _anchor_candidates(
        self, later: Sequence, start: int, end: int, low: int, high: int
    ) -> list[tuple[int, int]]:
        """Pair the lines that occur exactly once on each side. If there are none, pair each line's n-th occurrences."""
        seen_counts, candidates = Counter(), []
        for index in range(start, end):
            positions = self._places.get(later[index], ())
            first = bisect_left(positions, low)
            last = bisect_left(positions, high)
            if (occurrence := first + seen_counts[later[index]]) < last:
                candidates.append((index, positions[occurrence], last - first))
            seen_counts[later[index]] += 1
        unique_pairs = [
            (index, position)
            for index, position, count in candidates
            if count == seen_counts[later[index]] == 1
        ]
        return unique_pairs or [(index, position) for index, position, _ in candidates]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing source positions, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _align_run(
    source: Source, run: dict, start: int, end: int, low: int = 0
) -> list[tuple[int, int]]:
    """Diff a run against the source once and return the matched index ranges that are contiguous in both documents."""
    matches = enumerate(source.patience_diff(run["hashes"], start, end, low))
    offsets = [
        ((position - rank, run["ordinals"][index] - rank), index)
        for rank, (index, position) in matches
    ]
    contiguous_groups = (
        [index for _, index in group]
        for _, group in itertools.groupby(offsets, lambda item: item[0])
    )
    return [(indices[0], indices[-1] + 1) for indices in contiguous_groups]


def _find_common_blocks(
    source: Source, run: dict, min_block_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the index ranges of a run that are contiguous in both documents and meet ``min_block_chars``.

    The gaps between blocks are realigned to find blocks that were moved or repeated. A long gap is split in half
    first, to avoid quadratic time on a text that repeats one line many times.
    """
    stack = [(0, len(run["hashes"]))]
    while stack:
        start, end = stack.pop()
        blocks = _align_run(source, run, start, end)
        blocks = [
            (first, last)
            for first, last in blocks
            if sum(run["chars"][first:last]) >= min_block_chars
        ]
        if not blocks:
            continue
        yield from blocks
        for (_, low), (high, _) in itertools.pairwise(
            [(start, start), *blocks, (end, end)]
        ):
            if high - low > max(_LONG_GAP, 0.75 * (end - start)):
                stack += [(low, (low + high) // 2), ((low + high) // 2, high)]
            elif low < high:
                stack.append((low, high))


def _find_repeats_in_run(
    source: Source, run: dict, min_block_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the blocks found by diffing the whole run, then those found by diffing each uncovered seed match.

    A diff matches each line only once, so lines that repeat in the source may be matched outside their block.
    """
    covered = set()
    for first, last in _find_common_blocks(source, run, min_block_chars):
        covered.update(range(first, last))
        yield first, last
    for ordinal, size, position in sorted(run["leads"]):
        start = bisect_left(run["ordinals"], ordinal)
        block = (start, start + size)
        if not covered.issuperset(range(*block)) and block in _align_run(
            source, run, *block, position
        ):
            covered.update(range(*block))
            yield block


def _make_aligner(
    target: pa.StructScalar, min_block_chars: int
) -> Callable[[pa.StructArray], Iterator[tuple]]:
    source = Source(target["hashes"].values.to_numpy().tolist())

    def align(runs: pa.StructArray) -> Iterator[tuple]:
        for run in runs.to_pylist():
            for first, last in _find_repeats_in_run(source, run, min_block_chars):
                yield *run["pair"], run["numbers"][first], run["numbers"][last - 1]

    return align
