"""Detect and redact PII and the terms that disclose it, using only Spark SQL expressions and joins.

Regular expressions detect the protected entities: email addresses, IP addresses, card and phone numbers. Masking these
is not enough if another word, such as the owner's surname, almost always co-occurs with one of them. Corpus statistics
therefore measure how much each term ``t`` discloses about each entity ``c`` (Sánchez and Batet, "C-sanitized", 2016):

    disclosure(c, t) = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log(p(c))

The score is 1 if the term never occurs without the entity and 0 if they are independent. A term that reaches the
threshold is generalised to its longest prefix that is common enough to stay below it, or removed if there is none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldaisle.functions.text import literal
from coldaisle.llm.frames import left_join_as_struct, get_shuffle_partitions
from coldaisle.operators.relational import aggregate, broadcast_if_small, extend
from coldaisle.session import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_TEXT = "coalesce(text, '')"
_MAX_PREFIX_LENGTH = 4
_PAGE_CHARS = 256
_CIRCLES_PER_TILE = 64
_COMMON_TERMS, _COMMON_TERM_BYTES = 1 << 16, 64


@dataclass(frozen=True)
class EntityKind:
    """Detection rule for one type of protected entity.

    Entities are the leftmost non-overlapping matches of the Java regex ``pattern`` that satisfy ``check``, a SQL
    predicate on ``value``. ``identity`` is a SQL expression that normalises a match to its canonical form. Texts that
    do not contain the substring ``needle`` are skipped.
    """

    name: str
    pattern: str
    check: str = "true"
    identity: str = "lower(value)"
    needle: str = ""


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark does not reuse subexpressions in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = "transform(split(reverse(digits), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d > '4')))"
_LUHN_CHECK = f"if(length(digits) BETWEEN 16 AND 19, aggregate({_LUHN_TERMS}, 0, (a, b) -> a + b) % 10 = 0, false)"

# Possessive quantifiers and lookbehinds change no matches; they avoid quadratic time and stack overflows on long input.
STANDARD_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needle="@",
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        check=_let("digits", _DIGITS_SQL, _LUHN_CHECK),
        identity=_DIGITS_SQL,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
        identity=_DIGITS_SQL,
        needle="+",
    ),
)


def find_disclosing_terms(
    documents: DataFrame,
    kinds: Sequence[EntityKind] = STANDARD_KINDS,
    threshold: float = 0.9,
    context_chars: int = 120,
    min_contexts: int = 3,
) -> DataFrame:
    """Return each lowercase ``term`` that discloses an entity, with its maximum ``disclosure`` and ``replacement``.

    Probabilities are fractions of all rows. A term co-occurs with an entity if a text contains both, at any distance.
    They must co-occur in ``min_contexts`` distinct texts, since otherwise every word that occurs only once would
    disclose the entities in its text. Fewer texts suffice if the term is within ``context_chars`` characters of the
    entity in that many distinct contexts. Duplicates of a text containing both count once, so a heavily duplicated text
    does not get its words flagged across the corpus. Terms that only occur inside entities are masked with them and are
    not returned. Null text is treated as empty.
    """
    # Append an empty term to every row to get the total row count from the same pass.
    doc_terms = documents.selectExpr(
        f"explode(array_append({_distinct_terms_sql(_TEXT)}, '')) AS term"
    )
    doc_freqs = materialize(aggregate(doc_terms, ["term"], "count(*) AS holders"))
    num_docs, total_doc_freq = doc_freqs.selectExpr(
        "coalesce(max(holders), 1)", "coalesce(sum(holders), 0)"
    ).first()
    num_docs_sql = f"{num_docs}L"
    threshold_sql = literal(float(threshold))
    vocabulary = doc_freqs.where("term <> ''")
    # At most _COMMON_TERMS terms can exceed this share of the total frequency, which bounds the broadcast size.
    common_terms = vocabulary.where(
        f"holders > {total_doc_freq // _COMMON_TERMS} AND octet_length(term) <= {_COMMON_TERM_BYTES}"
    )
    # A more frequent term cannot reach the threshold, even after rounding and even if it is in all the entity's texts.
    max_doc_freq_sql = f"sum(rows) + count(*) * (pow({num_docs_sql} / count(*), 1.000001D - {threshold_sql}) - 1)"
    entity_docs = materialize(_extract_entity_mentions(documents, kinds, context_chars))
    entity_only_counts = aggregate(
        entity_docs.selectExpr("explode(enclosed) AS term"),
        ["term"],
        "count(*) AS enclosers",
    )
    unmasked_terms = vocabulary.join(entity_only_counts, "term", "left").where(
        "holders > coalesce(enclosers, 0)"
    )
    pairs = _count_co_occurrences(
        entity_docs, common_terms, max_doc_freq_sql, min_contexts
    ).join(unmasked_terms, "term")
    scored_pairs = pairs.selectExpr(
        "term",
        f"ln({num_docs_sql} / mentioners) AS information",
        "witnesses / (witnesses + greatest(holders - rows, 0)) AS chance_of_entity",
        "round(1 + try_divide(ln(chance_of_entity), information), 9) AS disclosure",
    )
    disclosing_terms = aggregate(
        scored_pairs.where(f"disclosure >= {threshold_sql}"),
        ["term"],
        "max(disclosure) AS disclosure",
        f"{threshold_sql} * min(information) AS allowance",
    )

    # A prefix cannot disclose more than its information content, which is bounded by that of its most frequent term.
    prefixes_sql = f"explode(transform(sequence(1, {_MAX_PREFIX_LENGTH}), n -> left(term, n))) AS prefix"
    prefix_freqs = aggregate(
        vocabulary.selectExpr("holders", prefixes_sql),
        ["prefix"],
        "max(holders) AS holders",
    )
    is_safe_prefix = f"2 * length(prefix) <= length(term) AND ln({num_docs_sql} / holders) < allowance"
    return aggregate(
        disclosing_terms.selectExpr("*", prefixes_sql).join(
            materialize(prefix_freqs), "prefix"
        ),
        ["term", "disclosure"],
        f"coalesce(max(prefix) FILTER (WHERE {is_safe_prefix}) || '*', {literal(REDACTION_PLACEHOLDER)}) AS replacement",
    )


def sanitise(
    documents: DataFrame, terms: DataFrame, kinds: Sequence[EntityKind] = STANDARD_KINDS
) -> DataFrame:
    """Redact entities and disclosing terms from the full text, adding or replacing ``spans`` and ``sanitised_text``.

    ``terms`` is the output of ``find_disclosing_terms``. A span has ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``replacement``. Spans are ordered by kind, with terms last, then by start. Entities of different
    kinds may overlap; a term inside an entity gets no separate span. Null text is treated as empty. All rows and other
    columns are preserved.
    """
    terms = materialize(aggregate(terms, ["term"], "min(replacement) AS replacement"))
    terms = broadcast_if_small(terms, "octet_length(term) + octet_length(replacement)")
    doc_terms = documents.selectExpr(
        "xxhash64(text) AS text_hash", f"{_distinct_terms_sql(_TEXT)} AS terms"
    )
    doc_terms = doc_terms.selectExpr("text_hash", "explode_outer(terms) AS term").join(
        terms, "term"
    )
    terms_by_text = materialize(
        aggregate(
            doc_terms, ["text_hash"], "collect_set(struct(term, replacement)) AS terms"
        )
    )
    terms_by_text = broadcast_if_small(
        terms_by_text, "32 * size(terms) + octet_length(CAST(terms AS string))"
    )
    joined_df, match_col = left_join_as_struct(
        documents, terms_by_text, text_hash="xxhash64(text)"
    )

    def build_spans_sql(matches: str, kind: str, replacement: str) -> str:
        fields = f"'kind', {kind}, 'start', hit.start, 'end', hit.end, 'replacement', {replacement}"
        return f"transform({matches}, hit -> named_struct({fields}))"

    entity_spans = build_spans_sql(
        _entities_sql(kinds), "hit.kind", "'[' || upper(hit.kind) || ']'"
    )
    term_spans = build_spans_sql(
        _match_spans_sql(_TERM_PATTERN),
        literal(TERM_KIND),
        "try_element_at(replacements, lower(hit.value))",
    )
    disclosing_spans = f"filter({_let('replacements', f'map_from_entries({match_col}.terms)', term_spans)}, s -> s.replacement IS NOT NULL)"
    uncovered_spans = f"filter({_uncovered_spans_sql(f'concat(entities, {disclosing_spans})')}.span, s -> s.kind = {literal(TERM_KIND)})"
    all_spans = _let(
        "entities",
        entity_spans,
        f"if({match_col} IS NULL, entities, concat(entities, {uncovered_spans}))",
    )
    return extend(
        extend(joined_df, spans=all_spans).drop(match_col),
        sanitised_text=_redacted_text_sql("spans"),
    )


def _extract_entity_mentions(
    documents: DataFrame, kinds: Sequence[EntityKind], context_chars: int
) -> DataFrame:
    """Return rows that contain entities, with ``mentions`` in context, ``terms`` and entity-only ``enclosed`` terms."""

    def build_context_sql(start: str, end: str) -> str:
        return f"regexp_replace({_paged_substring_sql(start, end)}, {literal(rf'\A{_TERM_PATTERN}|{_TERM_PATTERN}\z')}, '')"

    # The text is padded with a space at both ends, so only truncated words touch the edge of a context window.
    left_context = build_context_sql(
        f"greatest(hit.start - {context_chars}, 0)", "hit.start + 1"
    )
    right_context = build_context_sql("hit.end + 1", f"hit.end + {context_chars + 2}")
    mention = f"named_struct('entity', xxhash64(hit.kind, hit.identity), 'context', {left_context} || ' ' || {right_context})"
    mentions = _let(
        "pages",
        _split_pages_sql(f"' ' || {_TEXT} || ' '"),
        f"transform(entities, hit -> {mention})",
    )
    mask_spans = "transform(entities, hit -> named_struct('start', hit.start, 'end', hit.end, 'replacement', ' '))"
    entity_only_terms = (
        f"array_except(terms, {_distinct_terms_sql(_redacted_text_sql(mask_spans))})"
    )
    fields = f"'text_hash', xxhash64(text), 'mentions', {mentions}, 'terms', terms, 'enclosed', {entity_only_terms}"
    record = _let("terms", _distinct_terms_sql(_TEXT), f"named_struct({fields})")
    record_or_empty = _let(
        "entities",
        _entities_sql(kinds),
        f"if(size(entities) = 0, array(), array({record}))",
    )
    docs_with_id = documents.selectExpr(
        "text", "monotonically_increasing_id() AS document"
    )
    return docs_with_id.selectExpr("document", f"inline({record_or_empty})")


def _count_co_occurrences(
    entity_docs: DataFrame,
    common_terms: DataFrame,
    max_doc_freq_sql: str,
    min_contexts: int,
) -> DataFrame:
    """Count the ``rows`` and distinct texts (``witnesses``) in which each entity and ``term`` co-occur.

    ``mentioners`` is the number of distinct texts containing the entity. Entities that occur in the same set of texts
    (``circle``) have identical counts and are counted as one group, which avoids a cross join of addresses and names
    across versions of a directory page. A term in ``common_terms`` is paired with an entity only if its document
    frequency does not exceed the entity's ``max_doc_freq_sql`` bound.
    """
    mentions = extend(
        entity_docs.selectExpr("document", "text_hash", "inline(mentions)"),
        setting="xxhash64(context)",
    )
    context_count_sql = "count(DISTINCT setting) AS settings"
    entity_texts = materialize(
        aggregate(
            mentions,
            ["entity", "text_hash"],
            "count(DISTINCT document) AS rows",
            context_count_sql,
        )
    )
    entities = aggregate(
        entity_texts,
        ["entity"],
        "bit_xor(text_hash) AS circle",
        "count(*) AS mentioners",
        "sum(settings) AS contexts",
        f"{max_doc_freq_sql} AS most_holders",
    )
    entities = broadcast_if_small(
        materialize(entities.where(f"contexts >= {min_contexts}"))
    )

    entity_groups_sql = (
        "collect_set(struct(circle, mentioners, most_holders)) AS circles"
    )
    groups_by_text = materialize(
        aggregate(
            entity_texts.join(entities, "entity"),
            ["text_hash", "rows"],
            entity_groups_sql,
        )
    )
    texts = entity_docs.select("text_hash", "terms")
    texts = texts.join(
        broadcast_if_small(groups_by_text, "40 * size(circles)"), "text_hash"
    ).dropDuplicates(["text_hash"])
    tile_starts_sql = f"sequence(1, size(circles), {_CIRCLES_PER_TILE})"
    tiles = texts.selectExpr(
        "rows",
        "terms",
        f"explode(transform({tile_starts_sql}, start -> slice(circles, start, {_CIRCLES_PER_TILE}))) AS tile",
    )
    # A directory page has thousands of entity groups. Tiles are small but costly, so prevent partition coalescing.
    repartitioned_tiles = tiles.repartition(
        get_shuffle_partitions(entity_docs.sparkSession), F.xxhash64("terms", "tile")
    )
    tile_terms = repartitioned_tiles.selectExpr(
        "rows", "tile", "explode(terms) AS term"
    ).join(F.broadcast(common_terms), "term", "left")
    candidate_terms = tile_terms.where(
        "holders IS NULL OR holders <= array_max(tile.most_holders)"
    )
    pairs = candidate_terms.selectExpr("rows", "term", "holders", "inline(tile)").where(
        "(holders > most_holders) IS NOT TRUE"
    )
    pair_counts = aggregate(
        pairs,
        ["circle", "mentioners", "term"],
        "sum(rows) AS rows",
        "count(*) AS witnesses",
    )

    repeated_mentions = mentions.join(entities, "entity").where("contexts > mentioners")
    context_terms = repeated_mentions.selectExpr(
        "entity",
        "circle",
        "setting",
        f"explode({_distinct_terms_sql('context')}) AS term",
    )
    nearby_terms = aggregate(
        context_terms, ["entity", "circle", "term"], context_count_sql
    ).where(f"settings >= {min_contexts}")
    nearby_terms = nearby_terms.selectExpr(
        "circle", "term", "true AS is_close"
    ).distinct()
    return materialize(
        pair_counts.join(nearby_terms, ["circle", "term"], "left").where(
            f"witnesses >= {min_contexts} OR is_close"
        )
    )


def _distinct_terms_sql(text: str) -> str:
    return f"array_distinct(regexp_extract_all(lower({text}), {literal(_TERM_PATTERN)}, 0))"


def _entities_sql(kinds: Sequence[EntityKind]) -> str:
    """Build SQL for each entity's ``kind``, ``start``, ``end`` and ``identity``, ordered by kind, then start."""

    def build_kind_sql(kind: EntityKind) -> str:
        valid_matches = f"filter({_match_spans_sql(kind.pattern)}, hit -> {_let('value', 'hit.value', kind.check)})"
        identity = _let("value", "hit.value", kind.identity)
        entity = f"struct({literal(kind.name)} AS kind, hit.start AS start, hit.end AS end, {identity} AS identity)"
        return f"if(contains(text, {literal(kind.needle)}), transform({valid_matches}, hit -> {entity}), array())"

    return f"concat({', '.join(map(build_kind_sql, kinds))})"


def _match_spans_sql(pattern: str) -> str:
    """Build SQL for each match's ``start``, ``end`` and ``value``, deriving offsets from match and gap lengths."""
    gaps = f"slice(split({_TEXT}, {literal(pattern)}), 1, size(matches))"
    end_offsets = _prefix_scan_sql(
        f"zip_with({gaps}, matches, (gap, value) -> length(gap) + length(value))",
        "{} + {}",
    )
    span = "named_struct('start', stop - length(value), 'end', stop, 'value', value)"
    spans = f"if(size(matches) = 0, array(), zip_with(matches, {end_offsets}, (value, stop) -> {span}))"
    return _let("matches", f"regexp_extract_all({_TEXT}, {literal(pattern)}, 0)", spans)


def _prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for a running sum or maximum by stride doubling, because appending element by element is quadratic."""
    step = f"transform(sofar, (own, i) -> {combine_template.format('own', 'coalesce(get(sofar, i - shiftleft(1, level)), 0)')})"
    levels = "sequence(0, int(log2(size(numbers) + 1)))"
    return _let(
        "numbers", values, f"aggregate({levels}, numbers, (sofar, level) -> {step})"
    )


def _uncovered_spans_sql(spans: str) -> str:
    """Build SQL that sorts spans and keeps each ``span`` ending after ``covered``, the maximum end of earlier spans."""
    sortable_spans = f"transform({spans}, s -> named_struct('start', s.start, 'reach', -s.end, 'span', s))"
    pair = "named_struct('span', s, 'covered', coalesce(get(reached, i - 1), 0))"
    pairs = _let(
        "reached",
        _prefix_scan_sql("ordered.end", "greatest({}, {})"),
        f"transform(ordered, (s, i) -> {pair})",
    )
    return f"filter({_let('ordered', f'sort_array({sortable_spans}).span', pairs)}, pair -> pair.span.end > pair.covered)"


def _redacted_text_sql(spans: str) -> str:
    segments = f"transform(cuts, cut -> {_paged_substring_sql('cut.covered', 'cut.span.start')} || cut.span.replacement)"
    redacted = (
        f"array_join({segments}, '') || substr(text, array_max(cuts.span.end) + 1)"
    )
    return f"if(size({spans}) = 0, {_TEXT}, {_let('pages', _split_pages_sql('text'), _let('cuts', _uncovered_spans_sql(spans), redacted))})"


def _split_pages_sql(text: str) -> str:
    """Build SQL to split text into fixed-size pages. ``substr`` scans from the start, so repeated calls are slow."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_CHARS}}}+', 0)"


def _paged_substring_sql(start: str, end: str) -> str:
    length = f"greatest(({end}) - ({start}), 0)"
    pages = f"slice(pages, int(({start}) / {_PAGE_CHARS}) + 1, int({length} / {_PAGE_CHARS}) + 2)"
    return f"substr(array_join({pages}, ''), ({start}) % {_PAGE_CHARS} + 1, {length})"
