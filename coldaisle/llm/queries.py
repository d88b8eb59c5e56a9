"""Jobs that run the corpus operators on a data directory with their production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coldaisle.folders import escape_glob
from coldaisle.functions.text import literal
from coldaisle.llm.bpe import Vocabulary, round_trip
from coldaisle.llm.chat import format_transcripts
from coldaisle.llm.embedding_dedup import group_similar_embeddings
from coldaisle.llm.filter_audit import audit_filters, flag_duplicates
from coldaisle.llm.language import fit_language_model, identify_languages
from coldaisle.llm.line_dedup import drop_repeated_lines
from coldaisle.llm.mixing import assign_cyclic_weights, plan_mix
from coldaisle.llm.neighbours import find_nearest_neighbours
from coldaisle.llm.periodic_runs import collapse_periodic_runs
from coldaisle.llm.pii import STANDARD_KINDS, TERM_KIND, find_disclosing_terms, sanitise
from coldaisle.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    with_statistics,
)
from coldaisle.llm.simhash import simhash_groups
from coldaisle.llm.substring_dedup import drop_repeated_substrings
from coldaisle.llm.words import split_words_sql
from coldaisle.operators.relational import aggregate, with_expensive_columns
from coldaisle.session import materialize

# Hold out 20% of the documents from training so that the models can be evaluated on them.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, true)"
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Audited filters that depend only on a document's own text: too short, too repetitive, too much uppercase, and markup.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.where(f"NOT {IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute how many words each document contributes to the data mix, cycling the weights over the sorted sources."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, weights), budget, max_epochs
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines duplicated from earlier documents."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, table: str = "transcripts"
) -> DataFrame:
    """Parse each raw chat ``text`` in the table into turns and render them in the canonical format."""
    return format_transcripts(read_table(spark, data_dir, table)).drop(
        "text", "openings"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(f"vec_id % {query_every} = 0"), k
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings whose cosine similarity is at least ``threshold``."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded bytes."""
    return round_trip(
        read_table(spark, data_dir, "documents"), load_corpus_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document, along with the terms that disclose it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> s.kind || ':' || s.start || ':' || s.end), ',')"

    kinds = [kind.name for kind in STANDARD_KINDS]
    return sanitise(documents, find_disclosing_terms(documents)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, s -> s.kind = {literal(kind)})) AS bigint) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, s -> s.kind <> {literal(TERM_KIND)})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents that are not held out."""
    statistics_df = materialize(
        with_statistics(read_table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    scored_df = score_quality(
        statistics_df, fit_corpus_quality_model(statistics_df, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {literal(threshold)} AS int) AS predicted",
    )


def deduplicated_substrings(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and return the SHA-256 of the rest."""
    deduplicated_df = drop_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    removed_count_sql = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return with_expensive_columns(
        deduplicated_df, kept=split_words_sql("text"), n_removed=removed_count_sql
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of the five cleaning filters per source, counting the good and toxic documents each drops.

    Null text is treated as empty. A document is good or toxic if any of its labels marks it as such.
    """
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "source", "coalesce(text, '') AS text"
    )
    flagged_df = with_expensive_columns(
        documents, words=split_words_sql("text")
    ).selectExpr(
        "doc_id",
        "source",
        "unhex(sha2(text, 256)) AS digest",
        *(
            f"{drop_condition} AS {name}"
            for name, drop_condition in TEXT_FILTERS.items()
        ),
    )
    labels = aggregate(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        "any(quality = 1) AS is_good",
        "any(toxic = 1) AS is_toxic",
    )
    return audit_filters(
        flag_duplicates(materialize(flagged_df), "digest", DUPLICATE_FILTER).join(
            labels, "doc_id", "left"
        ),
        filters={name: name for name in (*TEXT_FILTERS, DUPLICATE_FILTER)},
        part="source",
        classes={"good": "is_good", "toxic": "is_toxic"},
    )


def collapsed_repetitions(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to a single period."""
    return collapse_periodic_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def fit_corpus_quality_model(statistics_df: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on document ``statistics`` and the labels in ``data_dir``, excluding held-out documents."""
    labels = read_table(statistics_df.sparkSession, data_dir, "labels").where(
        f"NOT {IS_HELD_OUT}"
    )
    labels = labels.selectExpr("doc_id", "quality AS label").distinct()
    return fit_quality_model(
        statistics_df.select("doc_id", "statistics").join(labels, "doc_id")
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
