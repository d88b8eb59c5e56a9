"""Turn raw documents into token IDs for training: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last preserve
their input columns, regardless of column names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coldaisle.llm import queries
from coldaisle.llm.bpe import round_trip
from coldaisle.llm.frames import unique_column_name
from coldaisle.llm.line_dedup import drop_repeated_lines
from coldaisle.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from coldaisle.llm.quality import score_quality, with_statistics
from coldaisle.llm.simhash import drop_near_duplicates
from coldaisle.operators.relational import extend
from coldaisle.session import get_shared_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. If there are no training labels, keep all documents.

    Null text is scored as empty text, and duplicate rows are kept or dropped together.
    """
    features_df = with_statistics(
        docs.selectExpr("doc_id", "text", "struct(*) AS document")
    )
    scored_df = score_quality(
        features_df, queries.fit_corpus_quality_model(features_df, sf_dir)
    )
    return scored_df.where(scored_df.score >= queries.QUALITY_THRESHOLD).select(
        "document.*"
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and update ``n_chars``. Drop a document only if this leaves it blank.

    Rows with null or empty text or a null ID are unchanged. Rows that share an ID are not deduplicated against each
    other.
    """
    removed_count_col = unique_column_name(docs, "removed")
    deduped_df = (
        drop_repeated_lines(docs, count_as=removed_count_col)
        .where(rf"{removed_count_col} = 0 OR text RLIKE r'\S'")
        .drop(removed_count_col)
    )
    return (
        extend(deduped_df, n_chars="CAST(length(text) AS bigint)")
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Upsampled copies keep their ID.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return apply_mix(
        docs, plan_mix(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and flag whether they decode to the original text. Null is treated as empty."""
    texts_df = docs.selectExpr(
        "doc_id", "source", "text", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )
    return round_trip(
        texts_df,
        queries.load_corpus_vocabulary(),
        keep=("doc_id", "source", "text_sha256"),
    ).selectExpr(
        "doc_id",
        "source",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) <=> text_sha256 AS round_trip",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory and reading it back."""
    output_dir = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = queries.read_table(spark, output_dir, name)
    return docs
