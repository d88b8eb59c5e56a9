"""End-to-end tests for the corpus pipeline, using injected duplicates and edge-case rows."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import read_table, rows_of

CONFLICTING_COLUMNS = (
    "score",
    "statistics",
    "document",
    "key",
    "lines_removed",
    "_removed",
    "_match",
    "copies",
    "token_ids",
)


def run_pipeline_stages(
    spark, input_dir: Path, documents: list[dict], labels: list[dict]
) -> list[list[dict]]:
    """Run the pipeline and return the output rows of each stage."""
    table = pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, input_dir / "documents.parquet")
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), input_dir / "labels.parquet"
    )

    result = corpus_pipeline.run(spark, str(input_dir))
    staging_dir = Path(unquote(urlsplit(result.inputFiles()[0]).path)).parents[1]
    stages = [
        pq.read_table(staging_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.schema.equals(table.schema) for stage in stages)
    assert all(
        set(stage[name].to_pylist()) <= {name}
        for stage in stages
        for name in CONFLICTING_COLUMNS
    )
    return [*(stage.to_pylist() for stage in stages), rows_of(result)]


def test_each_stage_transforms_previous_stage_output(spark, data_dir, tmp_path):
    documents = read_table(data_dir, "documents")
    labels = read_table(data_dir, "labels")
    good_ids, bad_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (1, 0)
    )
    original = next(
        row
        for row in documents
        if row["doc_id"] in good_ids and row["text"].count("\n") > 5
    )
    exact_duplicate = {**original, "doc_id": 10**6}
    near_duplicate = {**original, "doc_id": 10**6 + 1}
    near_duplicate["text"] = "\n".join(
        line.replace(" ", "  ", 1) for line in original["text"].split("\n")
    )

    stages = run_pipeline_stages(
        spark, tmp_path, [*documents, exact_duplicate, near_duplicate], labels
    )
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in stages
    )
    assert len(good_ids & set(filtered)) >= 0.98 * len(good_ids) and len(
        bad_ids & set(filtered)
    ) <= 0.1 * len(bad_ids)
    assert set(mixed) < set(doc_deduped) < set(line_deduped) < set(filtered)
    assert (
        exact_duplicate["doc_id"] in filtered - line_deduped
        and near_duplicate["doc_id"] in line_deduped - doc_deduped
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stages[1])
    assert set(mixed.values()) == {1, 2} and encoded == mixed
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in stages[2:4]
    )
    assert abs(words_after / words_before - 1.5) < 0.02
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in stages[-1]
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    documents = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)])
    ]
    duplicates = [{"doc_id": None, "text": prose(1, 30), "source": "web"}] * 3
    filtered, line_deduped, doc_deduped, mixed, encoded = run_pipeline_stages(
        spark, tmp_path, documents + duplicates, [{"doc_id": None}]
    )
    assert len(filtered) == len(line_deduped) == len(documents) + 3
    assert Counter(row["doc_id"] for row in doc_deduped) == Counter(
        [None, 0, *range(3, len(documents))]
    )
    assert len(encoded) == len(mixed) >= len(doc_deduped) and all(
        row["round_trip"] for row in encoded
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, [], []) == [[]] * 5
