"""Tests for language identification: profile encoding against a reference implementation, and held-out accuracy."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from coldaisle.llm import language
from coldaisle.llm.language import (
    ProfileEncoder,
    fit_language_model,
    identify_languages,
)
from coldaisle.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, rows_of, collect_values

# Two synthetic languages with disjoint alphabets.
EXAMPLES = [
    {"text": prose(seed, 60, letters), "lang": name}
    for name, letters in {"latin": "abcdex", "greek": "αβγδε"}.items()
    for seed in range(5)
]


def test_profiles_match_reference_trigram_encoding():
    encoder = ProfileEncoder(64, seed=1)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, 3000), "ab " * 9]

    def compute_reference_profile(text: str) -> np.ndarray:
        words = (
            "".join(c.lower()[0] for c in run)
            for is_alpha, run in itertools.groupby(text, str.isalpha)
            if is_alpha
        )
        letters = " ".join(["", *words, ""])
        total = np.zeros(64)
        for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            a, b, c = (encoder.letter(ord(letter)) for letter in trigram)
            total += count.bit_length() * np.roll(a, 2) * np.roll(b, 1) * c
        return total

    actual = encoder.profiles([text.encode() for text in texts], np.arange(len(texts)))
    assert np.array_equal(actual, list(map(compute_reference_profile, texts)))


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(data_dir, "documents")}
    rows = rows_of(document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    model = fit_language_model(
        make_corpus(
            spark,
            [*EXAMPLES, {"text": None, "lang": "latin"}, {"text": "αβγ", "lang": None}],
        )
    )
    assert np.array_equal(
        model.prototypes,
        fit_language_model(make_corpus(spark, EXAMPLES, partitions=1)).prototypes,
    )
    greek_with_latin_prefix = prose(7, 300, "abcdex") + prose(8, 200_000, "αβγδε")
    rows = [
        *EDGE_CASE_TEXTS[:5],
        *[{"doc_id": None, "text": "ΑΒΓ ΔΕ"}] * 2,
        greek_with_latin_prefix,
    ]
    predictions = identify_languages(
        with_conflicting_columns(
            make_corpus(spark, rows), "_best", "SCORE", "lang_pred"
        ),
        model,
    )
    expected = [(None, "greek")] * 2 + [
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (4, "und"),
        (7, "greek"),
    ]
    assert (
        collect_values(predictions.where("NOT doc_id <=> 3"), "doc_id", "lang_pred")
        == expected
    )
    assert (
        collect_values(predictions.where("lang_pred = 'und'"), "score", "_best")
        == [(0.0, "_best")] * 4
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    identical_docs = make_corpus(
        spark, [{"text": "same words", "lang": name} for name in "ba"]
    )
    assert (
        collect_values(
            identify_languages(identical_docs, fit_language_model(identical_docs)),
            "lang_pred",
            "score",
        )
        == [("a", 1.0)] * 2
    )
    empty_model = fit_language_model(make_corpus(spark, []))
    assert (
        collect_values(
            identify_languages(identical_docs, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert identify_languages(make_corpus(spark, []), empty_model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(make_corpus(spark, EXAMPLES))


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    relabel_expr = "if(crc32(string(doc_id)) % 5 = 0, 'made up', lang) AS lang"
    documents.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        rows_of(document_languages(spark, str(tmp_path))),
        rows_of(document_languages(spark, data_dir)),
    )
