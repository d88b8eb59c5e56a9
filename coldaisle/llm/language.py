"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar vector. A trigram is encoded by rotating its letters' vectors by position and
multiplying them element-wise (binding). A text's profile is the sum of its trigram vectors (bundling), a language's
prototype is the sum of its examples' profiles, and a text is assigned to the prototype with the highest cosine
similarity.

Letters are lowercased and each run of non-letters is collapsed to one space. A trigram that occurs ``n`` times in a
text has weight ``1 + floor(log2(n))``, so that a repeated word does not dominate the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.llm.arrays import classify_code_points, to_code_points, slice_by_size
from coldaisle.llm.frames import (
    TEXT_BYTES,
    map_text_chunks,
    unique_column_name,
    sum_arrays,
    iter_text_chunks,
)
from coldaisle.operators.relational import extend

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_TRIGRAMS_PER_MATMUL = 512


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one unit-length prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def fit_language_model(
    examples: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the ``text`` profiles of its examples.

    Rows with a null language are ignored, texts without letters contribute nothing, and duplicate rows are each
    counted. The sums are integers, so the model does not depend on the partitioning. Raises ``ValueError`` for more
    than ``MAX_LANGUAGES`` languages, which bounds the data collected and broadcast.
    """
    labelled_df = examples.where("lang IS NOT NULL").selectExpr(
        "lang", f"{TEXT_BYTES} AS text"
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    language_to_id = {
        language: language_id for language_id, language in enumerate(languages)
    }

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ProfileEncoder(dimensions, seed)
        totals = np.zeros((len(language_to_id), dimensions), np.int64)
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                labels = [
                    language_to_id[language]
                    for language in batch["lang"][row_slice].to_pylist()
                ]
                unique_labels, groups = np.unique(labels, return_inverse=True)
                totals[unique_labels] += encoder.profiles(texts, groups).astype(
                    np.int64
                )
        for language_id in np.flatnonzero(totals.any(axis=1)):
            yield pa.record_batch(
                {"language": [language_id], "values": [totals[language_id]]}
            )

    partials_df = labelled_df.mapInArrow(
        sum_partition_profiles, "language bigint, values array<bigint>"
    )
    language_ids, positions, sums = (
        column.to_numpy()
        for column in sum_arrays(partials_df, ["language"]).toArrow().columns
    )
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[language_ids, positions] = sums
    return LanguageModel(tuple(languages), _normalize_rows(prototypes), seed)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity between the full text and its prototype, clipped at 0.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Existing columns with these two names are replaced; all others are kept.
    """
    encoder = ProfileEncoder(model.prototypes.shape[1], model.seed)
    prototypes = documents.sparkSession.sparkContext.broadcast(model.prototypes)
    labels = [*model.languages, UNDETERMINED]

    def classify(texts: list[bytes]) -> pa.Array:
        profiles = encoder.profiles(texts, np.arange(len(texts)))
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        similarities = np.column_stack(
            [
                (_normalize_rows(profiles) @ prototypes.value.T).round(9),
                undetermined_scores,
            ]
        )
        scores = np.nan_to_num(similarities.max(axis=1), posinf=0).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(similarities.argmax(axis=1)), scores],
            ["lang", "score"],
        )

    prediction_col = unique_column_name(documents, "best")
    scored_df = documents.withColumn(
        prediction_col, map_text_chunks(classify, "struct<lang: string, score: double>")
    )
    return extend(
        scored_df, lang_pred=f"{prediction_col}.lang", score=f"{prediction_col}.score"
    ).drop(prediction_col)


class ProfileEncoder:
    """Encodes texts as profiles. Letter vectors are derived from the seed, so tasks need no shared lookup table."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed
        self._letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self._letters:
            bits = np.random.default_rng([self.seed, code]).integers(
                2, size=self.dimensions, dtype=np.int8
            )
            self._letters[code] = 2 * bits - 1
        return self._letters[code]

    def profiles(self, texts: list[bytes], groups: np.ndarray) -> np.ndarray:
        """Return each group's summed profile. Each distinct trigram is encoded once and weighted via matrix product."""
        alphabet, trigrams, text_ids, counts = _count_trigrams(texts)
        is_first = np.diff(trigrams, prepend=-1) != 0
        unique_trigrams = trigrams[is_first]
        columns = np.cumsum(is_first) - 1
        weights = np.frexp(counts)[1]
        rows = groups[text_ids]
        num_groups = groups.max() + 1
        letter_vectors = np.array([self.letter(code) for code in alphabet.tolist()])
        rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
        group_profiles = np.zeros((num_groups, self.dimensions))
        for batch in slice_by_size(len(unique_trigrams), _TRIGRAMS_PER_MATMUL):
            a, b, c = np.unravel_index(unique_trigrams[batch], (len(alphabet),) * 3)
            trigram_vectors = rotated[0][a] * rotated[1][b] * rotated[2][c]
            entries = slice(*np.searchsorted(columns, [batch.start, batch.stop]))
            flat_indices = (
                rows[entries] * len(trigram_vectors) + columns[entries] - batch.start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[entries], num_groups * len(trigram_vectors)
            ).reshape(num_groups, -1)
            group_profiles += weight_matrix.astype(np.float32) @ trigram_vectors.astype(
                np.float32
            )
        return group_profiles


def _count_trigrams(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return the chunk's alphabet and parallel arrays of trigram id, text index and count, sorted by trigram id.

    A trigram id is a three-digit number in base ``len(alphabet)``.
    """
    codes, text_ids = to_code_points(
        [f" {text.decode(errors='replace')} " for text in texts]
    )
    codes = classify_code_points(
        codes,
        lambda character: ord(character.lower()[0]) if character.isalpha() else _SPACE,
    )
    is_space = codes == _SPACE
    keep_mask = np.concatenate(
        ([True], ~(is_space[1:] & is_space[:-1] & (text_ids[1:] == text_ids[:-1])))
    )
    in_alphabet = np.bincount(codes) > 0
    digits = (np.cumsum(in_alphabet) - 1)[codes[keep_mask]]
    text_ids = text_ids[keep_mask]
    base = in_alphabet.sum()
    packed_keys = ((digits[:-2] * base + digits[1:-1]) * base + digits[2:]) * len(
        texts
    ) + text_ids[2:]
    packed_keys, counts = np.unique(
        packed_keys[text_ids[2:] == text_ids[:-2]], return_counts=True
    )
    return np.flatnonzero(in_alphabet), *np.divmod(packed_keys, len(texts)), counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
