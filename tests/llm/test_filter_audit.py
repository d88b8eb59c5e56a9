"""Tests for the filter audit, checked against applying every permutation of the filters by brute force."""

import itertools
import random
from collections import Counter

import pytest

from coldaisle.llm.filter_audit import audit_filters, flag_duplicates
from coldaisle.llm.queries import filter_interactions
from coldaisle.plain_sql import build_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, run_sql, collect_values

TABLES = ["documents", "labels"]


def audit_by_brute_force(
    rows: list[dict], filter_names: list[str], part: str
) -> list[dict]:
    steps, shapley = [], Counter()
    for order in itertools.permutations(filter_names):
        remaining = rows
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if row[name]], [
                row for row in remaining if not row[name]
            ]
            shapley[name] += len(removed)
            counts = {
                "kept": len(remaining),
                "removed": len(removed),
                "redundant": sum(
                    bool(row[name] and any(map(row.get, order[: step - 1])))
                    for row in rows
                ),
                "unique_fails": sum(
                    list(filter(row.get, filter_names)) == [name] for row in rows
                ),
                "prized_lost": sum(bool(row["removed"]) for row in removed),
            }
            steps.append(
                (
                    {
                        "part": part,
                        "filter_order": ">".join(order),
                        "step": step,
                        **counts,
                    },
                    name,
                )
            )
    return [{**step, "shapley": shapley[name], "filter": name} for step, name in steps]


@pytest.mark.parametrize("names", [["short"], ["short", "loud", "mask", "step"]])
def test_audit_matches_brute_force_with_null_flags_and_conflicting_column_names(
    spark, names
):
    rng, flags = random.Random(0), [*names, "removed"]
    rows = [
        {
            "part": rng.choice(["web", "web", "", None]),
            **{name: rng.choice([True, False, None]) for name in flags},
        }
        for _ in range(400)
    ]
    rows.append({"part": "clean", **dict.fromkeys(flags, False)})
    documents = spark.createDataFrame(
        rows, ", ".join(["part string", *(f"{name} boolean" for name in flags)])
    )
    audit = audit_filters(
        documents,
        {name: name for name in names},
        "part",
        {"prized": "removed"},
        separator=">",
    )
    rows_by_part = {
        part: [row for row in rows if (row["part"] or "") == part]
        for part in ("web", "", "clean")
    }
    expected = [
        row
        for part, part_rows in rows_by_part.items()
        for row in audit_by_brute_force(part_rows, names, part)
    ]
    assert_same_rows(rows_of(audit), expected)


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    assert audit_filters(make_corpus(spark, []), {"A": "text IS NULL"}).isEmpty()
    with pytest.raises(ValueError, match="filters"):
        audit_filters(make_corpus(spark, []), dict.fromkeys("ABCDEFGHI", "true"))


def test_flags_duplicate_only_when_matching_row_has_smaller_id(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, "a"),
        (3, None),
        (4, "b"),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, [{"doc_id": n, "text": text} for n, text in rows]),
        "digest",
        "_match",
    )
    flagged = flag_duplicates(documents, "sha2(text, 256)")
    assert collect_values(flagged, "doc_id", "text", "is_copy") == [
        (*row, row in [(2, "a"), (3, None)]) for row in rows
    ]


def test_job_matches_sql(spark, data_dir):
    expected = run_sql(build_job_sql(filter_interactions), data_dir, TABLES)
    assert_same_rows(rows_of(filter_interactions(spark, data_dir)), expected)


def test_job_at_filter_threshold_boundaries(spark, tmp_path):
    def make_text(num_words: int, num_distinct: int) -> str:
        return " ".join(f"w{index % num_distinct}" for index in range(num_words))

    uppercase_texts = [
        f"{make_text(50, 50)} {'X' * num_upper}".ljust(400, "\N{GRINNING FACE}")
        for num_upper in (20, 21)
    ]
    boundary_texts = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(100, 64),
        make_text(100, 65),
        *uppercase_texts,
        prose(1, 60) + "|",
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            {"text": text, "source": "limits"}
            for text in [*boundary_texts, boundary_texts[1]]
        ),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(0, 1, None), (7, 1, 1), (9, None, 1), (99, 1, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    audit = filter_interactions(spark, str(tmp_path))
    assert_same_rows(
        rows_of(audit),
        run_sql(build_job_sql(filter_interactions), str(tmp_path), TABLES),
    )
    boundary_audit = audit.where("part = 'limits' AND filter_order = 'ABCDE'")
    assert collect_values(
        boundary_audit, "step", "kept", "removed", "good_lost", "toxic_lost", "shapley"
    ) == [
        (1, 7, 1, 1, 1, 120),
        (2, 6, 1, 0, 1, 120),
        (3, 5, 1, 0, 0, 120),
        (4, 4, 1, 0, 0, 120),
        (5, 3, 1, 0, 0, 120),
    ]
