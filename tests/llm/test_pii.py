"""Tests for detecting and redacting PII and the terms that disclose it. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from coldaisle.llm.pii import (
    STANDARD_KINDS,
    EntityKind,
    find_disclosing_terms,
    sanitise,
)
from coldaisle.llm.queries import personal_data_spans
from coldaisle.operators import relational
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_table, rows_of, collect_values


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_spans(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


@pytest.fixture
def no_terms(spark):
    return spark.createDataFrame([], "term string, replacement string")


def test_job_matches_reference_patterns_without_python_udfs(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}
    result = personal_data_spans(spark, data_dir)
    rows = rows_of(result)
    assert len(rows) == len(texts) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(result)
    )
    for row in rows:
        spans = find_reference_spans(texts[row["doc_id"]])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert re.fullmatch(rf"{serialised_spans}(,?term:\d+:\d+)*", row["spans"])


def test_entities_match_reference_patterns_on_random_texts(spark, no_terms):
    rng = random.Random(0)
    numbers = ["255", "256", "0007", "1.2.", "4111 1111-1111 1111", "+4930"]
    fragments = [*"@@..._+- (a01", "b@c.d", *numbers, "é\N{GRINNING FACE}"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)),
    ]
    rows = rows_of(sanitise(make_corpus(spark, texts), no_terms))
    assert len(rows) == len(texts) and {
        kind for row in rows for kind, _, _ in get_spans(row)
    } == set(REFERENCE_PATTERNS)
    for row in rows:
        text, spans = row["text"] or "", find_reference_spans(row["text"])
        assert get_spans(row) == spans
        non_pii_text = "".join(
            c
            for offset, c in enumerate(text)
            if not any(start <= offset < end for _, start, end in spans)
        )
        assert re.sub(r"\[[A-Z]+\]", "", row["sanitised_text"]) == non_pii_text


def test_handles_very_long_tokens_and_many_entities(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "é x@y.z " * 20_000,
        "x@" + "y." * 100_000 + "z",
    ]
    documents = make_corpus(spark, texts)
    sanitised = collect_values(
        sanitise(documents, find_disclosing_terms(documents)),
        "doc_id",
        "sanitised_text",
    )
    assert sanitised == list(
        enumerate([*texts[:2], "[REMOVED] [EMAIL] " * 20_000, "[EMAIL]"])
    )


@pytest.mark.parametrize("broadcast_limit", [0, relational.BROADCAST_LIMIT_BYTES])
def test_disclosing_terms_are_generalised_or_removed_in_all_documents(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    texts = [
        "\N{GRINNING FACE} QUILLON left for Zyx",
        *(f"Quillon wrote {prose(n, 3)} from quillon@mail.example" for n in range(9)),
        *(
            f"Call +1 {'-. '[n % 3]}555 0100 199 in {prose(n, 3)} Zyx"
            for n in range(10, 16)
        ),
        *["Copies of solitary@mail.example are no evidence against Brambleworth"] * 30,
        *(
            f"Call the quiet one who wrote in from {prose(n, 3)}"
            for n in range(100, 254)
        ),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, texts),
        "term",
        "terms",
        "_match",
        "spans",
        "entities",
        "hit",
        "document",
    )
    terms = find_disclosing_terms(documents)
    assert collect_values(terms, "term", "replacement", "disclosure") == [
        (
            "quillon",
            "qui*",
            pytest.approx(math.log(9 / 10 * 200 / 9) / math.log(200 / 9)),
        ),
        (
            "zyx",
            "[REMOVED]",
            pytest.approx(math.log(6 / 7 * 200 / 6) / math.log(200 / 6)),
        ),
    ]
    rows = {row["doc_id"]: row for row in rows_of(sanitise(documents, terms))}
    assert rows[0]["sanitised_text"] == "\N{GRINNING FACE} qui* left for [REMOVED]"
    assert get_spans(rows[0]) == [("term", 2, 9), ("term", 19, 22)]
    assert rows[1]["sanitised_text"] == f"qui* wrote {prose(0, 3)} from [EMAIL]"
    assert get_spans(rows[1]) == [*find_reference_spans(texts[1]), ("term", 0, 7)]
    for n in range(46, 200):
        assert (rows[n]["spans"], rows[n]["sanitised_text"], rows[n]["hit"]) == (
            [],
            texts[n],
            "hit",
        )


def test_term_entity_cooccurrence_is_counted_across_whole_document(spark):
    filler = "and so on " * 30
    texts = [
        *(
            f"{prose(n, 3)} Quillon {filler * (n > 2)} q7@mail.example"
            for n in range(10)
        ),
        *(
            f"Brambleworth\n{prose(n, 3)} {filler}\nb7@mail.example"
            for n in range(10, 13)
        ),
        *(f"{prose(n, 3)} {filler} Thistledown t7@mail.example" for n in range(20, 25)),
        *(
            f"{prose(n, 3)} {'Marrowby' * (n == 30)} marrowby@mail.example"
            for n in range(30, 36)
        ),
        *(f"{prose(n, 3)} {filler}" for n in range(100, 200)),
    ]
    assert collect_values(
        find_disclosing_terms(make_corpus(spark, texts)), "term", "disclosure"
    ) == [
        (name, 1.0) for name in ("brambleworth", "marrowby", "quillon", "thistledown")
    ]


def test_disclosure_matches_reference_formula_for_all_term_entity_pairs(spark):
    rng = random.Random(2)
    people = range(150)
    texts = []
    for doc_id in range(900):
        mentioned_people = rng.sample(people, rng.choice([0, 1, 1, 2]))
        words = [
            f"text{doc_id}",
            *(f"word{rng.randrange(60)}" for _ in range(5)),
            f"name{rng.randrange(900)}",
        ]
        words += [f"name{person}" for person in mentioned_people if rng.random() < 0.8]
        texts.append(
            " ".join(
                [*words, *(f"box{person}@mail.example" for person in mentioned_people)]
            )
        )
    # Add a contact directory whose terms co-occur with more entities than fit in one tile.
    texts.append(
        " ".join(f"name{person} box{person}@mail.example" for person in people)
    )

    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(doc_id)
    entity_postings = [
        inverted_index.pop(word) for word in list(inverted_index) if "@" in word
    ]
    expected = {}
    for term, term_docs in inverted_index.items():
        for entity_docs in (
            entity_docs
            for entity_docs in entity_postings
            if len(term_docs & entity_docs) >= 3
        ):
            information_content = math.log(len(texts) / len(entity_docs))
            if (
                disclosure := 1
                + math.log(len(term_docs & entity_docs) / len(term_docs))
                / information_content
            ) >= 0.9:
                expected[term] = max(disclosure, expected.get(term, 0))
    assert 50 < len(expected) < len(people)
    assert dict(
        collect_values(
            find_disclosing_terms(make_corpus(spark, texts)), "term", "disclosure"
        )
    ) == pytest.approx(expected)


def test_term_exactly_at_threshold_is_not_pruned_as_too_frequent(spark):
    # With the entity in 3 distinct texts among 3,072 rows, a disclosure of 0.9 requires
    # exactly half of a term's texts to mention it.
    texts_with_entity = [
        f"Quillon Marrowby note{n % 3} q7@mail.example" for n in range(30)
    ]
    texts_without_entity = [*["Quillon Marrowby"] * 3, "Marrowby"]
    documents = make_corpus(
        spark, [*texts_with_entity, *texts_without_entity, *[None] * (3072 - 34)]
    )
    assert collect_values(find_disclosing_terms(documents), "term", "disclosure") == [
        ("quillon", 0.9)
    ]


def test_duplicate_texts_do_not_inflate_disclosure(spark):
    duplicate_texts = [
        f"The {animal} found a lantern at spam@mail.example"
        for animal in ("fox", "owl", "elk")
    ] * 100
    clean_texts = [
        f"The {prose(n, 2)} found a {'lantern' if n < 9 else 'seat'} at home"
        for n in range(900)
    ]
    assert find_disclosing_terms(
        make_corpus(spark, duplicate_texts + clean_texts)
    ).isEmpty()


def test_redacts_custom_entity_kinds_in_duplicate_rows_with_null_ids(spark, no_terms):
    kinds = (*STANDARD_KINDS, EntityKind("badge", r"B-\d+", check="length(value) = 6"))
    documents = make_corpus(
        spark, [{"doc_id": None, "text": "B-1234 and B-1 at 192.0.2.1"}] * 2
    )
    assert (
        collect_values(sanitise(documents, no_terms, kinds), "sanitised_text")
        == ["[BADGE] and B-1 at [IP]"] * 2
    )


def test_no_disclosing_terms_for_entity_in_every_row_or_empty_input(spark):
    assert find_disclosing_terms(
        make_corpus(spark, [f"ask {n} info@mail.example" for n in "abcd"])
    ).isEmpty()
    assert sanitise(
        make_corpus(spark, []), find_disclosing_terms(make_corpus(spark, []))
    ).isEmpty()
