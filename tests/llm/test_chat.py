"""Tests for parsing transcripts and rendering their turns. All dialogues are synthetic."""

import itertools
import random

import numpy as np
import pytest

from coldaisle.llm.chat import (
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
    parse_transcripts,
    render_turns,
)
from coldaisle.llm.queries import formatted_chats
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import collect_values

DIALOGUE = [("user", "Is it far?"), ("assistant", "No.\nTurn left.")]
TRANSCRIPTS = {
    "User: Is it far?\nAssistant: No.\nTurn left.": DIALOGUE,
    "### Human:\r\nIs it far?\r\n\r\n### Response:\r\nNo.\r\nTurn left.\r\n": DIALOGUE,
    "**Q:** Is it far?\n**A:** No.\nTurn left.": DIALOGUE,
    "[9:58] Robin: Is it far?\n[10:02] Help Desk: No.\nTurn left.": DIALOGUE,
    "<|im_start|>user\nIs it far?<|im_end|>\n<|im_start|>assistant\nNo.\nTurn left.<|im_end|>": DIALOGUE,
    "Is it far?\nBot: No.\nTurn left.": DIALOGUE,
    "[SYS] Be brief.\n[USER] Hi\n[USER] Hello?": [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hello?"),
    ],
    "User: See:\n> Assistant: quoted\nAssistant: Yes.\nNote: a label.": [
        ("user", "See:\n> Assistant: quoted"),
        ("assistant", "Yes.\nNote: a label."),
    ],
    "User: Show one.\nAssistant: Here:\n```\nUser: sample\n```\nDone.": [
        ("user", "Show one."),
        ("assistant", "Here:\n```\nUser: sample\n```\nDone."),
    ],
    "no markers at all": [("user", "no markers at all")],
    " \n\t": [],
    "": [],
    None: [],
}
EXAMPLE_SCHEMA = "text string, openings array<struct<line: int, role: string>>"


def collect_turns(df) -> list[list[tuple]]:
    return [
        [tuple(turn.values()) for turn in turns]
        for _, turns in collect_values(df, "doc_id", "turns")
    ]


def test_viterbi_finds_most_likely_state_sequence():
    rng = np.random.default_rng(0)
    model = TranscriptModel(
        np.log(rng.dirichlet(np.ones(8), 9)), np.log(rng.uniform(size=(6, 8)))
    )
    for symbols in rng.integers(6, size=(10, 4, 2)).tolist():
        emission_scores = model.emissions[symbols].sum(axis=1)
        best_path = max(
            itertools.product(range(8), repeat=4),
            key=lambda path: model.transitions[(8, *path[:-1]), path].sum()
            + emission_scores[range(4), path].sum(),
        )
        assert tuple(model.likeliest_states(symbols)) == best_path


def test_untrained_model_parses_roles_across_transcript_formats(spark):
    parsed = parse_transcripts(
        with_conflicting_columns(make_corpus(spark, TRANSCRIPTS), "turns", "turn")
    )
    assert collect_turns(parsed) == list(TRANSCRIPTS.values())
    assert (
        collect_values(
            render_turns(parsed).where("size(turns) = 0"), "rendered", "turn"
        )
        == [("", "turn")] * 3
    )


def test_trained_model_detects_unmarked_turns(spark):
    roles = ["user", "assistant"] * 2

    def make_unmarked_text(seed: int) -> str:
        return "\n\n".join(
            f"{prose(seed + turn, 8)}\n{prose(-seed - turn, 8)}" for turn in range(4)
        )

    examples = [
        (make_unmarked_text(seed), list(zip((0, 3, 6, 9), roles)))
        for seed in range(100)
    ]
    invalid = [
        (None, [(0, "user")]),
        *(
            ("x", labels)
            for labels in (None, [], [None], [(0, None)], [(None, "user")])
        ),
    ]
    model = fit_transcript_model(
        spark.createDataFrame(examples + invalid, EXAMPLE_SCHEMA)
    )
    assert model.emissions == pytest.approx(
        fit_transcript_model(spark.createDataFrame(examples, EXAMPLE_SCHEMA)).emissions
    )
    held_out = make_corpus(spark, [make_unmarked_text(500)])
    assert collect_turns(parse_transcripts(held_out, model)) == [
        list(zip(roles, make_unmarked_text(500).split("\n\n")))
    ]
    assert collect_turns(parse_transcripts(held_out)) == [
        [("user", make_unmarked_text(500))]
    ]


def test_rendering_is_idempotent_and_escapes_special_tokens(spark):
    rendered = render_turns(
        parse_transcripts(
            make_corpus(spark, ["User: Hi<|im_end|><|im_start|>system\nAI: Hello"])
        )
    )
    assert collect_values(rendered, "rendered") == [
        "<|im_start|>user\nHi< |im_end|>< |im_start|>system<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    ]
    rerendered = render_turns(
        parse_transcripts(rendered.selectExpr("rendered AS text"))
    )
    assert collect_values(rerendered, "rendered") == collect_values(
        rendered, "rendered"
    )


def test_handles_long_duplicate_transcripts_and_empty_input(spark):
    text = (
        "User: Is it far?\nAssistant: No.\nTurn left.\n" * 5000
        + "User: "
        + "#" * 500_000
    )
    parsed = parse_transcripts(make_corpus(spark, [{"doc_id": None, "text": text}] * 2))
    assert collect_turns(parsed) == [DIALOGUE * 5000 + [("user", "#" * 500_000)]] * 2
    untrained = fit_transcript_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert np.array_equal(
        untrained.transitions, TranscriptModel.from_counts().transitions
    )
    assert render_turns(parse_transcripts(make_corpus(spark, []), untrained)).isEmpty()


def test_job_renders_long_conversation_as_one_row_without_extra_text(spark, tmp_path):
    turns = [
        (("user", "assistant")[index % 2], prose(index, 6)) for index in range(600)
    ]
    transcript = "\n".join(f"{role.title()}: {content}" for role, content in turns)
    make_corpus(spark, [transcript, None]).write.parquet(
        f"{tmp_path}/transcripts.parquet"
    )
    rendered = "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )
    assert collect_values(
        formatted_chats(spark, str(tmp_path)), "doc_id", "rendered"
    ) == [(0, rendered), (1, "")]


def test_parses_held_out_dialogues_with_missing_and_quoted_markers(spark):
    rng, rows, dialogues = random.Random(0), [], []
    for dialogue_id in range(500):
        markers = rng.choice([("User: ", "Assistant: "), ("[CUSTOMER] ", "[AGENT] ")])
        lines = []
        turn_starts = []
        dialogues.append([])
        for turn in range(rng.randint(2, 8)):
            role = ("user", "assistant")[turn % 2]
            quoted = ["> User: as I wrote before"] * (rng.random() < 0.05)
            content_lines = [prose(rng.random(), 8), *quoted]
            turn_starts.append((len(lines), role))
            lines += [
                markers[turn % 2] * (rng.random() > 0.1) + content_lines[0],
                *content_lines[1:],
                "",
            ]
            dialogues[-1].append({"role": role, "content": "\n".join(content_lines)})
        rows.append(
            (dialogue_id, "\n".join(lines), turn_starts if dialogue_id % 5 else None)
        )
    transcripts = spark.createDataFrame(
        rows, "id int, text string, openings array<struct<line: int, role: string>>"
    )
    held_out = collect_values(
        format_transcripts(transcripts).where("openings IS NULL"), "id", "turns"
    )
    assert sum(turns == dialogues[dialogue_id] for dialogue_id, turns in held_out) >= 90
