"""Parse raw chat transcripts into canonical turns with a hidden Markov model.

Speaker markers vary in format, may be missing, and may be quoted without starting a turn, so lines cannot be
classified independently. Each non-blank line has a hidden state: it starts or continues a turn of some role. The
observations are a few features per line, including its speaker marker, and the Viterbi algorithm finds the most
likely state sequence for the whole transcript.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.functions.text import literal
from coldaisle.llm.frames import TEXT_BYTES, map_text_chunks, sum_arrays
from coldaisle.operators.relational import extend

# Common speaker labels for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "developer"),
    "user": ("user", "human", "customer", "client", "question", "q", "prompter"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "model",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

FEATURES = {
    "speaker": (
        "none",
        *ROLES,
        "first name",
        "second name",
        "other label",
        "off style",
    ),
    "gap": ("first line", "after blank", "adjacent"),
    "setting": ("prose", "code"),
    "length": (0, 1, 2, 3, 4),
    "ending": ("other", ".", "?", "!", ":"),
}

_ALIAS_TO_ROLE = {
    alias: role for role, aliases in ROLE_ALIASES.items() for alias in aliases
}
_SPEAKER_MARKER_PATTERN = re.compile(
    r"(?P<before>[\W\d]{0,24}(?:im_start\|>)?)(?P<name>[^\W\d_]{1,20}(?: [^\W_]{1,20})??)"
    r"(?P<after>[*_\])>|]*:[*_]*(?=\s|$)|[\]>|]+|\s*$) ?"
)
_SYMBOLS = [
    (feature, value) for feature, values in FEATURES.items() for value in values
]
_SYMBOL_INDEX = {symbol: index for index, symbol in enumerate(_SYMBOLS)}
# State 2r starts a turn of role r and state 2r + 1 continues it. An extra transition row holds the initial distribution.
_NUM_STATES = 2 * len(ROLES)


@dataclass
class _Line:
    number: int
    symbols: list[int]
    marker_end: int


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters: log probabilities of state transitions and of feature value emissions in each state."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> TranscriptModel:
        """Build a model from observed counts plus a dialogue prior, so that it also works without training data."""
        counts = counts + _build_prior_counts()
        bounds = np.cumsum([_NUM_STATES, *map(len, FEATURES.values())])[:-1]
        with np.errstate(divide="ignore"):
            log_probs = [
                np.log(part / part.sum(axis=1, keepdims=True))
                for part in np.hsplit(counts, bounds)
            ]
        return cls(log_probs[0], np.hstack(log_probs[1:])[:_NUM_STATES].T)

    def likeliest_states(self, symbols: list[list[int]]) -> list[int]:
        """Return the Viterbi path for the symbols of one or more lines. Ties resolve to the lower state index."""
        emission_scores = self.emissions[symbols].sum(axis=1)
        scores = self.transitions[_NUM_STATES] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for step in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[step], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[step],
            )
        states = [int(scores.argmax())]
        for step_backpointers in backpointers[:0:-1].tolist():
            states.append(step_backpointers[states[-1]])
        return states[::-1]


def fit_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit the model by counting transitions and emissions over examples with ``text`` and ``openings`` columns.

    Each opening holds the zero-based ``line`` on which a turn starts and its ``role``. Examples with no openings or
    with a null or unknown role are ignored, as are lines before the first opening. Empty input returns the prior model.
    """
    shape = (_NUM_STATES + 1, _NUM_STATES + len(_SYMBOLS))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for example in (row for batch in batches for row in batch.to_struct_array()):
            role_by_line = {
                opening["line"]: opening["role"]
                for opening in example["openings"].as_py() or ()
                if opening
            }
            if not set(role_by_line.values()) <= set(ROLES):
                continue
            prev_state = _NUM_STATES
            for line in _extract_line_features(_split_lines(example["text"].as_py())):
                state = (
                    2 * ROLES.index(role_by_line[line.number])
                    if line.number in role_by_line
                    else prev_state | 1
                )
                if state < _NUM_STATES:
                    counts.update(
                        [
                            (prev_state, state),
                            *((state, _NUM_STATES + symbol) for symbol in line.symbols),
                        ]
                    )
                    prev_state = state
        yield pa.record_batch(
            {"values": [[counts[cell] for cell in np.ndindex(shape)]]}
        )

    partial_counts = examples.selectExpr(
        f"{TEXT_BYTES} AS text", "openings"
    ).mapInArrow(count_partition, "values array<bigint>")
    totals = np.zeros(shape)
    for index, total in sum_arrays(partial_counts, []).collect():
        totals.flat[index] = total
    return TranscriptModel.from_counts(totals)


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Add or replace ``turns``, the ``role`` and ``content`` of each turn parsed from the full ``text``.

    Only the speaker marker and surrounding whitespace are stripped from the content. A null or blank transcript has
    no turns. Rows are parsed independently and all other columns are preserved.
    """
    model = model or TranscriptModel.from_counts()
    turns_type = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))

    def parse(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_parse_turns(_split_lines(text), model) for text in texts], turns_type
        )

    return transcripts.withColumn(
        "turns", map_text_chunks(parse, "array<struct<role: string, content: string>>")
    )


def render_turns(conversations: DataFrame) -> DataFrame:
    """Add or replace ``rendered``, the ``turns`` in ChatML format, or an empty string if there are none.

    Delimiters inside the content are escaped by inserting a space, so that content cannot inject a turn.
    """
    content_expr = rf"regexp_replace(coalesce(turn.content, ''), {literal(r'<(?=\|im_(?:start|end)\|>)')}, '< ')"
    turn_expr = rf"concat({literal(TURN_START)}, coalesce(turn.role, ''), '\n', {content_expr}, {literal(TURN_END)}, '\n')"
    return extend(
        conversations, rendered=f"concat_ws('', transform(turns, turn -> {turn_expr}))"
    )


def format_transcripts(transcripts: DataFrame) -> DataFrame:
    """Add ``turns`` and ``rendered`` to every transcript, fitting the model on any rows labeled with ``openings``."""
    has_examples = "openings" in transcripts.columns
    model = (
        fit_transcript_model(transcripts.where("openings IS NOT NULL"))
        if has_examples
        else None
    )
    return render_turns(parse_transcripts(transcripts, model))


def _parse_turns(lines: list[str], model: TranscriptModel) -> list[tuple[str, str]]:
    if not (observations := _extract_line_features(lines)):
        return []
    states = model.likeliest_states([line.symbols for line in observations])
    turn_starts = [
        (line, ROLES[state // 2])
        for line, state in zip(observations, states)
        if state % 2 == 0
    ]
    turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
    return [
        (
            role,
            "\n".join(
                [lines[line.number][line.marker_end :], *lines[line.number + 1 : end]]
            ).strip(),
        )
        for (line, role), end in zip(turn_starts, turn_ends)
    ]


def _split_lines(text: bytes) -> list[str]:
    transcript = text.decode(errors="replace")
    turn_end_pattern = (
        f"(?:{re.escape(TURN_END)})?"
        if transcript.lstrip().startswith(TURN_START)
        else ""
    )
    return re.split(rf"{turn_end_pattern}\r?\n", transcript + "\n")


def _extract_line_features(lines: list[str]) -> list[_Line]:
    """Return the observed features of each non-blank line."""
    fence_lines = [
        line_no for line_no, line in enumerate(lines) if line.count("```") % 2
    ]
    code_lines = {
        line_no
        for start, end in zip(fence_lines[::2], fence_lines[1::2])
        for line_no in range(start + 1, end + 1)
    }
    markers = {
        line_no: match
        for line_no, line in enumerate(lines)
        if (match := _match_speaker_marker(line)) and line_no not in code_lines
    }
    speakers = _classify_speakers(markers)
    observations = []
    for line_no, line in enumerate(map(str.strip, lines)):
        if not line:
            continue
        feature_values = (
            speakers.get(line_no, "none"),
            (
                (
                    "adjacent"
                    if observations[-1].number == line_no - 1
                    else "after blank"
                )
                if observations
                else "first line"
            ),
            "code" if line_no in code_lines else "prose",
            min(4, len(line).bit_length() // 2),
            line[-1] if line[-1] in ".?!:" else "other",
        )
        marker_end = (
            0 if feature_values[0] in ("none", "off style") else markers[line_no].end()
        )
        observations.append(
            _Line(
                line_no,
                [_SYMBOL_INDEX[symbol] for symbol in zip(FEATURES, feature_values)],
                marker_end,
            )
        )
    return observations


def _match_speaker_marker(line: str) -> re.Match | None:
    """Match a candidate speaker marker at the start of a line. Only role aliases may omit the trailing delimiter."""
    match = _SPEAKER_MARKER_PATTERN.match(line)
    return (
        match
        if match and (match["after"].strip() or match["name"].lower() in _ALIAS_TO_ROLE)
        else None
    )


def _classify_speakers(markers: dict[int, re.Match]) -> dict[int, str]:
    """Map each marker to a ``speaker`` feature value.

    The first speaker sets the expected marker style. Unless both user and assistant appear under role aliases, the
    two most frequent other names in that style are treated as the participants.
    """
    if not markers:
        return {}
    names = {line_no: marker["name"].lower() for line_no, marker in markers.items()}
    styles = {
        line_no: (re.sub(r"\d", "", m["before"]), m["after"].strip())
        for line_no, m in markers.items()
    }
    expected_style = styles[
        next(
            (
                line_no
                for line_no, name in names.items()
                if name in _ALIAS_TO_ROLE or not line_no
            ),
            min(names),
        )
    ]
    names_in_style = [
        name for line_no, name in names.items() if styles[line_no] == expected_style
    ]
    name_counts = Counter(name for name in names_in_style if name not in _ALIAS_TO_ROLE)
    top_names = dict(name_counts.most_common(2))
    has_role_labels = {"user", "assistant"} <= set(
        map(_ALIAS_TO_ROLE.get, names_in_style)
    )
    participants = (
        {}
        if has_role_labels
        else dict(
            zip(filter(top_names.get, name_counts), ("first name", "second name"))
        )
    )
    return {
        line_no: (
            (_ALIAS_TO_ROLE.get(name) or participants.get(name, "other label"))
            if styles[line_no] == expected_style
            else "off style"
        )
        for line_no, name in names.items()
    }


def _build_prior_counts() -> np.ndarray:
    """Build prior pseudo-counts: role aliases start turns, user and assistant alternate, unmarked lines continue."""
    counts = np.hstack(
        [
            np.zeros((_NUM_STATES + 1, _NUM_STATES)),
            np.full((_NUM_STATES + 1, len(_SYMBOLS)), 0.01),
        ]
    )
    opening_states = {role: 2 * index for index, role in enumerate(ROLES)}

    def add_emission_counts(
        state: int, feature: str, pseudo_counts: dict[str, float]
    ) -> None:
        for value, count in pseudo_counts.items():
            counts[state, _NUM_STATES + _SYMBOL_INDEX[feature, value]] += count

    counts[:, :_NUM_STATES:2] = 0.2
    counts[_NUM_STATES, [opening_states["system"], opening_states["user"]]] += 2, 8
    for role, next_role in {
        "system": "user",
        "user": "assistant",
        "assistant": "user",
        "tool": "assistant",
    }.items():
        state = opening_states[role]
        counts[state : state + 2, [state + 1, opening_states[next_role]]] += 10, 4
        add_emission_counts(
            state,
            "speaker",
            {role: 10, "none": 0.5, "other label": 0.1, "off style": 0.1},
        )
        add_emission_counts(
            state + 1, "speaker", {"none": 20, "other label": 0.5, "off style": 0.5}
        )
        add_emission_counts(
            state, "gap", {"first line": 3, "after blank": 4, "adjacent": 3}
        )
        add_emission_counts(state + 1, "gap", {"after blank": 2, "adjacent": 8})
        add_emission_counts(state, "setting", {"prose": 10})
        add_emission_counts(state + 1, "setting", {"prose": 9, "code": 1})
        for feature in ("length", "ending"):
            add_emission_counts(state, feature, dict.fromkeys(FEATURES[feature], 2))
            add_emission_counts(state + 1, feature, dict.fromkeys(FEATURES[feature], 2))
    add_emission_counts(opening_states["user"], "speaker", {"first name": 3})
    add_emission_counts(
        opening_states["assistant"], "speaker", {"first name": 0.2, "second name": 3}
    )
    return counts
