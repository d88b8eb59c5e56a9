"""Sequential pattern mining by prefix growth (PrefixSpan: Pei et al., 2001), implemented as iterative joins.

MLlib's version takes each sequence as one row and requires a maximum pattern length. Here a sequence can span any
number of rows. For each prefix and sequence, only the end timestamp of the earliest match is stored, so even a very
long sequence costs one row per frequent pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.operators.sequences import with_running_max
from coldaisle.session import materialize


class FrequentPatterns(NamedTuple):
    """Support ``counts`` of the frequent patterns, and their earliest ``matches`` per sequence, ending at ``ends_at``."""

    counts: DataFrame
    matches: DataFrame


def frequent_sequences(
    events: DataFrame, keys: Sequence[str], time_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Return every ``pattern``, of any length, whose support count ``sequences`` is at least ``min_count``.

    A sequence consists of the events with the same non-null ``keys``. It contains a pattern if the items occur at
    strictly increasing timestamps, with gaps allowed. ``prefix_sequences`` is the support of the pattern without its
    last item, or null for a single item.
    """
    return mine_sequences(events, keys, time_col, item_col, min_count).counts


def mine_sequences(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    item_col: str,
    min_count: int,
    learned_from: str = "true",
) -> FrequentPatterns:
    """Mine ``frequent_sequences`` from sequences whose keys satisfy ``learned_from``, and match them in all sequences."""
    keys = list(keys)
    events = materialize(
        events.selectExpr(
            *keys, f"{item_col} AS _item", f"unix_micros({time_col}) AS _at"
        )
        .dropna()
        .distinct()
    )
    item_time_ranges = aggregate(
        events, [*keys, "_item"], "min(_at) AS _at", "max(_at) AS _last_at"
    )
    singletons = extend(
        item_time_ranges, pattern="array(_item)", sequences="CAST(NULL AS bigint)"
    )
    pattern_counts = [
        _filter_frequent_patterns(singletons.where(learned_from), min_count)
    ]
    matches = [materialize(_join_pattern_counts(singletons, pattern_counts[-1]))]
    frequent_items = matches[0].select(*keys, "_item", "_last_at")
    while True:
        candidates = (
            matches[-1]
            .select(*keys, "pattern", "sequences", "_at")
            .join(frequent_items, keys)
            .where("_last_at > _at")
        )
        candidates = extend(candidates, pattern="array_append(pattern, _item)")
        pattern_counts.append(
            _filter_frequent_patterns(candidates.where(learned_from), min_count)
        )
        if pattern_counts[-1].isEmpty():
            all_matches = union_by_name(*matches).selectExpr(
                *keys, "pattern", "timestamp_micros(_at) AS ends_at"
            )
            return FrequentPatterns(union_by_name(*pattern_counts), all_matches)
        matches.append(
            materialize(
                _advance_to_next_event(
                    _join_pattern_counts(candidates, pattern_counts[-1]), events, keys
                )
            )
        )


def _filter_frequent_patterns(matches: DataFrame, min_count: int) -> DataFrame:
    counts = aggregate(
        matches,
        ["pattern"],
        "count(*) AS sequences",
        "max(sequences) AS prefix_sequences",
    )
    return materialize(counts.where(f"sequences >= {min_count}"))


def _join_pattern_counts(matches: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    return matches.drop("sequences").join(
        pattern_counts.select("pattern", "sequences"), "pattern"
    )


def _advance_to_next_event(
    matches: DataFrame, events: DataFrame, keys: list[str]
) -> DataFrame:
    """Advance each match to its item's next event: a forward as-of join, done as a running max in reverse time order."""
    reversed_timeline = union_by_name(
        extend(matches, _step="-2 * _at"),
        extend(events, _step="-2 * _at + 1", _nearness="-_at"),
    )
    with_next_event = with_running_max(
        reversed_timeline, [*keys, "_item"], "_step", "_nearness", "_nearest"
    )
    return with_next_event.where("pattern IS NOT NULL").selectExpr(
        *keys, "pattern", "sequences", "-_nearest AS _at"
    )
