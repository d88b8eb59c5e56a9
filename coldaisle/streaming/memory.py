"""Stateful stream deduplication that handles arbitrarily late duplicates without reading earlier batches' output.

Seen keys are kept in Spark's state store with no watermark, so they never expire. ``dropDuplicates`` would keep an
arbitrary row among duplicates in the same batch, and shuffle all rows for a key to one task. Instead, only the keys go
through a streaming aggregation, which benefits from map-side partial aggregation and identifies the new keys. The full
rows bypass it, and each batch selects the first row for each new key. The first batch, which is by far the largest in
a backfill, skips the join against the new keys.

Both public functions return a stream and a consumer to pass to ``consume``. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from coldaisle.operators.dedupe import first_per_key
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.session import materialize
from coldaisle.streaming.runner import Consumer, Flow


def deduplicate_stream(
    stream: DataFrame,
    consumer: Consumer,
    keys: Sequence[str] = ("message_id",),
    order: str = "msg_offset",
) -> Flow:
    """Pass the consumer one row per key: the first by ``order`` in the first batch that contains the key."""

    def deduplicate_batch(df: DataFrame, new_keys: DataFrame | None) -> DataFrame:
        deduplicated_df = first_per_key(df, keys, order)
        return (
            deduplicated_df
            if new_keys is None
            else deduplicated_df.join(new_keys, list(keys), "left_semi")
        )

    return _build_stateful_flow(
        stream, stream.select(*keys), deduplicate_batch, consumer
    )


def flag_new_keys(stream: DataFrame, key_stream: DataFrame, consumer: Consumer) -> Flow:
    """Pass the consumer all rows, with ``is_new`` true if the row's key first appears in ``key_stream`` in this batch.

    ``key_stream`` is a projection of ``stream`` and may filter out rows. ``is_new`` is undefined for those rows.
    """

    def add_is_new_flag(df: DataFrame, new_keys: DataFrame | None) -> DataFrame:
        if new_keys is None:
            return extend(df, is_new="true")
        return extend(
            df.join(extend(new_keys, is_new="true"), key_stream.columns, "left"),
            is_new="is_new IS TRUE",
        )

    return _build_stateful_flow(stream, key_stream, add_is_new_flag, consumer)


def _build_stateful_flow(
    stream: DataFrame,
    key_stream: DataFrame,
    combine: Callable[[DataFrame, DataFrame | None], DataFrame],
    consumer: Consumer,
) -> Flow:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first, because every action on the original batch would update the state again.
        rows_and_keys = materialize(batch_df)
        new_keys = (
            rows_and_keys.where("_new_key IS NOT NULL").select("_new_key.*")
            if batch_id > 0
            else None
        )
        consumer(
            combine(rows_and_keys.where("_new_key IS NULL").drop("_new_key"), new_keys),
            batch_id,
        )

    # The batch timestamp is only used as a batch identifier. It is checkpointed, so it is stable across retries.
    agg_exprs = ("min(_batch) AS _first", "max(_batch) AS _last")
    seen_keys = aggregate(
        extend(key_stream, _batch="current_timestamp()"), key_stream.columns, *agg_exprs
    )
    new_key_stream = seen_keys.where("_first = _last").select(*key_stream.columns)
    return (
        union_by_name(stream, new_key_stream.selectExpr("struct(*) AS _new_key")),
        process_batch,
    )
