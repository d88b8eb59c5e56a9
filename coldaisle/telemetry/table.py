"""A server sample table shared by multiple consumers with independent input offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldaisle.operators.dedupe import first_per_key, filter_to_batch_keys
from coldaisle.operators.relational import aggregate, extend, union_by_name
from coldaisle.plans.samples import SAMPLE_KEY
from coldaisle.sinks.tables import Store
from coldaisle.sources.schemas import SERVER_MEASURES

_MESSAGE_KEY = ["observed_at", "precedence", "message_key"]
_KEY_WITHIN_INPUT = ["message_key", "observed_at"]


class TelemetryTable:
    """Server samples deduplicated by message, then by server and timestamp, keeping the lowest ``msg_offset``.

    The lowest offset wins even if it arrives in a later batch. The table is append-only and partitioned by date:
    superseded rows are recorded in a small tombstone log, and the remaining rows are deduplicated on read.
    """

    def __init__(self, store: Store):
        self.samples = store.daily_log("telemetry", sort_by=["server_key"])
        self.withdrawn = store.log("withdrawn_samples")

    def add(self, by_precedence: list[DataFrame], batch_id: int) -> None:
        """Append valid samples, with the message ID in ``message_key``. Earlier DataFrames take precedence."""
        batch_df = union_by_precedence(by_precedence)
        # Deduplicate each input separately, which avoids a shuffle if it is already partitioned by message key.
        deduped_df = union_by_precedence(
            [first_per_key(df, _KEY_WITHIN_INPUT, "msg_offset") for df in by_precedence]
        )
        stored_df = self.samples.rivals(batch_df, batch_id)
        conflicts_df = (
            batch_df.limit(0)
            if stored_df is None
            else filter_to_batch_keys(batch_df, stored_df, _MESSAGE_KEY)
        )
        joined_df = deduped_df.join(
            aggregate(conflicts_df, _MESSAGE_KEY, "min(msg_offset) AS replaces"),
            _MESSAGE_KEY,
            "left",
        )
        self.samples.append(
            joined_df.where("replaces IS NULL OR msg_offset < replaces"), batch_id
        )
        # Parquet statistics allow file skipping for a predicate on a field, but not on a whole struct.
        replacements_df = self.samples.added_by(batch_id).where(
            "replaces.precedence IS NOT NULL"
        )
        self.withdrawn.append(
            replacements_df.selectExpr("replaces AS msg_offset"), batch_id
        )

    def read(self) -> DataFrame:
        """Return one flattened sample per server and timestamp."""
        return first_per_key(self.contenders(), SAMPLE_KEY, "msg_offset")

    def contenders(self) -> DataFrame:
        """Return the lowest-offset row for each message. Several rows may share a server and timestamp."""
        return (
            self.samples.read()
            .drop("replaces")
            .join(self.withdrawn.read(), "msg_offset", "left_anti")
        )


def union_by_precedence(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union inputs with independent offsets, building a ``msg_offset`` that sorts by input position, then offset."""
    offset_cols = [f"offset_{index}" for index in range(len(inputs))]
    tagged_dfs = (
        extend(
            df.withColumnRenamed("msg_offset", offset_cols[index]),
            precedence=str(index),
        )
        for index, df in enumerate(inputs)
    )
    return extend(
        union_by_name(*tagged_dfs),
        msg_offset=f"struct(precedence, {', '.join(offset_cols)})",
    ).drop(*offset_cols)


def to_metric_messages(flat_samples: DataFrame) -> DataFrame:
    """Convert stored samples to the ``server_metrics`` schema that every telemetry report reads."""
    return extend(flat_samples, metrics=f"struct({', '.join(SERVER_MEASURES)})").drop(
        *SERVER_MEASURES
    )
