"""Streaming consumer that merges row messages into the inventory tables."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from coldaisle.functions.text import is_in
from coldaisle.inventory import rules
from coldaisle.inventory.entities import ENTITIES, Entity
from coldaisle.inventory.layout import flatten_entity, build_nested_estate
from coldaisle.operators.dedupe import first_per_key, filter_to_batch_keys
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
    sum_exprs,
)
from coldaisle.session import materialize, run_concurrently
from coldaisle.sinks.tables import Store
from coldaisle.sources.estate import Estate
from coldaisle.streaming.memory import flag_new_keys
from coldaisle.streaming.payloads import IS_VALID, Quarantine
from coldaisle.streaming.runner import CATCH_UP, Pace, consume

REJECTION_CODE = "DATABASE_REJECTED"

_UNSUPPORTED = "unsupported"
_MESSAGE_COLUMNS = (
    "message_id",
    "file_run_id",
    "file_name",
    "entity_type",
    "row_number",
    "received_at",
    "data",
)
_OUTCOME_COLUMNS = (
    *_MESSAGE_COLUMNS,
    "error",
    "was_rejected",
    "first_position",
    "last_position",
)


class InventoryMerge:
    """Apply row messages in ``position`` order to tables initialized from the estate's inventory.

    Redeliveries of an applied message are skipped. Unless ``retry_rejected`` is false, a rejected message is retried
    whenever it is redelivered at a later position, because its parent may have arrived since. Messages for entities
    not in ``entities`` are rejected.
    """

    def __init__(
        self,
        store: Store,
        estate: Estate,
        entities: Iterable[Entity] = ENTITIES.values(),
        retry_rejected: bool = True,
    ):
        self.store = store
        self.estate = estate
        self.entities = list(entities)
        self.retry_rejected = retry_rejected
        self.tables = {
            entity.name: store.keyed(
                entity.name, entity.key, flatten_entity(estate, entity)
            )
            for entity in self.entities
        }
        self.claims = {
            entity.name: store.log(f"{entity.name}_claims")
            for entity in self.entities
            if entity.unique
        }
        self.inbox = store.log("inbox", partition_by=["route"])
        self.applied_messages = store.log("applied_messages")
        self.rejected_rows = store.keyed("rejected_rows", ["message_id"])
        self.unreadable = Quarantine(store, "sent", name="unreadable_messages")
        self.run_progress = store.keyed("run_progress", ["file_run_id"])

    def run(self, name: str, messages: DataFrame, pace: Pace = CATCH_UP) -> None:
        """Consume a stream of row messages, tracking previously seen ids in the state store.

        Broker messages that could not be parsed have a ``reject_reason`` and are quarantined with their raw payload.
        """
        is_parseable = IS_VALID if "reject_reason" in messages.columns else "true"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if "reject_reason" in batch.columns:
                self.unreadable(
                    batch.withColumnRenamed("position", "msg_offset"), batch_id
                )
            self(batch.where(is_parseable), batch_id)

        message_ids = messages.where(is_parseable).select("message_id")
        consume(
            name, *flag_new_keys(messages, message_ids, process_batch), self.store, pace
        )

    def __call__(
        self, messages: DataFrame, batch_id: int, may_repeat: bool = True
    ) -> None:
        """Merge one batch, in which ``is_new`` flags the messages whose id did not appear in an earlier batch.

        If message ids are known to be unique per entity within the batch, set ``may_repeat`` to false to avoid a shuffle.
        """
        _MergeBatch(self, messages, batch_id, may_repeat).run()

    def table(self, entity: Entity) -> DataFrame:
        return self.tables[entity.name].read()

    def merged_estate(self) -> Estate:
        """Return the estate with all changes merged so far, for use in reports."""
        tables = {
            name: (
                self.table(entity)
                if name in self.tables
                else flatten_entity(self.estate, entity)
            )
            for name, entity in ENTITIES.items()
        }
        return build_nested_estate(self.estate, tables)


class _MergeBatch:
    """A single merge batch. Each entity is validated as soon as its parents are, or skipped if it has no rows."""

    def __init__(
        self,
        merge: InventoryMerge,
        messages: DataFrame,
        batch_id: int,
        may_repeat: bool,
    ):
        self.merge = merge
        self.batch_id = batch_id
        self.may_repeat = may_repeat
        self.spark = messages.sparkSession
        route = (
            f"IF({is_in('entity_type', merge.tables)}, entity_type, '{_UNSUPPORTED}')"
        )
        pending = self._untried(
            messages.selectExpr(*_MESSAGE_COLUMNS, "position", "is_new")
        )
        # The inbox is partitioned by entity so that each entity reads only its own messages.
        merge.inbox.append(
            extend(pending, was_rejected="NOT is_new", route=route).drop("is_new"),
            batch_id,
        )
        self.messages = merge.inbox.added_by(batch_id)
        self.routes = merge.inbox.partitions_of(batch_id) or {_UNSUPPORTED}
        self.settled: dict[str, Future[DataFrame]] = {}

    def run(self) -> None:
        entities = self.merge.entities
        with ThreadPoolExecutor(
            max_workers=len(self.routes) + len(entities) + 1
        ) as pool:

            def submit(task, *args) -> Future:
                return pool.submit(inheritable_thread_target(self.spark)(task), *args)

            for route in (*ENTITIES, _UNSUPPORTED):
                if route in self.routes:
                    self.settled[route] = submit(self._settle, route)
            write_futures = [
                *(submit(self._write_entity, entity) for entity in entities),
                submit(self._write_outcomes),
            ]
        for future in write_futures:
            future.result()

    def _untried(self, messages: DataFrame) -> DataFrame:
        """Return the deliveries that need validation. A redelivery counts as applied unless it is in ``rejected_rows``."""
        new_messages = messages.where("is_new")
        redeliveries = messages.where("NOT is_new")
        if not self.merge.retry_rejected:
            return first_per_key(new_messages, ["message_id"], "position")
        rejected = self.merge.rejected_rows.before(self.batch_id)
        if rejected is None or redeliveries.isEmpty():
            return new_messages
        last_attempts = filter_to_batch_keys(
            redeliveries, rejected.select("message_id", "last_position"), ["message_id"]
        )
        retries = join_aggregate(
            redeliveries, last_attempts, "message_id", "inner"
        ).where("position > last_position")
        return union_by_name(new_messages, retries.drop("last_position"))

    def _stored(self, entity: Entity) -> DataFrame:
        table = self.merge.tables.get(entity.name)
        return (
            table.before(self.batch_id)
            if table
            else flatten_entity(self.merge.estate, entity)
        )

    def _applied(self, entity: Entity) -> DataFrame:
        return self.settled[entity.name].result().where("error IS NULL")

    def _sightings(self, entity: Entity) -> DataFrame:
        if entity.name not in self.routes:
            return union_by_name(
                self._stored(entity), self.messages.selectExpr("position").limit(0)
            )
        return union_by_name(
            self._stored(entity),
            self._applied(entity).selectExpr(*entity.key, "position"),
        )

    def _held(self, entity: Entity, batch_claims: DataFrame) -> DataFrame:
        """Return every key that currently holds or previously held one of the unique values in ``batch_claims``."""
        current = rules.claims(entity, self._stored(entity))
        historical = self.merge.claims[entity.name].before(self.batch_id)
        return filter_to_batch_keys(
            batch_claims,
            current if historical is None else union_by_name(current, historical),
            ["claim"],
        )

    def _settle(self, route: str) -> DataFrame:
        messages = self.messages.where(f"route = '{route}'")
        if route == _UNSUPPORTED:
            validated = extend(messages, error="'entity_type is unsupported'")
        else:
            validated = rules.judge(
                ENTITIES[route], messages, self._sightings, self._held
            )
        return materialize(rules.deduplicate_deliveries(validated, self.may_repeat))

    def _write_entity(self, entity: Entity) -> None:
        table = self.merge.tables[entity.name]
        if entity.name not in self.routes:
            table.start(self.batch_id)
            return
        assignments = rules.build_merge_assignments(entity, table.initial)
        applied = self._applied(entity)
        run_concurrently(
            self.spark,
            lambda: table.merge(
                rules.compute_net_changes(entity, applied), assignments, self.batch_id
            ),
            lambda: self._write_claims(entity, applied),
        )

    def _write_claims(self, entity: Entity, applied: DataFrame) -> None:
        """Log the unique values that this batch may overwrite, since the table keeps only the latest value per key."""
        if entity.unique:
            overwritten = self._stored(entity).join(
                applied.selectExpr(*entity.key).distinct(), list(entity.key)
            )
            claims = union_by_name(
                rules.claims(entity, overwritten), rules.claims(entity, applied)
            )
            self.merge.claims[entity.name].append(claims.distinct(), self.batch_id)

    def _write_outcomes(self) -> None:
        outcomes = union_by_name(
            *(
                future.result().selectExpr(*_OUTCOME_COLUMNS)
                for future in self.settled.values()
            )
        )
        applied = outcomes.where("error IS NULL")
        rejected = outcomes.where("error IS NOT NULL").selectExpr(
            *_MESSAGE_COLUMNS,
            f"'{REJECTION_CODE}' AS error_code",
            "error AS error_message",
            "last_position",
        )
        progress = outcomes.selectExpr(
            "file_run_id",
            "file_name",
            "entity_type",
            "first_position",
            "IF(error IS NULL, 1L, 0L) AS rows_processed",
            "IF(error IS NULL, 0L, 1L) - IF(was_rejected, 1L, 0L) AS rows_rejected",
        )
        run_concurrently(
            self.spark,
            lambda: self.merge.applied_messages.append(
                applied.selectExpr("message_id"), self.batch_id
            ),
            lambda: self.merge.rejected_rows.upsert(
                rejected, self.batch_id, removed=applied.where("was_rejected")
            ),
            lambda: self.merge.run_progress.fold(
                progress, _aggregate_by_file_run, self.batch_id
            ),
        )


def _aggregate_by_file_run(progress: DataFrame) -> DataFrame:
    return aggregate(
        progress,
        ["file_run_id"],
        *(
            f"min_by({name}, first_position) AS {name}"
            for name in ("file_name", "entity_type")
        ),
        "sum(rows_processed + rows_rejected) AS rows_published",
        *sum_exprs("rows_processed", "rows_rejected"),
        "IF(sum(rows_rejected) > 0, 'rejected', 'completed') AS status",
        "min(first_position) AS first_position",
    )
