"""Run a ``foreachBatch`` consumer over a stream, storing the checkpoint alongside its output tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldaisle.folders import Folder
from coldaisle.functions.text import literal
from coldaisle.session import SKEW_SETTINGS, WRITE_SETTINGS
from coldaisle.sinks.tables import Store

Consumer = Callable[[DataFrame, int], None]
Flow = tuple[DataFrame, Consumer]

STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State store defaults for streaming queries, applied only if not already set on the session.
STATE_SETTINGS = {
    # RocksDB keeps state on executor disks, whereas Spark's default provider keeps all of it on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
    # RocksDB would otherwise preallocate megabytes of disk for every partition, even empty ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_CHECKPOINT_DIR = "_checkpoint"
_BEFORE_FIRST_BATCH = -1
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream. By default it processes all available data and stops.

    With an ``interval`` such as ``"30 seconds"``, it runs on a processing-time trigger until it is stopped.
    """

    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP = Pace()


def consume(
    name: str,
    stream: DataFrame,
    consumer: Consumer,
    store: Store,
    pace: Pace = CATCH_UP,
    output_mode: str = "update",
    poll: Callable[[], None] | None = None,
    follower: Callable[[], Flow] | None = None,
) -> None:
    """Pass each micro-batch of a stream to a consumer, resuming from the store's checkpoint.

    A store is tied to one stream ``name``: another stream would treat its batch IDs as already written and skip them.
    For a long-running stream, ``poll`` is called once per interval to fetch new input.
    ``follower`` builds a downstream flow that reads the consumer's output. It runs concurrently with a long-running
    stream, and otherwise after the stream finishes.
    """
    checkpoint_root = store.folder / _CHECKPOINT_DIR
    follower_name = f"{name}_follower"
    if other_streams := set(checkpoint_root.names()) - {name, follower_name}:
        raise ValueError(
            f"{store.folder.uri} is the store of the {min(other_streams)} stream; give {name} its own"
        )
    flows = {checkpoint_root / name: (stream, consumer)}
    if follower and pace.interval:
        flows[checkpoint_root / follower_name] = follower()
    _run_streams(store.spark, flows, pace, output_mode, poll)
    if follower and not pace.interval:
        _run_streams(
            store.spark,
            {checkpoint_root / follower_name: follower()},
            pace,
            output_mode,
            poll=None,
        )


def _run_streams(
    spark: SparkSession,
    flows: Mapping[Folder, Flow],
    pace: Pace,
    output_mode: str,
    poll: Callable[[], None] | None,
) -> None:
    """Run one streaming query per flow, each with its own checkpoint folder, until any of them terminates."""
    with ExitStack() as stack:
        queries = [
            stack.enter_context(_start_query(*flow, folder, pace, output_mode))
            for folder, flow in flows.items()
        ]
        if pace.interval:
            (interval,) = spark.sql(f"SELECT INTERVAL {literal(pace.interval)}").first()
            while not any(
                query.awaitTermination(max(interval.total_seconds(), 1) / len(queries))
                for query in queries
            ):
                if poll:
                    poll()
        else:
            queries[0].awaitTermination()
    for checkpoint, (stream, consumer) in flows.items():
        if not (checkpoint / "commits").names():
            # No batch has been committed yet. Process an empty one so that the output tables exist and can be read.
            consumer(spark.createDataFrame([], stream.schema), _BEFORE_FIRST_BATCH)


@contextmanager
def _start_query(
    stream: DataFrame,
    consumer: Consumer,
    checkpoint: Folder,
    pace: Pace,
    output_mode: str,
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it on exit.

    Spark clones the session when the query starts, so the caller's configuration is left unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in (SKEW_SETTINGS | WRITE_SETTINGS).items():
            batch_df.sparkSession.conf.set(key, value)
        consumer(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    conf = stream.sparkSession.conf
    with _QUERY_START_LOCK, ExitStack() as conf_cleanup:
        for key, value in STATE_SETTINGS.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                conf_cleanup.callback(conf.unset, key)
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint.uri)
    try:
        yield query
    finally:
        query.stop()
