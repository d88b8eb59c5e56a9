"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import itertools
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldaisle.llm.arrays import slice_by_budget
from coldaisle.operators.relational import aggregate, union_by_name
from coldaisle.session import materialize, get_shared_dir

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"

_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a batch of texts into chunks to bound the memory used by character-level processing."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES // _CHUNK_ROWS)
    return (
        (row_slice, texts[row_slice].to_pylist())
        for row_slice in slice_by_budget(sizes, _CHUNK_BYTES)
    )


def map_text_chunks(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of rows as an Arrow UDF. Each ``text`` is passed whole as UTF-8, with null as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.expr(TEXT_BYTES)
    )


def with_input_prefetch(func: BatchFunction, patience: float = 5.0) -> BatchFunction:
    """Wrap a ``mapInArrow`` function with large inputs and outputs to prefetch an input batch whenever output stalls.

    A worker's socket buffers can fill in both directions. Some Linux kernels then drop the ACKs that would let it send
    again, until it reads. The timeout starts at ``patience`` seconds and backs off exponentially, so a slow consumer
    costs little memory.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        executor = ThreadPoolExecutor(max_workers=1)
        prefetched = deque()

        def next_input() -> pa.RecordBatch | None:
            return prefetched.popleft().result() if prefetched else next(batches, None)

        def prefetch_until(sent: threading.Event) -> None:
            while not sent.wait(patience * 2 ** len(prefetched)):
                prefetched.append(executor.submit(next, batches, None))

        for result in func(iter(next_input, None)):
            watchdog = threading.Thread(
                target=prefetch_until, args=[sent := threading.Event()], daemon=True
            )
            watchdog.start()
            try:
                yield result
            finally:
                sent.set()
                watchdog.join()

    return wrapper


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return ``base_name`` prefixed with enough underscores not to collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for count in itertools.count(1)
        if (name := "_" * count + base_name) not in existing_names
    )


def left_join_as_struct(
    rows: DataFrame, lookup_df: DataFrame, /, **join_keys: str
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as a struct column, matching its key columns to the given expressions (null-safe).

    Returns the joined DataFrame and the name of the struct column, which does not collide with the caller's columns.
    The struct is null for unmatched rows.
    """
    struct_col = unique_column_name(rows, "match")
    join_condition = " AND ".join(
        f"({expr}) <=> {struct_col}.{key}" for key, expr in join_keys.items()
    )
    return (
        rows.join(
            lookup_df.selectExpr(f"struct(*) AS {struct_col}"),
            F.expr(join_condition),
            "left",
        ),
        struct_col,
    )


def sum_arrays(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``values`` arrays element-wise by key, returning one row per index (``place``) with its ``total``."""
    exploded_df = partials_df.selectExpr(*keys, "posexplode(values) AS (place, value)")
    return aggregate(exploded_df, [*keys, "place"], "sum(value) AS total")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files now, rather than at a later garbage collection.

    If shuffle cleanup is already explicitly enabled or disabled on the session, that setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures the setting at creation, so other DataFrames are unaffected while this one runs.
        cleanup_df = df.select("*")
    finally:
        conf.unset(_SHUFFLE_CLEANUP)
    return materialize(cleanup_df)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, bucketed so joins on ``key`` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=f"{get_shared_dir(spark)}/{table_name}"
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def probe(
    targets: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    make_handler: Callable[
        [pa.StructScalar], Callable[[pa.StructArray], Iterable[tuple]]
    ],
    schema: str,
) -> DataFrame:
    """Stream any number of probe rows against the single target row with the same integer keys.

    ``make_handler(target)`` returns a function that maps a batch of probes to result rows. Unlike a join, this does not
    duplicate the target for every probe; unlike a grouped map, it does not hold all of a target's probes in memory.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            F.struct(*(column for column in df.columns if column not in keys)).alias(
                name
            ),
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, handler = None, None
        for batch in batches:
            key_values = np.column_stack([batch[name].to_numpy() for name in keys])
            boundaries = 1 + np.flatnonzero(
                (key_values[1:] != key_values[:-1]).any(axis=1)
            )
            target_rows = batch["target"]
            probe_rows = batch["probe"]
            results = []
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
                if target_rows[start].is_valid:
                    current_key = tuple(key_values[start])
                    handler = make_handler(target_rows[start])
                    start += 1
                if start < end and tuple(key_values[start]) == current_key:
                    results.extend(handler(probe_rows[start:end]))
            if results:
                yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    combined_df = union_by_name(
        pack_as_struct(targets, "target"), pack_as_struct(probes, "probe")
    )
    return (
        combined_df.repartition(*keys)
        .sortWithinPartitions(*keys, F.isnull("target"))
        .mapInArrow(process_partition, schema)
    )
