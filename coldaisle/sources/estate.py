"""Batch and streaming access to an estate's source tables."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from coldaisle.folders import Folder, escape_glob
from coldaisle.session import apply_skew_defaults
from coldaisle.sources.schemas import SCHEMAS

# By default, a file stream ignores new files over a week older than the newest one, which would skip backfills.
READ_FILES_OF_ANY_AGE = {"maxFileAge": "3650000d"}

TableSource = DataFrame | Callable[[], DataFrame]


class Estate:
    """Expose the tables at ``<data_dir>/<name>.parquet`` (files or directories) as attributes, e.g. ``estate.servers``.

    A keyword argument overrides the table of the same name, so any table can instead come from a catalog, a
    database, a broker stream or another job's output. Callables are evaluated lazily, on first access.

    Tables can be heavily skewed towards one server or site, so the constructor calls ``apply_skew_defaults`` to let
    the session handle skewed joins.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: TableSource
    ):
        if unknown_tables := sorted(set(overrides) - set(SCHEMAS)):
            raise ValueError(
                f"unknown tables {unknown_tables}; expected some of {sorted(SCHEMAS)}"
            )
        apply_skew_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._supplied = overrides
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._supplied.get(
                name,
                lambda: self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name)),
            )
            self._opened[name] = source if isinstance(source, DataFrame) else source()
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table from the beginning. Files must be added to it in delivery order."""
        if name in self._supplied:
            return self.table(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **READ_FILES_OF_ANY_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory unless it is given a glob pattern, which can also match a single file.
        return reader.parquet(self._path(name).removesuffix(".parquet") + "[.]parquet")

    def arrivals(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream only the source file ``path`` of each row, or full rows if the table is overridden. See ``arrived``.

        Every action on a micro-batch rereads all of its columns and sources, even those it does not need.
        """
        stream = self.stream(name, files_per_batch)
        return (
            stream
            if name in self._supplied
            else stream.selectExpr("_metadata.file_path AS path")
        )

    def arrived(self, name: str, batch: DataFrame) -> DataFrame:
        """Load the rows for a micro-batch of ``arrivals``, allowing predicate pushdown and column pruning."""
        if name in self._supplied:
            return batch
        paths = [escape_glob(unquote(row.path)) for row in batch.distinct().collect()]
        if not paths:
            return batch.sparkSession.createDataFrame([], SCHEMAS[name]).limit(0)
        return batch.sparkSession.read.schema(SCHEMAS[name]).parquet(*sorted(paths))

    def reopened(self, **overrides: TableSource) -> Estate:
        """Return a new ``Estate`` that reflects the current files on disk, with ``overrides`` applied."""
        return Estate(self.spark, self.data_dir, **{**self._supplied, **overrides})

    def version(self, *names: str) -> int:
        """Return a fingerprint that changes when any file in the given tables changes.

        It is only comparable within one process. Overridden tables are treated as unchanged.
        """
        table_dirs = (
            Folder(self.spark, f"{self.data_dir}/{name}.parquet")
            for name in names
            if name not in self._supplied
        )
        return sum(hash(file) for table_dir in table_dirs for file in table_dir.files())

    def _path(self, name: str) -> str:
        if self.data_dir is None:
            raise ValueError(
                f"the table {name} was not supplied and there is no data folder to read it from"
            )
        return f"{escape_glob(str(self.data_dir))}/{name}.parquet"
