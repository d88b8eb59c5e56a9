"""Ingest files that users and collectors upload to a landing directory."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.folders import Folder, escape_glob
from coldaisle.functions.text import literal
from coldaisle.operators.relational import extend, union_by_name
from coldaisle.session import materialize
from coldaisle.sinks.tables import Store
from coldaisle.sources.blocks import PART_SCHEMA
from coldaisle.sources.csv_blocks import read_csv_blocks
from coldaisle.sources.estate import READ_FILES_OF_ANY_AGE, Estate
from coldaisle.sources.json_blocks import read_json_blocks
from coldaisle.sources.schemas import SCHEMAS

# Larger files are split across multiple tasks. This affects the query plan but not the result.
WHOLE_FILE_BYTES = 4 << 20
# Files are never removed, so the listing grows without bound. It is sent to the cluster in pages of this size.
FILES_PER_PAGE = 100_000

_BLOCK_READERS = {".csv": read_csv_blocks, ".json": read_json_blocks}
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.int64(), "length": pa.int64()}
)


class LandingZone:
    """Source for the CSV and JSON files under ``<landing_dir>/<folder>/``.

    Without a ``landing_dir``, it falls back to the estate's ``landing_files`` table.

    Uploaders write ``name.csv.uploading`` and rename it when done. Spark's file source tracks files by path only and
    skips empty ones, so it cannot monitor such a directory. Instead, each ``pick_up`` call copies files with a new
    path, modification time or length to a log in the store, and that log is streamed. Source files are left in place.
    """

    def __init__(
        self,
        estate: Estate,
        store: Store,
        landing_dir: str | None,
        folders: Iterable[str],
    ):
        self.estate = estate
        self.root = landing_dir and Folder(
            estate.spark, Folder(estate.spark, landing_dir).absolute_uri()
        )
        self.folders = list(folders)
        self.pickups = store.log("landing_pickups")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream each file once with the ``landing_files`` schema. Large files are split into blocks (see ``blocks``).

        The files from one ``pick_up`` call count as a single upload, so they are never split across micro-batches.
        """
        if not self.root:
            return self.estate.stream("landing_files", files_per_batch)
        self.pick_up()
        schema = f"{SCHEMAS['landing_files']}, part {PART_SCHEMA}"
        reader = self.estate.spark.readStream.schema(schema).options(
            **READ_FILES_OF_ANY_AGE
        )
        return reader.option("recursiveFileLookup", "true").parquet(
            escape_glob(self.pickups.folder.uri)
        )

    def pick_up(self) -> None:
        """Append new and modified files to the log.

        They share one arrival time: their latest modification time, advanced if needed to follow all previous batches.
        """
        if not self.root:
            return
        previous_batches = self.pickups.batches()
        batch_id = self.pickups.next_batch()
        new_files = self.pickups.unseen(
            self._listing(), _LISTING_SCHEMA.names, "path", batch_id
        ).toArrow()
        if previous_batches and not len(new_files):
            return

        timestamps_ms = new_files["modified"].to_pylist()
        if previous_batches:
            timestamps_ms += (
                self.pickups.added_by(previous_batches[-1])
                .selectExpr("unix_millis(max(arrived_at)) + 1")
                .first()
            )
        log_entries = self._read(new_files).selectExpr(
            *_LISTING_SCHEMA.names,
            f"xxhash64({', '.join(_LISTING_SCHEMA.names)}) AS file_id",
            f"timestamp_millis({max(filter(None, timestamps_ms), default=0)}) AS arrived_at",
            f"split_part(substring(path, length({literal(self.root.uri)}) + 2), '/', 1) AS folder",
            "split_part(path, '/', -1) AS file_name",
            "content",
            "part",
        )
        self.pickups.append(log_entries, batch_id)

    def _listing(self) -> DataFrame:
        """List the CSV and JSON files. Each full page is materialized to shared storage before the next is listed."""

        def create_page_df(files: tuple) -> DataFrame:
            rows = [dict(zip(_LISTING_SCHEMA.names, file)) for file in files]
            page = self.estate.spark.createDataFrame(
                pa.Table.from_pylist(rows, _LISTING_SCHEMA)
            )
            return materialize(page) if len(files) == FILES_PER_PAGE else page

        all_files = (
            file for name in self.folders for file in (self.root / name).files()
        )
        supported_files = (
            file for file in all_files if file[0].endswith(tuple(_BLOCK_READERS))
        )
        return union_by_name(
            create_page_df(()),
            *map(create_page_df, itertools.batched(supported_files, FILES_PER_PAGE)),
        )

    def _read(self, listing: pa.Table) -> DataFrame:
        spark = self.estate.spark
        length_by_path = {file["path"]: file["length"] for file in listing.to_pylist()}
        large_paths = {
            path for path, length in length_by_path.items() if length > WHOLE_FILE_BYTES
        }
        empty_files = spark.createDataFrame(listing).where("length = 0")
        dfs = [extend(empty_files, content="X''", part=f"CAST(NULL AS {PART_SCHEMA})")]
        if small_paths := [
            escape_glob(path)
            for path, length in length_by_path.items()
            if length and path not in large_paths
        ]:
            dfs.append(
                extend(
                    spark.read.load(small_paths, "binaryFile"),
                    modified="unix_millis(modificationTime)",
                )
            )
        for extension, read_blocks in _BLOCK_READERS.items():
            if paths := sorted(
                path for path in large_paths if path.endswith(extension)
            ):
                dfs.append(read_blocks(spark, paths))
        return union_by_name(*dfs)
