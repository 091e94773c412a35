"""Resolve a job's input tables from one or more data directories."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chalkreel.schemas import RAGGED_RECORD, TABLES, ddl, empty_table
from chalkreel.sources.csv_files import read_csv_table
from chalkreel.sources.exports import get_latest_export_path
from chalkreel.sources.staged import STAGING_FOLDER, read_staging_folder
from chalkreel.sources.storage import Folder
from chalkreel.sources.warehouse import Warehouse

DataDir = str | Sequence[str]

# The comment feed retains records with too many or too few fields so that the load can quarantine them.
CSV_COLUMNS = {
    **TABLES,
    "comment_feed": {**TABLES["comment_feed"], RAGGED_RECORD: "string"},
}


class _Source(NamedTuple):
    read: Callable[[], DataFrame]
    version: Callable[[], list]
    read_part: Callable[[DataFrame | None], DataFrame] | None = None


class MissingInput(FileNotFoundError):
    """Raised when a required table is not found in any data directory."""


class Inputs:
    """Read input tables from ``data_dir``, a single directory or several in order of precedence.

    Within a directory, table ``NAME`` resolves to the first match among: a warehouse table written by an earlier job,
    ``NAME.parquet``, and ``NAME.csv``. The last two may each be a file or a directory. ``staged_files`` can also
    be read from raw files under ``staged/KIND``. One job's output directory can therefore be the next job's input.

    ``csv_files`` maps table names to CSV files or directories that override this lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        csv_files: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self._csv_files = csv_files or {}
        roots = list(data_dir) if isinstance(data_dir, (list, tuple)) else [data_dir]
        self._places = [(Folder(spark, root), Warehouse(spark, root)) for root in roots]
        self._opened: dict[str, DataFrame] = {}
        self._versions: dict[str, list | None] = {}

    def refresh(self) -> None:
        """Pick up new commits from other jobs. Between refreshes, all tables are read from the same snapshot."""
        self._places = [
            (folder, Warehouse(self.spark, folder.path)) for folder, _ in self._places
        ]
        self._opened, self._versions = {}, {}

    def has(self, name: str) -> bool:
        return self._source(name) is not None

    def table(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table with its declared columns. With ``missing_ok``, a missing table is returned as empty."""
        if name in self._opened:
            return self._opened[name]
        if source := self._source(name):
            return self._opened.setdefault(name, source.read())
        if missing_ok:
            return empty_table(self.spark, ddl(name))
        raise self._missing(name)

    def part(
        self, name: str, keys: DataFrame | None, missing_ok: bool = False
    ) -> DataFrame:
        """Like ``table``, but prune to the partitions of ``keys`` if the table is hash-partitioned on their columns."""
        source = self._source(name)
        return (
            source.read_part(keys)
            if source and source.read_part
            else self.table(name, missing_ok)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``NAME.parquet`` as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(ddl(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        for folder, _ in self._places:
            if folder.has_file(f"{name}.parquet"):
                # Streaming sources accept a directory or a glob but not a file path, so match the file with a glob.
                return reader.parquet(f"{folder.path}/{{{name}.parquet}}")
            if folder.has(f"{name}.parquet"):
                return reader.parquet(f"{folder.path}/{name}.parquet")
        raise self._missing(f"{name}.parquet")

    def version(self, name: str) -> list | None:
        """Return a change-detection token that can be stored as commit metadata, or ``None`` for a missing table."""
        if name not in self._versions:
            self._versions[name] = (
                source.version() if (source := self._source(name)) else None
            )
        return self._versions[name]

    def note(self, name: str):
        """Return the commit metadata stored under the name of warehouse table ``name``, if any."""
        return next(
            (
                warehouse.note(name)
                for _, warehouse in self._places
                if warehouse.has(name)
            ),
            None,
        )

    def _source(self, name: str) -> _Source | None:
        def make_file_source(read: Callable[[], DataFrame], *paths: str) -> _Source:
            return _Source(
                read, lambda: [Folder(self.spark, path).fingerprint() for path in paths]
            )

        def make_csv_source(*paths: str) -> _Source:
            return make_file_source(
                lambda: read_csv_table(self.spark, paths, CSV_COLUMNS[name]), *paths
            )

        def read_from_warehouse(
            warehouse: Warehouse, keys: DataFrame | None = None
        ) -> DataFrame:
            return warehouse.read(name, keys=keys).select(*TABLES.get(name, ["*"]))

        if paths := self._csv_files.get(name):
            return make_csv_source(*paths)
        for folder, warehouse in self._places:
            if warehouse.has(name):
                read = partial(read_from_warehouse, warehouse)
                return _Source(read, partial(warehouse.version, name), read)
            if name not in TABLES:
                continue
            if folder.has(f"{name}.parquet"):
                path = f"{folder.path}/{name}.parquet"
                return make_file_source(
                    lambda: self.spark.read.schema(ddl(name)).parquet(path), path
                )
            if folder.has(f"{name}.csv") and (
                path := get_latest_export_path(self.spark, f"{folder.path}/{name}.csv")
            ):
                return make_csv_source(path)
            if name == "staged_files" and folder.has(STAGING_FOLDER):
                path = f"{folder.path}/{STAGING_FOLDER}"
                return make_file_source(
                    lambda: read_staging_folder(self.spark, path), path
                )
        return None

    def _missing(self, name: str) -> MissingInput:
        return MissingInput(
            f"There is no {name} in {', '.join(folder.path for folder, _ in self._places)}."
        )
