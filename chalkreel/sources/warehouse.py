"""Parquet tables with atomic multi-table commits.

Plain Parquet cannot update several tables atomically, so every write goes to a new directory, and a JSON manifest
under ``_commits`` then lists each table's directories. A table is read with a single Parquet scan over them. A job
that fails before committing leaves the last commit and all tables unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkreel.operators.merging import anti_join
from chalkreel.operators.sizing import scanned_bytes
from chalkreel.schemas import empty_table
from chalkreel.scratch import new_output_folder, materialize_scratch_table
from chalkreel.sources.key_partitions import (
    KEY_PARTITION,
    prune_partitions_by_keys,
    key_partition,
    compute_partition_count,
)
from chalkreel.sources.storage import Folder

# Each write directory has a Hive-style partition name, so Spark can discover the real partitions across writes.
_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True)
class _TableLayout:
    """A table's schema, data directories and partitioning: by column (``partition_by``) or key hash (``filed_by``)."""

    columns: dict[str, str]
    folders: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    filed_by: Sequence[str] = ()
    key_partitions: int = 0


class WarehouseSnapshot:
    """A point-in-time view of the tables under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, layouts: dict[str, _TableLayout]
    ):
        self.spark = spark
        self.root = root
        self._layouts = layouts

    def has(self, table: str) -> bool:
        return table in self._layouts

    def read(
        self,
        table: str,
        or_empty: StructType | str | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read ``table``. If it is missing, return an empty DataFrame with schema ``or_empty`` if given, else raise.

        If ``keys`` includes the table's hash-partitioning columns, only the partitions for those keys are read. They
        may also contain other keys, so callers still need to join.
        """
        if self.has(table):
            return self._scan(table, self._layouts[table], keys)
        if or_empty is None:
            raise FileNotFoundError(f"There is no table {table!r} in {self.root}.")
        return empty_table(self.spark, or_empty)

    def version(self, table: str) -> list[str]:
        """Return the data directories of ``table``. They are immutable, so the list identifies the table version."""
        return list(self._layouts[table].folders)

    def _scan(
        self, table: str, layout: _TableLayout, keys: DataFrame | None = None
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in layout.columns.items()
        )
        if not layout.folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, {_WRITE_ID_COLUMN} string").option(
            "basePath", f"{self.root}/{table}"
        )
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in layout.folders))
        if (
            keys is not None
            and layout.key_partitions > 1
            and set(layout.filed_by) <= set(keys.columns)
        ):
            typed_keys_df = keys.select(
                *(F.col(name).cast(layout.columns[name]) for name in layout.filed_by)
            )
            df = prune_partitions_by_keys(df, typed_keys_df, layout.key_partitions)
        return df.select(*(f"`{name}`" for name in layout.columns))


class Warehouse(WarehouseSnapshot):
    """The tables under ``root`` as of the latest commit. Omit ``root`` to create a new warehouse on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, str(root or new_output_folder(spark)).rstrip("/"), {})
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._number = 0
        self._notes = {}
        if commit_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            commit = json.loads(self._commits.read_text(commit_files[-1]))
            self._number = commit["number"]
            self._notes = commit["notes"]
            self._layouts = {
                table: _TableLayout(**layout)
                for table, layout in commit["tables"].items()
            }

    def note(self, name: str):
        """Return the commit metadata stored under ``name``, such as a job's progress, or ``None`` if unset."""
        return self._notes.get(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically. Nothing is committed if the block raises."""
        txn = Transaction(self)
        yield txn
        if (txn._layouts, txn.notes) == (self._layouts, self._notes):
            return
        tables = {table: asdict(layout) for table, layout in txn._layouts.items()}
        commit = {"number": self._number + 1, "tables": tables, "notes": txn.notes}
        self._commits.create_text(
            f"{commit['number']:010d}.json", json.dumps(commit, indent=1)
        )
        self._number, self._layouts, self._notes = (
            commit["number"],
            txn._layouts,
            txn.notes,
        )


class Transaction(WarehouseSnapshot):
    """A snapshot that includes uncommitted writes. Threads may write concurrently to different tables.

    Missing tables are created on write. A column present in only some of a table's files reads as null in the rest.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, dict(warehouse._layouts))
        self.warehouse = warehouse
        self.notes = dict(warehouse._notes)
        self._appending = threading.Lock()

    def replace(
        self,
        table: str,
        df: DataFrame,
        hidden: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        filed_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows. ``hidden`` columns appear only in the result."""
        num_partitions = (
            compute_partition_count(self.spark, scanned_bytes(df)) if filed_by else 0
        )
        written_layout = self._write(
            table,
            df,
            _TableLayout({}, (), partition_by, list(filed_by), num_partitions),
        )
        visible_columns = {
            name: dtype
            for name, dtype in written_layout.columns.items()
            if name not in hidden
        }
        self._layouts[table] = replace(written_layout, columns=visible_columns)
        return self._scan(table, written_layout)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting data and return the written rows. Threads may append to the same table."""
        written_layout = self._write(
            table, df, self._layouts.get(table, _TableLayout({}))
        )
        with self._appending:
            current_layout = self._layouts.get(table, _TableLayout({}))
            folders = [*current_layout.folders, *written_layout.folders]
            self._layouts[table] = replace(
                current_layout,
                columns=current_layout.columns | written_layout.columns,
                folders=folders,
            )
        return self._scan(table, written_layout)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        filed_by: Sequence[str] = (),
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``removed`` and upsert ``df``, which must be unique on ``key``.

        Runs an anti-join and a union over the affected partitions. The table is hash-partitioned on ``key``, or on
        the subset given in ``filed_by``. It is fully rewritten only if it is not yet partitioned that way or has
        grown fourfold.
        """
        filed_by = list(filed_by or key)
        if not self.has(table):
            self.replace(table, df, filed_by=filed_by)
            return
        current_layout = self._layouts[table]
        df = materialize_scratch_table(df)
        changed_keys_df = (
            df.select(*key)
            if removed is None
            else df.select(*key).union(materialize_scratch_table(removed.select(*key)))
        )
        num_partitions = compute_partition_count(
            self.spark, scanned_bytes(self.read(table)) + scanned_bytes(df)
        )
        target_layout = _TableLayout(
            {},
            filed_by=filed_by,
            key_partitions=max(num_partitions, current_layout.key_partitions),
        )
        unchanged_folders = []
        if (current_layout.filed_by, current_layout.key_partitions) == (
            target_layout.filed_by,
            target_layout.key_partitions,
        ):
            affected_partitions = (
                changed_keys_df.select(
                    key_partition(filed_by, current_layout.key_partitions)
                )
                .distinct()
                .collect()
            )
            affected_folder_names = {
                f"{KEY_PARTITION}={partition_id}"
                for (partition_id,) in affected_partitions
            }
            if not affected_folder_names:
                return
            unchanged_folders = [
                folder
                for folder in current_layout.folders
                if folder.rpartition("/")[2] not in affected_folder_names
            ]

        affected_df = self._scan(
            table,
            replace(
                current_layout,
                folders=sorted(set(current_layout.folders) - set(unchanged_folders)),
            ),
        )
        merged_df = anti_join(affected_df, changed_keys_df, key).unionByName(
            df, allowMissingColumns=True
        )
        written_layout = self._write(table, merged_df, target_layout)
        self._layouts[table] = replace(
            written_layout, folders=[*unchanged_folders, *written_layout.folders]
        )

    def _write(self, table: str, df: DataFrame, layout: _TableLayout) -> _TableLayout:
        folder = f"{table}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        written_layout = replace(layout, columns=dict(df.dtypes), folders=[folder])
        if not layout.filed_by:
            df.write.partitionBy(*layout.partition_by).parquet(path)
            return written_layout
        partitioned_df = df.select(
            "*", key_partition(layout.filed_by, layout.key_partitions)
        )
        # Rebalance to avoid small files while still splitting partitions skewed by a hot parent key.
        rebalanced_df = (
            partitioned_df.hint("rebalance", KEY_PARTITION)
            if layout.key_partitions > 1
            else partitioned_df
        )
        rebalanced_df.sortWithinPartitions(
            KEY_PARTITION, *layout.filed_by
        ).write.partitionBy(KEY_PARTITION).parquet(path)
        partition_names = (
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(KEY_PARTITION)
        )
        return replace(
            written_layout, folders=[f"{folder}/{name}" for name in partition_names]
        )
