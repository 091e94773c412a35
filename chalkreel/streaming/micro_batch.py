"""Merge micro-batches into the catalogue, producing the same tables regardless of arrival order.

Rows written by a stream carry the origin columns ``source_id``, ``source_name`` and ``pos``, which determine
whether a later record replaces them. A record with an unknown parent is quarantined, then revalidated and
retracted from quarantine in the batch where that parent appears.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from chalkreel.operators import intake
from chalkreel.operators.intake import ARRIVAL_ORDER, PARENT_REFERENCES
from chalkreel.operators.merging import prune_by_batch_keys
from chalkreel.operators.ranking import first_per_key, last_per_key
from chalkreel.parallel import run_concurrently
from chalkreel.plans.load.catalog import UPSERTED_TABLES, Catalog
from chalkreel.schemas import TABLES, empty_table
from chalkreel.scratch import materialize_with_count, materialize_scratch_table
from chalkreel.sources.quarantine import (
    quarantine_records,
    get_quarantine_table_name,
    find_quarantined_orphans,
)
from chalkreel.sources.warehouse import Transaction
from chalkreel.streaming.runner import commit_batch, run_stream

_ORIGIN_SQL = f"struct({', '.join(ARRIVAL_ORDER)})"


class MicroBatch:
    """The pending changes of one micro-batch. Merge parent tables before their children."""

    def __init__(self, catalog: Catalog, txn: Transaction):
        self._catalog, self._changes = catalog, txn
        self._landed: dict[str, DataFrame] = {}

    def current(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Read ``table`` including this batch's changes. If ``keys`` is given, rows with other ids may be pruned."""
        return (
            self._changes.read(table, keys=keys)
            if self._changes.has(table)
            else self._catalog.stored(table, keys)
        )

    def woken(self, table: str) -> DataFrame | None:
        """Return quarantined records of ``table`` whose parent has appeared since the last batch, or ``None``.

        Only parents from this batch are checked, unless another job has changed the parent table in the meantime.
        """
        quarantine_table = get_quarantine_table_name(table)
        retry_dfs = []
        for parent in (
            PARENT_REFERENCES[table] if self._changes.has(quarantine_table) else ()
        ):
            changed_externally = _parent_changed_externally(
                self._catalog, table, parent.table
            )
            if (
                parent_df := (
                    self.current(parent.table)
                    if changed_externally
                    else self._landed.get(parent.table)
                )
            ) is not None:
                retry_dfs.append(
                    find_quarantined_orphans(
                        self._changes, table, parent.reason, parent_df
                    )
                )
        self._changes.notes[quarantine_table] = {
            parent.table: self._version(parent.table)
            for parent in PARENT_REFERENCES[table]
        }
        retry_records, count = (
            materialize_with_count(reduce(DataFrame.union, retry_dfs))
            if retry_dfs
            else (None, 0)
        )
        return retry_records if count else None

    def merge(
        self, table: str, validated: DataFrame, retry_records: DataFrame | None = None
    ) -> None:
        """Upsert valid records that are new or supersede existing rows, and update the table's quarantine.

        ``validated`` must include ``retry_records``.
        """
        validated = materialize_scratch_table(validated)
        self._landed[table] = valid_records = intake.filter_valid_records(
            validated
        ).select(*TABLES[table], *ARRIVAL_ORDER)
        run_concurrently(
            self._catalog.spark,
            [
                lambda: self._write_winners(table, valid_records),
                lambda: quarantine_records(
                    self._changes, table, intake.rejected(validated), retry_records
                ),
            ],
        )

    def _write_winners(self, table: str, valid_records: DataFrame) -> None:
        """Deduplicate by id in origin order and upsert. Rows not written by a stream have a null origin and sort first."""
        deduplicate = last_per_key if table in UPSERTED_TABLES else first_per_key
        if not self._changes.has(table):
            combined = with_origin(self._catalog.stored(table)).unionByName(
                valid_records
            )
            self._changes.upsert(
                table, deduplicate(combined, ["id"], ARRIVAL_ORDER), ["id"]
            )
            return
        existing = prune_by_batch_keys(
            with_origin(self.current(table, valid_records)), valid_records, ["id"]
        )
        joined = deduplicate(valid_records, ["id"], ARRIVAL_ORDER).join(
            existing.selectExpr("id", f"{_ORIGIN_SQL} held"), "id", "left"
        )
        updates = joined.filter(
            f"held IS NULL OR {_ORIGIN_SQL} {'>' if table in UPSERTED_TABLES else '<'} held"
        )
        self._changes.upsert(table, updates.drop("held"), ["id"])

    def _version(self, table: str) -> list | None:
        return (
            self._changes.version(table)
            if self._changes.has(table)
            else self._catalog.version(table)
        )


def run_load(
    name: str,
    source: DataFrame,
    catalog: Catalog,
    tables: Iterable[str],
    load_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None,
) -> None:
    """Stream ``source`` into ``tables``, first retrying quarantined records whose parents other jobs have since stored."""

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        catalog.inputs.refresh()
        load_batch(batch_df, MicroBatch(catalog, txn))

    tables_with_quarantine = (
        table
        for table in tables
        if catalog.warehouse.has(get_quarantine_table_name(table))
    )
    if any(
        _parent_changed_externally(catalog, table, parent.table)
        for table in tables_with_quarantine
        for parent in PARENT_REFERENCES.get(table, ())
    ):
        commit_batch(
            catalog.warehouse, merge_batch, empty_table(catalog.spark, source.schema)
        )
    run_stream(name, source, catalog.warehouse, merge_batch, every)


def with_origin(df: DataFrame) -> DataFrame:
    """Add any missing origin columns to a catalogue table. They are null for rows not written by a stream."""
    empty_origin_df = empty_table(
        df.sparkSession, "source_id bigint, source_name string, pos int"
    )
    return df.unionByName(empty_origin_df, allowMissingColumns=True)


def _parent_changed_externally(catalog: Catalog, table: str, parent_table: str) -> bool:
    return (catalog.warehouse.note(get_quarantine_table_name(table)) or {}).get(
        parent_table
    ) != catalog.version(parent_table)
