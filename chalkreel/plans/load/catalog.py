"""The target of the load jobs: the four catalog tables, their quarantine tables and ``load_reports``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chalkreel.operators import intake
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.operators.merging import new_rows, upsert_with_outcome
from chalkreel.parallel import run_concurrently
from chalkreel.reporting import log_report, create_single_row_df
from chalkreel.schemas import TABLES
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import Inputs
from chalkreel.sources.quarantine import find_revalidated_records, quarantine_records
from chalkreel.sources.staged import staged_entries
from chalkreel.sources.warehouse import Transaction, Warehouse

# In these tables a later record overwrites the existing row; the other tables are insert-only.
UPSERTED_TABLES = ("categories", "channels")

LOAD_REPORTS = "load_reports"

_FEED_TARGET_TABLE = "video_comments"


class Catalog:
    """Read and load the catalog tables in ``output_dir``.

    A missing table is seeded from the table of the same name in ``inputs``. If that is also missing, the table
    starts empty when ``create_tables`` is set; otherwise reading it raises an error. The ``complete`` transform
    is applied only to new rows of insert-only tables, just before they are written.
    """

    def __init__(
        self,
        inputs: Inputs,
        output_dir: str | None,
        create_tables: bool = False,
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = Warehouse(inputs.spark, output_dir)
        self._create_tables = create_tables
        self._complete = complete

    def stored(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Return the committed rows of ``table``, optionally pruned by ``keys``.

        Pruning retains every row whose ``id`` is in ``keys``, but other rows may also be returned.
        """
        if self.warehouse.has(table):
            return self.warehouse.read(table, keys=keys).select(*TABLES[table])
        return self.inputs.part(table, keys, missing_ok=self._create_tables)

    def version(self, table: str) -> list | None:
        return (
            self.warehouse.version(table)
            if self.warehouse.has(table)
            else self.inputs.version(table)
        )

    def screen(
        self, table: str, fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME
    ) -> DataFrame:
        """Clean the pending records for ``table`` and validate them against the current parent tables."""
        if table == _FEED_TARGET_TABLE:
            return intake.validate_comments(
                self.inputs.table("comment_feed"), self.stored("videos"), fallback_time
            )
        entries = staged_entries(self.inputs.table("staged_files"), table)
        if table == "videos":
            return intake.screen_videos(
                entries,
                self.stored("channels"),
                self.stored("categories"),
                fallback_time,
            )
        return (
            intake.validate_channels(entries)
            if table == "channels"
            else intake.validate_categories(entries)
        )

    def load(
        self,
        txn: Transaction,
        table: str,
        validated: DataFrame,
        load_id: str | None = None,
    ) -> DataFrame:
        """Merge valid records into ``table``, quarantine invalid ones and report load metrics.

        Previously quarantined records that now pass validation are removed from quarantine. Returns the merged
        table, with an ``outcome`` column for upserted tables or ``is_new`` for insert-only tables. Metrics are
        observed during the write, so the existing table is joined only once.
        """
        input_metrics = Observation()
        reject_metrics = Observation()
        merge_metrics = Observation()
        count_exprs = F.count("pos").alias("records"), F.count_if(
            F.isnull("pos")
        ).alias("files")
        existing, validated = self.stored(table), materialize_scratch_table(
            validated.observe(input_metrics, *count_exprs)
        )
        merge = self._upsert if table in UPSERTED_TABLES else self._insert
        rejects = intake.rejected(validated).observe(reject_metrics, *count_exprs)
        merged, _, record_count = run_concurrently(
            self.spark,
            [
                lambda: merge(
                    txn,
                    table,
                    existing,
                    intake.filter_valid_records(validated),
                    merge_metrics,
                ),
                lambda: quarantine_records(
                    txn,
                    table,
                    rejects,
                    find_revalidated_records(self.warehouse, table, validated),
                ),
                # Only the comment feed can redeliver the same record, so it needs a distinct count.
                lambda: (
                    validated.select("source_id").distinct().count()
                    if table == _FEED_TARGET_TABLE
                    else input_metrics.get["records"]
                ),
            ],
        )
        counts = intake.load_report_columns(
            record_count,
            reject_metrics.get["records"],
            reject_metrics.get["files"],
            **merge_metrics.get,
        )
        labels = {
            "load_id": F.lit(load_id or uuid.uuid4().hex),
            "table_name": F.lit(table),
        }
        log_report(
            "Loaded",
            txn.append(LOAD_REPORTS, create_single_row_df(self.spark, labels | counts)),
        )
        return merged

    def _upsert(
        self,
        txn: Transaction,
        table: str,
        existing: DataFrame,
        incoming: DataFrame,
        metrics: Observation,
    ) -> DataFrame:
        merged = upsert_with_outcome(existing, incoming, ["id"], intake.ARRIVAL_ORDER)
        count_exprs = (
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in ("inserted", "updated")
        )
        return txn.replace(
            table, merged.observe(metrics, *count_exprs), hidden=["outcome"]
        )

    def _insert(
        self,
        txn: Transaction,
        table: str,
        existing: DataFrame,
        incoming: DataFrame,
        metrics: Observation,
    ) -> DataFrame:
        """Append only new rows. The initial load also copies the seed rows into the warehouse."""
        inserts = self._complete(
            new_rows(existing, incoming, ["id"], intake.ARRIVAL_ORDER)
        ).select(*existing.columns)
        observed = inserts.observe(
            metrics, F.count("*").alias("inserted"), F.lit(0).alias("updated")
        )
        baseline, inserted = run_concurrently(
            self.spark,
            [
                lambda: (
                    existing
                    if self.warehouse.has(table)
                    else txn.append(table, existing)
                ),
                lambda: txn.append(table, observed),
            ],
        )
        return baseline.withColumn("is_new", F.lit(False)).unionByName(
            inserted.withColumn("is_new", F.lit(True))
        )
