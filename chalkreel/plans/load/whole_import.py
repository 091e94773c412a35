"""End-to-end import pipeline, from staged files to search documents."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.parallel import run_concurrently
from chalkreel.plans.documents.publishing import DOCUMENT_TABLES, publish_tables
from chalkreel.plans.load.catalog import LOAD_REPORTS, Catalog
from chalkreel.schemas import CATALOG_TABLES, empty_table
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.quarantine import get_quarantine_table_name
from chalkreel.sources.warehouse import Transaction

_PROGRESS_KEY = "full_import"
_IMPORT_REPORT = "import_report"
_REPORT_METRICS = (
    "n_read",
    "rejected",
    "inserted",
    "repeated",
    "total",
    "success_rate",
    "documents",
)
_QUARANTINE_SCHEMA = (
    "source_id bigint, pos int, id string, reject_reason string, raw_record string"
)
_LOAD_ORDER = (["categories", "channels"], ["videos"], ["video_comments"])


def full_import(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Load the four tables in dependency order, publish their search documents, and return per-table metrics.

    Missing tables are created. Each stage commits its tables and a progress marker atomically, and a failed stage
    stops the pipeline. Rerunning with the same ``output_dir`` resumes an unfinished import after its last committed
    stage, or starts a new import if there is none to resume.
    """
    catalog = Catalog(Inputs(spark, data_dir), output_dir, create_tables=True)
    progress = catalog.warehouse.note(_PROGRESS_KEY)
    load_id, stages_done = (
        (progress["load_id"], progress["stages_done"])
        if progress
        else (uuid.uuid4().hex, 0)
    )

    pipeline = _ImportPipeline(catalog, load_id, fallback_time)
    stages = [
        *(partial(pipeline.load, tables) for tables in _LOAD_ORDER),
        pipeline.publish,
    ]
    for stage_num, stage in enumerate(stages[stages_done:], start=stages_done + 1):
        with catalog.warehouse.transaction() as txn:
            stage(txn)
            txn.notes[_PROGRESS_KEY] = (
                {"load_id": load_id, "stages_done": stage_num}
                if stage_num < len(stages)
                else None
            )
    return catalog.warehouse.read(_IMPORT_REPORT)


def rejected_records(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    load: bool = True,
) -> DataFrame:
    """List quarantined records and files with their source and reject reason, so they can be fixed and resubmitted.

    Pending input is first loaded into ``output_dir``. With ``load=False``, this only lists what previous imports
    quarantined in ``data_dir``. Records that were later accepted after their parent arrived are no longer listed.
    """
    inputs = Inputs(spark, data_dir)
    if load:
        pipeline = _ImportPipeline(
            Catalog(inputs, output_dir, create_tables=True),
            uuid.uuid4().hex,
            DEFAULT_FALLBACK_TIME,
        )
        for tables in _LOAD_ORDER:
            with pipeline.catalog.warehouse.transaction() as txn:
                pipeline.load(tables, txn)
        inputs = Inputs(spark, pipeline.catalog.warehouse.root)

    def read_quarantine(table: str) -> DataFrame:
        # Report null and unmatched foreign keys under one reason; the difference doesn't matter when fixing a record.
        reason_expr = "regexp_replace(reject_reason, '^null_(channel|video)$', 'unknown_$1') AS reason"
        name = get_quarantine_table_name(table)
        return (
            inputs.table(name)
            if inputs.has(name)
            else empty_table(spark, _QUARANTINE_SCHEMA)
        ).selectExpr(
            f"'{table.removeprefix('video_')}' AS source",
            "source_id",
            "pos",
            "id",
            reason_expr,
            "raw_record AS record",
        )

    return reduce(DataFrame.union, map(read_quarantine, CATALOG_TABLES))


@dataclass(frozen=True)
class _ImportPipeline:
    """The load and publish stages of a single import run."""

    catalog: Catalog
    load_id: str
    fallback_time: TimestampLike

    def load(self, tables: Sequence[str], txn: Transaction) -> None:
        def load_table(table: str) -> None:
            self.catalog.load(
                txn, table, self.catalog.screen(table, self.fallback_time), self.load_id
            )

        run_concurrently(
            self.catalog.spark, [partial(load_table, table) for table in tables]
        )

    def publish(self, txn: Transaction) -> None:
        """Publish search documents, write the import report and check that document counts match row counts.

        Documents for deleted rows remain in the document tables but are excluded from the counts.
        """
        table_dfs = {table: self.catalog.stored(table) for table in CATALOG_TABLES}
        versions = {table: self.catalog.version(table) for table in DOCUMENT_TABLES}
        published = publish_tables(
            txn,
            {table: table_dfs[table] for table in versions},
            self.catalog.inputs,
            versions,
        )
        load_reports = self.catalog.warehouse.read(LOAD_REPORTS).filter(
            F.col("load_id") == self.load_id
        )
        metric_dfs = [
            load_reports.withColumn("total", F.lit(0)),
            published.selectExpr(
                "replace(doc_table, 'comments', 'video_comments') AS table_name",
                "written AS documents",
            ),
            *(
                df.selectExpr(f"'{table}' AS table_name", "1 AS total")
                for table, df in table_dfs.items()
            ),
        ]
        grouped = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        ).groupBy("table_name")
        report = txn.replace(
            _IMPORT_REPORT,
            grouped.agg(*(F.sum(name).alias(name) for name in _REPORT_METRICS)),
        )
        if mismatch := report.filter("documents != total").first():
            raise RuntimeError(
                f"{mismatch.table_name} has {mismatch.total} rows, but {mismatch.documents} were published."
            )
