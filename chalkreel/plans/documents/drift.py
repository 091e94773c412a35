"""Detect drift between published documents and their source tables and vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators.documents import KINDS
from chalkreel.plans.documents.publishing import DOCUMENT_TABLES, VECTOR_TABLES
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.warehouse import Warehouse


def document_drift(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """List the documents that publishing to ``output_dir`` would insert, update or leave orphaned, with the reason.

    This is a dry run that parses no vectors: source rows are hashed during the scan, and only ids and digests are
    read from the documents. Tables that are unchanged since they were last mirrored are not scanned.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def detect_drift(table: str) -> DataFrame:
        kind = KINDS[table]
        doc_table = DOCUMENT_TABLES[table]
        vector_table = VECTOR_TABLES.get(table)
        vectors = inputs.table(vector_table, missing_ok=True) if vector_table else None
        drift = kind.drift(
            kind.fields(inputs.table(table)),
            vectors,
            warehouse.read(doc_table, or_empty="id string"),
        )
        if warehouse.note(doc_table) == [
            inputs.version(table),
            vector_table and inputs.version(vector_table),
        ]:
            drift = drift.limit(0)
        return drift.select(F.lit(table.removeprefix("video_")).alias("doc_table"), "*")

    return reduce(DataFrame.union, map(detect_drift, DOCUMENT_TABLES))
