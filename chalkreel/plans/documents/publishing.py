"""Publish table rows as search documents.

Documents are upserted by id. Those missing from the batch are retained unless ``drop_stale`` is set. Each document
stores digests of its source data, so only changed rows are parsed and rewritten. Every publish appends a row of counts
to the ``publish_reports`` table. Readers see the previous snapshot until the transaction commits.

Documents are partitioned by id. ``NAME_by_parent`` is a secondary index, without vectors, partitioned by parent id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.vectors import vector_norm
from chalkreel.operators.documents import (
    METADATA_COLUMNS,
    DIGESTS,
    KINDS,
    DocumentKind,
    reconcile_counts,
)
from chalkreel.operators.prefilter import prefilter_by_keys
from chalkreel.operators.sizing import limit_arrow_batch_size
from chalkreel.parallel import run_concurrently
from chalkreel.reporting import log_report, create_single_row_df
from chalkreel.schemas import VIDEO_VECTOR_COLUMNS
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.warehouse import Transaction, Warehouse

DOCUMENT_TABLES = {
    "videos": "video_documents",
    "video_comments": "comment_documents",
    "channels": "channel_documents",
}
VECTOR_TABLES = {"videos": "video_vectors", "video_comments": "comment_vectors"}


def sync_video_documents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    vector_files: Sequence[str] = (),
    drop_stale: bool = False,
) -> DataFrame:
    """Publish every video with its three validated vectors. The result includes each vector's norm.

    Vectors are read from the CSV files or directories in ``vector_files``, defaulting to the data directories.
    """
    inputs = Inputs(spark, data_dir, csv_files={"video_vectors": vector_files})
    published = _sync(inputs, Warehouse(spark, output_dir), "videos", drop_stale)
    norms = {
        column.replace("embedding", "norm"): vector_norm(column)
        for column in VIDEO_VECTOR_COLUMNS
    }
    return published.withColumns(norms).drop(*VIDEO_VECTOR_COLUMNS)


def sync_comment_documents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    vector_files: Sequence[str] = (),
    drop_stale: bool = False,
) -> DataFrame:
    """Publish every comment with its validated vector. The result includes the vector's norm and first element.

    Vectors are the union of the CSV files or directories in ``vector_files``, defaulting to the data directories.
    """
    inputs = Inputs(spark, data_dir, csv_files={"comment_vectors": vector_files})
    published = _sync(
        inputs, Warehouse(spark, output_dir), "video_comments", drop_stale
    )
    preview_columns = {
        "vector_norm": vector_norm("comment_embedding"),
        "vector_first": F.get("comment_embedding", 0),
    }
    return published.withColumns(preview_columns).drop("comment_embedding")


def sync_channel_documents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    drop_stale: bool = False,
) -> DataFrame:
    """Publish every channel."""
    return _sync(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), "channels", drop_stale
    )


def resync_documents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    drop_stale: bool = False,
) -> DataFrame:
    """Publish all three document kinds in one commit, and return the replaced, inserted and stale counts."""
    with Warehouse(spark, output_dir).transaction() as changes:
        return _publish_inputs(
            changes, Inputs(spark, data_dir), DOCUMENT_TABLES, drop_stale
        ).drop("changed")


def publish_tables(
    changes: Transaction,
    tables: Mapping[str, DataFrame],
    inputs: Inputs,
    versions: Mapping[str, list] | None = None,
    drop_stale: bool = False,
) -> DataFrame:
    """Publish the rows of ``tables`` with their vectors from ``inputs``, and return one row of counts per table.

    Documents have no vectors until vector files exist. If ``versions`` gives a table's source version and no stale
    documents remain, the commit metadata records that the documents mirror that version.
    """

    def publish_table(table: str) -> dict:
        kind = KINDS[table]
        doc_table = DOCUMENT_TABLES[table]
        vector_table = VECTOR_TABLES.get(table)
        source_versions = versions and [
            versions[table],
            vector_table and inputs.version(vector_table),
        ]
        vectors = inputs.table(vector_table, missing_ok=True) if vector_table else None
        fields = incoming = changed = kind.fields(tables[table])
        if (
            DIGESTS
            in (existing := changes.read(doc_table, or_empty="id string")).columns
        ):
            changed = materialize_scratch_table(
                kind.outdated_ids(incoming, vectors, existing)
            )
            fields = incoming.join(changed, "id", "left_semi")
            vectors = (
                prefilter_by_keys(vectors, changed, "id") if vector_table else None
            )
        batch = kind.with_stored_vectors(fields, vectors)
        counts = _publish(
            changes,
            table,
            batch,
            incoming.select("id"),
            changed.select("id"),
            drop_stale,
        )
        changes.notes[doc_table] = (
            source_versions if counts["total"] == counts["written"] else None
        )
        return counts

    return _build_report(changes, [partial(publish_table, table) for table in tables])


def publish_embedded(
    changes: Transaction, table: str, fields: DataFrame, embedded: DataFrame
) -> DataFrame:
    """Publish the ``embedded`` documents and return the counts. Ids come from ``fields`` so the model runs once."""
    ids = fields.select("id")
    return _build_report(
        changes,
        [
            partial(
                _publish,
                changes,
                table,
                KINDS[table].with_own_vectors(embedded),
                ids,
                ids,
            )
        ],
    )


def parent_index_table_name(doc_table: str) -> str:
    return f"{doc_table}_by_parent"


def _publish(
    changes: Transaction,
    table: str,
    batch: DataFrame,
    offered: DataFrame,
    changed: DataFrame,
    drop_stale: bool = False,
) -> dict:
    """Upsert ``batch`` and return the counts. ``offered`` holds all incoming ids; ``changed``, those in ``batch``.

    The table is created if it does not exist. ``total`` is counted from the files that are about to be committed.
    """
    doc_table = DOCUMENT_TABLES[table]
    existing_ids = changes.read(doc_table, or_empty="id string").select("id")
    stale_ids = existing_ids.join(offered, "id", "left_anti") if drop_stale else None
    with limit_arrow_batch_size(changes.spark):
        changes.upsert(
            doc_table, batch.filter("id IS NOT NULL"), ["id"], removed=stale_ids
        )
    changes.notes[doc_table] = None

    affected_ids = changed.union(stale_ids) if drop_stale else changed
    counts, _ = run_concurrently(
        changes.spark,
        [
            reconcile_counts(
                offered, changed, existing_ids, changes.read(doc_table)
            ).first,
            partial(
                _upsert_parent_index, changes, doc_table, KINDS[table], affected_ids
            ),
        ],
    )
    return {"doc_table": table.removeprefix("video_"), **counts.asDict()}


def _upsert_parent_index(
    changes: Transaction, name: str, kind: DocumentKind, touched: DataFrame
) -> None:
    if kind.parent is None:
        return
    if not changes.has(parent_index_table_name(name)):
        changes.replace(
            parent_index_table_name(name),
            kind.outline(changes.read(name)),
            filed_by=[kind.parent],
        )
        return
    old_entries, new_entries = (
        kind.outline(snapshot.read(name, keys=touched)).join(touched, "id", "left_semi")
        for snapshot in (changes.warehouse, changes)
    )
    changes.upsert(
        parent_index_table_name(name),
        new_entries,
        [kind.parent, "id"],
        [kind.parent],
        removed=old_entries,
    )


def _build_report(
    changes: Transaction, publish_tasks: Iterable[Callable[[], dict]]
) -> DataFrame:
    def build_report_row(counts: dict) -> DataFrame:
        count_columns = {
            name: F.lit(value).cast("long") for name, value in counts.items()
        }
        return create_single_row_df(
            changes.spark, count_columns | {"doc_table": F.lit(counts["doc_table"])}
        )

    report_rows = reduce(
        DataFrame.union,
        map(build_report_row, run_concurrently(changes.spark, publish_tasks)),
    )
    report = changes.append("publish_reports", report_rows.coalesce(1))
    log_report("Published", report)
    return report


def _publish_inputs(
    changes: Transaction, inputs: Inputs, tables: Iterable[str], drop_stale: bool
) -> DataFrame:
    versions = {table: inputs.version(table) for table in tables}
    return publish_tables(
        changes,
        {table: inputs.table(table) for table in versions},
        inputs,
        versions,
        drop_stale,
    )


def _sync(
    inputs: Inputs, warehouse: Warehouse, table: str, drop_stale: bool
) -> DataFrame:
    with warehouse.transaction() as changes:
        _publish_inputs(changes, inputs, [table], drop_stale)
    return warehouse.read(DOCUMENT_TABLES[table]).drop(*METADATA_COLUMNS)
