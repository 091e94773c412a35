"""Jobs that export tables as RDF files and load RDF files and table data into the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators.graph_sync import MANAGED_MAPPINGS, diff_graph
from chalkreel.operators.merging import prune_by_batch_keys, anti_join
from chalkreel.operators.patterns import Graph
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.operators.triples import catalog_to_triples, comments_to_triples
from chalkreel.parallel import run_concurrently
from chalkreel.reporting import log_report, create_single_row_df
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.exports import get_next_export_path
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.quarantine import quarantine
from chalkreel.sources.rdf_files import TRIPLE_COLUMNS, write_rdf
from chalkreel.sources.staged import filter_files_by_kind
from chalkreel.sources.turtle import parse_turtle_files
from chalkreel.sources.warehouse import Warehouse
from chalkreel.vocabulary import LOCAL_GRAPH, Namespaces


def export_comment_graph(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Export all comments as N-Triples under ``comments.nt``, and return the triples read back from the export."""
    comments = repartition_if_small(Inputs(spark, data_dir).table("video_comments"))
    triples = comments_to_triples(comments, Namespaces.from_settings(spark.conf))
    return write_rdf(
        triples, get_next_export_path(spark, output_dir, "comments.nt")
    ).drop("o_lang")


def export_catalog_graph(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Export channels (with their external links), categories and videos as N-Triples under ``catalog.nt``."""
    inputs = Inputs(spark, data_dir)
    tables = [inputs.table(name) for name in ("channels", "categories", "videos")]
    triples = catalog_to_triples(*tables, Graph(inputs.table("triples")))
    return write_rdf(
        triples, get_next_export_path(spark, output_dir, "catalog.nt")
    ).drop("o_lang")


def load_graph_files(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Load the staged Turtle files into the local graph, and return that graph's distinct triples.

    Only new triples are appended, so the load is idempotent and existing property values are retained.
    Invalid files are skipped entirely and quarantined in the ``rejected_triples`` table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    existing = (
        warehouse.read("triples")
        if warehouse.has("triples")
        else inputs.table("triples")
    )
    parsed = materialize_scratch_table(
        parse_turtle_files(filter_files_by_kind(inputs.table("staged_files"), "turtle"))
    )
    incoming = (
        parsed.filter("error IS NULL")
        .select(F.lit(LOCAL_GRAPH).alias("graph"), *TRIPLE_COLUMNS)
        .distinct()
    )
    missing = anti_join(
        incoming,
        _get_local_triples(prune_by_batch_keys(existing, incoming, ["s"])),
        TRIPLE_COLUMNS,
    )
    invalid_files = parsed.filter("error IS NOT NULL").selectExpr(
        "file_id", "file_name", "error AS reject_reason"
    )
    with warehouse.transaction() as txn:
        baseline, inserted, _ = run_concurrently(
            spark,
            [
                lambda: (
                    existing
                    if warehouse.has("triples")
                    else txn.append("triples", existing)
                ),
                lambda: txn.append("triples", missing),
                lambda: quarantine(txn, "triples", invalid_files),
            ],
        )
    return (
        _get_local_triples(baseline)
        .withColumn("is_new", F.lit(False))
        .union(inserted.select(*TRIPLE_COLUMNS, F.lit(True)))
    )


def sync_catalog_graph(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Sync the local graph with the four catalog tables by adding missing triples and removing stale ones.

    Manually curated links, subjects absent from the tables and other graphs are left unchanged. The graph is written
    to the ``triples`` table unless that table is already up to date, and change counts are appended to
    ``graph_sync_reports``. Returns every distinct triple in the local graph before or after the sync, with its
    ``change`` type.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    existing = (
        warehouse.read("triples")
        if warehouse.has("triples")
        else inputs.table("triples")
    )
    tables = {name: inputs.table(name) for name in MANAGED_MAPPINGS}
    is_local = F.col("graph") == LOCAL_GRAPH
    metrics = Observation()
    count_exprs = (
        F.count_if(F.col("change") == change).alias(change)
        for change in ("added", "removed", "kept")
    )
    diff = diff_graph(
        existing.filter(is_local), tables, Namespaces.from_settings(spark.conf)
    )
    diff = materialize_scratch_table(diff.observe(metrics, *count_exprs))

    def select_diff_triples(condition: str) -> DataFrame:
        return diff.filter(condition).select(
            F.lit(LOCAL_GRAPH).alias("graph"), *TRIPLE_COLUMNS
        )

    with warehouse.transaction() as txn:
        if metrics.get["removed"] or not warehouse.has("triples"):
            txn.replace(
                "triples",
                existing.filter(~is_local).unionByName(
                    select_diff_triples("change != 'removed'")
                ),
            )
        elif metrics.get["added"]:
            txn.append("triples", select_diff_triples("change = 'added'"))
        report = create_single_row_df(
            spark,
            {
                change: F.lit(count).cast("long")
                for change, count in metrics.get.items()
            },
        )
        log_report("Synchronised", txn.append("graph_sync_reports", report))
    return diff


def _get_local_triples(triples: DataFrame) -> DataFrame:
    return (
        triples.filter(F.col("graph") == LOCAL_GRAPH).select(*TRIPLE_COLUMNS).distinct()
    )
