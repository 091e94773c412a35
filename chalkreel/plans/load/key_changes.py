"""Apply staged key updates and deletes to the catalog."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import key_changes
from chalkreel.operators.key_changes import ENTITY_OF_TABLE, RELATIONS
from chalkreel.parallel import run_concurrently
from chalkreel.plans.load.catalog import Catalog
from chalkreel.schemas import CATALOG_TABLES
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.quarantine import quarantine
from chalkreel.sources.staged import parse_staged_records

_APPLIED_FILES = "applied_key_change_files"
_LAST_CHANGES = "last_key_changes"


def propagate_key_changes(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Apply key updates and deletes to channels, videos and categories.

    Each change either cascades to child rows or is rejected and written to ``rejected_key_changes``. The four
    tables are committed atomically, so readers never see orphaned rows. Changes are not idempotent, so the commit
    also records the processed files, and later runs skip them. Returns one row per remaining row of each table.
    """
    catalog = Catalog(Inputs(spark, data_dir), output_dir)
    warehouse = catalog.warehouse
    files = catalog.inputs.table("staged_files").filter("kind = 'key_changes'")
    files = files.withColumn(
        "digest", F.expr("sha2(to_json(struct(file_name, landed_at, content)), 256)")
    )
    if warehouse.has(_APPLIED_FILES):
        files = files.join(warehouse.read(_APPLIED_FILES), "digest", "left_anti")
    if not (warehouse.has(_APPLIED_FILES) and files.isEmpty()):
        _apply_change_files(catalog, files)
    validated_changes = warehouse.read(_LAST_CHANGES)
    return reduce(
        DataFrame.union,
        (
            _build_key_change_report(table, catalog.stored(table), validated_changes)
            for table in CATALOG_TABLES
        ),
    )


def _apply_change_files(catalog: Catalog, files: DataFrame) -> None:
    tables = {table: catalog.stored(table) for table in CATALOG_TABLES}
    requested_changes = parse_staged_records(files, "key_changes")
    with catalog.warehouse.transaction() as txn:
        validated_changes = txn.replace(
            _LAST_CHANGES, key_changes.validate_key_changes(requested_changes, tables)
        )
        updated_tables = key_changes.propagate_key_changes(tables, validated_changes)
        run_concurrently(
            catalog.spark,
            [
                *(
                    partial(txn.replace, table, df)
                    for table, df in updated_tables.items()
                ),
                partial(
                    quarantine,
                    txn,
                    "key_changes",
                    validated_changes.filter("refusal IS NOT NULL"),
                ),
                partial(txn.append, _APPLIED_FILES, files.select("digest")),
            ],
        )


def _build_key_change_report(
    table: str, df: DataFrame, validated_changes: DataFrame
) -> DataFrame:
    """Return each row's old and new id, its foreign keys, and whether a change targeting it was rejected."""
    if table in ENTITY_OF_TABLE:
        table_changes = validated_changes.filter(
            F.col("entity") == ENTITY_OF_TABLE[table]
        )
        df = df.join(
            table_changes.selectExpr(
                "nvl2(refusal, old_id, new_id) AS id", "old_id", "refusal"
            ),
            "id",
            "left",
        )
    else:
        df = df.selectExpr("*", "NULL AS old_id", "NULL AS refusal")
    parent_key = next(
        (
            relation.column
            for relation in RELATIONS
            if relation.table == table and relation.required
        ),
        "NULL",
    )
    return df.selectExpr(
        f"'{table}' AS table_name",
        "coalesce(old_id, id) AS old_id",
        "id",
        f"string({parent_key}) AS parent_id",
        "id_category" if table == "videos" else "string(NULL) AS id_category",
        "refusal IS NOT NULL AS refused",
    )
