"""Apply key updates and deletes to channels, videos and categories while preserving referential integrity.

All changes are validated against the original tables and then applied together, so their order does not matter.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.ranking import last_per_key
from chalkreel.operators.skew import with_group_totals


class Relation(NamedTuple):
    """A foreign key with ON DELETE RESTRICT semantics if ``required``, otherwise ON DELETE SET NULL."""

    table: str
    column: str
    entity: str
    required: bool


ENTITY_OF_TABLE = {"categories": "category", "channels": "channel", "videos": "video"}
RELATIONS = (
    Relation("videos", "id_channel", "channel", required=True),
    Relation("videos", "id_category", "category", required=False),
    Relation("video_comments", "id_video", "video", required=True),
)


def validate_key_changes(
    changes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate key changes and return ``entity``, ``old_id``, ``new_id`` (null for a delete) and ``refusal``.

    Only the latest change per id is kept, and changes to unknown ids are dropped. ``refusal`` is null for a
    valid change, otherwise ``has_children``, ``id_taken`` or ``id_contested``.
    """
    existing_ids = _union(
        tables[table].selectExpr(f"'{entity}' AS entity", "id")
        for table, entity in ENTITY_OF_TABLE.items()
    )
    referenced_ids = _union(
        tables[relation.table]
        .selectExpr(f"'{relation.entity}' AS entity", f"{relation.column} AS old_id")
        .distinct()
        for relation in RELATIONS
        if relation.required
    )
    old_key = ["entity", "old_id"]
    new_key = ["entity", "new_id"]
    latest = last_per_key(
        changes.select(*old_key, "new_id", "file_id", "pos"),
        old_key,
        ["file_id", "pos"],
    )
    matched_changes = latest.join(
        existing_ids.withColumnRenamed("id", "old_id"), old_key, "left_semi"
    )
    flagged_changes = (
        with_group_totals(
            matched_changes,
            new_key,
            {"claims": F.count("*")},
            ["old_id"],
            "claims > 1",
            "left",
        )
        .join(
            existing_ids.selectExpr("entity", "id AS new_id", "true AS taken"),
            new_key,
            "left",
        )
        .join(referenced_ids.withColumn("is_parent", F.lit(True)), old_key, "left")
    )
    reject_reason_expr = """
        CASE WHEN new_id IS NULL AND is_parent THEN 'has_children'
             WHEN taken THEN 'id_taken'
             WHEN claims > 1 THEN 'id_contested' END AS refusal
    """
    return flagged_changes.selectExpr(*old_key, "new_id", reject_reason_expr)


def propagate_key_changes(
    tables: Mapping[str, DataFrame], validated_changes: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables with accepted changes applied, cascading new parent ids to child rows."""
    accepted_changes = validated_changes.filter("refusal IS NULL")
    updated_tables = dict(tables)
    for table, entity in ENTITY_OF_TABLE.items():
        updated_tables[table] = _remap_key(
            updated_tables[table], "id", entity, accepted_changes
        ).filter("id IS NOT NULL")
    for table, column, entity, _ in RELATIONS:
        updated_tables[table] = _remap_key(
            updated_tables[table], column, entity, accepted_changes
        )
    return updated_tables


def _remap_key(
    df: DataFrame, column: str, entity: str, accepted_changes: DataFrame
) -> DataFrame:
    """Replace each changed id in ``column`` with its new id. Deleted ids become null."""
    mapping = accepted_changes.filter(F.col("entity") == entity).select(
        "old_id", "new_id"
    )
    joined = df.join(mapping, F.expr(f"{column} = old_id"), "left")
    return joined.withColumn(
        column, F.expr(f"if(old_id IS NULL, {column}, new_id)")
    ).drop("old_id", "new_id")


def _union(dfs) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
