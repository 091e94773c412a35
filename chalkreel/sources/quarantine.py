"""Quarantine rejected records with their reject reason so that they can be inspected and resubmitted.

A catalogue table's quarantine also holds orphan records until their parent arrives. They are hash-partitioned by
parent id, so loading a few parents scans only the partitions that contain their children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.intake import ARRIVAL_ORDER
from chalkreel.operators.merging import semi_join
from chalkreel.sources.warehouse import WarehouseSnapshot, Transaction

_QUARANTINE_KEY_COLUMN = "filed_under"


def get_quarantine_table_name(source: str) -> str:
    return f"rejected_{source}"


def quarantine(changes: Transaction, source: str, rejects: DataFrame) -> None:
    """Upsert ``rejects`` into ``rejected_SOURCE``. A record rejected again is stored once, with its latest reason."""
    changes.upsert(
        get_quarantine_table_name(source),
        rejects,
        key=rejects.drop("reject_reason").columns,
    )


def quarantine_records(
    changes: Transaction, table: str, rejects: DataFrame, retracted_df: DataFrame | None
) -> None:
    """Delete the rows in ``retracted_df`` from a catalogue table's quarantine and upsert ``rejects``."""
    keyed_rejects_df = rejects.withColumn(
        _QUARANTINE_KEY_COLUMN,
        F.coalesce("waits_for", F.col("source_id").cast("string")),
    )
    key_columns = [_QUARANTINE_KEY_COLUMN, *ARRIVAL_ORDER, "raw_record"]
    changes.upsert(
        get_quarantine_table_name(table),
        keyed_rejects_df,
        key_columns,
        [_QUARANTINE_KEY_COLUMN],
        retracted_df,
    )


def find_revalidated_records(
    snapshot: WarehouseSnapshot, table: str, validated_df: DataFrame
) -> DataFrame | None:
    """Return quarantined records that were revalidated in ``validated_df``, or ``None`` if no quarantine table exists.

    Records are matched on arrival position and id, since files without record numbers reuse positions across loads.
    """
    if not snapshot.has(get_quarantine_table_name(table)):
        return None
    return semi_join(
        snapshot.read(get_quarantine_table_name(table)).filter("id IS NOT NULL"),
        validated_df,
        [*ARRIVAL_ORDER, "id"],
    )


def find_quarantined_orphans(
    snapshot: WarehouseSnapshot, table: str, reason: str, parents_df: DataFrame
) -> DataFrame:
    """Return the records quarantined for ``reason`` whose missing parent is in ``parents_df``."""
    parent_ids_df = parents_df.select(F.col("id").alias(_QUARANTINE_KEY_COLUMN))
    orphans_df = snapshot.read(
        get_quarantine_table_name(table), keys=parent_ids_df
    ).filter(F.col("reject_reason") == reason)
    return orphans_df.join(parent_ids_df, _QUARANTINE_KEY_COLUMN, "left_semi")
