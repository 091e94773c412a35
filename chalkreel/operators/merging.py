"""Merge a batch into a table by key, using exact, null-safe key comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.ranking import first_per_key
from chalkreel.operators.sizing import is_broadcastable


def upsert_with_outcome(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert the last ``batch`` row per key into ``target``, adding an ``outcome``: inserted, updated or kept."""
    values = F.struct(*(column for column in target.columns if column not in key))
    stored = target.select(*key, values.alias("stored"))
    incoming = batch.select(
        *key, values.alias("incoming"), F.struct(*order).alias("position")
    )
    merged = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.expr("any_value(stored, true) AS stored"),
            F.expr("max_by(incoming, position) AS incoming"),
        )
    )
    outcome = "CASE WHEN stored IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'kept' ELSE 'updated' END"
    upserted = merged.selectExpr(
        *key, "coalesce(incoming, stored) AS chosen", f"{outcome} AS outcome"
    )
    return upserted.select(*key, "chosen.*", "outcome").select(
        *target.columns, "outcome"
    )


def new_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first ``batch`` row for each key missing from ``target``, projected to the target's columns."""
    deduplicated = first_per_key(
        batch.select(*target.columns, *_get_extra_columns(order, target)), key, order
    )
    return anti_join(
        deduplicated.select(*target.columns),
        prune_by_batch_keys(target, batch, key),
        key,
    )


def prune_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune ``table`` before a join with ``batch``, keeping at least every row whose key is in the batch.

    An outer or anti join cannot broadcast its preserved side, so even a tiny batch would shuffle the whole table.
    If the batch's keys are broadcastable and the table's are not, a semi join filters the table during its scan.
    """
    keys = batch.select(*key)
    return (
        semi_join(table, keys, key)
        if not is_broadcastable(table.select(*key)) and is_broadcastable(keys)
        else table
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return _filter_by_key(df, other, key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return _filter_by_key(df, other, key, "left_anti")


def _filter_by_key(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(
        *(f"`{column}` AS `_other_{column}`" for column in key)
    )
    return df.join(
        other_keys,
        F.expr(" AND ".join(f"`{column}` <=> `_other_{column}`" for column in key)),
        how,
    )


def _get_extra_columns(columns: Sequence[str], table: DataFrame) -> list[str]:
    return [column for column in columns if column not in table.columns]
