"""Batch document lookups by exact key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkreel.operators.ranking import top_k_per_group, top_k_rows


def lookup_documents(
    documents: DataFrame,
    requests: DataFrame,
    on: str = "id",
    per_key: int | None = None,
) -> DataFrame:
    """Join each request to the documents whose ``on`` column equals its ``anchor_id``.

    If ``per_key`` is set, keep at most that many documents per key, choosing the lowest ids.
    """
    if per_key is not None:
        documents = top_k_per_group(documents, [on], ["id"], per_key, "_place").drop(
            "_place"
        )
    return requests.withColumnRenamed("anchor_id", on).join(documents, on)


def head_documents(documents: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` documents by id, with a ``rank`` column."""
    return top_k_rows(documents, ["id"], n)
