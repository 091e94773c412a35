"""Write a stream to warehouse tables with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkreel.scratch import scratch_scope
from chalkreel.sources.warehouse import Transaction, Warehouse


def run_stream(
    name: str,
    source: DataFrame,
    warehouse: Warehouse,
    merge_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
) -> None:
    """Call ``merge_batch`` on each micro-batch until the input is exhausted or, with ``every``, until the query stops.

    Checkpoints are stored in the warehouse under ``_streams/NAME``. A batch whose tables were committed just
    before a crash is replayed, so ``merge_batch`` must be idempotent. Scratch tables are removed at the end of
    each batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.writeStream.foreachBatch(
        lambda batch_df, _: commit_batch(warehouse, merge_batch, batch_df)
    ).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_batch(
    warehouse: Warehouse,
    merge_batch: Callable[[DataFrame, Transaction], None],
    batch_df: DataFrame,
) -> None:
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        merge_batch(batch_df, txn)
