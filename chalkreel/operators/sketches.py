"""Fixed-memory approximate aggregations, where an exact result would need state for every distinct text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.engagement import with_channel_id
from chalkreel.operators.ranking import top_k_rows
from chalkreel.scratch import checkpoint

_SKETCH_SCHEMA = pa.schema(
    [("text", pa.string()), ("seen", pa.int64()), ("credit", pa.int64())]
)


def approx_frequent_texts(
    comments: DataFrame, k: int = 15, counters: int = 4_096
) -> DataFrame:
    """Estimate the ``k`` most frequent texts in a single pass, shuffling at most ``counters`` texts per task.

    Each task maintains a Misra-Gries sketch (Agarwal et al., "Mergeable summaries", 2012). Regardless of row order,
    ``est_count`` never overestimates, and underestimates by at most ``total_comments / (counters + 1)``.
    """
    counters = max(counters, k)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, num_rows = _SKETCH_SCHEMA.empty_table(), 0
        for batch in batches:
            sketch = _update_sketch(sketch, batch["text"], counters)
            num_rows = num_rows + len(batch)
        if num_rows:
            # Store the task's row count in its first row only, so the column sums to the table's row count.
            row_counts = np.zeros(len(sketch), np.int64)
            row_counts[0] = num_rows
            yield from pa.table(
                {"text": sketch["text"], "seen": sketch["seen"], "rows": row_counts}
            ).to_batches()

    sketches = checkpoint(
        comments.select("text").mapInArrow(
            sketch_partition, "text string, seen bigint, rows bigint"
        )
    )
    estimates = sketches.groupBy("text").agg(F.sum("seen").alias("est_count"))
    total_comments = sketches.select(F.sum("rows")).scalar()
    return top_k_rows(estimates, [F.desc("est_count"), "text"], k).withColumn(
        "total_comments", total_comments
    )


def approx_channel_profiles(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the comment count, approximate distinct text count, and median and p95 likes per channel id.

    The distinct count has a standard error of 1.6% and the quantiles a rank error of 0.1%. Texts are hashed in the
    task that reads them, so the full text is never shuffled.
    """
    hashed = comments.selectExpr(
        "id_video", "xxhash64(text) AS text_hash", "like_count"
    )
    profiles = (
        with_channel_id(hashed, videos)
        .groupBy("id_channel")
        .agg(
            F.expr("count(*) AS n_comments"),
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(text_hash, 12)) AS distinct_texts"
            ),
            F.expr("percentile_approx(like_count, array(0.5, 0.95), 1000) AS likes"),
        )
    )
    return profiles.selectExpr(
        "* EXCEPT (likes)", "likes[0] AS median_likes", "likes[1] AS p95_likes"
    )


def _update_sketch(sketch: pa.Table, texts: pa.Array, counters: int) -> pa.Table:
    """Merge ``texts`` into the sketch, keep the top ``counters`` entries and subtract the highest evicted credit."""
    counts = pc.value_counts(texts)
    updates = pa.table(
        [counts.field("values"), counts.field("counts"), counts.field("counts")],
        schema=_SKETCH_SCHEMA,
    )
    grouped = pa.concat_tables([sketch, updates]).group_by("text", use_threads=False)
    merged = grouped.aggregate([("seen", "sum"), ("credit", "sum")]).select(
        ["text", "seen_sum", "credit_sum"]
    )
    ranked = merged.rename_columns(_SKETCH_SCHEMA.names).sort_by(
        [("credit", "descending")]
    )
    if len(ranked) <= counters:
        return ranked
    top_entries = ranked.take(np.arange(counters))
    return top_entries.set_column(
        2, "credit", pc.subtract(top_entries["credit"], ranked["credit"][counters])
    )
