"""Tests that Arrow batches of vectors sent to Python are capped at a few hundred rows, regardless of partition size."""

from __future__ import annotations

from pyspark.accumulators import AccumulatorParam

from chalkreel.functions import vectors
from chalkreel.functions.matrices import usable_vectors
from chalkreel.plans.documents.publishing import resync_documents
from chalkreel.plans.enrich.new_videos import enrich_and_publish_videos
from tests.support import rows_of, staged, vector_text
from tests.test_loading import video

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


def track_max_batch_size(spark, monkeypatch):
    """Patch ``usable_vectors`` and return an accumulator that tracks the largest batch passed to it."""
    max_batch_size = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    def record_batch_size(column, dims):
        max_batch_size.add(len(column))
        return usable_vectors(column, dims)

    monkeypatch.setattr(vectors, "usable_vectors", record_batch_size)
    return max_batch_size


def test_publishing_parses_small_batches_and_restores_session_config(
    spark, tables, settings, monkeypatch
):
    data = tables(
        videos=[{"id": str(n)} for n in range(1_500)],
        video_vectors=[
            {"id": str(n), "title_embedding": vector_text(1, n)} for n in range(1_500)
        ],
    )
    max_batch_size = track_max_batch_size(spark, monkeypatch)
    with settings(
        {"spark.sql.shuffle.partitions": "1", ARROW_BATCH_SIZE_SETTING: "9000"}
    ):
        assert ("videos", 1_500) in rows_of(
            resync_documents(spark, data), "doc_table", "total"
        )
        assert spark.conf.get(ARROW_BATCH_SIZE_SETTING) == "9000"
    assert 0 < max_batch_size.value <= 512


def test_new_videos_are_published_and_returned_in_small_batches(
    spark, tables, settings, monkeypatch
):
    records = [video(f"v{n}", title=f"Tides {n}") for n in range(1_500)]
    data = tables(channels=[{"id": "c1"}], staged_files=[staged("videos", records)])
    max_batch_size = track_max_batch_size(spark, monkeypatch)
    with settings({"spark.sql.shuffle.partitions": "1"}):
        embedding_rows = rows_of(
            enrich_and_publish_videos(spark, data), "title_embedding"
        )
    assert len(embedding_rows) == 1_500 and all(vector for (vector,) in embedding_rows)
    assert 0 < max_batch_size.value <= 512
