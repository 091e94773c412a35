"""Enrich raw staged videos with summaries and embeddings, and publish them as search documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkreel.functions.vectors import format_vector
from chalkreel.models.inference import TextModel
from chalkreel.models.summary import PROMPT_TEMPLATE
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.operators.documents import video_fields
from chalkreel.operators.enrichment import embed_text, with_summary_as_topic
from chalkreel.operators.sizing import limit_arrow_batch_size
from chalkreel.plans.documents.publishing import DOCUMENT_TABLES, publish_embedded
from chalkreel.plans.enrich import embeddings
from chalkreel.plans.load.catalog import Catalog
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir, Inputs

_ENRICHED_TABLE = "enriched_videos"
_EMBEDDING_SOURCES = embeddings.VIDEO_EMBEDDING_SOURCES | {
    "title_embedding": "title_raw"
}


def enrich_and_publish_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    summary_model: TextModel | None = None,
    sentence_model: TextModel | None = None,
    template: str = PROMPT_TEMPLATE,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Summarize, load, embed and publish the new staged videos in one commit, ignoring their existing summaries.

    Inference runs only on inserted videos. The topic falls back to the title if summarization fails, and a vector is
    null if embedding fails. Returns the documents for all videos that this job has added to ``output_dir`` across runs.
    """
    inputs = Inputs(spark, data_dir)
    summarize = partial(with_summary_as_topic, model=summary_model, template=template)
    catalog = Catalog(inputs, output_dir, complete=summarize)
    with limit_arrow_batch_size(spark), catalog.warehouse.transaction() as changes:
        new_videos = video_fields(
            catalog.load(
                changes, "videos", catalog.screen("videos", fallback_time)
            ).filter("is_new")
        )
        embedded = embed_text(
            new_videos,
            _EMBEDDING_SOURCES,
            embeddings.sentence_model(inputs, sentence_model),
        )
        publish_embedded(changes, "videos", new_videos, embedded)
        changes.append(_ENRICHED_TABLE, new_videos.select("id"))

    published = catalog.warehouse.read(DOCUMENT_TABLES["videos"]).join(
        catalog.warehouse.read(_ENRICHED_TABLE), "id", "semi"
    )
    formatted_vectors = (
        format_vector(column).alias(column) for column in _EMBEDDING_SOURCES
    )
    # Materialize here; otherwise the caller's action would send the vectors to Python at the default Arrow batch size.
    with limit_arrow_batch_size(spark):
        return materialize_scratch_table(
            published.select(
                "id",
                "id_channel",
                "title_raw",
                "description",
                "topic",
                *formatted_vectors,
            )
        )
