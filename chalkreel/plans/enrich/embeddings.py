"""Embed catalogue text and write the vector files used by publishing and search.

If no model is supplied, jobs that store vectors use the trained word vectors from a data directory, falling back to
feature hashing. They never train implicitly: vectors from different models are not comparable, so the output of
successive runs would be incompatible. For the same reason, re-embed all text after training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.text import tokens
from chalkreel.models.inference import TextModel
from chalkreel.models.latent_words import (
    RANK,
    LatentSemanticModel,
    format_padded_vector,
)
from chalkreel.operators.enrichment import embed_text
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.schemas import VECTOR_DIMENSIONS
from chalkreel.sources.csv_files import write_csv_parts
from chalkreel.sources.exports import get_next_export_path
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.warehouse import Warehouse

WORD_VECTORS_TABLE = "word_vectors"
VIDEO_EMBEDDING_SOURCES = {
    "title_embedding": "title_processed",
    "description_embedding": "description",
    "topic_embedding": "topic",
}


def learn_word_vectors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    rank: int = RANK,
    seed: int = 0,
) -> DataFrame:
    """Train word vectors on all videos and comments, and write the model to the ``word_vectors`` table.

    A video's title, topic and description form one document. ``rank`` is the number of latent dimensions; increase
    it for a catalogue that covers many topics.
    """
    model = fit_catalog_word_model(Inputs(spark, data_dir), rank, seed)
    with Warehouse(spark, output_dir).transaction() as changes:
        word_vectors = changes.replace(WORD_VECTORS_TABLE, model.table)
    return word_vectors.withColumn("vector", format_padded_vector("vector"))


def embed_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Embed the title, description and topic of every video, and write the videos with their vectors as CSV."""
    inputs = Inputs(spark, data_dir)
    embedded = embed_text(
        repartition_if_small(inputs.table("videos")),
        VIDEO_EMBEDDING_SOURCES,
        sentence_model(inputs, model),
        as_text=True,
    )
    return write_csv_parts(
        embedded, get_next_export_path(spark, output_dir, "video_vectors.csv")
    ).select("id", *VIDEO_EMBEDDING_SOURCES)


def embed_comments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    model: TextModel | None = None,
    rows_per_file: int = 10_000,
) -> DataFrame:
    """Embed every comment, and write the comments with their vectors as CSV files of up to ``rows_per_file`` rows."""
    inputs = Inputs(spark, data_dir)
    comments = repartition_if_small(inputs.table("video_comments"))
    embedded = embed_text(
        comments,
        {"comment_embedding": "text"},
        sentence_model(inputs, model),
        as_text=True,
    )
    written = write_csv_parts(
        embedded,
        get_next_export_path(spark, output_dir, "comment_vectors.csv"),
        rows_per_file,
    )
    return written.select("id", "id_video", "comment_embedding")


def fit_catalog_word_model(
    inputs: Inputs, rank: int = RANK, seed: int = 0
) -> LatentSemanticModel:
    """Fit a latent semantic model on all videos and comments."""
    if not 0 < rank <= VECTOR_DIMENSIONS:
        raise ValueError(
            f"An embedding has room for 1 to {VECTOR_DIMENSIONS} directions."
        )
    video_tokens = repartition_if_small(inputs.table("videos")).select(
        F.concat(*map(tokens, ["title_raw", "topic", "description"]))
    )
    corpus = video_tokens.union(
        repartition_if_small(inputs.table("video_comments")).select(tokens("text"))
    ).toDF("tokens")
    return LatentSemanticModel.fit(corpus, rank, seed)


def sentence_model(
    inputs: Inputs, model: TextModel | None
) -> TextModel | LatentSemanticModel | None:
    """Return ``model`` if given, otherwise the stored word model, or ``None`` to use feature hashing."""
    return model or (
        LatentSemanticModel(inputs.table(WORD_VECTORS_TABLE))
        if inputs.has(WORD_VECTORS_TABLE)
        else None
    )
