"""Enrich raw comments with sentiment scores and embeddings, and publish them as search documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.functions.vectors import format_vector
from chalkreel.models.inference import TextModel
from chalkreel.models.sentiment import SentimentModel
from chalkreel.operators import intake
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.operators.documents import comment_fields
from chalkreel.operators.enrichment import embed_text, score_sentiment
from chalkreel.operators.score_audit import NEUTRAL_SCORE
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.plans.documents.publishing import DOCUMENT_TABLES, publish_embedded
from chalkreel.plans.enrich import embeddings
from chalkreel.plans.load.catalog import Catalog
from chalkreel.sources.inputs import DataDir, Inputs

_COMMENTS_TABLE = "video_comments"
_ENRICHED_TABLE = "enriched_comments"


def enrich_and_publish_comments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    feed_files: Sequence[str] = (),
    sentiment_model: TextModel | None = None,
    sentence_model: TextModel | None = None,
    fallback_date: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Score, load, embed and publish the feed's new comments in one commit, ignoring any scores in the feed.

    Inference runs only on inserted comments. A comment gets a neutral score if scoring fails, and no vector if
    embedding fails. Returns the documents for all comments that this job has added to ``output_dir`` across runs.
    """
    inputs = Inputs(spark, data_dir, csv_files={"comment_feed": feed_files})
    classifier = sentiment_model or SentimentModel.fit(
        repartition_if_small(inputs.table(_COMMENTS_TABLE))
    )

    def score_comments(comments: DataFrame) -> DataFrame:
        return score_sentiment(comments, "text", classifier).fillna(
            {"sentiment_score": NEUTRAL_SCORE}
        )

    catalog = Catalog(inputs, output_dir, complete=score_comments)
    validated = intake.validate_comments(
        inputs.table("comment_feed"),
        catalog.stored("videos"),
        fallback_date,
        scored=False,
    )
    with catalog.warehouse.transaction() as changes:
        new_comments = comment_fields(
            catalog.load(changes, _COMMENTS_TABLE, validated).filter("is_new")
        )
        embedded = embed_text(
            new_comments,
            {"comment_embedding": "text"},
            embeddings.sentence_model(inputs, sentence_model),
        )
        publish_embedded(changes, _COMMENTS_TABLE, new_comments, embedded)
        changes.append(_ENRICHED_TABLE, new_comments.select("id"))

    published = catalog.warehouse.read(DOCUMENT_TABLES[_COMMENTS_TABLE]).join(
        catalog.warehouse.read(_ENRICHED_TABLE), "id", "semi"
    )
    formatted_vector = format_vector("comment_embedding").alias("comment_embedding")
    return published.select(
        "id", "id_video", "text", "sentiment_score", formatted_vector
    )
