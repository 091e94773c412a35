"""Score the sentiment of incoming comments. If no model is supplied, one is trained on the stored comments' scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.models.inference import TextModel
from chalkreel.models.sentiment import SentimentModel
from chalkreel.operators.enrichment import label_sentiment, score_sentiment
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.sources.csv_files import write_csv_parts
from chalkreel.sources.exports import get_next_export_path
from chalkreel.sources.inputs import DataDir, Inputs


def score_comment_sentiment(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    feed_files: Sequence[str] = (),
    model: TextModel | None = None,
) -> DataFrame:
    """Assign each incoming comment a sentiment score from 1 to 5, and write the scored feed as CSV.

    The feed is read from the CSV files or directories in ``feed_files``, defaulting to the ``comment_feed`` input.
    """
    inputs = Inputs(spark, data_dir, csv_files={"comment_feed": feed_files})
    classifier = model or SentimentModel.fit(
        repartition_if_small(inputs.table("video_comments"))
    )
    scored = score_sentiment(
        inputs.table("comment_feed").distinct(), "text", classifier
    )
    written = write_csv_parts(
        scored, get_next_export_path(spark, output_dir, "comment_feed.csv")
    )
    return written.select("row_no", "id", "label", "sentiment_score")


def label_comment_stars(
    spark: SparkSession, data_dir: DataDir, *, model: TextModel | None = None
) -> DataFrame:
    """Label each incoming comment with one to five stars, truncating its text to the rating model's input limit."""
    inputs = Inputs(spark, data_dir)
    classifier = model or SentimentModel.fit(
        repartition_if_small(inputs.table("video_comments"))
    )
    comments = inputs.table("comment_feed").select("row_no", "id", "text").distinct()
    return label_sentiment(comments, "text", classifier).drop("text")
