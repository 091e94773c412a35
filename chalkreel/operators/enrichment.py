"""Enrich records with summaries, sentiment and embeddings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.text import WORD_CHARACTERS, null_if_empty
from chalkreel.models.embedding import embedding
from chalkreel.models.inference import TextModel, predict
from chalkreel.models.key_sentence import select_key_sentence, sentences
from chalkreel.models.latent_words import LatentSemanticModel
from chalkreel.models.sentiment import SentimentModel
from chalkreel.models.summary import PROMPT_TEMPLATE, summarize_offline, build_prompt
from chalkreel.operators.cleaning import MAX_TOPIC_LENGTH, VIDEO_COUNT_COLUMNS
from chalkreel.operators.ranking import last_per_key
from chalkreel.operators.skew import splittable_join
from chalkreel.schemas import VECTOR_DIMENSIONS
from chalkreel.scratch import materialize_scratch_table

# Prompt text that summary models are known to echo, in removal order.
PROMPT_ECHO_PATTERNS = (
    r"This are the title and description[^.\n]*\.",
    r"Here you[^:\n]*:",
    r"\(do not take in count urls and social media\)",
)

# A sentence that appears in at least this many of a channel's videos is treated as channel or sponsor boilerplate.
BOILERPLATE_MIN_VIDEOS = 3

# Placeholder for a missing summary. The misspelling is kept to match existing stored topics.
NO_SUMMARY = "No summary avaliable"

# Labels for scores 1 to 5 on the sentiment and star-rating scales.
SENTIMENT_LABELS = ("Very Negative", "Negative", "Neutral", "Positive", "Very Positive")
STAR_LABELS = ("1 star", "2 stars", "3 stars", "4 stars", "5 stars")
NEUTRAL_LABEL = "Neutral"

# Maximum input length of a star-rating model, in code points.
STAR_MODEL_MAX_CHARS = 512


def summarize_videos(
    videos: DataFrame, model: TextModel | None = None, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Add a ``summary`` generated from each row's ``template`` prompt, with an offline fallback if the model fails."""
    prompt = build_prompt(template)
    predictions = [predict(prompt, model)] if model else []
    return videos.withColumn(
        "summary", F.coalesce(*predictions, summarize_offline(prompt, template))
    )


def with_summary_as_topic(
    videos: DataFrame, model: TextModel | None = None, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Set each stored video's ``topic`` to its cleaned summary, or its title if the model fails or returns no words."""
    prompt = build_prompt(template)
    summary = predict(prompt, model) if model else summarize_offline(prompt, template)
    cleaned = clean_summaries(
        videos.withColumn("title", F.col("title_raw")).withColumn("topic", summary),
        "topic",
    )
    topic = F.when(
        F.col("topic").rlike(f"[{WORD_CHARACTERS}]"), F.col("topic")
    ).otherwise(F.col("title_raw"))
    return cleaned.withColumn("topic", F.substring(topic, 1, MAX_TOPIC_LENGTH)).select(
        *videos.columns
    )


def extract_key_sentences(
    videos: DataFrame, boilerplate_min_videos: int = BOILERPLATE_MIN_VIDEOS
) -> DataFrame:
    """Return the most central description sentence per ``id`` as ``summary``, with ``n_sentences`` and ``centrality``.

    Sentences found in at least ``boilerplate_min_videos`` of the channel's videos are excluded. If none remain, the
    title is used instead. Counts are grouped by channel and sentence, so a large channel does not become a hot key.
    """
    segmented = videos.select(
        "id", "id_channel", "title_raw", sentences("description").alias("sentences")
    )
    exploded = segmented.select(
        "id", "id_channel", F.explode_outer("sentences").alias("sentence")
    )
    counts = exploded.groupBy("id_channel", "sentence").agg(
        F.count("sentence").alias("videos")
    )
    boilerplate = exploded.join(
        materialize_scratch_table(
            counts.filter(F.col("videos") >= boilerplate_min_videos)
        ),
        ["id_channel", "sentence"],
    )
    with_boilerplate = segmented.join(
        materialize_scratch_table(
            boilerplate.groupBy("id").agg(F.collect_list("sentence").alias("stock"))
        ),
        "id",
        "left",
    )

    candidates = with_boilerplate.selectExpr(
        "id", "title_raw", "array_except(sentences, coalesce(stock, array())) AS own"
    )
    return candidates.withColumn(
        "best", select_key_sentence(F.col("title_raw"), F.col("own"))
    ).selectExpr(
        "id",
        "coalesce(get(own, best.place), title_raw) AS summary",
        "size(own) AS n_sentences",
        "best.centrality",
    )


def clean_summaries(
    df: DataFrame,
    column: str = "summary",
    patterns: Sequence[str] = PROMPT_ECHO_PATTERNS,
) -> DataFrame:
    """Remove all matches of each pattern from ``column``, in order and without trimming, and add a ``changed`` flag."""
    cleaned = F.col(column)
    for pattern in patterns:
        cleaned = F.regexp_replace(cleaned, pattern, "")
    return df.withColumns(
        {column: cleaned, "changed": ~cleaned.eqNullSafe(F.col(column))}
    )


def merge_summaries(
    videos: DataFrame, summaries: DataFrame, placeholder: str = NO_SUMMARY
) -> DataFrame:
    """Merge the latest staged summary into each staged video, falling back to its own summary, then ``placeholder``.

    ``source`` records which one was used. ``record`` is serialised to JSON with that summary and with null or missing
    counts set to 0; its other fields are unchanged. ``zero_filled`` is the number of fields that were set to 0.
    """
    non_null_summaries = summaries.filter("summary IS NOT NULL").selectExpr(
        "id AS video_id", "summary AS merged", "file_id", "pos"
    )
    latest = last_per_key(non_null_summaries, ["video_id"], ["file_id", "pos"]).select(
        "video_id", "merged"
    )
    missing_fields = [
        F.when(F.isnull(name) | F.is_variant_null(name), name)
        for name in (*VIDEO_COUNT_COLUMNS, "duration")
    ]
    projected = videos.select(
        "file_id",
        "pos",
        "video_id",
        "summary",
        "record",
        F.array_compact(F.array(*missing_fields)).alias("gaps"),
    )
    merged = splittable_join(projected, latest, "video_id", "left").withColumns(
        {
            "source": F.expr(
                "nvl2(merged, 'merged', nvl2(summary, 'own', 'placeholder'))"
            ),
            "summary": F.coalesce("merged", "summary", F.lit(placeholder)),
        }
    )
    record_expr = """
        to_json(map_concat(
            map_filter(
                coalesce(try_cast(record AS map<string, variant>), map()),
                (name, value) -> name != 'summary' AND NOT array_contains(gaps, name)),
            map_from_arrays(gaps, array_repeat(0::variant, size(gaps))),
            map('summary', summary::variant))) AS record
    """
    return merged.selectExpr(
        "file_id",
        "pos",
        "video_id",
        "summary",
        "source",
        "size(gaps) AS zero_filled",
        record_expr,
    )


def score_sentiment(
    df: DataFrame, column: str, model: SentimentModel | TextModel
) -> DataFrame:
    """Add a sentiment ``label`` for the full text and its ``sentiment_score``, which is null for an unknown label.

    Null or empty text, or a model failure, results in a neutral label for that row only.
    """
    label = F.coalesce(
        _predict_label(null_if_empty(column), model, SENTIMENT_LABELS),
        F.lit(NEUTRAL_LABEL),
    )
    score = F.nullifzero(
        F.array_position(F.lit(list(SENTIMENT_LABELS)), F.col("label"))
    ).cast("int")
    return df.withColumn("label", label).withColumn("sentiment_score", score)


def label_sentiment(
    df: DataFrame, column: str, model: SentimentModel | TextModel
) -> DataFrame:
    """Add a star ``sentiment_label`` for the text truncated to the model's limit, and its length as ``chars_seen``."""
    truncated = F.substring(column, 1, STAR_MODEL_MAX_CHARS)
    return df.withColumns(
        {
            "chars_seen": F.length(truncated),
            "sentiment_label": _predict_label(truncated, model, STAR_LABELS),
        }
    )


def embed_text(
    df: DataFrame,
    columns: Mapping[str, str],
    model: TextModel | LatentSemanticModel | None = None,
    dims: int = VECTOR_DIMENSIONS,
    as_text: bool = False,
) -> DataFrame:
    """Add an embedding column for each entry in ``columns``, which maps output names to input text columns."""
    if isinstance(model, LatentSemanticModel):
        return model.embed(df, columns, dims, as_text)
    return df.withColumns(
        {name: embedding(text, model, dims, as_text) for name, text in columns.items()}
    )


def _predict_label(
    text: Column, model: SentimentModel | TextModel, labels: Sequence[str]
) -> Column:
    if isinstance(model, SentimentModel):
        return F.element_at(F.lit(list(labels)), model.score(text))
    return predict(text, model)
