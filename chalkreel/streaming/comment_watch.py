"""Streaming aggregations over the comment feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import intake
from chalkreel.operators.engagement import HIGHEST_NEGATIVE_SCORE, with_channel_id
from chalkreel.operators.merging import prune_by_batch_keys, semi_join
from chalkreel.operators.ranking import first_per_key
from chalkreel.parallel import run_concurrently
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.warehouse import Transaction, Warehouse
from chalkreel.streaming.runner import run_stream

_DAILY_KEY_COLUMNS = ["id_channel", "published_on"]
_DAILY_SUMS = ["n", "n_negative", "n_late", "score_sum"]
_DAILY_SCHEMA = "id_channel string, published_on date, " + ", ".join(
    f"{name} bigint" for name in _DAILY_SUMS
)
_STORED_COUNTS = "stored_text_counts"
_TEXT_COUNTS_SCHEMA = "text string, n_new bigint, n_stored bigint, first_received timestamp_ntz, last_received timestamp_ntz"


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily comment counts and sentiment per channel in the ``daily_sentiment`` table.

    Comments are deduplicated to the valid row with the lowest ``row_no``. The ``counted_comments`` table stores each
    comment's contribution so it can be retracted if a lower ``row_no`` arrives. Unparseable dates form their own group.
    A day whose comments were all retracted stays in the table with ``n = 0`` but is excluded from the result.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def merge_batch(feed: DataFrame, txn: Transaction) -> None:
        inputs.refresh()
        incoming = materialize_scratch_table(
            _compute_daily_contributions(feed, inputs.table("videos"))
        )
        existing = prune_by_batch_keys(
            warehouse.read("counted_comments", incoming.schema, incoming),
            incoming,
            ["id"],
        )
        joined = incoming.join(
            existing.selectExpr("id", "row_no AS counted_row", "adds AS takes_back"),
            "id",
            "left",
        )
        updates = joined.filter("counted_row IS NULL OR row_no < counted_row")
        if warehouse.has("counted_comments"):
            # The updates are read several times, so avoid recomputing the join. The first batch has nothing to join.
            updates = materialize_scratch_table(updates)
        daily_sums = _update_daily_sums(warehouse, updates)
        run_concurrently(
            spark,
            [
                lambda: txn.upsert(
                    "counted_comments", updates.select(*incoming.columns), ["id"]
                ),
                lambda: txn.upsert("daily_sentiment", daily_sums, _DAILY_KEY_COLUMNS),
            ],
        )

    run_stream(
        "daily_sentiment",
        inputs.stream("comment_feed", files_per_batch),
        warehouse,
        merge_batch,
        every,
    )
    daily_sums = warehouse.read("daily_sentiment", or_empty=_DAILY_SCHEMA).filter(
        "n > 0"
    )
    return daily_sums.selectExpr(
        "* EXCEPT (score_sum)", "score_sum / n AS avg_sentiment"
    )


def stream_duplicate_groups(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``repeated_texts`` table of feed texts that occur more than once, counting stored comments too.

    Rows with a missing or already stored id are ignored. The ``seen_postings`` table tracks each (id, text) pair,
    so redeliveries are deduplicated while an edited comment counts once per distinct text. Stored texts are
    aggregated into ``stored_text_counts`` only when the comment table has changed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def merge_batch(feed: DataFrame, txn: Transaction) -> None:
        inputs.refresh()
        stored_comments = inputs.table("video_comments")
        incoming = materialize_scratch_table(
            _find_unstored_comments(feed, stored_comments)
        )
        seen = prune_by_batch_keys(
            warehouse.read("seen_postings", "id string, text string", incoming),
            incoming,
            ["id"],
        )
        comments = incoming.join(
            seen.withColumn("seen", F.lit(True)), ["id", "text"], "left"
        )
        previous_counts = warehouse.read("text_tallies", _TEXT_COUNTS_SCHEMA, incoming)
        if (version := inputs.version("video_comments")) != warehouse.note(
            _STORED_COUNTS
        ):
            digest_counts = stored_comments.groupBy(_hash_text()).agg(
                F.count("*").alias("n_stored")
            )
            txn.replace(_STORED_COUNTS, digest_counts, filed_by=["digest"])
            txn.notes[_STORED_COUNTS] = version
        texts = incoming.select("text").distinct()
        stored_counts = txn.read(_STORED_COUNTS, keys=incoming.select(_hash_text()))
        text_counts = materialize_scratch_table(
            _update_text_counts(texts, comments, previous_counts, stored_counts)
        )
        run_concurrently(
            spark,
            [
                lambda: txn.upsert(
                    "seen_postings", incoming.select("id", "text"), ["id", "text"]
                ),
                lambda: txn.upsert("text_tallies", text_counts, ["text"]),
                lambda: txn.upsert(
                    "repeated_texts",
                    text_counts.filter("n_new + n_stored > 1"),
                    ["text"],
                ),
            ],
        )

    run_stream(
        "duplicate_groups",
        inputs.stream("comment_feed", files_per_batch),
        warehouse,
        merge_batch,
        every,
    )
    return warehouse.read("repeated_texts", or_empty=_TEXT_COUNTS_SCHEMA)


def _compute_daily_contributions(feed: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each comment's lowest valid ``row_no`` and that row's contribution (``adds``) to the daily sums."""
    valid_comments = intake.filter_valid_records(
        intake.validate_comments(feed, videos, fallback_date=None)
    )
    deduplicated = first_per_key(
        valid_comments.drop("text", "like_count"), ["id"], ["source_id"]
    )
    batch_videos = prune_by_batch_keys(
        videos, feed.selectExpr("id_video AS id"), ["id"]
    )
    contribution_sql = f"""
        struct(
            id_channel,
            published_at AS published_on,
            1L AS n,
            if(sentiment_score <= {HIGHEST_NEGATIVE_SCORE}, 1L, 0L) AS n_negative,
            if(date(received_at) > published_at, 1L, 0L) AS n_late,
            bigint(sentiment_score) AS score_sum) AS adds
    """
    return with_channel_id(deduplicated, batch_videos).selectExpr(
        "id", "source_id AS row_no", contribution_sql
    )


def _update_daily_sums(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply the contributions and retractions in ``updates`` and return the new sums for the affected days."""
    retractions = updates.filter("takes_back IS NOT NULL").select("takes_back.*")
    deltas = updates.select("adds.*").union(
        retractions.select(*_DAILY_KEY_COLUMNS, *(-F.col(name) for name in _DAILY_SUMS))
    )
    previous_sums = semi_join(
        warehouse.read("daily_sentiment", _DAILY_SCHEMA, deltas),
        deltas.select(*_DAILY_KEY_COLUMNS).distinct(),
        _DAILY_KEY_COLUMNS,
    )
    return (
        previous_sums.union(deltas)
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _DAILY_SUMS))
    )


def _find_unstored_comments(feed: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``text``) pairs whose id is not stored, with their first and last received times."""
    grouped = feed.filter("id != ''").groupBy(
        "id", F.expr("coalesce(text, '')").alias("text")
    )
    received_ranges = grouped.agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return received_ranges.join(
        prune_by_batch_keys(stored_comments, feed, ["id"]), "id", "left_anti"
    )


def _hash_text() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _update_text_counts(
    texts: DataFrame,
    comments: DataFrame,
    previous_counts: DataFrame,
    stored_counts: DataFrame,
) -> DataFrame:
    """Return updated counts for the batch's ``texts``, refreshing ``n_stored`` from ``stored_counts``."""
    stored_matches = (
        texts.select("text", _hash_text()).join(stored_counts, "digest").drop("digest")
    )
    partial_counts = (
        comments.selectExpr(
            "text",
            "if(seen, 0L, 1L) AS n_new",
            "0L AS n_stored",
            "first_received",
            "last_received",
        )
        .unionByName(
            previous_counts.join(texts, "text", "left_semi").withColumn(
                "n_stored", F.lit(0)
            )
        )
        .unionByName(stored_matches, allowMissingColumns=True)
    )
    return partial_counts.groupBy("text").agg(
        F.sum("n_new").alias("n_new"),
        F.sum("n_stored").alias("n_stored"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
