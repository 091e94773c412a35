"""Jobs that extract staging records from saved API responses.

Records are written as JSON Lines to ``staged/KIND`` in the output directory, where the load jobs read them.
Error responses, truncated bodies and superseded pages are skipped and never fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.models.inference import TextModel
from chalkreel.models.summary import PROMPT_TEMPLATE
from chalkreel.operators import engagement, extraction, intake
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.operators.enrichment import summarize_videos
from chalkreel.operators.extraction import DEFAULT_REGION, EDUCATIONAL_CATEGORIES
from chalkreel.parallel import run_concurrently
from chalkreel.plans.load.catalog import Catalog
from chalkreel.sources.exports import get_next_export_path
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.json_files import write_json_records
from chalkreel.sources.staged import STAGING_FOLDER, read_staging_folder, staged_entries


def extract_categories(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Stage the video categories that the platform lists for one region."""
    categories = extraction.flatten_categories(
        Inputs(spark, data_dir).table("api_pages"), region
    )
    return _stage_records(categories, output_dir, "categories").withColumnRenamed(
        "channelId", "channel_id"
    )


def extract_channels(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Resolve each requested channel by handle, username or search, and stage its profile.

    An unresolved channel is staged with only its display name, so that the failed lookup is visible.
    """
    inputs = Inputs(spark, data_dir)
    keys = inputs.table("channel_keys")
    pages = inputs.table("api_pages")
    resolved = extraction.resolve_channel_keys(
        keys, pages, extraction.flatten_channels(pages).drop("uploads")
    )
    return _stage_records(
        keys.select("display_name").join(resolved, "display_name", "left"),
        output_dir,
        "channels",
    )


def extract_channel_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    categories: Sequence[str] = EDUCATIONAL_CATEGORIES,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Stage each channel's uploads in the given categories.

    Staged records keep the tag array and all thumbnails. The returned DataFrame has pipe-delimited tags and only
    the default thumbnail URL.
    """
    pages = Inputs(spark, data_dir).table("api_pages")
    videos = _get_channel_uploads(
        extraction.flatten_channels(pages),
        extraction.flatten_videos(pages),
        pages,
        categories,
    )
    staged = _stage_records(
        extraction.attach_category_name(videos, pages, region), output_dir, "videos"
    )
    flat = staged.withColumns(
        {
            "thumbnails": F.expr("thumbnails['default'].url"),
            "tags": F.array_join("tags", "|"),
        }
    )
    return flat.withColumnRenamed("thumbnails", "thumbnail")


def summarize_channel_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    categories: Sequence[str] = EDUCATIONAL_CATEGORIES,
    model: TextModel | None = None,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Stage a summary of each video in the requested channels' search results, filtered by category."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.table("api_pages")
    channels = extraction.resolve_channel_keys(
        inputs.table("channel_keys"), pages, handles_only=True
    )
    search_results = extraction.search_channel_videos(
        channels.selectExpr("id AS id_channel"), pages
    )
    details = extraction.flatten_videos(
        pages, ["title", "description", "video_category_id"]
    )
    videos = search_results.join(
        extraction.filter_by_category(details, categories), "video_id"
    )
    texts = videos.selectExpr("id_channel", "video_id AS id", "title", "description")
    return _stage_records(
        summarize_videos(texts, model, template), output_dir, "summaries"
    )


def crawl_to_engagement(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    categories: Sequence[str] = EDUCATIONAL_CATEGORIES,
) -> DataFrame:
    """Compute channel engagement directly from saved responses. Hidden counts default to 0, as in the load jobs."""
    pages = Inputs(spark, data_dir).table("api_pages")
    channels = extraction.flatten_channels(pages).filter("name != ''")
    details = extraction.flatten_videos(
        pages, ["duration", "like_count", "comment_count", "video_category_id"]
    )
    videos = _get_channel_uploads(channels, details, pages, categories).fillna(
        0, ["like_count", "comment_count"]
    )
    return engagement.compute_channel_engagement(videos, channels)


def crawl_to_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    categories: Sequence[str] = EDUCATIONAL_CATEGORIES,
    region: str = DEFAULT_REGION,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Stage categories, channels and uploads from the saved responses, and load them in a single transaction.

    A video listed by multiple channels is assigned to the existing channel with the lowest id. Returns every row
    of the three tables with its load outcome.
    """
    catalog = Catalog(Inputs(spark, data_dir), output_dir, create_tables=True)
    pages = catalog.inputs.table("api_pages")
    root = catalog.warehouse.root
    channels = extraction.flatten_channels(pages)
    uploads = _get_channel_uploads(
        channels, extraction.flatten_videos(pages), pages, categories
    )
    records_by_kind = {
        "categories": extraction.flatten_categories(pages, region),
        "channels": channels.drop("uploads"),
        # Order matters because the load keeps the first valid record for each video.
        "videos": uploads.repartition("video_id").sortWithinPartitions(
            "video_id", "id_channel"
        ),
    }
    run_concurrently(
        spark,
        [
            partial(_stage_records, df, root, kind)
            for kind, df in records_by_kind.items()
        ],
    )
    get_entries = partial(
        staged_entries, read_staging_folder(spark, f"{root}/{STAGING_FOLDER}")
    )

    with catalog.warehouse.transaction() as txn:
        load_table = partial(catalog.load, txn)
        loaded_categories, loaded_channels = run_concurrently(
            spark,
            [
                lambda: load_table(
                    "categories", intake.validate_categories(get_entries("categories"))
                ),
                lambda: load_table(
                    "channels", intake.validate_channels(get_entries("channels"))
                ),
            ],
        )
        videos = load_table(
            "videos",
            intake.screen_videos(
                get_entries("videos"), loaded_channels, loaded_categories, fallback_time
            ),
        )
    report_dfs = [
        loaded_categories.selectExpr(
            "'categories'", "id", "outcome", "name", "NULL", "NULL"
        ),
        loaded_channels.selectExpr(
            "'channels'", "id", "outcome", "name", "subscriber_count", "NULL"
        ),
        videos.selectExpr(
            "'videos'",
            "id",
            "if(is_new, 'inserted', 'kept')",
            "title_raw",
            "view_count",
            "id_channel",
        ),
    ]
    return reduce(DataFrame.union, report_dfs).toDF(
        "table_name", "id", "outcome", "text_value", "number_value", "id_channel"
    )


def _get_channel_uploads(
    channels: DataFrame, details: DataFrame, pages: DataFrame, categories: Sequence[str]
) -> DataFrame:
    uploads = extraction.list_channel_videos(
        channels.selectExpr("id AS id_channel", "uploads"), pages
    )
    filtered_details = extraction.filter_by_category(details, categories)
    return uploads.join(filtered_details, "video_id").select(
        "id_channel", *details.columns
    )


def _stage_records(records: DataFrame, output_dir: str | None, kind: str) -> DataFrame:
    return write_json_records(
        records,
        get_next_export_path(
            records.sparkSession, output_dir, f"{STAGING_FOLDER}/{kind}"
        ),
    )
