"""Ingest channels, videos and comments from JSON and CSV files in landing folders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import intake
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.plans.load.catalog import Catalog
from chalkreel.schemas import ddl, empty_table
from chalkreel.session import overridden
from chalkreel.sources.csv_files import (
    FILE_POSITION_SCHEMA,
    literal_path,
    read_csv_table,
)
from chalkreel.sources.inputs import CSV_COLUMNS, DataDir, Inputs, MissingInput
from chalkreel.sources.json_files import read_whole_files
from chalkreel.sources.staged import staged_entries
from chalkreel.streaming.loads import merge_comments, merge_videos
from chalkreel.streaming.micro_batch import MicroBatch, run_load

_OPEN_COST_BYTES = 128 << 10

# Records with an unparseable ``row_no`` sort last.
_UNNUMBERED_SENTINEL = 2**63 - 1
_DISPLAY_COLUMNS = {
    "channels": ("name", "NULL"),
    "videos": ("title_raw", "id_channel"),
    "video_comments": ("text", "id_video"),
}


def stream_import_files(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    channel_dir: str | None = None,
    video_dir: str | None = None,
    comment_dir: str | None = None,
    output_dir: str | None = None,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load channels, videos and comments as JSON and CSV files land in the given folders.

    A record with an unknown parent is quarantined until that parent is stored, then loaded. Files are ordered by
    their numeric name prefix, falling back to their timestamp, and then by name. Comments are ordered by
    ``row_no``, falling back to file order. The result contains the rows of all three tables.

    By default, all pending files form one batch, because every large batch rewrites most of the tables. Setting
    ``files_per_batch`` commits more often at the cost of more rewrites.
    """
    folders = {
        "channels": channel_dir,
        "videos": video_dir,
        "video_comments": comment_dir,
    }
    if not any(folders.values()):
        raise MissingInput("There is no landing folder to watch.")
    catalog = Catalog(Inputs(spark, data_dir), output_dir, create_tables=True)
    with overridden(spark, _get_small_file_settings(spark)):
        arrivals = _stream_new_files(
            spark,
            {table: folder for table, folder in folders.items() if folder},
            files_per_batch,
        )
        run_load(
            "import_files",
            arrivals,
            catalog,
            folders,
            partial(_import_files, spark, fallback_time),
            every,
        )

    display_dfs = (
        catalog.stored(table).selectExpr(f"'{table}'", "id", *columns)
        for table, columns in _DISPLAY_COLUMNS.items()
    )
    return reduce(DataFrame.union, display_dfs).toDF(
        "table_name", "id", "text_value", "parent_id"
    )


def _get_small_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings for small files. By default, Spark starts a listing task per file and assumes a 4 MB open cost."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }


def _stream_new_files(
    spark: SparkSession, folders: Mapping[str, str], files_per_batch: int | None
) -> DataFrame:
    """Stream the ``table`` and ``uri`` of each new file. Contents are read later, so headers may differ between files."""
    reader = spark.readStream.format("binaryFile")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    listings = (
        reader.load(folder).selectExpr(
            f"'{table}' AS table", "_metadata.file_path AS uri"
        )
        for table, folder in folders.items()
    )
    return reduce(DataFrame.union, listings)


def _import_files(
    spark: SparkSession,
    fallback_time: TimestampLike,
    arrivals: DataFrame,
    batch: MicroBatch,
) -> None:
    """Load one micro-batch, parent tables first. Skip tables with no new files and no quarantined records to retry."""
    new_files = sorted(arrivals.collect())
    channel_paths, video_paths, comment_paths = (
        [literal_path(uri) for file_table, uri in new_files if file_table == table]
        for table in _DISPLAY_COLUMNS
    )
    if channel_paths:
        batch.merge(
            "channels",
            intake.validate_channels(
                _read_staged_entries(spark, "channels", channel_paths)
            ),
        )
    if (retry_records := batch.woken("videos")) is not None or video_paths:
        merge_videos(
            batch,
            _read_staged_entries(spark, "videos", video_paths),
            retry_records,
            fallback_time,
        )
    if (retry_records := batch.woken("video_comments")) is not None or comment_paths:
        merge_comments(
            batch,
            _read_comment_feed(spark, comment_paths),
            retry_records,
            fallback_time,
        )


def _read_staged_entries(spark: SparkSession, kind: str, paths: list[str]) -> DataFrame:
    if not paths:
        return staged_entries(empty_table(spark, ddl("staged_files")), kind)
    file_id = _derive_file_id(F.col("file_name"), F.col("landed_at"))
    return staged_entries(
        read_whole_files(spark, paths).withColumns(
            {"kind": F.lit(kind), "file_id": file_id}
        ),
        kind,
    )


def _read_comment_feed(spark: SparkSession, paths: list[str]) -> DataFrame:
    feed = read_csv_table(
        spark, paths, CSV_COLUMNS["comment_feed"] | FILE_POSITION_SCHEMA
    )
    position = F.col("place_in_file")
    origin_columns = {
        "source_id": F.coalesce(
            "row_no",
            _derive_file_id(position.file_name, position.landed_at),
            F.lit(_UNNUMBERED_SENTINEL),
        ),
        "source_name": position.file_name,
        "pos": F.coalesce(position.pos, F.lit(0)),
    }
    return feed.withColumns(origin_columns)


def _derive_file_id(path: Column, landed_at: Column) -> Column:
    numeric_prefix = F.regexp_extract(
        F.substring_index(path, "/", -1), r"^-?\d+", 0
    ).try_cast("bigint")
    return F.coalesce(
        numeric_prefix,
        F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), landed_at
        ),
    )
