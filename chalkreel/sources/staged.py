"""Read and parse staged files awaiting processing. Staging order is ``file_id``, then position within the file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators.ranking import with_running_offset
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.schemas import TABLES, ddl, empty_table
from chalkreel.sources.exports import get_latest_export_path
from chalkreel.sources.json_files import (
    read_whole_files,
    explode_id_lists,
    unpack_keyed_records,
    unpack_records,
)
from chalkreel.sources.storage import Folder

STAGING_FOLDER = "staged"

# Record schema per file kind. A field is a variant if its type varies or null must be distinguished from missing.
RECORD_SCHEMAS = {
    "categories": "id string, title variant",
    "channels": """
        id string, name string, language string, description variant, subscriber_count bigint, banner string,
        custom_url string, handle variant
    """,
    "videos": """
        id_channel string, video_id string, title string, description variant, language variant,
        published_at variant, view_count variant, like_count variant, comment_count variant, duration variant,
        thumbnails variant, video_category_id string, summary string
    """,
    "summaries": "id string, summary string",
    "key_changes": "entity string, old_id string, new_id string",
}


def filter_files_by_kind(staged_files: DataFrame, kind: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``content`` for files of the given kind."""
    return repartition_if_small(staged_files.filter(F.col("kind") == kind)).select(
        "file_id", "file_name", "content"
    )


def staged_entries(staged_files: DataFrame, kind: str) -> DataFrame:
    """Parse JSON files of the given kind into records. Each malformed file yields one row with ``readable`` false."""
    unpack = unpack_keyed_records if kind == "channels" else unpack_records
    return unpack(filter_files_by_kind(staged_files, kind), RECORD_SCHEMAS[kind])


def parse_staged_records(staged_files: DataFrame, kind: str) -> DataFrame:
    """Parse JSON files of the given kind into records, skipping malformed files."""
    return staged_entries(staged_files, kind).filter("readable")


def parse_allow_list_entries(staged_files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``pos`` and ``id`` for each entry in the video allow lists used for audience studies."""
    return explode_id_lists(filter_files_by_kind(staged_files, "allow_list")).drop(
        "file_name"
    )


def read_staging_folder(spark: SparkSession, path: str) -> DataFrame:
    """Build ``staged_files`` from a directory with one subdirectory per kind, numbering files by landing time.

    A subdirectory contains either whole files or JSON Lines exports from the extraction jobs. For exports, only the
    latest version is read, and each line is treated as a single-record file.
    """
    kind_dfs = []
    for kind in Folder(spark, path).names():
        if source_path := get_latest_export_path(spark, f"{path}/{kind}"):
            reader = (
                _read_staged_whole_files
                if source_path.endswith(f"/{kind}")
                else _read_staged_json_lines
            )
            kind_dfs.append(
                reader(spark, source_path, kind).withColumn("kind", F.lit(kind))
            )
    if not kind_dfs:
        return empty_table(spark, ddl("staged_files"))
    files_df = reduce(DataFrame.unionByName, kind_dfs)
    numbered_df = with_running_offset(
        files_df, ["landed_at", "file_name", "block", "line"], F.lit(1), "file_id"
    )
    return numbered_df.select(*TABLES["staged_files"])


def _read_staged_whole_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return read_whole_files(spark, path).selectExpr("*", "0L AS block", "0L AS line")


def _read_staged_json_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    # Channel files are objects keyed by display name. Loads ignore the key, so an empty one is enough.
    content_expr = """concat('{"": ', value, '}')""" if kind == "channels" else "value"
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "CAST(NULL AS TIMESTAMP_NTZ) AS landed_at",
        f"{content_expr} AS content",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )
