"""Data quality checks on incoming records before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import cleaning
from chalkreel.operators.constraints import (
    Check,
    ForeignKey,
    NotExists,
    Rule,
    Unique,
    check_constraints,
)
from chalkreel.operators.intake import build_video_rules
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.staged import parse_staged_records
from chalkreel.sources.warehouse import Warehouse

_SOURCE_POSITION_COLUMNS = ["source_id", "pos"]


def check_staged_constraints(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """List every table constraint that each staged video and incoming comment would violate.

    Invalid records and their failed rules are written to ``constraint_violations``. No other table is modified.
    """
    inputs = Inputs(spark, data_dir)
    existing_videos = inputs.table("videos")
    videos = parse_staged_records(inputs.table("staged_files"), "videos").selectExpr(
        "file_id AS source_id",
        "pos",
        "video_id AS id",
        "title AS title_raw",
        "id_channel",
        "video_category_id AS id_category",
        "record",
    )
    feed = inputs.table("comment_feed").distinct().withColumn("record", F.struct("*"))
    comments = feed.selectExpr(
        "row_no AS source_id", "0 AS pos", "id", "sentiment_score", "id_video", "record"
    )
    comment_rules = [
        Check("null_id", "id IS NULL"),
        Check("null_sentiment", "sentiment_score IS NULL"),
        Check("null_video", "id_video IS NULL"),
        ForeignKey("unknown_video", "id_video", existing_videos),
    ]
    parent_tables = inputs.table("channels"), inputs.table("categories")
    invalid_videos = _find_constraint_violations(
        "videos", videos, build_video_rules(*parent_tables), existing_videos
    )
    invalid_comments = _find_constraint_violations(
        "comments", comments, comment_rules, inputs.table("video_comments")
    )
    with Warehouse(spark, output_dir).transaction() as txn:
        violations = txn.replace(
            "constraint_violations", invalid_videos.unionByName(invalid_comments)
        )
    return violations.selectExpr(
        "source", *_SOURCE_POSITION_COLUMNS, "explode(broken_rules) AS rule", "id"
    )


def normalize_clock_durations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert each staged video's duration from a number or clock-format string to whole seconds."""
    videos = parse_staged_records(
        Inputs(spark, data_dir).table("staged_files"), "videos"
    )
    durations = videos.selectExpr(
        "file_id", "pos", "video_id", "duration AS duration_seconds"
    )
    return cleaning.normalize_clock_durations(durations, "duration_seconds")


def _find_constraint_violations(
    source: str, records: DataFrame, rules: Sequence[Rule], existing: DataFrame
) -> DataFrame:
    # The uniqueness check scans its input twice, so run it before the other rules add their joins.
    primary_key_rules = [
        Unique("repeated_id", "id", _SOURCE_POSITION_COLUMNS),
        NotExists("stored_id", "id", existing),
    ]
    violations = check_constraints(records, [*primary_key_rules, *rules]).filter(
        "size(broken_rules) > 0"
    )
    return violations.selectExpr(
        f"'{source}' AS source",
        *_SOURCE_POSITION_COLUMNS,
        "id",
        "broken_rules",
        "to_json(record) AS record",
    )
