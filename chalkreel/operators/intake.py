"""Validate incoming records before loading them into the catalogue. Batch and streaming loads share these rules.

``screen_videos`` and each ``validate_`` function return one row per record, with the target table's columns and:

- ``source_id`` and ``pos``: the source file or feed row, and the record's position in it;
- ``source_name``: the file name, used as a tie-breaker for files with the same id;
- ``reject_reason``: null for a valid record;
- ``waits_for``: the parent id, if the record was rejected because that parent is missing;
- ``raw_record``: the original input, kept for rejected records only.

An unreadable file produces one rejected row with a null ``pos`` and its full text as the record.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.operators import cleaning
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.operators.constraints import Check, ForeignKey, Rule, with_reject_reason
from chalkreel.schemas import RAGGED_RECORD, TABLES

ARRIVAL_ORDER = ["source_id", "source_name", "pos"]
UNREADABLE_FILE = "unreadable_file"


class ParentReference(NamedTuple):
    """A foreign key reference. A record is rejected with ``reason`` while its ``column`` has no match in ``table``."""

    table: str
    column: str
    reason: str

    def rule(self, rows: DataFrame) -> ForeignKey:
        return ForeignKey(self.reason, self.column, rows)


_CHANNEL_REFERENCE = ParentReference("channels", "id_channel", "unknown_channel")
_CATEGORY_REFERENCE = ParentReference("categories", "id_category", "unknown_category")
_VIDEO_REFERENCE = ParentReference("videos", "id_video", "unknown_video")
PARENT_REFERENCES = {
    "videos": (_CHANNEL_REFERENCE, _CATEGORY_REFERENCE),
    "video_comments": (_VIDEO_REFERENCE,),
}


def validate_categories(entries: DataFrame) -> DataFrame:
    """Validate that each category has an id."""
    return _validate_file_entries(
        cleaning.normalize_categories(entries),
        "categories",
        [Check("null_id", "id IS NULL")],
    )


def validate_channels(entries: DataFrame) -> DataFrame:
    """Validate that each channel has a non-empty id, name and banner, and a subscriber count (0 is allowed)."""
    rules = [
        Check("null_entry", "is_variant_null(record)"),
        *(
            Check(f"empty_{column}", f"coalesce({column}, '') = ''")
            for column in ("id", "name", "banner")
        ),
        Check("null_subscriber_count", "subscriber_count IS NULL"),
    ]
    return _validate_file_entries(
        cleaning.normalize_channels(entries), "channels", rules
    )


def screen_videos(
    entries: DataFrame,
    channels: DataFrame,
    categories: DataFrame,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Validate that each video has an id, a title and an existing channel. Its category must exist or be null."""
    videos = cleaning.normalize_videos(entries, fallback_time)
    return _validate_file_entries(
        videos, "videos", build_video_rules(channels, categories)
    )


def validate_comments(
    feed: DataFrame,
    videos: DataFrame,
    fallback_date: TimestampLike | None = DEFAULT_FALLBACK_TIME,
    scored: bool = True,
) -> DataFrame:
    """Validate that each comment has all fields, a non-empty id, a stored video and, if ``scored``, an integer score.

    The result also includes ``received_at``. Duplicate deliveries are not removed here: deduplication by id drops them
    downstream, and ``rejected`` deduplicates its own output, which shuffles far less data than the full feed would.
    ``row_no`` is not required if the feed already has the ``ARRIVAL_ORDER`` lineage columns.
    """
    lineage_columns = (
        ARRIVAL_ORDER
        if "pos" in feed.columns
        else ["row_no AS source_id", "string(NULL) source_name", "0 AS pos"]
    )
    fields = ", ".join(TABLES["video_comments"])
    ragged_record_expr = RAGGED_RECORD if RAGGED_RECORD in feed.columns else "NULL"
    raw_comments = feed.selectExpr("*", f"struct({fields}) AS record")
    rules = [
        Check(RAGGED_RECORD, f"{ragged_record_expr} IS NOT NULL"),
        Check("empty_id", "coalesce(id, '') = ''"),
        Check("null_video", "id_video IS NULL"),
        _VIDEO_REFERENCE.rule(videos),
        Check("bad_sentiment", f"{scored} AND sentiment_score IS NULL"),
    ]
    return with_reject_reason(
        cleaning.normalize_comments(raw_comments, fallback_date), rules
    ).selectExpr(
        *TABLES["video_comments"],
        "received_at",
        *lineage_columns,
        "reject_reason",
        _missing_parent_expr("video_comments"),
        f"CASE WHEN reject_reason IS NOT NULL THEN coalesce({ragged_record_expr}, to_json(record)) END AS raw_record",
    )


def build_video_rules(channels: DataFrame, categories: DataFrame) -> list[Rule]:
    """Return the not-null and foreign key rules for ``videos``."""
    return [
        Check("null_id", "id IS NULL"),
        Check("null_title", "title_raw IS NULL"),
        Check("null_channel", "id_channel IS NULL"),
        _CHANNEL_REFERENCE.rule(channels),
        _CATEGORY_REFERENCE.rule(categories),
    ]


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter("reject_reason IS NULL").drop(
        "reject_reason", "waits_for", "raw_record"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the source, reject reason, raw content and id of each distinct rejected record or file."""
    columns = (
        "source_id",
        "pos",
        "reject_reason",
        "raw_record",
        "id",
        "source_name",
        "waits_for",
    )
    return validated.filter("reject_reason IS NOT NULL").select(*columns).distinct()


def unreadable_files(entries: DataFrame) -> DataFrame:
    """Return a rejected row for each unreadable staged file, with the file name as the record."""
    return entries.filter("NOT readable").selectExpr(
        "file_id AS source_id",
        "pos",
        f"'{UNREADABLE_FILE}' AS reject_reason",
        "file_name AS raw_record",
    )


def load_report_columns(
    num_read: int,
    num_rejected: int,
    num_unreadable_files: int,
    inserted: int,
    updated: int,
) -> dict[str, Column]:
    """Return load metric columns that reconcile as ``n_read = rejected + inserted + repeated``.

    ``inserted`` counts valid ids that were not already stored, ``repeated`` counts all other valid records, and
    ``updated`` counts the existing rows that were overwritten.
    """
    counts = dict(
        n_read=num_read,
        rejected=num_rejected,
        inserted=inserted,
        updated=updated,
        unreadable_files=num_unreadable_files,
    )
    counts["repeated"] = num_read - num_rejected - inserted
    success_rate = F.lit(100 * inserted / num_read if num_read else 0.0)
    return {
        **{name: F.lit(count).cast("long") for name, count in counts.items()},
        "success_rate": success_rate,
    }


def _validate_file_entries(
    entries: DataFrame, table: str, rules: Sequence[Rule]
) -> DataFrame:
    return with_reject_reason(
        entries, [Check(UNREADABLE_FILE, "NOT readable"), *rules]
    ).selectExpr(
        *TABLES[table],
        "file_id AS source_id",
        "substring_index(file_name, '/', -1) AS source_name",
        "pos",
        "reject_reason",
        _missing_parent_expr(table),
        "CASE WHEN reject_reason IS NOT NULL THEN coalesce(broken_content, to_json(record)) END AS raw_record",
    )


def _missing_parent_expr(table: str) -> str:
    parent_id_exprs = (
        f"if(reject_reason = '{parent.reason}', {parent.column}, NULL), "
        for parent in PARENT_REFERENCES.get(table, ())
    )
    return f"coalesce({''.join(parent_id_exprs)}string(NULL)) AS waits_for"
