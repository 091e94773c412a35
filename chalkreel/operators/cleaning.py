"""Normalize raw records to the schemas of the catalogue tables.

The record-level functions add the target table's columns and preserve the others, such as the record's position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    NumericType,
    StringType,
    TimeType,
    VariantType,
)

from chalkreel.functions.json_values import (
    get_json_number,
    get_json_string,
    text_or_default,
)
from chalkreel.functions.numbers import integer, truncated_number, parse_integer
from chalkreel.functions.text import null_if_empty, coalesce_to_empty
from chalkreel.functions.times import (
    parse_calendar_date,
    parse_hms_seconds,
    parse_epoch_millis,
    parse_iso_duration_seconds,
    parse_iso_timestamp,
    timestamp_literal,
)

TimestampLike = dt.datetime | dt.date | str

# Fallback for unparseable publication times. It is fixed rather than "now" to keep reruns deterministic.
DEFAULT_FALLBACK_TIME = "2025-11-01"

# Defaults for a video with no language or thumbnail, and the maximum length of its topic column.
DEFAULT_LANGUAGE = "en"
NO_THUMBNAIL = "No thumbnail available"
MAX_TOPIC_LENGTH = 500

VIDEO_COUNT_COLUMNS = ("view_count", "like_count", "comment_count")


def normalize_counts(
    rows: DataFrame, columns: Sequence[str], lenient: bool = False, default: int = 0
) -> DataFrame:
    """Convert ``columns`` to bigint by truncating numbers and parsing integer strings, falling back to ``default``.

    With ``lenient``, strings such as ``'3.7'`` or ``'1.2e3'`` are also parsed and truncated.
    """
    parse_text = truncated_number if lenient else integer

    def parse_count(column: str) -> Column:
        number, text = _extract_number_and_text(rows, column)
        return F.coalesce(truncated_number(number), parse_text(text), F.lit(default))

    return rows.withColumns({column: parse_count(column) for column in columns})


def normalize_timestamps(
    rows: DataFrame, column: str, fallback: TimestampLike = DEFAULT_FALLBACK_TIME
) -> DataFrame:
    """Convert ``column`` from ISO 8601 text or numeric epoch millis to a UTC timestamp, defaulting to ``fallback``."""
    number, text = _extract_number_and_text(rows, column)
    timestamp = F.coalesce(
        parse_iso_timestamp(text),
        parse_epoch_millis(number),
        timestamp_literal(fallback),
    )
    return rows.withColumn(column, timestamp)


def normalize_dates(
    rows: DataFrame, column: str, fallback: TimestampLike | None = DEFAULT_FALLBACK_TIME
) -> DataFrame:
    """Parse the part of ``column`` before the first ``T`` as a date, defaulting to ``fallback``."""
    fallback_value = F.lit(None) if fallback is None else timestamp_literal(fallback)
    return rows.withColumn(
        column, F.coalesce(parse_calendar_date(column), fallback_value.cast("date"))
    )


def normalize_iso_durations(rows: DataFrame, column: str) -> DataFrame:
    """Convert ``column`` from an ISO 8601 duration such as ``PT1H2M3S`` to whole seconds, or null if invalid."""
    return rows.withColumn(column, parse_iso_duration_seconds(column))


def normalize_clock_durations(rows: DataFrame, column: str) -> DataFrame:
    """Convert ``column`` from a number, ``H:M:S`` string, interval or time of day to whole seconds, defaulting to 0."""
    data_type = rows.schema[column].dataType
    if isinstance(data_type, DayTimeIntervalType):
        seconds = F.col(column).cast("interval second").cast("bigint")
    elif isinstance(data_type, TimeType):
        seconds = parse_hms_seconds(F.col(column).cast("string"))
    else:
        number, text = _extract_number_and_text(rows, column)
        seconds = F.coalesce(truncated_number(number), parse_hms_seconds(text))
    return rows.withColumn(column, F.coalesce(seconds, F.lit(0)))


def normalize_categories(records: DataFrame) -> DataFrame:
    """Map staged category records to the ``categories`` schema."""
    return records.withColumn("name", text_or_default(F.col("title"), "")).drop("title")


def normalize_channels(records: DataFrame) -> DataFrame:
    """Map staged channel records to the ``channels`` schema, storing the handle in ``category_link``."""
    return records.withColumns(
        {
            "language": coalesce_to_empty("language"),
            "description": text_or_default(F.col("description"), ""),
            "category_link": F.coalesce(
                null_if_empty("custom_url"), text_or_default(F.col("handle"), "")
            ),
        }
    ).drop("custom_url", "handle")


def normalize_videos(
    records: DataFrame, fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME
) -> DataFrame:
    """Map staged video records to the ``videos`` schema. An explicitly null duration stays null."""
    flagged = records.withColumn("_unknown_duration", F.is_variant_null("duration"))
    typed = normalize_timestamps(
        normalize_counts(flagged, [*VIDEO_COUNT_COLUMNS, "duration"]),
        "published_at",
        fallback_time,
    )
    thumbnail = get_json_string(
        F.try_variant_get("thumbnails", "$.default.url", "variant")
    )
    normalized = typed.withColumns(
        {
            "title_processed": F.col("title"),
            "description": text_or_default(F.col("description"), ""),
            "language": text_or_default(F.col("language"), DEFAULT_LANGUAGE),
            "duration": F.expr("CASE WHEN NOT _unknown_duration THEN duration END"),
            "thumbnails": F.coalesce(thumbnail, F.lit(NO_THUMBNAIL)),
            "topic": F.substring(
                F.coalesce(null_if_empty("summary"), "title"), 1, MAX_TOPIC_LENGTH
            ),
        }
    )
    column_mapping = {
        "video_id": "id",
        "title": "title_raw",
        "video_category_id": "id_category",
    }
    return normalized.withColumnsRenamed(column_mapping).drop(
        "_unknown_duration", "summary"
    )


def normalize_comments(
    feed: DataFrame, fallback_date: TimestampLike | None = DEFAULT_FALLBACK_TIME
) -> DataFrame:
    """Map comment feed rows to the ``video_comments`` schema. Non-integer sentiment scores become null."""
    typed = normalize_dates(
        normalize_counts(feed, ["like_count"], lenient=True),
        "published_at",
        fallback_date,
    )
    return typed.withColumns(
        {
            "text": coalesce_to_empty("text"),
            "sentiment_score": parse_integer("sentiment_score"),
        }
    )


def _extract_number_and_text(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Split ``column`` by value type into ``(number, text)`` string columns, at most one of which is non-null."""
    data_type = rows.schema[column].dataType
    value = F.col(column)
    null_string = F.expr("CAST(NULL AS STRING)")
    if isinstance(data_type, VariantType):
        return get_json_number(value), get_json_string(value)
    if isinstance(data_type, NumericType):
        return value.cast("string"), null_string
    if isinstance(data_type, StringType):
        return null_string, value
    raise TypeError(
        f"Column {column} is {data_type.simpleString()}, not text, a number or a variant."
    )
