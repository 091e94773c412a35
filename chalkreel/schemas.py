"""Schemas of the input tables. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VECTOR_DIMENSIONS = 384

CATALOG_TABLES = ("categories", "channels", "videos", "video_comments")
VIDEO_VECTOR_COLUMNS = ("title_embedding", "description_embedding", "topic_embedding")

TABLES: dict[str, dict[str, str]] = {
    "categories": {"id": "string", "name": "string"},
    "channels": {
        "id": "string",
        "name": "string",
        "language": "string",
        "description": "string",
        "subscriber_count": "bigint",
        "banner": "string",
        "category_link": "string",
    },
    "videos": {
        "id": "string",
        "title_raw": "string",
        "title_processed": "string",
        "description": "string",
        "published_at": "timestamp_ntz",
        "language": "string",
        "duration": "bigint",
        "view_count": "bigint",
        "like_count": "bigint",
        "thumbnails": "string",
        "comment_count": "bigint",
        "topic": "string",
        "id_channel": "string",
        "id_category": "string",
    },
    "video_comments": {
        "id": "string",
        "text": "string",
        "published_at": "date",
        "like_count": "bigint",
        "sentiment_score": "int",
        "id_video": "string",
    },
    "channel_keys": {
        "display_name": "string",
        "prefer": "string",
        "fallback": "string",
    },
    "api_pages": {
        "page_id": "bigint",
        "endpoint": "string",
        "request_key": "string",
        "page_token": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    "staged_files": {
        "file_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "comment_feed": {
        "row_no": "bigint",
        "id": "string",
        "text": "string",
        "published_at": "string",
        "like_count": "string",
        "sentiment_score": "string",
        "id_video": "string",
        "received_at": "timestamp_ntz",
    },
    "video_vectors": {
        "row_no": "bigint",
        "id": "string",
        **dict.fromkeys(VIDEO_VECTOR_COLUMNS, "string"),
    },
    "comment_vectors": {
        "row_no": "bigint",
        "id": "string",
        "comment_embedding": "string",
    },
    "triples": {
        "graph": "string",
        "s": "string",
        "p": "string",
        "o": "string",
        "o_is_iri": "boolean",
        "o_datatype": "string",
        "o_lang": "string",
    },
    "search_requests": {
        "request_id": "bigint",
        "kind": "string",
        "title": "string",
        "topic": "string",
        "channel_id": "string",
        "language": "string",
        "anchor_id": "string",
        "min_likes": "bigint",
        "min_sentiment": "int",
        "query_vector": "array<float>",
    },
}

# Column holding the raw text of a malformed CSV record whose field count does not match the header.
RAGGED_RECORD = "ragged_record"

# Older exports and databases misspell this column; readers accept either name.
LEGACY_COLUMN_NAMES = {"suscriber_count": "subscriber_count"}


def ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = (
        schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS {row_type}) AS row) LIMIT 0"
    )
