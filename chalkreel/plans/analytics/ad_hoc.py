"""Ad hoc SQL queries over the catalogue."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chalkreel.schemas import CATALOG_TABLES
from chalkreel.sources.inputs import DataDir, Inputs

# Default query: recent videos from channels that meet a subscriber threshold, aggregated by category.
CATEGORY_OVERVIEW = """
    WITH recent AS (
        SELECT v.id, v.id_channel, v.id_category, v.view_count
        FROM videos v JOIN channels c ON c.id = v.id_channel
        WHERE v.published_at >= CAST(:since AS TIMESTAMP_NTZ) AND c.subscriber_count >= :min_subscribers
    ),
    discussion AS (
        SELECT id_video, count(*) AS comments, sum(sentiment_score) AS sentiment
        FROM video_comments
        GROUP BY id_video
    ),
    per_category AS (
        SELECT id_category,
               count(DISTINCT id_channel) AS n_channels,
               count(*) AS n_videos,
               coalesce(sum(view_count), 0) AS total_views,
               coalesce(sum(comments), 0) AS n_comments,
               sum(sentiment) / sum(comments) AS avg_sentiment
        FROM recent LEFT JOIN discussion ON id_video = id
        GROUP BY id_category
    )
    SELECT id_category, name AS category_name, n_channels, n_videos, total_views, n_comments, avg_sentiment
    FROM per_category LEFT JOIN categories ON id = id_category
"""
CATEGORY_OVERVIEW_PARAMETERS = {
    "since": "2020-01-01 00:00:00",
    "min_subscribers": 10_000,
}


def query_catalog_sql(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL over ``categories``, ``channels``, ``videos`` and ``video_comments``.

    Values for ``:name`` parameter markers are bound after parsing, so they are never interpreted as SQL. The four
    table names are scoped to the query; session views with the same names are unaffected.
    """
    if sql is None:
        sql = CATEGORY_OVERVIEW
        parameters = {**CATEGORY_OVERVIEW_PARAMETERS, **(parameters or {})}
    inputs = Inputs(spark, data_dir)
    return query_tables(
        spark, {table: inputs.table(table) for table in CATALOG_TABLES}, sql, parameters
    )


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the query ``sql`` with named ``parameters`` over the given tables."""
    view_names = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {view})" for name, view in view_names.items()
    )
    try:
        for name, df in tables.items():
            df.createTempView(view_names[name])
        return spark.sql(
            f"WITH {ctes} ({sql.strip().rstrip(';')}\n)", args=dict(parameters or {})
        )
    finally:
        for view in view_names.values():
            spark.catalog.dropTempView(view)
