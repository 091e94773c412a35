"""Approximate nearest neighbor (ANN) semantic search. Scores are exact, but some true top-k hits may be missed.

``candidates`` is the approximate number of indexed vectors compared with each query. If unset, it is derived from
``k`` and the index size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkreel.functions.text import null_if_empty
from chalkreel.operators.unit_vectors import absolute_sum, with_unit_vectors
from chalkreel.operators.vector_index import nearest_peers
from chalkreel.parallel import run_concurrently
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.plans.search.keywords import join_video_details
from chalkreel.plans.search.meaning import comment_queries
from chalkreel.plans.search.stored_vectors import (
    COMMENT_INDEX,
    TITLE_INDEX,
    TOPIC_INDEX,
)
from chalkreel.schemas import empty_table
from chalkreel.scratch import checkpoint
from chalkreel.sources.inputs import DataDir
from chalkreel.sources.warehouse import Warehouse

VIDEO_DETAILS = (
    "title_raw",
    "topic",
    "language",
    "duration_seconds",
    "view_count",
    "like_count",
    "published_at",
    "id_channel",
)

_HITS_SCHEMA = "request_id bigint, rank int, id string, score double"


def approx_similar_comments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    k: int = 50,
    candidates: int | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Find other comments semantically similar to each query comment, using the index in ``output_dir``.

    The index is built or refreshed first, as in ``refresh_vector_index``.
    """
    inputs = SearchInputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as txn:
        _, queries = run_concurrently(
            spark,
            [
                lambda: COMMENT_INDEX.refresh(inputs, txn, rebuild),
                lambda: checkpoint(
                    with_unit_vectors(comment_queries(inputs).drop("id_video"))
                ),
            ],
        )
    index = COMMENT_INDEX.open(warehouse)
    return (
        index.search(queries, k, candidates)
        if index
        else empty_table(spark, _HITS_SCHEMA)
    )


def refresh_vector_index(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh the comment index in ``output_dir``, indexing only new and updated vectors.

    The index is built if it does not exist. Set ``rebuild`` to retrain the cells once the index has grown
    severalfold. Returns each comment indexed before or after the refresh, with its ``change`` type and the
    ``unit_sum`` of its stored vector as a checksum.
    """
    inputs = SearchInputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as txn:
        index_changes = COMMENT_INDEX.refresh(inputs, txn, rebuild)
    checksums = warehouse.read(COMMENT_INDEX.name).select(
        "id", absolute_sum("vector").alias("unit_sum")
    )
    comments = checksums.join(index_changes, "id", "full").join(
        inputs.table("video_comments"), "id", "left"
    )
    return comments.selectExpr(
        "id", "id_video", "coalesce(change, 'unchanged') AS change", "unit_sum"
    )


def approx_search_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    k: int = 10,
    candidates: int | None = None,
    fields: Sequence[str] = VIDEO_DETAILS,
    rebuild: bool = False,
) -> DataFrame:
    """Run title and topic searches against the indexes in ``output_dir``, building or refreshing them first.

    Topic searches are filtered by the request's channel and language. Regardless of filter selectivity, a request
    returns ``k`` hits if at least ``k`` videos match. Each hit includes the video columns listed in ``fields``.
    """
    inputs = SearchInputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as txn:
        run_concurrently(
            spark,
            [
                partial(spec.refresh, inputs, txn, rebuild)
                for spec in (TITLE_INDEX, TOPIC_INDEX)
            ],
        )

    def search_by_title() -> DataFrame:
        queries = with_unit_vectors(inputs.requests("title", "query_vector vector"))
        index = TITLE_INDEX.open(warehouse)
        return (
            index.search(queries, k, candidates, filters=())
            if index
            else empty_table(spark, _HITS_SCHEMA)
        )

    def search_by_topic() -> DataFrame:
        requests = inputs.requests(
            "topic", "query_vector AS vector", "channel_id AS id_channel", "language"
        )
        queries = with_unit_vectors(
            requests.withColumns(
                {name: null_if_empty(name) for name in TOPIC_INDEX.facets}
            )
        )
        index = TOPIC_INDEX.open(warehouse)
        return (
            index.search_by_facets(queries, k, candidates)
            if index
            else empty_table(spark, _HITS_SCHEMA)
        )

    return join_video_details(
        DataFrame.union(*run_concurrently(spark, [search_by_title, search_by_topic])),
        inputs,
        fields,
    )


def approx_related_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    k: int = 10,
    candidates: int | None = None,
) -> DataFrame:
    """Find each video's nearest neighbors by title embedding, and write them to the ``related_videos`` table."""
    videos = (
        SearchInputs(spark, data_dir)
        .documents("videos", "title_embedding")
        .select("id", "vector")
    )
    related = nearest_peers(checkpoint(with_unit_vectors(videos)), k, candidates)
    with Warehouse(spark, output_dir).transaction() as txn:
        return txn.replace(
            "related_videos", related.withColumnRenamed("request_id", "id_video")
        )
