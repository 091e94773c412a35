"""Vector search with free-text queries. Only the requests are embedded at search time.

Pass the ``model`` that produced the stored vectors. Without one, word vectors are trained on the stored texts and
vectors, then cached in ``output_dir`` and reused unless ``retrain`` is set.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.vectors import format_vector
from chalkreel.models.embedding import embedding
from chalkreel.models.inference import TextModel
from chalkreel.models.word_vectors import embed_with_word_vectors, learn_word_vectors
from chalkreel.operators.vector_search import SearchSpec, knn_search
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.plans.search.keywords import HIT_COLUMNS
from chalkreel.plans.search.meaning import theme_hits, topic_hits
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir
from chalkreel.sources.warehouse import Warehouse

_EMBEDDING_COLUMNS_BY_TABLE: Mapping[str, Mapping[str, str]] = {
    "videos": {"title_raw": "title_embedding", "topic": "topic_embedding"},
    "video_comments": {"text": "comment_embedding"},
}


def search_videos_by_typed_text(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    k: int = 10,
    model: TextModel | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Run a semantic video search by free-text title, or by topic within the request's channel and language."""
    data = SearchInputs(spark, data_dir)
    text = F.expr("if(kind = 'title', concat_ws(' ', title, nullif(topic, '')), topic)")
    requests = (
        data.table("search_requests")
        .filter("kind IN ('title', 'topic')")
        .withColumn("text", text)
    )
    queries = _embed_requests(
        requests, model or _word_vectors(data, "videos", output_dir, retrain)
    )

    titles = data.documents("videos", "title_embedding").select("id", "vector")
    hits_by_title = knn_search(
        queries.filter("kind = 'title'").select("request_id", "vector"),
        titles,
        SearchSpec(k),
    )
    hits_by_topic = topic_hits(
        data,
        queries.filter("kind = 'topic'").select(
            "request_id", "vector", "channel_id", "language"
        ),
        k,
    )
    hits = hits_by_title.select(*HIT_COLUMNS).union(hits_by_topic.select(*HIT_COLUMNS))
    return hits.join(queries.select("request_id", "request_vector"), "request_id")


def search_comments_by_typed_theme(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    k: int = 20,
    min_likes: int = 5,
    min_sentiment: int = 1,
    model: TextModel | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Run the same search as ``positive_comments_by_topic`` with a free-text theme."""
    data = SearchInputs(spark, data_dir)
    requests = data.requests("theme", "topic AS text", "min_likes", "min_sentiment")
    requests = requests.fillna({"min_likes": min_likes, "min_sentiment": min_sentiment})
    queries = _embed_requests(
        requests, model or _word_vectors(data, "video_comments", output_dir, retrain)
    )
    hits = theme_hits(data, queries.drop("text", "request_vector"), k).select(
        *HIT_COLUMNS, "total"
    )
    return hits.join(queries.select("request_id", "request_vector"), "request_id")


def _word_vectors(
    data: SearchInputs, table: str, output_dir: str | None, retrain: bool
) -> DataFrame:
    warehouse = Warehouse(data.spark, output_dir)
    cache_table = f"{table}_word_vectors"
    if (
        warehouse.has(cache_table)
        and not retrain
        and not warehouse.read(cache_table).isEmpty()
    ):
        return warehouse.read(cache_table)
    training_dfs = (
        data.documents(table, vector_column).selectExpr(
            f"{text_column} AS text", "vector"
        )
        for text_column, vector_column in _EMBEDDING_COLUMNS_BY_TABLE[table].items()
    )
    with warehouse.transaction() as txn:
        return txn.replace(
            cache_table, learn_word_vectors(reduce(DataFrame.union, training_dfs))
        )


def _embed_requests(requests: DataFrame, model: TextModel | DataFrame) -> DataFrame:
    """Add each request's embedding as ``vector`` and its formatted text as ``request_vector``.

    Requests whose ``text`` contains no letter or digit are dropped.
    """
    valid_requests = requests.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    if isinstance(model, DataFrame):
        queries = valid_requests.join(
            embed_with_word_vectors(valid_requests, model), "request_id"
        )
    else:
        queries = valid_requests.withColumn("vector", embedding("text", model))
    return materialize_scratch_table(queries).withColumn(
        "request_vector", format_vector("vector")
    )
