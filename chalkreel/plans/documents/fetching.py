"""Look up documents by key and report on vector coverage."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.vectors import parsed_vector, vector_norm, vector_status
from chalkreel.operators import lookups
from chalkreel.operators.documents import KINDS, compute_vector_coverage
from chalkreel.parallel import run_concurrently
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.schemas import VIDEO_VECTOR_COLUMNS
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir, Inputs


class _Lookup(NamedTuple):
    """A lookup that filters rows by SQL ``condition`` and joins column ``on`` to the anchor ids of one request kind."""

    relation: str
    request_kind: str
    on: str
    condition: str = "true"


_LOOKUPS = {
    "videos": [
        _Lookup("video", "video", "id"),
        _Lookup("channel_video", "channel", "id_channel"),
    ],
    "video_comments": [
        _Lookup("comment", "comment", "id"),
        _Lookup("video_comment", "video", "id_video", "text != ''"),
    ],
}


def lookup_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fetch each requested video and comment, each requested video's comments and each requested channel's videos.

    A video's comments exclude those with empty text. For videos, ``has_vector`` refers to the title embedding. If the
    published documents mirror a table, partitions are pruned to the requested keys; otherwise the table is scanned.
    """
    data = SearchInputs(spark, data_dir)
    return DataFrame.union(
        *run_concurrently(
            spark, [partial(_run_lookups, data, table) for table in _LOOKUPS]
        )
    )


def head_comment_vectors(
    spark: SparkSession, data_dir: DataDir, *, n: int = 100, with_vectors: bool = False
) -> DataFrame:
    """Preview the vectors of the ``n`` comments with the lowest ids.

    Each row has the vector's first element, last element and norm, plus the full vector if ``with_vectors`` is set.
    """
    data = SearchInputs(spark, data_dir)
    head_ids = lookups.head_documents(data.table("video_comments").select("id"), n)
    vectors = data.vectors("video_comments", "comment_embedding", head_ids)
    previews = head_ids.join(
        vectors.withColumn("vector", parsed_vector("vector")), "id", "left"
    ).select(
        "rank",
        "id",
        F.element_at("vector", 1).alias("vector_first"),
        F.element_at("vector", -1).alias("vector_last"),
        vector_norm("vector").alias("vector_norm"),
        "vector",
    )
    return previews if with_vectors else previews.drop("vector")


def vector_coverage_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each vector field, count the searchable stored rows and break down the rest by failure reason."""
    inputs = Inputs(spark, data_dir)
    video_coverage = compute_vector_coverage(
        inputs.table("videos"), inputs.table("video_vectors"), VIDEO_VECTOR_COLUMNS
    )
    comment_coverage = compute_vector_coverage(
        inputs.table("video_comments"),
        inputs.table("comment_vectors"),
        ["comment_embedding"],
    )
    return video_coverage.union(comment_coverage)


def _run_lookups(data: SearchInputs, table: str) -> DataFrame:
    is_mirrored = data.is_mirrored(table)

    def run_lookup(lookup: _Lookup) -> DataFrame:
        requests = data.requests(lookup.request_kind, "anchor_id")
        keys = requests.select(F.col("anchor_id").alias(lookup.on))
        if is_mirrored:
            candidates = data.outlines(table, keys)
        else:
            candidates = data.part(table, keys).select(
                "id", KINDS[table].parent, F.col(KINDS[table].text).alias("text")
            )
        matches = lookups.lookup_documents(
            candidates.filter(lookup.condition), requests, lookup.on
        )
        relation = F.lit(lookup.relation).alias("relation")
        return matches.select(
            "request_id", relation, *candidates.drop(KINDS[table].parent).columns
        )

    matches = reduce(DataFrame.union, map(run_lookup, _LOOKUPS[table]))
    if is_mirrored:
        return matches
    # Only the vectors of matched rows are shuffled and parsed.
    matches = materialize_scratch_table(matches)
    vectors = data.vectors(table, KINDS[table].vectors[0], matches)
    statuses = vectors.select("id", vector_status("vector").alias("status"))
    return matches.join(statuses, "id", "left").selectExpr(
        *matches.columns, "status <=> 'usable' AS has_vector"
    )
