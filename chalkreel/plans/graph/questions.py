"""Graph queries over the catalog's triples joined with snapshots of external knowledge bases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators import linked_data, local_graph
from chalkreel.operators.linked_data import ContinentGroups
from chalkreel.operators.patterns import Graph
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.vocabulary import CONTINENT_GROUPS


def graph_videos_to_table(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pivot the graph's video properties into typed columns."""
    return local_graph.graph_videos(_graph(spark, data_dir))


def graph_table_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each video's view count in the graph with the ``videos`` table to detect drift."""
    return local_graph.view_count_drift(
        _graph(spark, data_dir), Inputs(spark, data_dir).table("videos")
    )


def top_commented_videos(
    spark: SparkSession, data_dir: DataDir, *, k: int = 20
) -> DataFrame:
    """List the graph's most commented videos with their channel names."""
    return local_graph.top_commented_videos(_graph(spark, data_dir), k)


def videos_per_channel(
    spark: SparkSession, data_dir: DataDir, *, k: int = 10
) -> DataFrame:
    """List the channel names with the most videos in the graph."""
    return local_graph.videos_per_channel(_graph(spark, data_dir), k)


def link_external_facts(
    spark: SparkSession, data_dir: DataDir, *, prefix: str | None = None
) -> DataFrame:
    """Join each linked channel to its triples in the external snapshots, optionally filtered by IRI prefix."""
    return linked_data.join_external_triples(_graph(spark, data_dir), prefix)


def linked_predicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the predicates available in the encyclopedia snapshot for each linked channel."""
    return linked_data.linked_predicates(_graph(spark, data_dir))


def linked_labels(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    preview: bool = False,
    preview_rows: int = 50,
) -> DataFrame:
    """Return each linked channel's English label and description from the knowledge base.

    If ``preview`` is set, the result is sorted and limited to ``preview_rows`` rows.
    """
    labels = linked_data.linked_labels(_graph(spark, data_dir))
    return labels.orderBy(*labels.columns).limit(preview_rows) if preview else labels


def creator_nationality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the creator of each linked channel and their nationality."""
    return linked_data.creator_nationality(_graph(spark, data_dir))


def creator_universities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the universities attended by each linked channel's creators."""
    return linked_data.creator_universities(_graph(spark, data_dir))


def creator_social_handles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the social handles of each linked channel and of its creators."""
    return linked_data.creator_social_handles(_graph(spark, data_dir))


def like_view_ratio_by_birth_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each channel's ratio of maximum likes to maximum views, with its owner's date of birth."""
    return linked_data.like_view_ratio_by_birth_date(_graph(spark, data_dir))


def subscribers_by_continent(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    groups: ContinentGroups = CONTINENT_GROUPS,
) -> DataFrame:
    """Aggregate channel and subscriber counts by the continent group of the creators' origin."""
    return linked_data.subscribers_by_continent(_graph(spark, data_dir), groups)


def top_video_per_channel_category(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    groups: ContinentGroups = CONTINENT_GROUPS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Find the most viewed video per category for each channel in a continent group, skipping excluded names."""
    return linked_data.top_video_per_channel_category(
        _graph(spark, data_dir), groups, exclude
    )


def top_video_per_continent_category(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    groups: ContinentGroups = CONTINENT_GROUPS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Find the most viewed video per continent group and category, skipping excluded channel names."""
    channel_top_videos = top_video_per_channel_category(
        spark, data_dir, groups=groups, exclude=exclude
    )
    return linked_data.top_video_per_continent_category(channel_top_videos)


def same_as_identities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find local and external records that refer to the same entity by following identity links transitively."""
    return linked_data.same_as_identities(_graph(spark, data_dir))


def linked_entity_hops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the external entities reachable from channels and their hop counts, so that snapshots can be pruned."""
    return linked_data.linked_entity_hops(_graph(spark, data_dir))


def _graph(spark: SparkSession, data_dir: DataDir) -> Graph:
    return Graph(Inputs(spark, data_dir).table("triples"))
