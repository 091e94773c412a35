"""Queries that join channels to external snapshots through ``owl:sameAs`` links.

A link points from a local subject (``channel``) to an external ``entity``. Unless noted otherwise, links are
followed for one hop, from subject to object, with no inference. Only English labels are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkreel import vocabulary as v
from chalkreel.operators import local_graph as own
from chalkreel.operators.components import connected_components
from chalkreel.operators.local_graph import with_channel_name
from chalkreel.operators.patterns import (
    ENGLISH,
    IRI,
    LITERAL,
    Graph,
    TriplePattern,
    triples_to_table,
)
from chalkreel.operators.reachability import compute_hop_distances
from chalkreel.operators.skew import splittable_join, with_group_totals

ContinentGroups = Mapping[str, Sequence[str]]

LINKS = TriplePattern(v.LOCAL_GRAPH, v.SAME_AS, IRI)
LINKS_IN_ANY_GRAPH = TriplePattern(None, v.SAME_AS, IRI)
LABELS = TriplePattern(v.KNOWLEDGE_BASE, v.LABEL, ENGLISH)
DESCRIPTIONS = TriplePattern(v.KNOWLEDGE_BASE, v.DESCRIPTION, ENGLISH)
CREATORS = TriplePattern(v.KNOWLEDGE_BASE, v.CREATOR, IRI)
CITIZENSHIPS = TriplePattern(v.KNOWLEDGE_BASE, v.CITIZENSHIP, IRI)
PLACES = TriplePattern(v.KNOWLEDGE_BASE, v.PLACE, IRI)
CONTINENTS = TriplePattern(v.KNOWLEDGE_BASE, v.CONTINENT, IRI)
UNIVERSITIES = TriplePattern(v.KNOWLEDGE_BASE, v.UNIVERSITY, IRI)
BIRTH_DATES = TriplePattern(v.KNOWLEDGE_BASE, v.BIRTH_DATE, LITERAL)
SOCIAL_HANDLES = TriplePattern(v.KNOWLEDGE_BASE, v.SOCIAL_HANDLE)

# Patterns needed to resolve a channel's creators and its geographic origin.
_CREATOR_PATTERNS = (own.CHANNELS, own.NAMES, LINKS, CREATORS, LABELS)
_ORIGIN_PATTERNS = (LINKS, CREATORS, CITIZENSHIPS, PLACES, CONTINENTS)


def links(graph: Graph, prefix: str | None = None) -> DataFrame:
    """Return the channel-to-entity links, optionally filtered to entities that start with ``prefix``."""
    pairs = graph.pairs(LINKS, "channel", "entity")
    return pairs.filter(F.col("entity").startswith(prefix)) if prefix else pairs


def join_external_triples(graph: Graph, prefix: str | None = None) -> DataFrame:
    """Join each link to all external triples about its entity, with the graph name in ``source``."""
    fact_columns = ["p", "o", "o_is_iri", "o_datatype", "o_lang"]
    facts = _filter_external_triples(graph).selectExpr(
        "s AS entity", "graph AS source", *fact_columns
    )
    return _join_linked_facts(facts, links(graph, prefix))


def linked_predicates(graph: Graph) -> DataFrame:
    """Join each link to the distinct predicates ``p`` of its entity in the encyclopedia graph."""
    facts = graph.triples.filter(F.col("graph") == v.ENCYCLOPEDIA).selectExpr(
        "s AS entity", "p"
    )
    return _join_linked_facts(facts, links(graph))


def linked_labels(graph: Graph) -> DataFrame:
    """Join channels, including unnamed ones, to their linked entities that have both a label and a description."""
    graph = graph.gather(own.CHANNELS, own.NAMES, LINKS, LABELS, DESCRIPTIONS)
    channels = triples_to_table(
        graph, own.CHANNELS, "channel", {"entity": LINKS}, {"name": own.NAMES}
    )
    texts = graph.pairs(LABELS, "entity", "label").join(
        graph.pairs(DESCRIPTIONS, "entity", "description"), "entity"
    )
    return splittable_join(channels, texts, "entity").select(
        "channel", "name", "entity", "label", "description"
    )


def creator_nationality(graph: Graph) -> DataFrame:
    """Return the ``person`` and ``nationality`` for each linked channel; either may be null.

    There is a person for each labelled creator of the entity, falling back to the entity itself if there are none.
    A missing nationality falls back to the entity's nationality.
    """
    graph = graph.gather(*_CREATOR_PATTERNS, CITIZENSHIPS)
    channels = _linked_channels(graph)
    labels = graph.pairs(LABELS, "subject", "person")
    nationalities = _labelled_objects(graph, CITIZENSHIPS, "nationality")
    creators = (
        graph.pairs(CREATORS, "entity", "subject")
        .join(labels, "subject")
        .join(nationalities, "subject", "left")
    )
    people = (
        channels.select("entity")
        .distinct()
        .join(creators.drop("subject"), "entity", "left")
    )
    people = _fill_nulls_from_entity(
        _fill_nulls_from_entity(people, "person", labels), "nationality", nationalities
    )
    joined = splittable_join(
        with_channel_name(channels, graph), people.distinct(), "entity"
    )
    return (
        joined.select("channel", "channel_name", "person", "nationality")
        .distinct()
        .orderBy("person", "channel")
    )


def creator_universities(graph: Graph) -> DataFrame:
    """Return the labelled universities of each linked entity and its creators, by channel name."""
    graph = graph.gather(*_CREATOR_PATTERNS, UNIVERSITIES)
    return _join_person_facts(
        graph, _labelled_objects(graph, UNIVERSITIES, "university")
    )


def creator_social_handles(graph: Graph) -> DataFrame:
    """Return the social handles of each linked entity and its creators, by channel name."""
    graph = graph.gather(*_CREATOR_PATTERNS, SOCIAL_HANDLES)
    return _join_person_facts(graph, graph.pairs(SOCIAL_HANDLES, "subject", "handle"))


def channel_continents(
    graph: Graph, groups: ContinentGroups = v.CONTINENT_GROUPS
) -> DataFrame:
    """Return distinct (``channel``, ``continent_group``) pairs for linked subjects, regardless of RDF type.

    An entity's countries are its creators' citizenships. If it has no creator, or a creator has no citizenship,
    the entity's own citizenships are added, falling back to its places.
    """
    graph = graph.gather(*_ORIGIN_PATTERNS)
    channels = links(graph, graph.namespaces.wd)
    citizenships = graph.pairs(CITIZENSHIPS, "subject", "country")
    creators = graph.pairs(CREATORS, "entity", "subject").join(
        citizenships, "subject", "left"
    )
    countries = (
        channels.select("entity")
        .distinct()
        .join(creators.drop("subject").distinct(), "entity", "left")
    )
    countries = _fill_nulls_from_entity(countries, "country", citizenships)
    countries = _fill_nulls_from_entity(
        countries, "country", graph.pairs(PLACES, "subject", "country")
    )

    group_exprs = [
        F.when(
            F.col("continent").isin(*map(graph.namespaces.iri, continents)), group_name
        )
        for group_name, continents in groups.items()
    ]
    lookup = graph.pairs(CONTINENTS, "country", "continent")
    country_groups = lookup.select(
        "country", F.explode(F.array(*group_exprs)).alias("continent_group")
    ).dropna()
    entity_groups = countries.join(country_groups, "country").drop("country").distinct()
    return (
        channels.join(entity_groups, "entity")
        .select("channel", "continent_group")
        .distinct()
    )


def subscribers_by_continent(
    graph: Graph, groups: ContinentGroups = v.CONTINENT_GROUPS
) -> DataFrame:
    """Count the channels in each continent group and sum their maximum subscriber counts."""
    graph = graph.gather(own.CHANNELS, own.SUBSCRIBERS, *_ORIGIN_PATTERNS)
    counts = triples_to_table(
        graph, own.CHANNELS, "channel", {"subscribers": own.SUBSCRIBERS}
    )
    max_counts = counts.groupBy("channel").agg(
        F.max("subscribers").alias("subscribers")
    )
    return (
        channel_continents(graph, groups)
        .join(max_counts, "channel")
        .groupBy("continent_group")
        .agg(
            F.count("*").alias("num_channels"),
            F.sum("subscribers").alias("total_subscribers"),
        )
    )


def top_video_per_channel_category(
    graph: Graph,
    groups: ContinentGroups = v.CONTINENT_GROUPS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the most viewed videos per channel and category, including ties, for channels in a continent group.

    Videos are ranked first, so a top video with no title, channel name or category name is dropped rather than
    replaced by the runner-up. Channel names in ``exclude`` are filtered out.
    """
    required = {
        "channel": own.PUBLISHERS,
        "category": own.CATEGORIES,
        "views": own.VIEWS,
    }
    graph = graph.gather(
        own.VIDEOS, own.TITLES, own.NAMES, *required.values(), *_ORIGIN_PATTERNS
    )
    rank = F.rank().over(
        Window.partitionBy("channel", "category").orderBy(F.desc("views"))
    )
    top_videos = (
        triples_to_table(graph, own.VIDEOS, "video", required)
        .withColumn("place", rank)
        .filter("place = 1")
    )
    return (
        with_channel_name(top_videos, graph)
        .filter(~F.col("channel_name").isin(list(exclude)))
        .join(graph.pairs(own.TITLES, "video", "title"), "video")
        .join(graph.pairs(own.TITLES, "category", "category_name"), "category")
        .join(channel_continents(graph, groups), "channel")
        .select(
            "continent_group",
            "channel",
            "category",
            "video",
            "title",
            "category_name",
            "channel_name",
            "views",
        )
    )


def top_video_per_continent_category(top_videos: DataFrame) -> DataFrame:
    """Reduce ``top_video_per_channel_category`` to one most viewed video per continent group and category name."""
    best = top_videos.groupBy("continent_group", "category_name").agg(
        F.expr("max(struct(views, title, channel_name)) AS best")
    )
    return best.select(
        "continent_group",
        "category_name",
        "best.title",
        "best.channel_name",
        "best.views",
    )


def like_view_ratio_by_birth_date(graph: Graph) -> DataFrame:
    """Return each channel's ratio of maximum likes to maximum views, ordered by the owner's birth date.

    The two maxima may come from different videos.
    """
    graph = graph.gather(
        own.VIDEOS,
        own.PUBLISHERS,
        own.VIEWS,
        own.LIKES,
        own.CHANNELS,
        own.NAMES,
        LINKS,
        BIRTH_DATES,
    )
    per_video = triples_to_table(
        graph, own.VIDEOS, "video", {"channel": own.PUBLISHERS}
    )
    for column, pattern in (("views", own.VIEWS), ("likes", own.LIKES)):
        max_counts = (
            graph.pairs(pattern, "video", column)
            .groupBy("video")
            .agg(F.max(column).alias(column))
        )
        per_video = per_video.join(max_counts, "video", "left")
    per_channel = per_video.groupBy("channel").agg(
        F.max("views").alias("max_views"), F.max("likes").alias("max_likes")
    )
    birth_dates = graph.pairs(BIRTH_DATES, "entity", "birth_date")
    owners = (
        _linked_channels(graph).join(birth_dates, "entity").drop("entity").distinct()
    )
    return (
        with_channel_name(owners, graph)
        .join(per_channel.dropna(), "channel")
        .select("channel", "channel_name", "birth_date", "max_views", "max_likes")
        .withColumn("ratio", F.try_divide("max_likes", "max_views"))
        .orderBy("birth_date", "channel")
    )


def same_as_identities(graph: Graph) -> DataFrame:
    """Resolve each linked ``iri`` to its ``owl:sameAs`` connected component, using undirected links from all graphs."""
    graph = graph.gather(LINKS_IN_ANY_GRAPH, own.CHANNELS)
    members = connected_components(graph.pairs(LINKS_IN_ANY_GRAPH, "src", "dst"))
    channels = graph.subjects(own.CHANNELS, "node").withColumn(
        "is_channel", F.lit(True)
    )
    aggregates = {
        "canonical_iri": F.min("node"),
        "n_members": F.count("*"),
        "n_channels": F.count("is_channel"),
    }
    identities = with_group_totals(
        members.join(channels, "node", "left"), ["component"], aggregates, ["node"]
    )
    return identities.selectExpr("node AS iri", *aggregates)


def linked_entity_hops(graph: Graph) -> DataFrame:
    """Return each ``entity`` reachable from a linked one via external triples, with its hops and nearest channel."""
    edges = (
        _filter_external_triples(graph)
        .filter("o_is_iri")
        .selectExpr("s AS src", "o AS dst")
    )
    distances = compute_hop_distances(
        edges, links(graph).selectExpr("entity AS node", "channel AS origin")
    )
    return distances.selectExpr("node AS entity", "hops", "origin AS nearest_channel")


def _filter_external_triples(graph: Graph) -> DataFrame:
    return graph.triples.filter(F.col("graph") != v.LOCAL_GRAPH)


def _linked_channels(graph: Graph) -> DataFrame:
    """Return the knowledge base links whose subject is typed as a channel."""
    return links(graph, graph.namespaces.wd).join(
        graph.subjects(own.CHANNELS, "channel"), "channel"
    )


def _join_linked_facts(facts: DataFrame, channel_links: DataFrame) -> DataFrame:
    """Join links to facts, filtering to linked entities early because snapshots are far larger than that subset."""
    linked_facts = facts.distinct().join(
        channel_links.select("entity").distinct(), "entity", "left_semi"
    )
    return splittable_join(channel_links, linked_facts, "entity").select(
        "channel", *facts.columns
    )


def _labelled_objects(graph: Graph, pattern: TriplePattern, column: str) -> DataFrame:
    """Return each ``subject`` matching the pattern, with the labels of its objects in ``column``."""
    objects = graph.pairs(pattern, "subject", "object")
    return objects.join(graph.pairs(LABELS, "object", column), "object").drop("object")


def _fill_nulls_from_entity(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Fill nulls in ``column`` from ``lookup``, joining ``entity`` to ``subject``. Each match produces a row."""
    fallback = lookup.selectExpr("subject AS _subject", f"{column} AS _spare")
    joined = df.join(
        fallback, F.expr(f"entity = _subject AND {column} IS NULL"), "left"
    )
    return joined.withColumn(column, F.coalesce(column, "_spare")).drop(
        "_subject", "_spare"
    )


def _join_person_facts(graph: Graph, facts: DataFrame) -> DataFrame:
    """Return ``channel_name``, ``person`` and the ``facts`` whose ``subject`` is a linked entity or its creator."""
    channels = (
        with_channel_name(_linked_channels(graph), graph)
        .select("channel_name", "entity")
        .distinct()
    )
    labelled = facts.join(graph.pairs(LABELS, "subject", "person"), "subject", "left")
    creator_facts = (
        graph.pairs(CREATORS, "entity", "subject")
        .join(labelled, "subject")
        .drop("subject")
    )
    all_facts = labelled.withColumnRenamed("subject", "entity").unionByName(
        creator_facts
    )
    columns = ["channel_name", "person", *facts.drop("subject").columns]
    return (
        channels.join(all_facts, "entity").select(*columns).distinct().orderBy(*columns)
    )
