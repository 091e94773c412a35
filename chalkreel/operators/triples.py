"""Conversion of table rows to RDF triples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel import vocabulary as v
from chalkreel.operators.patterns import Graph
from chalkreel.vocabulary import Namespaces


class Property(NamedTuple):
    """Maps a column to an RDF object: either a literal or the IRI of an entity of kind ``refers_to``."""

    predicate: str
    column: str
    datatype: str | None = None
    refers_to: str | None = None
    is_iri: bool = False


class EntityMapping(NamedTuple):
    """Maps a table's rows to ``vg:KIND_ID`` subjects of a single RDF class."""

    kind: str
    rdf_class: str
    properties: Sequence[Property]


CATEGORY_MAPPING = EntityMapping("category", v.CATEGORY, [Property(v.TITLE, "name")])
CHANNEL_MAPPING = EntityMapping(
    "channel",
    v.CHANNEL,
    [
        Property(v.NAME, "name"),
        Property(v.CHANNEL_ID, "id"),
        Property(v.SUBSCRIBERS, "subscriber_count", "xsd:integer"),
        Property(v.LANGUAGE, "language"),
        Property(v.MAIN_CATEGORY, "category_link", refers_to="category"),
    ],
)
VIDEO_MAPPING = EntityMapping(
    "video",
    v.VIDEO,
    [
        Property(v.TITLE, "title_raw"),
        Property(v.PUBLISHER, "id_channel", refers_to="channel", is_iri=True),
        Property(v.MAIN_CATEGORY, "id_category", refers_to="category", is_iri=True),
        Property(v.VIEWS, "view_count", "xsd:integer"),
        Property(v.LIKES, "like_count", "xsd:integer"),
        Property(v.COMMENT_COUNT, "comment_count", "xsd:integer"),
    ],
)
COMMENT_MAPPING = EntityMapping(
    "comment",
    v.COMMENT,
    [
        Property(v.PUBLICATION_DATE, "published_at", "xsd:date"),
        Property(v.LIKES, "like_count", "xsd:integer"),
        Property(v.PUBLISHED_IN, "id_video", refers_to="video", is_iri=True),
        Property(v.TITLE, "text"),
    ],
)


def address(namespaces: Namespaces, kind: str, id_column: str) -> Column:
    """Build the IRI of the catalogue entity of the given ``kind`` whose id is in ``id_column``."""
    return F.concat(F.lit(f"{namespaces.vg}{kind}_"), id_column)


def entities_to_triples(
    df: DataFrame, mapping: EntityMapping, namespaces: Namespaces
) -> DataFrame:
    """Emit a type triple per row and a triple per non-null mapped value. Ids are unique, so no shuffle is needed."""

    def build_triple_columns(
        predicate: str, value: Column, is_iri: bool, datatype: str | None = None
    ) -> list[Column]:
        return [
            F.lit(namespaces.iri(predicate)),
            value,
            F.lit(is_iri),
            F.lit(datatype and namespaces.iri(datatype)),
        ]

    stack_args = build_triple_columns(
        v.TYPE, F.lit(namespaces.iri(mapping.rdf_class)), True
    )
    for predicate, column, datatype, refers_to, is_iri in mapping.properties:
        value = (
            address(namespaces, refers_to, column)
            if refers_to
            else F.col(column).cast("string")
        )
        stack_args += build_triple_columns(predicate, value, is_iri, datatype)
    stacked = F.stack(F.lit(1 + len(mapping.properties)), *stack_args).alias(
        "p", "o", "o_is_iri", "o_datatype"
    )
    triples = df.select(
        address(namespaces, mapping.kind, "id").alias("s"), stacked
    ).filter("o IS NOT NULL")
    return triples.selectExpr(
        "s",
        "p",
        "o",
        "o_is_iri",
        "string(o_datatype) AS o_datatype",
        "string(NULL) AS o_lang",
    )


def comments_to_triples(comments: DataFrame, namespaces: Namespaces) -> DataFrame:
    """Emit triples for each comment's type, date, likes, video and text. Sentiment is not published."""
    return entities_to_triples(comments, COMMENT_MAPPING, namespaces)


def catalog_to_triples(
    channels: DataFrame, categories: DataFrame, videos: DataFrame, graph: Graph
) -> DataFrame:
    """Emit triples for channels, categories and videos, plus the local graph's external links for those channels."""
    namespaces = graph.namespaces
    subjects = channels.select(
        address(namespaces, CHANNEL_MAPPING.kind, "id").alias("s")
    )
    external_links = (
        graph.triples.filter(F.col("graph") == v.LOCAL_GRAPH)
        .filter(
            F.col("o_is_iri")
            & F.col("p").isin(namespaces.iri(v.SAME_AS), namespaces.iri(v.WEB_PAGE))
        )
        .select("s", "p", "o", "o_is_iri")
        .distinct()
        .join(subjects, "s", "left_semi")
    )
    return (
        entities_to_triples(channels, CHANNEL_MAPPING, namespaces)
        .unionByName(entities_to_triples(categories, CATEGORY_MAPPING, namespaces))
        .unionByName(entities_to_triples(videos, VIDEO_MAPPING, namespaces))
        .unionByName(external_links, allowMissingColumns=True)
    )
