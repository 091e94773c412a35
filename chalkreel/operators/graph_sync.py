"""Diff a graph against its source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel import vocabulary as v
from chalkreel.operators import triples
from chalkreel.operators.triples import EntityMapping, entities_to_triples
from chalkreel.vocabulary import Namespaces

# A channel's language and main category are curated manually in the graph, as are its external links.
_CURATED_PREDICATES = (v.LANGUAGE, v.MAIN_CATEGORY)
_MANAGED_CHANNEL_PROPERTIES = [
    prop
    for prop in triples.CHANNEL_MAPPING.properties
    if prop.predicate not in _CURATED_PREDICATES
]

# The properties for which each table is the source of truth.
MANAGED_MAPPINGS = {
    "categories": triples.CATEGORY_MAPPING,
    "channels": triples.CHANNEL_MAPPING._replace(
        properties=_MANAGED_CHANNEL_PROPERTIES
    ),
    "videos": triples.VIDEO_MAPPING,
    "video_comments": triples.COMMENT_MAPPING,
}


def diff_graph(
    existing: DataFrame, tables: Mapping[str, DataFrame], namespaces: Namespaces
) -> DataFrame:
    """Return each distinct triple in ``existing`` or expected by ``MANAGED_MAPPINGS``, with its ``change`` type.

    An expected triple missing from the graph is ``added``. An unexpected one is ``removed`` if its subject is a stored
    row and its predicate is managed by that row's table. All others are ``kept``. Triples are compared exactly, so a
    count without its datatype, or a title with a language tag, is replaced.
    """
    expected = reduce(
        DataFrame.union,
        (
            entities_to_triples(tables[name], MANAGED_MAPPINGS[name], namespaces)
            for name in tables
        ),
    )
    combined = existing.selectExpr(*expected.columns, "true AS is_held").union(
        expected.selectExpr("*", "false")
    )
    compared = combined.groupBy(*expected.columns).agg(
        F.expr("any(is_held) AS held"), F.expr("any(NOT is_held) AS wanted")
    )

    # Expected triples are the vast majority and can skip the subject join. Both branches share one shuffle.
    expected_changes = compared.filter("wanted").selectExpr(
        *expected.columns, "if(held, 'kept', 'added') AS change"
    )
    stored_subjects = reduce(
        DataFrame.union,
        (
            _build_subjects(tables[name], MANAGED_MAPPINGS[name], namespaces)
            for name in tables
        ),
    )
    is_managed = F.greatest(
        *(_is_managed(mapping, namespaces) for mapping in MANAGED_MAPPINGS.values())
    )
    removal_candidates = compared.filter("held AND NOT wanted").join(
        stored_subjects, "s", "left"
    )
    return expected_changes.union(
        removal_candidates.select(
            *expected.columns, F.when(is_managed, "removed").otherwise("kept")
        )
    )


def _build_subjects(
    df: DataFrame, mapping: EntityMapping, namespaces: Namespaces
) -> DataFrame:
    return df.select(
        triples.address(namespaces, mapping.kind, "id").alias("s"),
        F.lit(mapping.kind).alias("kind"),
    )


def _is_managed(mapping: EntityMapping, namespaces: Namespaces) -> Column:
    predicates = [v.TYPE, *(prop.predicate for prop in mapping.properties)]
    return (F.col("kind") == mapping.kind) & F.col("p").isin(
        *map(namespaces.iri, predicates)
    )
