"""Read triples as two-column DataFrames, one per pattern, that queries combine with ordinary joins."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel import vocabulary as v
from chalkreel.scratch import materialize_scratch_table
from chalkreel.vocabulary import Namespaces


class ObjectFilter(NamedTuple):
    """A SQL condition that filters triple objects, and a SQL expression that extracts their value."""

    condition: str
    value: str = "o"


ANY = ObjectFilter("true")
IRI = ObjectFilter("o_is_iri")
LITERAL = ObjectFilter("NOT o_is_iri")
ENGLISH = ObjectFilter("NOT o_is_iri AND o_lang = 'en'")
INTEGER = ObjectFilter(
    r"NOT o_is_iri AND o RLIKE r'\A[+-]?[0-9]{1,18}\z'", "try_cast(o AS BIGINT)"
)


class TriplePattern(NamedTuple):
    """Matches triples in ``graph`` (any graph if ``None``) that use one of ``predicates`` and satisfy ``objects``."""

    graph: str | None
    predicates: str | tuple[str, ...]
    objects: ObjectFilter = ANY
    only_object: str | None = None


def type_pattern(rdf_class: str) -> TriplePattern:
    """Build a pattern that matches the local graph's type triples for ``rdf_class``."""
    return TriplePattern(v.LOCAL_GRAPH, v.TYPE, IRI, rdf_class)


class Graph:
    """A triples DataFrame and its IRI namespaces, which default to those in the session config."""

    def __init__(self, triples: DataFrame, namespaces: Namespaces | None = None):
        self.triples = triples
        self.namespaces = namespaces or Namespaces.from_settings(
            triples.sparkSession.conf
        )
        self._gathered: dict[TriplePattern, DataFrame] = {}

    def pairs(
        self, pattern: TriplePattern, subject_col: str, value_col: str
    ) -> DataFrame:
        """Return a pattern's subject-object pairs, deduplicated so that repeated triples cannot fan out a join."""
        columns = [f"s AS {subject_col}", f"{pattern.objects.value} AS {value_col}"]
        if pattern in self._gathered:
            return self._gathered[pattern].selectExpr(*columns)
        return (
            self.triples.filter(self._matches(pattern)).selectExpr(*columns).distinct()
        )

    def subjects(self, class_pattern: TriplePattern, subject_col: str) -> DataFrame:
        """Return the subjects that match a pattern built by ``type_pattern``."""
        return self.pairs(class_pattern, subject_col, "_class").drop("_class")

    def gather(self, *patterns: TriplePattern) -> Graph:
        """Return this graph with ``patterns`` materialized in a single scan and shuffle instead of one per pattern."""
        patterns = [
            pattern
            for pattern in dict.fromkeys(patterns)
            if pattern not in self._gathered
        ]
        if not patterns:
            return self
        conditions = [self._matches(pattern) for pattern in patterns]
        values = [
            F.when(cond, F.expr(f"string({p.objects.value})"))
            for cond, p in zip(conditions, patterns)
        ]
        matched = self.triples.filter(reduce(operator.or_, conditions))
        indexed = matched.select(
            "s", F.posexplode(F.array(*values)).alias("pattern", "o")
        ).filter("o IS NOT NULL")
        # Sort by pattern so that reading one pattern can skip the data pages of the others.
        table = materialize_scratch_table(
            indexed.distinct().sortWithinPartitions("pattern")
        )
        graph = Graph(self.triples, self.namespaces)
        graph._gathered = self._gathered | {
            p: table.filter(f"pattern = {index}") for index, p in enumerate(patterns)
        }
        return graph

    def _matches(self, pattern: TriplePattern) -> Column:
        predicates = (
            [pattern.predicates]
            if isinstance(pattern.predicates, str)
            else pattern.predicates
        )
        condition = F.col("p").isin(*map(self.namespaces.iri, predicates)) & F.expr(
            pattern.objects.condition
        )
        if pattern.graph:
            condition &= F.col("graph") == pattern.graph
        if pattern.only_object:
            condition &= F.col("o") == self.namespaces.iri(pattern.only_object)
        return condition


def triples_to_table(
    graph: Graph,
    class_pattern: TriplePattern,
    subject_col: str,
    required: Mapping[str, TriplePattern],
    optional: Mapping[str, TriplePattern] | None = None,
) -> DataFrame:
    """Build a table of the subjects matching ``class_pattern``, with one column per property.

    Subjects missing a ``required`` property are dropped, and missing ``optional`` properties are null.
    Multi-valued properties produce one row per combination of values.
    """
    optional = optional or {}
    graph = graph.gather(class_pattern, *required.values(), *optional.values())
    table = graph.subjects(class_pattern, subject_col)
    for properties, how in ((required, "inner"), (optional, "left")):
        for column, pattern in properties.items():
            table = table.join(
                graph.pairs(pattern, subject_col, column), subject_col, how
            )
    return table
