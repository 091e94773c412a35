"""Prefixed names for the knowledge graph's classes and properties, and the namespaces they expand to."""

from __future__ import annotations

from dataclasses import dataclass

# Values of the ``graph`` column: the catalogue's own triples, and snapshots of two external sources.
LOCAL_GRAPH = "local"
KNOWLEDGE_BASE = "kb"
ENCYCLOPEDIA = "pedia"

# Classes.
CATEGORY = "wd:Q6421128"
CHANNEL = "wd:Q17558136"
COMMENT = "wd:Q25345994"
VIDEO = "wd:Q63412991"

# Properties of catalogue entities.
TYPE = "rdf:type"
NAME = "schema:name"
SAME_AS = "owl:sameAs"
WEB_PAGE = "schema:sameAs"
PUBLISHER = "wdt:P123"
LANGUAGE = "wdt:P407"
PUBLICATION_DATE = "wdt:P577"
MAIN_CATEGORY = "wdt:P910"
PUBLISHED_IN = "wdt:P1433"
TITLE = "wdt:P1476"
CHANNEL_ID = "wdt:P2397"
SUBSCRIBERS = "wdt:P3744"
VIEWS = "wdt:P5436"
LIKES = "wdt:P10649"
COMMENT_COUNT = "wdt:P10651"

# Properties of external entities. A creator is a performer, presenter or author; a place is a country, a country
# of origin or a headquarters location.
LABEL = "rdfs:label"
DESCRIPTION = "schema:description"
CITIZENSHIP = "wdt:P27"
CONTINENT = "wdt:P30"
UNIVERSITY = "wdt:P69"
BIRTH_DATE = "wdt:P569"
SOCIAL_HANDLE = "wdt:P2002"
CREATOR = ("wdt:P175", "wdt:P371", "wdt:P170")
PLACE = ("wdt:P17", "wdt:P495", "wdt:P159")

# Continent groupings used in reports. Existing reports group Africa (Q15) and Oceania (Q538) under America,
# so pass custom groups for a strictly geographic split.
CONTINENT_GROUPS = {
    "Europe": ("wd:Q46", "wd:Q458", "wd:Q27468"),
    "America": ("wd:Q18", "wd:Q49", "wd:Q15", "wd:Q538"),
}


@dataclass(frozen=True)
class Namespaces:
    """Namespace IRIs by prefix. ``vg`` belongs to the catalogue; ``wd`` and ``wdt`` belong to the knowledge base."""

    vg: str = "http://catalog.example/"
    wd: str = "http://kb.example/entity/"
    wdt: str = "http://kb.example/prop/"
    rdf: str = "http://vocab.example/rdf#"
    rdfs: str = "http://vocab.example/rdfs#"
    owl: str = "http://vocab.example/owl#"
    xsd: str = "http://vocab.example/xsd#"
    schema: str = "http://vocab.example/schema#"

    @classmethod
    def from_settings(cls, conf) -> Namespaces:
        """Build namespaces from ``spark.chalkreel.namespace.PREFIX`` in the session ``conf``, falling back to defaults."""
        defaults = vars(cls())
        return cls(
            **{
                name: conf.get(f"spark.chalkreel.namespace.{name}", iri)
                for name, iri in defaults.items()
            }
        )

    def iri(self, prefixed_name: str) -> str:
        prefix, _, local_name = prefixed_name.partition(":")
        return getattr(self, prefix) + local_name
