"""Near-duplicate detection: HyperMinHash LSH candidates are filtered by sketch estimate, then verified on full shingle sets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.llm import hyperminhash
from chalkreel.llm.banding import (
    BLOCK_WEIGHT,
    SKETCH_FIELDS,
    BandingScheme,
    CandidateBuckets,
    SimilarityCriterion,
    filter_colliding_sketches,
    set_digest,
)
from chalkreel.llm.hyperminhash import densify, compute_registers
from chalkreel.llm.rows import (
    doc_id,
    make_row_udf,
    row_key,
    stored,
    text_bytes,
    exclude_rows,
)
from chalkreel.llm.words import Words, distinct
from chalkreel.operators.prefilter import prefilter_by_keys

# Allowed probability that LSH banding misses a pair exactly at the threshold. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct
    shingles of ``width`` words, or by a single shingle if it has fewer words. Documents are linked if their Jaccard
    similarity is at least ``threshold``; documents without words are never linked. ``component_id`` is the smallest
    id in the connected component, and rows with that id are kept. A row with a null id is linked like any other,
    but is kept only if its component has no non-null id.
    """
    return _find_connected_components(docs, threshold, width, block_weight).drop(
        "origin"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, unchanged."""
    return exclude_rows(
        docs,
        _find_connected_components(docs, threshold, width, BLOCK_WEIGHT).filter(
            "NOT kept"
        ),
    )


def _find_connected_components(
    docs: DataFrame, threshold: float, width: int, block_weight: int
) -> DataFrame:
    keyed_docs = docs.select(
        doc_id(), row_key().alias("origin"), text_bytes().alias("text")
    )
    bands = BandingScheme(threshold, hyperminhash.BUCKETS, FALSE_NEGATIVE_RATE)
    sketch_udf = make_row_udf(
        partial(_sketch, bands, width), f"struct<{SKETCH_FIELDS}, registers: binary>"
    )
    sketches = stored(
        keyed_docs.select("origin", sketch_udf("text").alias("sketch")).select(
            "origin", "origin.doc_id", "sketch.*"
        )
    )

    buckets = CandidateBuckets(
        filter_colliding_sketches(sketches.filter("size > 0"), F.col("bands")),
        block_weight,
    )
    candidate_keys = stored(buckets.wanted())
    candidate_docs = prefilter_by_keys(
        keyed_docs, candidate_keys.select("origin.doc_id"), "doc_id"
    )
    texts = stored(candidate_docs.join(candidate_keys, "origin").select("unit", "text"))
    components = buckets.classes(
        texts, SimilarityCriterion(threshold, width, hyperminhash.may_reach)
    )

    labelled = sketches.join(components, "digest", "left").withColumn(
        "component_id", F.coalesce("first_id", "doc_id")
    )
    return labelled.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "origin",
    )


def _sketch(bands: BandingScheme, width: int, text: bytes) -> tuple:
    if not (words := Words(text)):
        return None, 0, None, None
    shingles = distinct(words.shingles(min(width, len(words))))
    registers = compute_registers(shingles)
    return (
        set_digest(shingles),
        len(shingles),
        bands.keys(densify(registers)),
        registers.tobytes(),
    )
