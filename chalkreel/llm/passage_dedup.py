"""Passage-level deduplication: remove long passages that already appear in an earlier document.

Every paragraph gets a MinHash signature. So do runs of short paragraphs, since a single edit can make a short paragraph
dissimilar to its original. Passages that collide in an LSH band are verified by exact Jaccard similarity and clustered
into connected components. They are removed from all but the earliest document in their component, provided they are
long enough on their own or combined with adjacent matches.

Paragraph similarity misses passages pasted into the middle of a paragraph. To catch these, an extra band uses the
min-hash of each sliding window of words (Schleimer et al., "Winnowing", 2003). Identical windows always collide in this
band, and adjacent windows usually share one value, their *anchor*. Windows are compared only when their anchor occurs
in at least two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkreel.llm.banding import (
    BLOCK_WEIGHT,
    CandidateBuckets,
    SimilarityCriterion,
    filter_colliding_sketches,
)
from chalkreel.llm.passage_sketch import find_anchor_runs, sketch_passages
from chalkreel.llm.repeats import explode_duplicate_keys
from chalkreel.llm.rows import (
    ROW_KEY_FIELD,
    doc_id,
    map_chunks,
    row_key,
    stored,
    materialize_results,
    text_bytes,
)
from chalkreel.llm.spans import code_points, replace_byte_ranges
from chalkreel.llm.words import NOT_SPACE, Words, coverage_mask, concat_ranges, runs
from chalkreel.operators.prefilter import split_by_bloom_filter, prefilter_by_keys

_EXCERPTS_SCHEMA = f"""
    {ROW_KEY_FIELD}, passages array<struct<unit: bigint, text: binary>>,
    stretches array<struct<anchor: bigint, source_id: bigint, word: int, windows: array<bigint>>>
"""
_REMOVAL_RESULT_SCHEMA = """
    doc_id bigint, text binary, n_removed_words bigint, spans array<struct<start: int, end: int>>, sources array<bigint>
"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    width: int = 5,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``changed``, ``n_removed_words``, ``spans`` and ``source_ids``.

    Text is split into words on ASCII whitespace, with A-Z lowercased, and into paragraphs on line feeds. This removes:

    * matched passages that cover at least ``min_words`` consecutive words, alone or combined with adjacent matches;
    * any ``min_words`` consecutive words that also appear in a document with a smaller id.

    A passage is matched if it is connected to one in a document with a smaller id, through passages whose shingles
    of ``width`` words have a Jaccard similarity of at least ``threshold``. Every paragraph is a passage. Where
    adjacent paragraphs reach ``min_words`` only when combined, their full sequence is also a passage, as is the
    shortest run of at least ``min_words`` words starting or ending at each paragraph. Such a run is linked only to
    runs with the same first or last shingle, respectively.

    ``spans`` are the removed code point ranges in the original text, and ``source_ids`` identifies the documents where
    they first appeared. Whitespace around a span is preserved, as are duplicates within a document or across rows with
    the same id. Rows with a null id are neither modified nor used as a source. Null text stays null, long texts are
    never truncated, other columns are ignored, and empty input produces no rows.
    """
    if min_words < width:
        raise ValueError("A passage must hold at least one shingle.")
    keyed_docs = docs.select(
        row_key().alias("row"), text_bytes().alias("text")
    ).withColumn("doc_id", F.col("row.doc_id"))

    def find_candidates() -> Iterator[DataFrame]:
        sketches = stored(
            sketch_passages(
                keyed_docs.filter("doc_id IS NOT NULL"), threshold, width, min_words
            )
        )
        # Runs can collide only if they share an edge shingle, so that single key replaces all of a run's band keys.
        keys = F.expr("if(edge = 0, bands, array(edge))")
        yield filter_colliding_sketches(
            sketches.select("row", "row.doc_id", F.inline("passages")), keys
        )
        yield _find_shared_anchors(sketches)

    passages, anchors = materialize_results(docs.sparkSession, find_candidates)
    buckets = CandidateBuckets(
        passages.withColumn("origin", F.struct("row", "byte", "bytes")), block_weight
    )
    excerpts = _fetch_excerpts(keyed_docs, buckets.wanted(), anchors, min_words)

    components = buckets.classes(
        excerpts.select(F.inline("passages")), SimilarityCriterion(threshold, width)
    )
    duplicate_passages = _filter_by_merged_length(
        passages.join(components, "digest").filter("doc_id > first_id"), min_words
    )
    near_matches = duplicate_passages.selectExpr(
        "row", "first_id AS source_id", "array(word) AS starts", "words"
    )
    exact_matches = _find_repeated_windows(
        excerpts.select("row", F.inline("stretches")), min_words
    )
    return _apply_removals(docs, near_matches.unionByName(exact_matches))


def _filter_by_merged_length(passages: DataFrame, min_words: int) -> DataFrame:
    """Keep passages spanning at least ``min_words`` words once merged with adjacent or overlapping ones in their ``row``."""
    row_window = Window.partitionBy("row").orderBy("word")
    stop = F.col("word") + F.col("words")
    after_gap = F.col("word") > F.max(stop).over(
        row_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    islands = passages.withColumn("after_gap", after_gap).withColumn(
        "gaps", F.count_if("after_gap").over(row_window)
    )
    island_window = Window.partitionBy("row", "gaps")
    merged_length = F.max(stop).over(island_window) - F.min("word").over(island_window)
    return (
        islands.withColumn("length", merged_length)
        .filter(F.col("length") >= min_words)
        .select(passages.columns)
    )


def _find_shared_anchors(sketches: DataFrame) -> DataFrame:
    """Return the ``anchors`` each ``doc_id`` shares with other documents, each with the smallest id that contains it."""
    duplicate_keys = stored(
        explode_duplicate_keys(sketches.selectExpr("row.doc_id", "anchors AS keys"))
    )
    anchors = duplicate_keys.withColumnRenamed("key", "anchor")
    id_bounds = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = anchors.join(
        stored(id_bounds.filter("source_id < last_id").drop("last_id")), "anchor"
    )
    return shared_anchors.groupBy("doc_id").agg(
        F.expr("collect_set(struct(anchor, source_id)) AS anchors")
    )


def _fetch_excerpts(
    keyed_docs: DataFrame, passages: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Fetch the candidate ``passages`` and the runs of windows around shared anchors (``stretches``) in a single join."""
    locations = passages.groupBy("origin.row.doc_id").agg(
        F.collect_list(F.struct("unit", "origin.*")).alias("places")
    )
    lookups = stored(locations.join(anchors, "doc_id", "full"))
    candidate_docs = prefilter_by_keys(keyed_docs, lookups, "doc_id").join(
        lookups, "doc_id"
    )
    passage_texts = F.transform(
        F.filter("places", lambda location: location.row == F.col("row")),
        lambda location: F.struct(
            location.unit.alias("unit"),
            F.substring("text", location.byte + 1, location.bytes).alias("text"),
        ),
    )
    texts = candidate_docs.select(
        "row", "text", "anchors", passage_texts.alias("passages")
    )
    return stored(
        map_chunks(texts, partial(_hash_anchored_windows, window), _EXCERPTS_SCHEMA)
    )


def _hash_anchored_windows(
    window: int, chunk: pa.RecordBatch, joined: bytes, text_edges: np.ndarray
) -> dict:
    """Hash the windows that have a shared anchor, with one entry per run of consecutive windows with the same anchor."""
    words, (shared_anchors, source_ids) = (
        Words(joined),
        chunk["anchors"].flatten().flatten(),
    )
    text_bounds = words.starts.searchsorted(text_edges)
    anchor_runs = find_anchor_runs(words, text_bounds, window)
    anchor_indexes = pc.index_in(anchor_runs[-1], shared_anchors)
    run_starts, run_lengths, anchors = (
        column[anchor_indexes.is_valid().to_numpy(False)] for column in anchor_runs
    )

    offsets = run_starts.searchsorted(text_bounds)
    window_hashes = words.shingles(window).view(np.int64)
    entries = {
        "anchor": anchors,
        "source_id": source_ids.take(anchor_indexes.drop_null()),
        "word": (run_starts - text_bounds[:-1].repeat(np.diff(offsets))).astype(
            np.int32
        ),
        "windows": pa.ListArray.from_arrays(
            np.append(0, run_lengths.cumsum()),
            window_hashes[concat_ranges(run_starts, run_lengths)],
        ),
    }
    runs_per_text = pa.ListArray.from_arrays(
        offsets, pa.record_batch(entries).to_struct_array()
    )
    return {
        "row": chunk["row"],
        "passages": chunk["passages"],
        "stretches": runs_per_text,
    }


def _find_repeated_windows(anchor_runs: DataFrame, window: int) -> DataFrame:
    """Return the ranges in each ``row`` first seen in an earlier ``source_id``, as ``starts`` and a length in ``words``.

    Nearly all duplicates are found in the first document containing their anchor, with a whole run compared per joined
    row. Only unmatched windows are exploded to one row each and looked up in the remaining documents.
    """
    source_runs = anchor_runs.filter("row.doc_id = source_id").groupBy("anchor")
    source_hashes = stored(
        source_runs.agg(
            F.array_distinct(F.flatten(F.collect_list("windows"))).alias("known")
        )
    )
    candidate_runs = anchor_runs.filter("row.doc_id > source_id").join(
        source_hashes, "anchor"
    )
    match_struct = (
        "struct(hash, word + i AS start, array_contains(known, hash) AS found)"
    )
    is_full_match = "windows = known"
    matches_expr = f"if({is_full_match}, NULL, transform(windows, (hash, i) -> {match_struct})) AS marks"
    split_exprs = [
        "coalesce(filter(marks, mark -> mark.found).start, array(word)) AS starts",
        f"{window} + if({is_full_match}, size(windows) - 1, 0) AS words",
        "filter(marks, mark -> NOT mark.found) AS others",
    ]
    compared = stored(
        candidate_runs.selectExpr("*", matches_expr).selectExpr(
            "row", "source_id", *split_exprs
        )
    )

    unmatched = compared.select("row", F.inline("others"))
    id_bounds = unmatched.groupBy("hash").agg(
        F.min("row.doc_id").alias("source_id"), F.max("row.doc_id").alias("last_id")
    )
    duplicates = unmatched.join(
        stored(id_bounds.filter("source_id < last_id")), "hash"
    ).filter("row.doc_id > source_id")
    fallback_matches = duplicates.groupBy("row", "source_id").agg(
        F.expr("collect_list(start) AS starts")
    )
    return (
        compared.filter("size(starts) > 0")
        .drop("others")
        .unionByName(fallback_matches.withColumn("words", F.lit(window)))
    )


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the word ranges in ``removals``, given per ``row`` as ``starts`` and a length in ``words``."""
    stops_expr = "transform(starts, start -> start + words) AS stops"
    removals_by_row = removals.groupBy("row").agg(
        F.expr(f"collect_list(struct(starts, {stops_expr})) AS cuts"),
        F.expr("sort_array(collect_set(source_id)) sources"),
    )
    removal_ranges = stored(
        removals_by_row.selectExpr(
            "row", "sources", "flatten(cuts.starts) starts", "flatten(cuts.stops) stops"
        )
    )

    texts = docs.select(
        doc_id(), row_key().alias("row"), F.col("text").cast("string").cast("binary")
    )
    candidate_docs, unchanged_docs = split_by_bloom_filter(
        texts, removal_ranges.select("row.doc_id"), "doc_id"
    )
    deduplicated = map_chunks(
        candidate_docs.join(removal_ranges, "row", "left").drop("row"),
        _apply_chunk_removals,
        _REMOVAL_RESULT_SCHEMA,
    )
    return deduplicated.unionByName(
        unchanged_docs.drop("row"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "string(text) AS text",
        "sources IS NOT NULL AS changed",
        "coalesce(n_removed_words, 0) AS n_removed_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(sources, array()) AS source_ids",
    )


def _apply_chunk_removals(
    chunk: pa.RecordBatch, joined: bytes, text_edges: np.ndarray
) -> dict:
    word_starts, word_ends = runs(np.frombuffer(joined.translate(NOT_SPACE), bool))
    # Add a padding slot after each text's words so its removal ranges cannot merge with those of the next text.
    text_indexes = np.arange(len(text_edges))
    padded_bounds = word_starts.searchsorted(text_edges) + text_indexes
    base_offsets = padded_bounds[:-1].repeat(
        chunk["starts"].value_lengths().fill_null(0).to_numpy()
    )
    run_starts, run_stops = runs(
        coverage_mask(
            padded_bounds[-1],
            *(
                base_offsets + chunk[name].flatten().to_numpy()
                for name in ("starts", "stops")
            ),
        )
    )
    offsets = run_starts.searchsorted(padded_bounds)
    run_text_indexes = text_indexes[:-1].repeat(np.diff(offsets))
    byte_starts = word_starts[run_starts - run_text_indexes]
    byte_ends = word_ends[run_stops - run_text_indexes - 1]

    def sum_before_each_text(lengths: np.ndarray) -> np.ndarray:
        return np.append(0, lengths.cumsum())[offsets]

    text_starts, *span_bounds = (
        np.array(code_points(joined, byte_offsets), np.int32)
        for byte_offsets in (text_edges[run_text_indexes], byte_starts, byte_ends)
    )
    spans = pa.StructArray.from_arrays(
        [bound - text_starts for bound in span_bounds], ["start", "end"]
    )
    separators = text_edges[1:] - 1
    remaining_bytes = replace_byte_ranges(
        joined,
        np.sort(np.append(byte_starts, separators)),
        np.sort(np.append(byte_ends, separators + 1)),
    )
    new_text_edges = (
        text_edges - text_indexes - sum_before_each_text(byte_ends - byte_starts)
    ).astype(np.int32)
    texts = pa.Array.from_buffers(
        pa.binary(),
        len(chunk),
        [None, pa.py_buffer(new_text_edges), pa.py_buffer(remaining_bytes)],
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": pc.if_else(chunk["text"].is_valid(), texts, None),
        "n_removed_words": np.diff(sum_before_each_text(run_stops - run_starts)),
        "spans": pa.ListArray.from_arrays(offsets, spans),
        "sources": chunk["sources"],
    }
