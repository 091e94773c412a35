"""Batch exact k-nearest-neighbour (kNN) search by cosine similarity.

Queries have a ``request_id`` and documents an ``id``; both have a ``vector`` in any supported encoding. Tasks score
blocks of queries and documents with one matrix multiplication and emit only each query's top candidates, so the
cross join is never materialized as rows.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkreel.functions.matrices import iter_blocks, usable_unit_vectors
from chalkreel.operators.ranking import SCORE_SCALE, top_k_hits
from chalkreel.schemas import VECTOR_DIMENSIONS, empty_table
from chalkreel.scratch import checkpoint, materialize_scratch_table

# Broadcast up to this many queries (about 6 MB). Larger query sets fall back to tiled search.
MAX_BROADCAST_QUERIES = 2_048
TILE_ROWS = 4_096

_SCORES_PER_BATCH = 1 << 18
_EXCLUDED_SCORE = -1.0
COMPARISONS = {"=": operator.eq, "!=": operator.ne, ">=": operator.ge}


class Filter(NamedTuple):
    """Compares a document column to a query column with ``=``, ``!=`` or ``>=``. A null query value is a wildcard."""

    document_column: str
    comparison: str
    query_column: str


@dataclass(frozen=True)
class SearchSpec:
    """Parameters of a search for the top ``k`` documents matching all ``filters``, scored ``scale * (1 + cosine)``.

    ``within`` names a column on which query and document must be equal. A document without a valid vector is
    skipped, or scores 0 if ``keep_missing`` is set. A query without a valid vector returns no hits.
    """

    k: int
    filters: Sequence[Filter] = ()
    within: str | None = None
    scale: float = 0.5
    keep_missing: bool = False
    dims: int = VECTOR_DIMENSIONS

    @property
    def conditions(self) -> list[Filter]:
        return [
            *([Filter(self.within, "=", self.within)] if self.within else []),
            *self.filters,
        ]


def knn_search(
    queries: DataFrame,
    documents: DataFrame,
    search: SearchSpec,
    with_total: bool = False,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's top hits: ``request_id``, ``rank``, ``score`` and all document columns except ``vector``.

    ``with_total`` adds ``total``, the number of eligible documents for the query.
    """
    query_rows = queries.take(max_broadcast_queries + 1)
    if len(query_rows) <= max_broadcast_queries:
        query_table = pa.Table.from_pylist(
            [row.asDict() for row in query_rows], to_arrow_schema(queries.schema)
        )
        candidates = _scan(
            query_table, documents, search, hit_schema(queries, documents)
        )
    else:
        queries = materialize_scratch_table(queries)
        candidates = _search_tiles(
            queries,
            checkpoint(prefilter_documents(documents, queries, search)),
            search,
            TILE_ROWS,
        )
    if not with_total:
        return top_k_hits(candidates, search.k).drop("total")
    candidates = checkpoint(candidates)
    totals = candidates.groupBy("request_id").agg(F.sum("total").alias("total"))
    return top_k_hits(candidates, search.k).drop("total").join(totals, "request_id")


def tiled_knn_search(
    queries: DataFrame,
    documents: DataFrame,
    search: SearchSpec,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``knn_search``, but always tiled, for query sets known to be large. Both inputs are read twice."""
    return top_k_hits(
        _search_tiles(queries, documents, search, tile_rows), search.k
    ).drop("total")


def prefilter_documents(
    documents: DataFrame, queries: DataFrame, search: SearchSpec
) -> DataFrame:
    """Drop documents that cannot match any query. This needs no vectors, so it can run before they are joined in.

    Each query prunes by the first equality filter for which it has a non-null value. If nothing can be dropped,
    ``documents`` itself is returned.
    """
    eq_filters, ge_filters = (
        [cond for cond in search.conditions if cond.comparison == op]
        for op in ("=", ">=")
    )
    if not eq_filters and not ge_filters:
        return documents
    all_keys_null = reduce(
        operator.and_, (F.isnull(cond.query_column) for cond in eq_filters), F.lit(True)
    )
    lower_bounds = (
        F.when(F.bool_and(F.isnotnull(cond.query_column)), F.min(cond.query_column))
        for cond in ge_filters
    )
    has_wildcard_query, *lower_bounds = queries.agg(
        F.bool_or(all_keys_null), *lower_bounds
    ).first()
    for condition, lower_bound in zip(ge_filters, lower_bounds):
        if lower_bound is not None:
            documents = documents.where(F.col(condition.document_column) >= lower_bound)
    if has_wildcard_query:
        return documents

    joined = documents
    match_columns = [f"_named_{i}" for i in range(len(eq_filters))]
    for (column, _, query_column), match_column in zip(eq_filters, match_columns):
        query_keys = materialize_scratch_table(
            queries.select(F.col(query_column).alias(match_column)).distinct()
        )
        joined = joined.join(query_keys, F.col(column) == F.col(match_column), "left")
        queries = queries.where(F.isnull(query_column))
    return joined.where(
        reduce(operator.or_, map(F.isnotnull, match_columns), F.lit(False))
    ).drop(*match_columns)


def hit_schema(queries: DataFrame, documents: DataFrame) -> StructType:
    """Return the schema of unranked hits, in order: ``request_id``, non-vector document columns, ``score``, ``total``."""
    fields = [queries.schema["request_id"], *documents.drop("vector").schema]
    return StructType(fields).add("score", "double").add("total", "long").toNullable()


def _scan(
    queries: pa.Table, documents: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    """Broadcast the queries and score each batch of documents against them."""
    spark = documents.sparkSession
    if not len(queries):
        return empty_table(spark, schema)
    broadcast_queries = spark.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_groups = {
            key: _QueryBatch(rows, search)
            for key, rows in _split(broadcast_queries.value, search.within)
        }
        for batch in iter_blocks(batches):
            for key, rows in _split(pa.Table.from_batches([batch]), search.within):
                if key in query_groups:
                    yield from query_groups[key].best_of(rows).to_batches()

    return _apply_pushdown_filters(documents, queries, search).mapInArrow(
        search_batches, schema
    )


def _apply_pushdown_filters(
    documents: DataFrame, queries: pa.Table, search: SearchSpec
) -> DataFrame:
    """Drop documents that cannot match any query, using predicates that Spark can push down to the source."""
    for column, comparison, query_column in search.conditions:
        query_values = queries[query_column].unique().to_pylist()
        if comparison == "=" and None not in query_values:
            documents = documents.where(F.col(column).isin(query_values))
        elif comparison == ">=" and None not in query_values:
            documents = documents.where(F.col(column) >= min(query_values))
    return documents


def _search_tiles(
    queries: DataFrame, documents: DataFrame, search: SearchSpec, tile_rows: int
) -> DataFrame:
    """Search tiles keyed on the first equality filter, so a query with a non-null key scores only matching documents."""
    key = next(
        (condition for condition in search.conditions if condition.comparison == "="),
        None,
    )
    hits = _search_tiles_by_key(key, queries, documents, search, tile_rows)
    if key is None or search.within:
        return hits
    return hits.union(
        _search_tiles_by_key(
            None,
            queries.where(F.isnull(key.query_column)),
            documents,
            search,
            tile_rows,
        )
    )


def _search_tiles_by_key(
    key: Filter | None,
    queries: DataFrame,
    documents: DataFrame,
    search: SearchSpec,
    tile_rows: int,
) -> DataFrame:
    """Hash the queries and documents of each non-null ``key`` into bounded blocks and search every pair of blocks."""
    schema = hit_schema(queries, documents)
    query_key, document_key = (
        (F.col(key.query_column), F.col(key.document_column))
        if key
        else (F.lit(0), F.lit(0))
    )
    queries = queries.withColumn("_group", query_key)
    documents = documents.withColumn(
        "_group", document_key.cast(queries.schema["_group"].dataType)
    )

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("_group").agg(F.ceil(F.count("*") / tile_rows).alias(name))

    grid = materialize_scratch_table(
        count_blocks(queries, "_rows").join(
            count_blocks(documents, "_columns"), "_group"
        )
    )

    def group_by_tile(rows: DataFrame, row_expr: str, column_expr: str):
        # Re-alias the columns: both sides may come from the same table, which would make the cogroup ambiguous.
        columns = [f"`{name}` AS `{name}`" for name in rows.columns]
        tiled = rows.join(grid, "_group").selectExpr(
            *columns, f"{row_expr} AS _row", f"{column_expr} AS _column"
        )
        return tiled.groupBy("_group", "_row", "_column")

    def search_tile(tile_queries: pa.Table, tile_documents: pa.Table) -> pa.Table:
        return _QueryBatch(tile_queries, search).best_of(
            tile_documents.drop_columns(["_group", "_row", "_column"])
        )

    grouped_queries = group_by_tile(
        queries,
        "pmod(xxhash64(request_id), _rows)",
        "explode(sequence(0, _columns - 1))",
    )
    grouped_documents = group_by_tile(
        documents, "explode(sequence(0, _rows - 1))", "pmod(xxhash64(id), _columns)"
    )
    return grouped_queries.cogroup(grouped_documents).applyInArrow(search_tile, schema)


def _split(rows: pa.Table, column: str | None) -> Iterator[tuple[object, pa.Table]]:
    """Yield ``(key, rows)`` for each non-null value of ``column``, or a single group if ``column`` is None."""
    if column is None:
        yield None, rows
        return
    positions = pa.table({"key": rows[column], "row": np.arange(len(rows))}).drop_null()
    grouped = positions.group_by("key", use_threads=False).aggregate([("row", "list")])
    for key, row_indices in zip(grouped["key"], grouped["row_list"]):
        yield key.as_py(), rows.take(row_indices.values)


class _QueryBatch:
    """A task-local batch of queries, parsed once and then scored against any number of document blocks."""

    def __init__(self, rows: pa.Table, search: SearchSpec):
        is_valid, self.units = usable_unit_vectors(rows["vector"], search.dims)
        self.rows = rows.drop_columns("vector").filter(is_valid)
        self.search = search
        # Running top-k quantized scores for each query, with the lowest first.
        self.leading = np.full((len(self.rows), search.k), _EXCLUDED_SCORE)

    def best_of(self, documents: pa.Table) -> pa.Table:
        """Return this block's top-k candidates. Each query's first hit holds its eligible count in ``total``."""
        is_valid, valid_vectors = usable_unit_vectors(
            documents["vector"], self.search.dims
        )
        vectors = np.zeros((len(documents), self.search.dims))
        vectors[is_valid] = valid_vectors
        chunk_size = max(1, _SCORES_PER_BATCH // (len(documents) + 1))
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(self.rows) or 1, chunk_size)
        ]
        return pa.concat_tables(
            self._hits(chunk, documents.drop_columns("vector"), vectors, is_valid)
            for chunk in chunks
        )

    def _hits(
        self,
        chunk: slice,
        documents: pa.Table,
        vectors: np.ndarray,
        is_valid: np.ndarray,
    ) -> pa.Table:
        queries = self.rows[chunk]
        scores = self.search.scale * (
            (self.units[chunk] @ vectors.T).clip(-1, 1) + is_valid
        )
        is_eligible = self._admitted(queries, documents) & (
            is_valid | self.search.keep_missing
        )
        quantized_scores = np.where(
            is_eligible, np.floor(scores * SCORE_SCALE + 0.5), _EXCLUDED_SCORE
        )
        query_idx, doc_idx = np.nonzero(
            is_eligible & self._contenders(chunk, quantized_scores, documents["id"])
        )

        total = np.where(
            np.diff(query_idx, prepend=-1) > 0, is_eligible.sum(axis=1)[query_idx], 0
        )
        hits = documents.take(doc_idx).add_column(
            0, "request_id", queries["request_id"].take(query_idx)
        )
        return hits.append_column(
            "score", pa.array(scores[query_idx, doc_idx])
        ).append_column("total", pa.array(total))

    def _contenders(
        self, chunk: slice, quantized_scores: np.ndarray, ids: pa.ChunkedArray
    ) -> np.ndarray:
        """Return a mask of each query's top k in this block, pruned by its running top k but always keeping the best."""
        k = self.search.k
        if len(ids) <= k:
            return np.ones(quantized_scores.shape, bool)
        # The offset is less than one quantization step, so it only breaks ties, in favour of the lowest id.
        sort_keys = quantized_scores + (1 - pc.rank(ids).to_numpy() / (len(ids) + 1))
        top_k = np.partition(sort_keys, -k, axis=1)[:, -k:]
        threshold = np.clip(
            self.leading[chunk, :1], top_k[:, :1], top_k.max(axis=1, keepdims=True)
        )
        self.leading[chunk] = np.partition(
            np.hstack([self.leading[chunk], np.floor(top_k)]), k, axis=1
        )[:, k:]
        return sort_keys >= threshold

    def _admitted(self, queries: pa.Table, documents: pa.Table) -> np.ndarray:
        filter_mask = np.ones((len(queries), len(documents)), bool)
        for document_column, comparison, query_column in self.search.filters:
            doc_values = documents[document_column]
            query_values = queries[query_column]
            # Dense ranks preserve the ordering of values of any type. A null document value ranks below all others.
            values = pa.chunked_array(
                [*doc_values.cast(query_values.type).chunks, *query_values.chunks]
            )
            ranks = (
                pc.rank(values, tiebreaker="dense", null_placement="at_start")
                .to_numpy()
                .astype(np.int32)
            )
            matches = COMPARISONS[comparison](
                ranks[None, : len(doc_values)], ranks[len(doc_values) :, None]
            )
            filter_mask &= matches | query_values.is_null().to_numpy()[:, None]
        return filter_mask
