"""Read search requests, vectors and the keyword index, each from the best available source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.documents import (
    DIGESTS,
    KINDS,
    attach_embeddings,
    validate_vectors,
    vector_digests,
)
from chalkreel.operators.lookups import lookup_documents
from chalkreel.operators.prefilter import prefilter_by_keys
from chalkreel.operators.term_index import Corpus, TableScanCorpus, IndexedCorpus
from chalkreel.plans.documents.publishing import (
    DOCUMENT_TABLES,
    VECTOR_TABLES,
    parent_index_table_name,
)
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import Inputs

INDEX_COMPONENTS = ("postings", "term_stats", "field_stats")


class SearchInputs(Inputs):
    """Input tables, backed by published documents and a prebuilt keyword index when a data directory has them.

    Searches always reflect the current state of the stored tables. An index is used only if it was built from the
    current table version. Documents act as a cache of parsed vectors: a cached vector is reused only if its digest
    matches the id's row in the vector table, and is reparsed otherwise. A document is a vector's source of truth only
    if there is no vector table, or if a model embedded it directly and the table has no vector for that id.
    """

    def requests(self, kind: str, *columns: str) -> DataFrame:
        """Select ``request_id`` and the given columns or SQL expressions from the requests of one kind."""
        return (
            self.table("search_requests")
            .filter(F.col("kind") == kind)
            .selectExpr("request_id", *columns)
        )

    def vectors(self, table: str, column: str, keys: DataFrame) -> DataFrame:
        """Return the ``vector`` of each ``id`` in ``keys`` that has one, as an array or string, valid or not."""
        return self._with_vectors(
            keys.select("id").distinct(), table, column, "inner", keys
        )

    def documents(
        self,
        table: str,
        column: str,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep_missing: bool = False,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the rows of ``table`` with ``column`` as ``vector``. ``keep_missing`` retains rows without one.

        ``row_filter`` is applied first, so vectors of excluded rows are neither shuffled nor parsed.
        ``derived_columns`` are computed before the shuffle.
        """
        df = row_filter(self.table(table))
        how = "left" if keep_missing else "inner"
        keys = None if df is self.table(table) else df
        return self._with_vectors(
            df.withColumns(dict(derived_columns or {})), table, column, how, keys
        )

    def anchors(self, requests: DataFrame, table: str, column: str) -> DataFrame:
        """Inner-join ``requests`` to ``table`` on ``anchor_id``, and add each row's ``vector`` (null if missing)."""
        ids = requests.selectExpr("anchor_id AS id")
        return lookup_documents(self.part(table, ids), requests).join(
            self.vectors(table, column, ids), "id", "left"
        )

    def vector_digests(self, table: str, column: str) -> DataFrame:
        """Return a change-detection ``digest`` for each ``id`` with a vector, valid or not, without parsing it."""
        is_published = self.has(DOCUMENT_TABLES[table])
        raw_vectors = self.table(VECTOR_TABLES[table], missing_ok=is_published)
        digests = (
            vector_digests(raw_vectors, [column])
            .selectExpr("id", f"{column} AS digest")
            .dropna()
        )
        if not is_published:
            return digests
        documents = self.table(DOCUMENT_TABLES[table]).dropna(subset=column)
        fallback = (
            documents.filter(F.col(DIGESTS)[column].isNull())
            if self.has(VECTOR_TABLES[table])
            else documents
        )
        return digests.union(
            fallback.select("id", F.xxhash64(column)).join(digests, "id", "left_anti")
        )

    def vector_sources(self, table: str) -> list:
        """Return the versions of ``table``, its vector table and its document table."""
        return [
            self.version(name)
            for name in (table, VECTOR_TABLES[table], DOCUMENT_TABLES[table])
        ]

    def is_mirrored(self, table: str) -> bool:
        """Return whether the published documents exactly match the current rows and vectors of ``table``."""
        return (
            bool(versions := self.note(DOCUMENT_TABLES[table]))
            and versions == self.vector_sources(table)[:2]
        )

    def outlines(self, table: str, keys: DataFrame) -> DataFrame:
        """Read published document outlines (no vectors) from the partitions of ``keys``, either ids or parent ids."""
        doc_table = DOCUMENT_TABLES[table]
        if "id" in keys.columns:
            return KINDS[table].outline(self.part(doc_table, keys))
        return self.part(parent_index_table_name(doc_table), keys)

    def corpus(self, table: str, columns: Sequence[str]) -> Corpus:
        index_tables = [f"{table}_{component}" for component in INDEX_COMPONENTS]
        if (metadata := self.note(index_tables[0])) and metadata[
            "covers"
        ] == self.version(table):
            field_filter = F.col("field").isin(
                [f"{table}.{column}" for column in columns]
            )
            return IndexedCorpus(
                *(self.table(name).filter(field_filter) for name in index_tables),
                metadata["buckets"],
            )
        return TableScanCorpus(self.table(table), table, list(columns))

    def _with_vectors(
        self, df: DataFrame, table: str, column: str, how: str, keys: DataFrame | None
    ) -> DataFrame:
        """Join vectors onto ``df``. If ``df`` is a subset of the table, ``keys`` holds its ids for prefiltering."""

        def read_filtered(name: str) -> DataFrame:
            return (
                self.table(name)
                if keys is None
                else prefilter_by_keys(self.part(name, keys), keys, "id")
            )

        if not self.has(DOCUMENT_TABLES[table]):
            raw_vectors = read_filtered(VECTOR_TABLES[table]).withColumnRenamed(
                column, "vector"
            )
            return attach_embeddings(df, raw_vectors, ["vector"], how)
        documents = read_filtered(DOCUMENT_TABLES[table])
        if self.has(VECTOR_TABLES[table]) and not self.is_mirrored(table):
            documents = _refresh_stale_vectors(
                documents, read_filtered(VECTOR_TABLES[table]), df.select("id"), column
            )
        # Vectors are many times larger in memory than on disk, so they must not be broadcast.
        return df.join(
            documents.selectExpr("id", f"{column} AS vector").hint("merge"), "id", how
        )


def _refresh_stale_vectors(
    documents: DataFrame, raw_vectors: DataFrame, ids: DataFrame, column: str
) -> DataFrame:
    """Return the current vectors for ``ids``, reusing published vectors and reparsing those whose digests differ."""
    stored_digests = documents.select("id", F.col(DIGESTS)[column].alias("held"))
    joined = ids.join(vector_digests(raw_vectors, [column]), "id", "left").join(
        stored_digests, "id", "left"
    )
    changed = materialize_scratch_table(
        joined.filter(~F.col(column).eqNullSafe(F.col("held"))).select("id")
    )
    refreshed = attach_embeddings(
        changed, prefilter_by_keys(raw_vectors, changed, "id"), [column], "inner"
    )
    return (
        documents.select("id", column)
        .join(changed, "id", "left_anti")
        .union(validate_vectors(refreshed, [column]))
    )
