"""Vector indexes persisted as tables and updated incrementally.

An index consists of ``NAME`` (its entries, partitioned by cell), ``NAME_codebooks``, ``NAME_sources`` (a digest of
the source text last read for each id) and, if it supports filtering, ``NAME_facets``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.documents import row_digest, video_field_exprs
from chalkreel.operators.unit_vectors import with_unit_vectors
from chalkreel.operators.vector_index import Quantizer, VectorIndex, facet_shares
from chalkreel.parallel import run_concurrently
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.schemas import empty_table
from chalkreel.scratch import materialize_with_count, materialize_scratch_table
from chalkreel.sources.warehouse import WarehouseSnapshot, Transaction

_CHANGE_TYPE_SQL = """
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' WHEN before != after THEN 'replaced' END
"""


@dataclass(frozen=True)
class IndexedVectors:
    """An index on a vector ``column`` of ``table``. Entries also store the video fields listed in ``facets``."""

    name: str
    table: str
    column: str
    facets: Sequence[str] = ()

    def open(self, snapshot: WarehouseSnapshot) -> VectorIndex | None:
        """Load the stored index, or return ``None`` if it has never contained a vector."""
        if not snapshot.has(self._part("codebooks")):
            return None
        shares = snapshot.read(self._part("facets")) if self.facets else None
        read_entries = partial(snapshot.read, self.name, None)
        return VectorIndex(
            self._quantizer(snapshot), snapshot.read(self.name), read_entries, shares
        )

    def refresh(
        self, inputs: SearchInputs, txn: Transaction, rebuild: bool = False
    ) -> DataFrame:
        """Sync the index with the stored rows that have a valid vector, and return each ``id`` with its ``change``.

        Only vectors whose digest changed are parsed, and only those whose values differ are reindexed. They are
        assigned to existing cells; ``rebuild`` then retrains the quantizer on the index entries.
        """
        sources = inputs.vector_sources(self.table)
        has_codebooks = txn.has(self._part("codebooks"))
        if txn.notes.get(self.name) == sources:
            changes_df = empty_table(inputs.spark, "id string, change string")
        else:
            changes_df = (
                self._update(inputs, txn) if has_codebooks else self._build(inputs, txn)
            )
            txn.notes[self.name] = sources
            if self.facets:
                txn.replace(
                    self._part("facets"), facet_shares(txn.read(self.name), self.facets)
                )
        if rebuild and has_codebooks:
            self._file_anew(
                txn, points := txn.read(self.name).drop("cell"), points.count()
            )
        return changes_df

    def _build(self, inputs: SearchInputs, txn: Transaction) -> DataFrame:
        points, count = materialize_with_count(
            self._points(inputs.documents(self.table, self.column))
        )
        write_digests = partial(
            txn.replace, self._part("sources"), self._digests(inputs), filed_by=["id"]
        )
        run_concurrently(
            inputs.spark, [partial(self._file_anew, txn, points, count), write_digests]
        )
        return points.selectExpr("id", "'added' AS change")

    def _update(self, inputs: SearchInputs, txn: Transaction) -> DataFrame:
        stored_digests = txn.read(self._part("sources")).withColumnRenamed(
            "digest", "noted"
        )
        candidates = materialize_scratch_table(
            self._digests(inputs)
            .join(stored_digests, "id", "full")
            .filter("NOT digest <=> noted")
        )
        documents = inputs.documents(
            self.table, self.column, lambda df: df.join(candidates, "id", "left_semi")
        )
        points = materialize_scratch_table(self._points(documents))
        content = F.struct("numbers", *self.facets)
        existing_df = (
            txn.read(self.name)
            .join(candidates, "id", "left_semi")
            .select("id", "cell", content.alias("before"))
        )
        comparison_df = existing_df.join(
            points.select("id", content.alias("after")), "id", "full"
        )
        changes_df = materialize_scratch_table(
            comparison_df.selectExpr(
                "id", "cell", f"{_CHANGE_TYPE_SQL} AS change"
            ).dropna(subset="change")
        )

        new_entries = self._quantizer(txn).file(
            points.join(changes_df, "id", "left_semi")
        )
        digests = candidates.select("id", "digest").dropna()
        run_concurrently(
            inputs.spark,
            [
                partial(
                    txn.upsert,
                    self.name,
                    new_entries,
                    ["cell", "id"],
                    ["cell"],
                    removed=changes_df.dropna(),
                ),
                partial(
                    txn.upsert,
                    self._part("sources"),
                    digests,
                    ["id"],
                    removed=candidates,
                ),
            ],
        )
        return changes_df.drop("cell")

    def _file_anew(self, txn: Transaction, points: DataFrame, count: int) -> None:
        if not count:
            txn.replace(self.name, points.withColumn("cell", F.lit(None).cast("long")))
            return
        quantizer = Quantizer.fit(points, count)
        run_concurrently(
            txn.spark,
            [
                partial(
                    txn.replace,
                    self._part("codebooks"),
                    txn.spark.createDataFrame(quantizer.to_table()),
                ),
                partial(
                    txn.replace, self.name, quantizer.file(points), filed_by=["cell"]
                ),
            ],
        )

    def _points(self, documents: DataFrame) -> DataFrame:
        return with_unit_vectors(
            documents.selectExpr("id", "vector", *video_field_exprs(self.facets)),
            digest="numbers",
        )

    def _digests(self, inputs: SearchInputs) -> DataFrame:
        df = inputs.table(self.table).selectExpr("id", *video_field_exprs(self.facets))
        digest = row_digest(["digest", *self.facets]).alias("digest")
        return df.join(inputs.vector_digests(self.table, self.column), "id").select(
            "id", digest
        )

    def _quantizer(self, snapshot: WarehouseSnapshot) -> Quantizer:
        return Quantizer.from_table(snapshot.read(self._part("codebooks")).toArrow())

    def _part(self, suffix: str) -> str:
        return f"{self.name}_{suffix}"


COMMENT_INDEX = IndexedVectors("comment_index", "video_comments", "comment_embedding")
TITLE_INDEX = IndexedVectors("title_index", "videos", "title_embedding")
TOPIC_INDEX = IndexedVectors(
    "topic_index", "videos", "topic_embedding", ["id_channel", "language"]
)
