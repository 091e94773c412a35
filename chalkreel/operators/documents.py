"""Build search documents from table rows by filling null text and counts and joining validated vectors."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.vectors import parsed_vector, vector_status
from chalkreel.operators.ranking import first_per_key
from chalkreel.schemas import VECTOR_DIMENSIONS, VIDEO_VECTOR_COLUMNS

METADATA_COLUMNS = DIGESTS, HAS_VECTOR = "digests", "has_vector"

# Video document fields other than the id, as SQL expressions over the source row.
VIDEO_FIELDS = {
    "title_raw": "title_raw",
    "duration_seconds": "coalesce(duration, 0)",
    "topic": "topic",
    "published_at": "published_at",
    "view_count": "coalesce(view_count, 0)",
    "like_count": "coalesce(like_count, 0)",
    "language": "coalesce(language, '')",
    "description": "coalesce(description, '')",
    "id_channel": "id_channel",
}


def attach_embeddings(
    rows: DataFrame, vectors: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``columns`` from the ``vectors`` row with the lowest ``row_no`` per ``id``. ``row_no`` must be unique.

    There is no fallback to a later row if the first is invalid. Deduplication uses only ``id`` and ``row_no``, so
    the serialized vectors are shuffled only once.
    """
    with_row_no = rows.join(
        vectors.groupBy("id").agg(F.min("row_no").alias("row_no")), "id", how
    )
    # Force a sort-merge join. Serialized vectors are many times larger in memory than on disk, so they must not be
    # broadcast based on file size.
    return with_row_no.join(
        vectors.select("id", "row_no", *columns).hint("merge"), ["id", "row_no"], how
    ).drop("row_no")


def validate_vectors(
    rows: DataFrame, columns: Sequence[str], dims: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Parse ``columns`` of serialized or numeric vectors into numeric arrays. Invalid vectors become null."""
    return rows.withColumns({column: parsed_vector(column, dims) for column in columns})


def vector_digests(vectors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash each serialized vector in the row with the lowest ``row_no`` per ``id``. Only the hashes are shuffled."""
    return vectors.groupBy("id").agg(
        *(F.min_by(_text_digest(column), "row_no").alias(column) for column in columns)
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Hash ``columns`` together with their null flags, because Spark's hash functions skip nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def video_field_exprs(fields: Collection[str]) -> list[str]:
    """Return deduplicated SQL expressions for the requested ``VIDEO_FIELDS``."""
    if unknown := [name for name in fields if name not in VIDEO_FIELDS]:
        raise ValueError(
            f"A video has no {', '.join(unknown)}; choose from {', '.join(VIDEO_FIELDS)}."
        )
    return [f"{VIDEO_FIELDS[name]} AS {name}" for name in dict.fromkeys(fields)]


def video_fields(videos: DataFrame) -> DataFrame:
    return videos.selectExpr("id", *video_field_exprs(VIDEO_FIELDS))


def comment_fields(comments: DataFrame) -> DataFrame:
    return comments.selectExpr(
        "id",
        "id_video",
        "text",
        "published_at",
        "coalesce(like_count, 0) AS like_count",
        "sentiment_score",
    )


def channel_fields(channels: DataFrame) -> DataFrame:
    text_defaults = dict.fromkeys(
        ["language", "description", "banner", "category_link"], ""
    )
    return channels.fillna({**text_defaults, "subscriber_count": 0})


@dataclass(frozen=True)
class DocumentKind:
    """Mapping from a table's rows to search documents, defined by a ``fields`` projection and ``vectors`` columns.

    Each document also stores ``digests`` of its fields and serialized vectors, for change detection without
    parsing, and ``has_vector``, for checking whether its first vector is present without reading it.
    """

    fields: Callable[[DataFrame], DataFrame]
    vectors: Sequence[str] = ()
    parent: str | None = None
    text: str | None = None

    def with_stored_vectors(
        self, fields: DataFrame, vectors: DataFrame | None
    ) -> DataFrame:
        """Build documents by joining ``fields`` with a table of serialized vectors."""
        joined = (
            attach_embeddings(fields, vectors, self.vectors) if self.vectors else fields
        )
        return self._finished(joined, _text_digest)

    def with_own_vectors(self, embedded: DataFrame) -> DataFrame:
        """Build documents from rows that already have vectors. With no serialized form, vector digests are null."""
        return self._finished(embedded, lambda _: F.lit(None).cast("long"))

    def outdated_ids(
        self, fields: DataFrame, vectors: DataFrame | None, documents: DataFrame
    ) -> DataFrame:
        """Return the ids whose document is missing or whose source fields or serialized vectors have changed."""
        return (
            self._digests(fields, vectors)
            .join(documents, ["id", DIGESTS], "left_anti")
            .select("id")
        )

    def drift(
        self, fields: DataFrame, vectors: DataFrame | None, documents: DataFrame
    ) -> DataFrame:
        """Return each out-of-sync ``id`` and its ``state``: ``unpublished``, ``outdated`` or ``stale`` (no source row).

        For outdated documents, ``changed`` is a comma-separated list of what differs: ``fields`` and vector names.
        Documents without digests are outdated. Rows with a null id can never be published and are excluded.
        """
        current = self._digests(fields.filter("id IS NOT NULL"), vectors)
        published = documents.unionByName(current.limit(0), allowMissingColumns=True)
        joined = current.join(
            published.selectExpr("id", f"{DIGESTS} AS held", "true AS published"),
            "id",
            "full",
        )
        diff_exprs = (
            f"if({DIGESTS}.{part} <=> held.{part}, NULL, '{part}')"
            for part in ("fields", *self.vectors)
        )
        state = f"nvl2(published, nvl2({DIGESTS}, 'outdated', 'stale'), 'unpublished')"
        changed = f"if(state = 'outdated', concat_ws(',', {', '.join(diff_exprs)}), NULL) AS changed"
        return joined.selectExpr("id", f"{state} AS state", changed).filter(
            "changed IS DISTINCT FROM ''"
        )

    def outline(self, documents: DataFrame) -> DataFrame:
        """Select the document columns shown in lookup results."""
        return documents.select(
            "id", self.parent, F.col(self.text).alias("text"), HAS_VECTOR
        )

    def _digests(self, fields: DataFrame, vectors: DataFrame | None) -> DataFrame:
        current = fields.select("id", row_digest(fields.columns).alias("fields"))
        if self.vectors:
            current = current.join(vector_digests(vectors, self.vectors), "id", "left")
        return current.select("id", F.struct("fields", *self.vectors).alias(DIGESTS))

    def _finished(
        self, rows: DataFrame, vector_digest: Callable[[str], Column]
    ) -> DataFrame:
        fields_digest = row_digest(rows.drop(*self.vectors).columns).alias("fields")
        digests = F.struct(
            fields_digest,
            *(vector_digest(column).alias(column) for column in self.vectors),
        )
        parsed = validate_vectors(rows.withColumn(DIGESTS, digests), self.vectors)
        return (
            parsed.withColumn(HAS_VECTOR, F.isnotnull(self.vectors[0]))
            if self.vectors
            else parsed
        )


KINDS = {
    "videos": DocumentKind(
        video_fields, VIDEO_VECTOR_COLUMNS, "id_channel", "title_raw"
    ),
    "video_comments": DocumentKind(
        comment_fields, ["comment_embedding"], "id_video", "text"
    ),
    "channels": DocumentKind(channel_fields),
}


def reconcile_counts(
    incoming: DataFrame, changed: DataFrame, earlier: DataFrame, current: DataFrame
) -> DataFrame:
    """Return one row of reconciliation counts from the incoming, changed, pre-publish and post-publish ids."""
    ids_by_metric = {
        "written": incoming.filter("id IS NOT NULL"),
        "errors": incoming.filter("id IS NULL"),
        "changed": changed.filter("id IS NOT NULL"),
        "replaced": incoming.join(earlier, "id"),
        "earlier": earlier,
        "total": current,
    }
    tagged = reduce(
        DataFrame.union,
        (rows.selectExpr(f"'{name}' AS part") for name, rows in ids_by_metric.items()),
    )
    counts = tagged.selectExpr(
        *(f"count_if(part = '{name}') AS {name}" for name in ids_by_metric)
    )
    differences = "written - replaced AS added", "earlier - replaced AS stale"
    return counts.selectExpr(
        "written", "replaced", *differences, "errors", "total", "changed"
    )


def compute_vector_coverage(
    rows: DataFrame,
    vectors: DataFrame,
    columns: Sequence[str],
    dims: int = VECTOR_DIMENSIONS,
) -> DataFrame:
    """Compute the row count ``n`` and ``share`` for each vector column (``field``) and ``status``."""
    # Validate vectors before the shuffle so that only a status string per vector is shuffled.
    validated = vectors.withColumns(
        {column: vector_status(column, dims) for column in columns}
    )
    deduplicated = first_per_key(
        validated.select("id", "row_no", *columns), ["id"], ["row_no"]
    )
    statuses = (
        rows.select("id")
        .join(deduplicated, "id", "left")
        .fillna("no_row", list(columns))
    )
    per_vector = statuses.unpivot([], list(columns), "field", "status")
    counts = per_vector.groupBy("field", "status").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.expr("n / sum(n) OVER (PARTITION BY field)"))


def _text_digest(column: str) -> Column:
    return F.when(F.isnotnull(column), F.xxhash64(column))
