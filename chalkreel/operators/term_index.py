"""Inverted index for keyword search: postings and the statistics needed for ranking.

A *field* is a text column, named like ``videos.topic``. A *posting* records that ``term`` occurs ``freq`` times among
the ``length`` tokens of ``field`` in document ``id``. It also stores the document's ``parent_id`` (a video's channel
or a comment's video), so a search can be scoped to one parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.text import tokens
from chalkreel.operators.sizing import repartition_if_small

SEARCHABLE_COLUMNS = {
    "videos": ("title_raw", "topic", "description"),
    "video_comments": ("text",),
    "channels": ("name", "description"),
}
_PARENT_KEY_EXPRS = {
    "videos": "id_channel",
    "video_comments": "id_video",
    "channels": "string(NULL)",
}


def build_postings(
    df: DataFrame, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the postings for a table's searchable columns.

    Term frequencies are run lengths over each document's sorted tokens, which avoids a shuffle. One posting per
    document and field is flagged ``is_first``, so documents can also be counted without a shuffle.
    """
    columns = columns or SEARCHABLE_COLUMNS[table]
    tokenized = _tokenize_columns(
        df.selectExpr("id", f"{_PARENT_KEY_EXPRS[table]} AS parent_id", *columns),
        table,
        columns,
    )
    run_ends = "if(length > 0, filter(sequence(1, length), n -> n = length OR tokens[n - 1] != tokens[n]), NULL)"
    postings_expr = """
        transform(ends, (end, run) -> struct(
            tokens[end - 1] AS term, bigint(end - if(run = 0, 0, ends[run - 1])) AS freq, run = 0 AS is_first))
    """
    with_run_ends = tokenized.withColumn("tokens", F.sort_array("tokens")).withColumn(
        "ends", F.expr(run_ends)
    )
    return with_run_ends.selectExpr(
        "field", "id", "parent_id", "length", f"inline({postings_expr})"
    )


def term_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("term"), F.lit(num_buckets))


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute document frequency, total and max term frequency, and max document length per field and term."""
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("doc_freq"),
        F.sum("freq").alias("total_freq"),
        F.max("freq").alias("max_freq"),
        F.max("length").alias("max_length"),
    )


def compute_field_statistics(postings: DataFrame) -> DataFrame:
    """Count the non-empty documents and total tokens per field."""
    return postings.groupBy("field").agg(
        F.count_if("is_first").alias("field_docs"), F.sum("freq").alias("field_tokens")
    )


def merge_statistics(existing_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Merge the term or field statistics of two disjoint sets of documents."""
    key_columns = [
        column for column in existing_stats.columns if column in ("field", "term")
    ]
    stat_columns = existing_stats.drop(*key_columns).columns
    aggregates = [
        (F.max if name.startswith("max_") else F.sum)(name).alias(name)
        for name in stat_columns
    ]
    return existing_stats.unionByName(new_stats).groupBy(*key_columns).agg(*aggregates)


@dataclass(frozen=True)
class IndexedCorpus:
    """A corpus that reads statistics and postings from prebuilt index tables.

    Postings are partitioned by field and ``term_bucket``, so a search reads only the partitions for its terms.
    """

    all_postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame
    buckets: int

    def statistics(self, terms: DataFrame | None = None) -> DataFrame:
        """Return term statistics with each field's ``field_docs`` and ``avg_length``, limited to ``terms`` if given."""
        term_stats = (
            self.term_stats
            if terms is None
            else self.term_stats.join(terms, "term", "left_semi")
        )
        return _with_field_stats(term_stats, self.field_stats)

    def postings(self, terms: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        """Return postings for ``terms``, optionally limited to the ``id`` or ``parent_id`` values in ``scope``."""
        bucket_ids = [
            bucket
            for (bucket,) in terms.select(term_bucket(self.buckets))
            .distinct()
            .collect()
        ]
        matched = self.all_postings.filter(F.col("term_bucket").isin(bucket_ids)).join(
            terms, "term", "left_semi"
        )
        return (
            matched
            if scope is None
            else matched.join(scope, scope.columns, "left_semi")
        )


@dataclass(frozen=True)
class TableScanCorpus:
    """An unindexed alternative to ``IndexedCorpus`` that scans the table once for statistics and once for postings."""

    rows: DataFrame
    table: str
    columns: Sequence[str]

    def statistics(self, terms: DataFrame) -> DataFrame:
        # Add an empty sentinel term to every document, so its aggregated row holds the field-level statistics.
        tokenized = _tokenize_columns(
            repartition_if_small(self.rows), self.table, self.columns
        ).filter("length > 0")
        document_terms = tokenized.selectExpr(
            "field", "length", "explode(array_union(tokens, array(''))) AS term"
        )
        lookup_terms = terms.unionByName(
            self.rows.sparkSession.sql("SELECT '' AS term")
        )
        field_tokens = F.expr("sum(length) FILTER (WHERE term = '') AS field_tokens")
        aggregates = (
            F.count("*").alias("doc_freq"),
            F.max("length").alias("max_length"),
            field_tokens,
        )
        all_stats = document_terms.groupBy("field", "term").agg(*aggregates)
        stats = all_stats.join(lookup_terms, "term", "left_semi")
        # Separate field rows from term rows by filtering on the aggregates, not the term, so both share one scan.
        field_stats = stats.filter("field_tokens >= max_length").withColumnRenamed(
            "doc_freq", "field_docs"
        )
        return _with_field_stats(
            stats.filter("field_tokens IS NULL").drop("field_tokens"), field_stats
        )

    def postings(self, terms: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        df = self.rows.withColumn("parent_id", F.expr(_PARENT_KEY_EXPRS[self.table]))
        if scope is not None:
            df = df.join(scope, scope.columns, "left_semi")
        # Scores are summed per document. Repartitioning the texts by id shuffles less data than their postings would.
        return build_postings(df.repartition("id"), self.table, self.columns).join(
            terms, "term", "left_semi"
        )


Corpus = IndexedCorpus | TableScanCorpus


def _tokenize_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Tokenize and unpivot the text columns into one row each, with ``field``, ``tokens`` and ``length``."""
    stack_args = [
        arg
        for column in columns
        for arg in (F.lit(f"{table}.{column}"), tokens(column))
    ]
    tokenized = df.select(
        "*", F.stack(F.lit(len(columns)), *stack_args).alias("field", "tokens")
    )
    return tokenized.withColumn("length", F.size("tokens"))


def _with_field_stats(term_stats: DataFrame, field_stats: DataFrame) -> DataFrame:
    # There is one row per searchable column, so this side is always small enough to broadcast.
    per_field = field_stats.selectExpr(
        "field", "field_docs", "field_tokens / field_docs AS avg_length"
    )
    return term_stats.join(F.broadcast(per_field), "field")
