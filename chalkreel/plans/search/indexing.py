"""Build and refresh the keyword index.

Each catalogue table gets ``TABLE_postings``, ``TABLE_term_stats`` and ``TABLE_field_stats``. Keyword searches use
these tables when their output directory is one of the data directories and they exactly match the source table.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import intake, term_index
from chalkreel.operators.keyword_search import idf
from chalkreel.operators.merging import new_rows
from chalkreel.operators.sizing import scanned_bytes, repartition_if_small
from chalkreel.operators.term_index import SEARCHABLE_COLUMNS, IndexedCorpus
from chalkreel.parallel import run_concurrently
from chalkreel.scratch import materialize_with_count
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.key_partitions import compute_partition_count
from chalkreel.sources.warehouse import Transaction, Warehouse

_COMMENTS = "video_comments"
_COMMENT_POSTINGS = f"{_COMMENTS}_postings"
_INDEXED_COMMENTS = "indexed_comments"
_PARTITION_COLUMNS = ["field", "term_bucket"]


def build_term_index(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    term_buckets: int | None = None,
) -> DataFrame:
    """Index all searchable text and return statistics per term and field.

    A search reads only the buckets containing its terms. The bucket count scales with table size unless
    ``term_buckets`` is set.
    """
    inputs = Inputs(spark, data_dir)

    def build_table_index(table: str) -> IndexedCorpus:
        num_buckets = term_buckets or compute_partition_count(
            spark, scanned_bytes(inputs.table(table))
        )
        txn.notes[f"{table}_postings"] = {
            "covers": inputs.version(table),
            "buckets": num_buckets,
        }
        return _build(txn, table, inputs.table(table), num_buckets)

    with Warehouse(spark, output_dir).transaction() as txn:
        indexes = run_concurrently(
            spark, [partial(build_table_index, table) for table in SEARCHABLE_COLUMNS]
        )
    return reduce(DataFrame.union, (index.statistics() for index in indexes)).drop(
        "max_length"
    )


def refresh_term_statistics(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the comment index from stored comments and new comments in the feed.

    Indexed comments are tracked, so only missing ones are tokenized and none is counted twice. The index is rebuilt
    if it does not exist or an indexed comment was updated or deleted. Returns each term's document frequency before
    and after adding the feed's comments, and its current inverse document frequency (IDF).
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    existing_df = inputs.table(_COMMENTS).select("id", "id_video", "text")
    valid_df = intake.filter_valid_records(
        intake.validate_comments(inputs.table("comment_feed"), inputs.table("videos"))
    )
    new_df, new_count = materialize_with_count(
        new_rows(existing_df, valid_df, ["id"], intake.ARRIVAL_ORDER)
    )
    all_comments = existing_df.union(new_df)
    metadata = warehouse.note(_COMMENT_POSTINGS)
    num_buckets = (
        metadata["buckets"]
        if metadata
        else compute_partition_count(spark, scanned_bytes(all_comments))
    )

    with warehouse.transaction() as txn:
        txn.notes[_COMMENT_POSTINGS] = {
            "covers": None if new_count else inputs.version(_COMMENTS),
            "buckets": num_buckets,
        }
        if (
            metadata
            and warehouse.read(_INDEXED_COMMENTS)
            .join(_digests(all_comments), ["id", "digest"], "left_anti")
            .isEmpty()
        ):
            _index_missing_comments(txn, all_comments, num_buckets)
        else:
            _build(txn, _COMMENTS, all_comments, num_buckets)

    added_counts = (
        term_index.build_postings(new_df, _COMMENTS)
        .groupBy("term")
        .agg(F.count("*").alias("added"))
    )
    doc_count = (
        warehouse.read(f"{_COMMENTS}_field_stats").select(F.sum("field_docs")).scalar()
    )
    return (
        warehouse.read(f"{_COMMENTS}_term_stats")
        .join(added_counts, "term", "left")
        .select(
            "term",
            F.expr("doc_freq - coalesce(added, 0) AS df_before"),
            F.col("doc_freq").alias("df_after"),
            idf(F.col("doc_freq"), doc_count).alias("idf"),
        )
    )


def _build(
    txn: Transaction, table: str, df: DataFrame, num_buckets: int
) -> IndexedCorpus:
    partitioned_postings = _build_partitioned_postings(
        repartition_if_small(df), table, num_buckets
    )
    postings = txn.replace(
        f"{table}_postings", partitioned_postings, partition_by=_PARTITION_COLUMNS
    )
    writes = [
        partial(
            txn.replace,
            f"{table}_term_stats",
            term_index.compute_term_statistics(postings),
        ),
        partial(
            txn.replace,
            f"{table}_field_stats",
            term_index.compute_field_statistics(postings),
        ),
    ]
    if table == _COMMENTS:
        writes.append(partial(txn.replace, _INDEXED_COMMENTS, _digests(df)))
    term_stats, field_stats, *_ = run_concurrently(df.sparkSession, writes)
    return IndexedCorpus(postings, term_stats, field_stats, num_buckets)


def _index_missing_comments(
    txn: Transaction, all_comments: DataFrame, num_buckets: int
) -> None:
    indexed_comments = txn.warehouse.read(_INDEXED_COMMENTS)
    missing_ids, count = materialize_with_count(
        all_comments.select("id").join(indexed_comments, "id", "left_anti")
    )
    if not count:
        return
    comments = all_comments.join(missing_ids, "id")
    postings = txn.append(
        _COMMENT_POSTINGS, _build_partitioned_postings(comments, _COMMENTS, num_buckets)
    )

    def merge_stats(table: str, delta_stats: DataFrame) -> None:
        txn.replace(
            table, term_index.merge_statistics(txn.warehouse.read(table), delta_stats)
        )

    run_concurrently(
        comments.sparkSession,
        [
            partial(
                merge_stats,
                f"{_COMMENTS}_term_stats",
                term_index.compute_term_statistics(postings),
            ),
            partial(
                merge_stats,
                f"{_COMMENTS}_field_stats",
                term_index.compute_field_statistics(postings),
            ),
            partial(txn.append, _INDEXED_COMMENTS, _digests(comments)),
        ],
    )


def _digests(comments: DataFrame) -> DataFrame:
    return comments.select("id", F.xxhash64("id_video", "text").alias("digest"))


def _build_partitioned_postings(
    df: DataFrame, table: str, num_buckets: int
) -> DataFrame:
    """Build bucketed postings, rebalanced to avoid small files and split partitions skewed by very common terms."""
    postings = term_index.build_postings(df, table).withColumn(
        "term_bucket", term_index.term_bucket(num_buckets)
    )
    return postings.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, "term"
    )
