"""Filter, deduplicate, decontaminate and tokenise raw documents into a training corpus.

Each stage takes the session, the previous stage's output, and the data directory, from which it may read labels or
benchmark items. All stages but the last only filter rows, leaving every column unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkreel.llm.decontamination import decontaminate
from chalkreel.llm.exact_dedup import drop_exact_duplicates
from chalkreel.llm.jobs import token_report, training_labels
from chalkreel.llm.near_dedup import drop_near_duplicates
from chalkreel.llm.quality import drop_low_quality
from chalkreel.llm.rows import materialize_results
from chalkreel.llm.tables import read_documents, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and, if usable labels exist, those rejected by the quality classifier."""
    return drop_low_quality(docs, training_labels(read_table(spark, sf_dir, "labels")))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity >= 0.8). Texts with no words are not clustered."""
    return drop_near_duplicates(docs, 0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes a benchmark item, since the surrounding text often leaks the answer."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with a digest of the decoded text. Null or empty text yields no tokens."""
    return token_report(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``num_stages`` stages, removing each one's input and intermediate data once its output is written."""
    if not num_stages:
        return read_documents(spark, sf_dir)
    _, stage = STAGES[num_stages - 1]
    return materialize_results(
        spark,
        lambda: [stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)],
    )[0]
