"""Jobs that run each corpus operator on the tables in a data directory, using production settings.

Results include digests, so two runs or two implementations can be compared without comparing full texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.llm import bpe, chat, quality, quality_rules
from chalkreel.llm.decontamination import WINDOW, find_benchmark_overlap
from chalkreel.llm.exact_dedup import find_exact_duplicates
from chalkreel.llm.fill_in_middle import fill_in_middle, restore_text
from chalkreel.llm.manifest import Manifest, build_manifest
from chalkreel.llm.near_dedup import find_near_duplicates
from chalkreel.llm.passage_dedup import remove_repeated_passages
from chalkreel.llm.pii import MAX_EXAMPLES, find_personal_data, train_tagger
from chalkreel.llm.pii_patterns import PATTERN_KINDS
from chalkreel.llm.rows import stored
from chalkreel.llm.secret_scan import find_secrets
from chalkreel.llm.spans import listed
from chalkreel.llm.tables import read_documents, read_table
from chalkreel.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from chalkreel.sources.inputs import DataDir, MissingInput

NEAR_DUPLICATE_THRESHOLD = 0.85
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def exact_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group documents with identical text and select one to keep from each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def personal_data(
    spark: SparkSession, data_dir: DataDir, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Detect PII in each document: names; email, IP and street addresses; and card, phone and account numbers."""
    docs = read_documents(spark, data_dir)
    return _span_report(
        find_personal_data(docs, train_tagger(docs, max_examples)), PATTERN_KINDS
    )


def quality_scores(
    spark: SparkSession, data_dir: DataDir, *, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Score the quality of each document. One fifth of the labels are held out for model evaluation."""
    labels = training_labels(read_table(spark, data_dir, "labels"))
    scores = quality.score_quality(read_documents(spark, data_dir), labels, threshold)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the rules for similar paths on the same host."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, back_off=True)


def benchmark_contamination(
    spark: SparkSession, data_dir: DataDir, *, window: int = WINDOW
) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    overlap = find_benchmark_overlap(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window,
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def leaked_secrets(
    spark: SparkSession, data_dir: DataDir, *, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Detect passwords, keys and other high-entropy tokens in each document."""
    return _span_report(
        find_secrets(read_documents(spark, data_dir), false_discovery_rate),
        ("assign", "access", "hex"),
    )


def formatted_chats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    similarity: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity and select one to keep from each cluster."""
    return find_near_duplicates(read_documents(spark, data_dir), similarity)


def token_ids(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rank_file: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Round-trip each document through byte-level BPE; ``with_ids`` returns the token ids as well as the digests."""
    report = token_report(read_documents(spark, data_dir), rank_file)
    return report if with_ids else report.drop("ids")


def repeated_passages(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_words: int = 50,
    similarity: float = 0.8,
) -> DataFrame:
    """Remove long passages that are exact or near duplicates of a passage in an earlier document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words, similarity
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    outlier_rate: float = quality_rules.OUTLIER_RATE,
) -> DataFrame:
    """Keep or reject each document by length, repetition, and whether it is an outlier for its language and source."""
    return quality_rules.apply_quality_rules(
        read_documents(spark, data_dir), outlier_rate=outlier_rate
    )


def dataset_manifest(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of the documents and return an inclusion proof for each one."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    manifest.write(output_dir)
    return manifest.with_proofs(manifest.leaves).select(
        "doc_id", "leaf", "subroot", "root", "proof"
    )


def verified_documents(
    spark: SparkSession, data_dir: DataDir, *, manifest_dir: str | None = None
) -> DataFrame:
    """Check that each document in the manifest at ``manifest_dir`` is present and unchanged in the data directory."""
    if manifest_dir is None:
        raise MissingInput("There is no manifest to verify against; give manifest_dir.")
    return audit_report(
        Manifest.read(spark, manifest_dir), read_table(spark, data_dir, "documents")
    )


def revise_manifest(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    manifest_dir: str | None = None,
    removed_ids: str | None = None,
) -> DataFrame:
    """Upsert a batch of new and changed documents into the manifest at ``manifest_dir`` and return the changes.

    The data directory contains only the incremental batch. ``removed_ids`` is a Parquet table of ``doc_id`` values
    to delete. Applying a batch is idempotent.
    """
    if manifest_dir is None:
        raise MissingInput("There is no manifest to revise; give manifest_dir.")
    previous = Manifest.read(spark, manifest_dir)
    removed = spark.read.parquet(removed_ids) if removed_ids else None
    updated = previous.revised(read_table(spark, data_dir, "documents"), removed)
    changes = stored(updated.changes_since(previous))
    updated.write(manifest_dir)
    return changes


def infilling_examples(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = 1,
    unit: str = "token",
    with_output: bool = False,
) -> DataFrame:
    """Apply fill-in-the-middle to most documents and invert it; ``with_output`` adds the output text to the digests."""
    examples = fill_in_middle(read_documents(spark, data_dir), seed, unit=unit)
    return examples.select(
        *examples.drop("output").columns,
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
        *(["output"] if with_output else []),
    )


def audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Audit ``docs`` against the manifest, reporting each proof as the digest of its concatenated sibling hashes."""
    siblings = F.flatten(
        F.transform("proof", lambda step: F.concat(step.left, step.right))
    )
    digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    return manifest.audit(docs).select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that are not held out."""
    return labels.filter(~_is_held_out())


def token_report(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, their count and digest, and the digest of the decoded text.

    The default ``rank_file`` is read from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = _vocabulary(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.packed(F.col("ids"), vocabulary), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
        "ids",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and summarize, per ``conv_id``, the turns and masked text parsed back from the output.

    Computing a digest requires the whole conversation in one row. Only multi-part conversations need an extra shuffle.
    """
    multipart_ids = chat.find_long_conversations(turns)
    formatted = chat.format_conversations(turns)
    serialized_turns = F.transform(
        chat.parse_turns(F.col("formatted")),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    loss_text = chat.extract_masked_text(F.col("formatted"), F.col("loss_mask")).alias(
        "loss"
    )
    single_part, multipart = (
        formatted.join(multipart_ids, F.expr("conv_id <=> long_id"), how).select(
            "conv_id", "part", "formatted", loss_text
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "formatted", "loss")))
    reassembled = multipart.groupBy("conv_id").agg(
        F.array_join(sorted_parts.formatted, ""), F.array_join(sorted_parts.loss, "")
    )
    return (
        single_part.drop("part")
        .union(reassembled)
        .withColumn("turns", serialized_turns)
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(array_join(turns, ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    kinds = F.col("base_spans.kind")
    counts = (
        (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, listed(F.col("spans")).alias("spans")
    )


@cache
def _vocabulary(rank_file: str | Path) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(rank_file)
