"""Summarize stored videos, and clean externally generated summaries and merge them into staged videos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators import enrichment
from chalkreel.operators.intake import unreadable_files
from chalkreel.operators.sizing import repartition_if_small
from chalkreel.parallel import run_concurrently
from chalkreel.scratch import checkpoint, materialize_scratch_table
from chalkreel.sources.exports import get_next_export_path
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.json_files import write_json_records
from chalkreel.sources.quarantine import quarantine
from chalkreel.sources.staged import (
    STAGING_FOLDER,
    staged_entries,
    parse_staged_records,
)
from chalkreel.sources.warehouse import Warehouse


def summarize_by_key_sentence(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    stock_videos: int = enrichment.BOILERPLATE_MIN_VIDEOS,
) -> DataFrame:
    """Stage the most central sentence of each stored video's description, excluding links and sponsor boilerplate."""
    summaries = materialize_scratch_table(
        enrichment.extract_key_sentences(
            repartition_if_small(Inputs(spark, data_dir).table("videos")), stock_videos
        )
    )
    write_json_records(
        summaries.select("id", "summary"),
        get_next_export_path(spark, output_dir, f"{STAGING_FOLDER}/summaries"),
    )
    return summaries


def clean_summaries(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    patterns: Sequence[str] = enrichment.PROMPT_ECHO_PATTERNS,
) -> DataFrame:
    """Strip echoed prompt text from each staged summary."""
    summaries = parse_staged_records(
        Inputs(spark, data_dir).table("staged_files"), "summaries"
    )
    return enrichment.clean_summaries(
        summaries.select("file_id", "pos", "id", "summary"), patterns=patterns
    )


def merge_video_summaries(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    placeholder: str = enrichment.NO_SUMMARY,
    clean: bool = False,
) -> DataFrame:
    """Join the staged summaries to the staged videos, and stage the merged records for loading.

    With ``clean``, echoed prompt text is stripped first. Malformed files are quarantined in ``rejected_merge_files``.
    """
    files = Inputs(spark, data_dir).table("staged_files")
    warehouse = Warehouse(spark, output_dir)
    videos = staged_entries(files, "videos")
    summaries = staged_entries(files, "summaries")
    prepared_summaries = enrichment.clean_summaries(summaries) if clean else summaries

    def stage_records() -> DataFrame:
        merged = checkpoint(
            enrichment.merge_summaries(
                videos.filter("readable"), prepared_summaries, placeholder
            )
        )
        merged.select("record").write.text(
            get_next_export_path(spark, warehouse.root, f"{STAGING_FOLDER}/videos")
        )
        return merged.drop("record")

    with warehouse.transaction() as changes:
        malformed_files = unreadable_files(videos).unionByName(
            unreadable_files(summaries)
        )
        merged, _ = run_concurrently(
            spark,
            [
                stage_records,
                lambda: quarantine(changes, "merge_files", malformed_files),
            ],
        )
    return merged
