"""Helpers for building and logging small job reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

MAX_LOGGED_ROWS = 20

log = logging.getLogger("chalkreel")


def log_report(title: str, report: DataFrame) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of an already written report, if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for row in report.take(MAX_LOGGED_ROWS):
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, Column]
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )
