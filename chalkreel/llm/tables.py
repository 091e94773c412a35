"""Readers for corpus tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators.sizing import repartition_if_small
from chalkreel.sources.inputs import DataDir, MissingInput
from chalkreel.sources.storage import Folder


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read table ``name`` from the first data directory that contains it."""
    roots = list(data_dir) if isinstance(data_dir, (list, tuple)) else [data_dir]
    for folder in (Folder(spark, root) for root in roots):
        if folder.has(f"{name}.parquet"):
            return spark.read.parquet(f"{folder.path}/{name}.parquet")
    raise MissingInput(f"There is no {name} in {', '.join(map(str, roots))}.")


def read_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))
