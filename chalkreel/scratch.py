"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chalkreel.session import is_single_process
from chalkreel.sources.storage import Folder

_SCOPE_PROPERTY = "chalkreel.scratch.scope"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="chalkreel-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _get_application_root(spark)}/{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique default output path on shared storage that ``scratch_scope`` does not clean up."""
    return f"{_get_application_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables created in the block, including those from ``run_concurrently`` threads."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(spark, _get_application_root(spark)).temporary_child() as path:
        sc.setLocalProperty(_SCOPE_PROPERTY, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it can be reused without recomputation."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back.

    This costs slightly more than ``checkpoint``, but gives the planner accurate size statistics. It broadcasts the
    table only if it is below the threshold, and otherwise plans a shuffle join whose skewed partitions it can split.
    """
    return _write_and_read_back(df, new_folder(df.sparkSession))


def materialize_in_scope(
    spark: SparkSession, build: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Materialize each result of ``build`` as a scratch table, then delete its intermediate scratch tables."""
    path = new_folder(spark)
    with scratch_scope(spark):
        return [_write_and_read_back(df, f"{path}/{i}") for i, df in enumerate(build())]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` as a scratch table and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize_scratch_table(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_root(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/chalkreel-{spark.sparkContext.applicationId}"
