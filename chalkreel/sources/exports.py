"""Versioned file exports: ``<folder>/v000001``, ``<folder>/v000002`` and so on.

A rerun replaces an export by writing the next version. Readers use the latest version with a ``_SUCCESS``
marker, so they never see a partial export, and a job can read the version that it is replacing.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from chalkreel.scratch import new_output_folder
from chalkreel.sources.storage import Folder


def get_next_export_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the next version of export ``name``, on shared storage if ``output_dir`` is unset."""
    folder = Folder(spark, f"{output_dir or new_output_folder(spark)}/{name}")
    latest_version = max((int(version[1:]) for version in _versions(folder)), default=0)
    return f"{folder.path}/v{latest_version + 1:06d}"


def get_latest_export_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version's path, ``path`` itself if unversioned, or ``None`` if none is complete."""
    folder = Folder(spark, path)
    versions = _versions(folder)
    if not versions:
        return folder.path
    return next(
        (
            f"{folder.path}/{name}"
            for name in reversed(versions)
            if folder.has(f"{name}/_SUCCESS")
        ),
        None,
    )


def _versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if re.fullmatch(r"v\d{6}", name)]
