"""Write a DataFrame as Parquet, CSV or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkreel.sources.csv_files import write_csv_parts
from chalkreel.sources.json_files import write_json_records

WRITERS_BY_FORMAT = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv_parts,
    "json": write_json_records,
}


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path``, which must not exist yet."""
    WRITERS_BY_FORMAT[file_format](df, path)
