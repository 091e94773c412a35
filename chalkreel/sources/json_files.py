"""Read records from JSON arrays, single objects and keyed objects, and write them as JSON Lines.

The ``unpack_`` functions take a DataFrame with one row per file and the file's text in ``content``. They return one
row per record with its zero-based ``pos``, the ``record`` itself and its declared fields. A file that is not valid
JSON yields a single row with ``readable`` set to false and its text in ``broken_content``, so that it can be
reported without being parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.json_values import with_parsed_json

_FILE_STATUS_COLUMNS = ("readable", "broken_content")


def unpack_records(files: DataFrame, schema: str | None = None) -> DataFrame:
    """Explode each file's JSON array into records. A top-level object is treated as a single record."""
    elements_expr = r"if(content RLIKE r'\A\s*\{', array(json_object), json_array)"
    return _explode_records(
        with_parsed_json(files, "content"), elements_expr, "pos, record", schema
    )


def unpack_keyed_records(files: DataFrame, schema: str | None = None) -> DataFrame:
    """Explode each file's JSON object into records with their ``key``, in source order. A record may be null."""
    parsed_df = with_parsed_json(files, "content", "map<string, variant>")
    return _explode_records(parsed_df, "json_object", "pos, key, record", schema)


def explode_id_lists(files: DataFrame) -> DataFrame:
    """Explode each readable file's array into ``pos`` and ``id`` rows, keeping nulls and duplicates."""
    elements_df = _explode_records(
        with_parsed_json(files, "content"), "json_array", "pos, id", None
    )
    return (
        elements_df.filter("readable")
        .drop(*_FILE_STATUS_COLUMNS)
        .withColumn("id", F.col("id").cast("string"))
    )


def read_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each file under ``path`` as one row with ``file_name`` (the full path), ``landed_at`` and ``content``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name",
        "convert_timezone('UTC', CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)) AS landed_at",
        "value AS content",
    )


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read records from the array or single-object JSON files under ``path``, skipping malformed files."""
    return (
        unpack_records(read_whole_files(spark, path), schema)
        .filter("readable")
        .drop(*_FILE_STATUS_COLUMNS, "record")
    )


def read_keyed_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read entries from the keyed-object JSON files under ``path``, skipping malformed files."""
    return (
        unpack_keyed_records(read_whole_files(spark, path), schema)
        .filter("readable")
        .drop(*_FILE_STATUS_COLUMNS, "record")
    )


def read_id_list(spark: SparkSession, path: str, first: int | None = None) -> DataFrame:
    """Read one JSON array file as ``pos`` and ``id`` rows. If set, ``first`` keeps only that many leading entries."""
    ids_df = explode_id_lists(read_whole_files(spark, path)).select("pos", "id")
    return ids_df if first is None else ids_df.filter(F.col("pos") < first)


def write_json_records(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory as UTF-8 JSON Lines with explicit nulls, then read them back."""
    rows.write.json(path, encoding="UTF-8", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def _explode_records(
    parsed_df: DataFrame, elements_expr: str, aliases: str, schema: str | None
) -> DataFrame:
    """Explode ``elements_expr`` for each parsed file and add the ``schema`` fields. Failed casts yield null."""
    passthrough_columns = parsed_df.drop(
        "content", "is_json", "json_array", "json_object"
    ).columns
    # Do not reference a file's full content after the explode, or Spark will copy it into each of its records.
    files = parsed_df.selectExpr(
        *passthrough_columns,
        "content",
        f"CASE WHEN is_json THEN {elements_expr} END AS elements",
    )
    files = files.selectExpr(
        "*",
        "elements IS NOT NULL AS readable",
        "nvl2(elements, NULL, content) AS broken_content",
    )
    records_df = files.selectExpr(
        *passthrough_columns,
        "readable",
        "broken_content",
        f"posexplode_outer(elements) AS ({aliases})",
    )
    records_df = records_df.filter("pos IS NOT NULL OR NOT readable")
    return (
        records_df.selectExpr(
            "*", f"inline(array(try_cast(record AS struct<{schema}>)))"
        )
        if schema
        else records_df
    )
