"""Lossless reading and writing of UTF-8 CSV files with a header and quoted multi-line text.

Null is encoded as an empty field and ``''`` as a pair of quotes. No string, even ``NA`` or ``null``, is read as null.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.schemas import LEGACY_COLUMN_NAMES, RAGGED_RECORD, empty_table
from chalkreel.sources.storage import read_first_lines

RECORD_ORDER = "row_no"
FILE_POSITION_SCHEMA = {
    "place_in_file": "struct<file_name: string, landed_at: timestamp_ntz, pos: int>"
}
ROWS_PER_FILE = 100_000

# Columns added during ingestion, so external files may omit them.
_OPTIONAL_COLUMNS = (RECORD_ORDER, "received_at", RAGGED_RECORD, *FILE_POSITION_SCHEMA)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Bit width of the row counter in ``monotonically_increasing_id``; the upper bits hold the partition id.
_ROW_COUNTER_BITS = 33


def write_csv_parts(
    rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``rows`` as CSV to a new directory and read them back.

    Multi-line CSV files are not splittable, so ``rows_per_file`` also determines downstream read parallelism.
    """
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    return _create_csv_reader(rows.sparkSession).schema(rows.schema).csv(path)


def read_csv_table(
    spark: SparkSession, paths: str | Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared ``columns`` (name to type) from CSV files or directories, matching by header name.

    Undeclared columns are ignored, headers may differ between files, and values that fail to cast become null.
    Records with too many or too few fields are parsed permissively; if ``ragged_record`` is declared, it holds
    their raw text. If ``row_no`` is declared but missing from a file, it is generated in order of ``paths``, file
    name and record position. Include ``FILE_POSITION_SCHEMA`` in ``columns`` to get a file position for those
    records instead, which does not depend on the other files read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    use_file_position = FILE_POSITION_SCHEMA.keys() <= columns.keys()
    # List paths individually only when record numbering depends on their order.
    listings = [paths] if use_file_position and paths else paths
    files = list(
        dict.fromkeys(
            file
            for path in listings
            for file in sorted(spark.read.text(path).inputFiles())
        )
    )
    files_by_header = defaultdict(list)
    for file, header in zip(files, read_first_lines(spark, map(unquote, files))):
        if header:
            files_by_header[header].append(file)

    dfs = [
        empty_table(
            spark,
            ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
        )
    ]
    for header, group_files in files_by_header.items():
        df = _read_files_with_header(
            spark,
            (
                paths
                if len(files_by_header) == 1
                else list(map(literal_path, group_files))
            ),
            header,
            columns,
        )
        if RECORD_ORDER in columns and RECORD_ORDER not in df.columns:
            df = (
                _with_file_position(df)
                if use_file_position
                else _with_record_order(df, files)
            )
        dfs.append(_select_declared_columns(df, columns, unquote(group_files[0])))
    return reduce(DataFrame.unionByName, dfs)


def literal_path(uri: str) -> str:
    """Decode a file URI listed by Spark and escape glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_embedding_parts(
    spark: SparkSession, paths: Sequence[str], vector_columns: Sequence[str]
) -> DataFrame:
    """Read embedding files into one DataFrame of ``row_no``, ``id`` and vector strings, keeping duplicate ids."""
    columns = {
        RECORD_ORDER: "bigint",
        "id": "string",
        **dict.fromkeys(vector_columns, "string"),
    }
    return read_csv_table(spark, paths, columns)


def _create_csv_reader(spark: SparkSession):
    # Spark reads ``nullValue`` (``''`` by default) as null, so use a random sentinel that no record contains.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )


def _read_files_with_header(
    spark: SparkSession, paths: Sequence[str], header: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read files that share a ``header`` with all fields as strings, renaming undeclared and duplicate columns."""
    names = [LEGACY_COLUMN_NAMES.get(name, name) for name in next(csv.reader([header]))]
    fields = [
        name if name in columns and name not in names[:i] else f"_unused_{i}"
        for i, name in enumerate(names)
    ]
    schema = ", ".join(f"{name} string" for name in [*fields, "_ragged"])
    return (
        _create_csv_reader(spark)
        .schema(schema)
        .option("columnNameOfCorruptRecord", "_ragged")
        .csv(paths)
    )


def _select_declared_columns(
    df: DataFrame, columns: Mapping[str, str], path: str
) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_required := [
        name for name in missing_columns if name not in _OPTIONAL_COLUMNS
    ]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_required)}.")
    padded_df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
    if RAGGED_RECORD in columns:
        # If a job rewrote this file, preserve the malformed records captured from the original.
        padded_df = padded_df.withColumn(
            RAGGED_RECORD, F.coalesce("_ragged", RAGGED_RECORD)
        )
    return padded_df.select(
        *(F.col(name).try_cast(data_type) for name, data_type in columns.items())
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add ``place_in_file``. Each file is already parsed by a single task, so the per-file window adds no skew."""
    landed_at_sql = "convert_timezone('UTC', CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ))"
    file_metadata_sql = f"struct(_metadata.file_path, _metadata.file_name, {landed_at_sql} AS landed_at) AS _file"
    position_sql = (
        "row_number() OVER (PARTITION BY _file.file_path ORDER BY _counter) - 1"
    )
    numbered_df = df.selectExpr(
        "*", file_metadata_sql, "monotonically_increasing_id() AS _counter"
    )
    return numbered_df.withColumn(
        "place_in_file",
        F.expr(f"struct(_file.file_name, _file.landed_at, {position_sql} AS pos)"),
    )


def _with_record_order(df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Add ``row_no``, ordered by file, then position. Files are never split, so the counter is monotonic per file."""
    listing = pa.table({"_file": files, "_file_no": range(len(files))})
    counter = F.monotonically_increasing_id() % (1 << _ROW_COUNTER_BITS)
    numbered_df = df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_counter": counter}
    )
    # Strip the URI scheme from the join key, since the two sides format it differently for local paths.
    normalized_path = F.regexp_replace("_file", r"^\w+:/+", "")
    file_numbers = df.sparkSession.createDataFrame(listing).withColumn(
        "_file", normalized_path
    )
    joined_df = numbered_df.withColumn("_file", normalized_path).join(
        file_numbers, "_file", "left"
    )
    file_no = F.expr(
        "coalesce(_file_no, raise_error('Not among the listed files: ' || _file))"
    )
    return joined_df.withColumn(
        RECORD_ORDER, F.shiftleft(file_no, _ROW_COUNTER_BITS) + F.col("_counter")
    )
