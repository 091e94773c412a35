"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from chalkreel.plain_sql import load_plain_sql
from chalkreel.schemas import TABLES, VECTOR_DIMENSIONS

NOON = dt.datetime(2025, 10, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

# Default values for non-nullable columns that a test does not set.
_DEFAULTS = {
    "channels": {"name": "Channel"},
    "videos": {"title_raw": "", "topic": "", "id_channel": "c1"},
    "video_comments": {"text": "", "sentiment_score": 3, "id_video": "v1"},
    "api_pages": {"fetched_at": NOON, "status": 200},
    "staged_files": {"file_name": "file.json", "landed_at": NOON},
    "comment_feed": {"received_at": NOON},
}
_SERIAL_COLUMNS = ("page_id", "file_id", "row_no", "request_id")


def get_shared_tables_dir(name: str) -> str:
    """Return the directory of the named shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Serial columns count from 1; others use their default or null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in TABLES[table].items()}
    )
    records = [
        {**dict.fromkeys(_SERIAL_COLUMNS, n), **_DEFAULTS.get(table, {}), **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table, tables.pop(table, [])),
            folder / f"{table}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def staged(kind: str, content, **columns) -> dict:
    """Build a ``staged_files`` row, serializing non-string content as JSON."""
    return {
        "kind": kind,
        "content": content if isinstance(content, str) else json.dumps(content),
        **columns,
    }


def page(endpoint: str, request_key: str, items, **columns) -> dict:
    """Build an ``api_pages`` row from response items or a raw body string."""
    body = items if isinstance(items, str) else json.dumps({"items": items})
    return {"endpoint": endpoint, "request_key": request_key, "body": body, **columns}


def padded(*values: float) -> list[float]:
    """Return ``values`` as a vector, right-padded with zeros to ``VECTOR_DIMENSIONS``."""
    return [*map(float, values), *[0.0] * (VECTOR_DIMENSIONS - len(values))]


def vector_text(*values: float) -> str:
    return str(padded(*values))


def make_blobs(
    n_samples: int, n_clusters: int, dims: int, spread: float = 0.3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors clustered around random centroids, along with their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_clusters, size=n_samples)
    points = rng.normal(size=(n_clusters, dims))[labels] + spread * rng.normal(
        size=(n_samples, dims)
    )
    return units(points), labels


def units(vectors) -> np.ndarray:
    matrix = np.asarray(vectors, float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (result.select(*columns) if columns else result).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the named reference query run in DuckDB."""
    expected = connect_duckdb(data_dir).execute(load_plain_sql(query_name))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(rows_of(result), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
