"""Synthetic documents and pure Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.plain_sql import load_plain_sql
from tests.support import assert_same_rows, rows_of

# Column names the operators use internally, plus two that require escaping.
CLASHING_COLUMNS = (
    "key slot pages members others keep_id kept origin row doc size digest unit statistics quality score overlap "
    "n_hit spans words ids findings scan line host path rule shape part turns cut a.b `tick "
    "group leaf tree index rank block root pool pools n n_words windows rest form draws cuts output"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel dor an is que ño über ti en".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words, varied enough that different seeds do not share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_column: str = "doc_id",
) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) rows and add ``CLASHING_COLUMNS``."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def create_documents_with_metadata(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame like ``documents``, but from (id, text, language, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_clashing_columns(docs.repartition(3))


def sha256(data: str | bytes | None) -> str:
    return hashlib.sha256(
        data if isinstance(data, bytes) else (data or "").encode()
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def classes(sets: Mapping, threshold: str) -> dict:
    """Map each key to its connected component, linking all pairs with Jaccard similarity >= ``threshold``."""
    components = {key: {key} for key in sets}
    for (key_a, set_a), (key_b, set_b) in combinations(sets.items(), 2):
        if (
            set_a
            and set_b
            and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(threshold)
        ):
            components.update(
                dict.fromkeys(merged := components[key_a] | components[key_b], merged)
            )
    return components


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
        )
    expected = connection.execute(load_plain_sql(query_name))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(rows_of(result), expected.fetchall())
