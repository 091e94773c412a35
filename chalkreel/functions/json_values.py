"""Strict JSON parsing and accessors for fields whose type varies between records.

These fields are stored as ``variant``, which distinguishes numbers from numeric strings and JSON nulls from
missing keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL = uuid.uuid4().hex
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, text_col: str, object_type: str = "variant"
) -> DataFrame:
    """Parse ``text_col`` once and add the ``is_json``, ``json_array`` and ``json_object`` columns.

    Top-level arrays populate ``json_array``; all other documents populate ``json_object``. Spark's parsers ignore
    trailing content after the first value, so the text is wrapped in an array and followed by a sentinel. The
    sentinel is the second of two elements only if the text is exactly one value. The sentinel and the array's key
    are random, so the input cannot spoof them.
    """
    is_array = F.col(text_col).rlike(r"\A\s*\[")
    prefix = F.when(is_array, f'{{"arrays{_SENTINEL}":[').otherwise(
        f'{{"others{_SENTINEL}":['
    )
    suffix = F.when(is_array, f',["{_SENTINEL}"]]}}').otherwise(
        f',{{"{_SENTINEL}":0}}]}}'
    )
    schema = f"arrays{_SENTINEL} array<array<variant>>, others{_SENTINEL} array<{object_type}>, corrupt string"
    envelope = F.from_json(F.concat(prefix, text_col, suffix), schema, _STRICT_JSON)
    # A generator's output is computed once, whereas a plain column is recomputed by each filter that uses it.
    parsed = df.select(
        "*", F.inline(F.array(envelope)).alias("_arrays", "_others", "_corrupt")
    )
    second_item = F.coalesce(
        *(
            F.when(F.size(name) == 2, F.to_json(F.get(name, 1)))
            for name in ("_arrays", "_others")
        )
    )
    is_json = F.isnull("_corrupt") & second_item.contains(_SENTINEL).eqNullSafe(True)
    columns = {
        "json_array": F.get("_arrays", 0),
        "json_object": F.get("_others", 0),
        "is_json": is_json,
    }
    return parsed.withColumns(columns).drop("_arrays", "_others", "_corrupt")


def get_json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_json_number(value: Column) -> Column:
    """Return the value as a string if it is a JSON number, otherwise null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.cast("string"),
    )


def text_or_default(value: Column, default: str) -> Column:
    """Cast the value to a string, using ``default`` for a missing key. An explicit JSON null stays null."""
    return F.when(value.isNull(), default).otherwise(value.cast("string"))
