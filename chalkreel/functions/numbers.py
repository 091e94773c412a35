"""Parse numbers from dirty text. Malformed or out-of-range values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.text import extract_full_match


def integer(text: Column | str) -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Decimals such as ``'3.7'`` become null."""
    return extract_full_match(text, r" *([+-]?\d+) *", 1).try_cast("bigint")


def parse_integer(text: Column | str) -> Column:
    """Parse an unsigned integer written as ``4`` or ``4.0``, as in scores exported from spreadsheets or DataFrames."""
    return extract_full_match(text, r"(\d+)(?:\.0+)?", 1).try_cast("int")


def truncated_number(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent and truncate it toward zero."""
    # Without an exponent, cast the digits directly, since a double cannot represent every bigint.
    plain = extract_full_match(text, r" *([+-]?\d+)(?:\.\d*)? *", 1)
    scientific = extract_full_match(
        text, r" *([+-]?(?:\d+\.?\d*[eE][+-]?\d+|\.\d+(?:[eE][+-]?\d+)?)) *", 1
    )
    return F.coalesce(
        plain.try_cast("bigint"), scientific.try_cast("double").try_cast("bigint")
    )
