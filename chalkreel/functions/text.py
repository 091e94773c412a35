"""Column expressions for tokenisation, truncation and regex matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"


def tokens(text: Column | str) -> Column:
    """Tokenise text into lower-case runs of letters, marks, numbers and underscores.

    Accents are preserved. Null text returns an empty array.
    """
    return F.regexp_extract_all(
        F.lower(coalesce_to_empty(text)), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def token_hashes(text: Column | str) -> Column:
    return F.transform(tokens(text), lambda token: F.xxhash64(token))


def coalesce_to_empty(*texts: Column | str) -> Column:
    """Return the first non-null value, or ``''`` if all are null."""
    return F.coalesce(*texts, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def truncate(text: Column | str, width: int) -> Column:
    """Truncate the text to ``width`` code points, appending an ellipsis if it was longer."""
    ellipsis = F.when(F.length(text) > width, "...").otherwise("")
    return F.concat(F.substring(text, 1, width), ellipsis)


def extract_full_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return a capture group if ``pattern`` matches the entire text, otherwise ``''``."""
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", group)
