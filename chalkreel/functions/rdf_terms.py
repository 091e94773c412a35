"""Escape and unescape IRIs and literals using the syntax shared by N-Triples and Turtle."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the character after a backslash in a literal to its unescaped value.
LITERAL_ESCAPES = {
    "t": "\t",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "f": "\f",
    '"': '"',
    "'": "'",
    "\\": "\\",
}

# Characters not allowed between an IRI's angle brackets, as the body of a regex character class.
FORBIDDEN_IN_IRI = r'\x00-\x20<>"{}|^`\\'

# One token of escaped text: a surrogate pair, any other single escape, or a run without escapes.
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE_OR_TEXT_PATTERN = (
    _SURROGATE_PAIR + r"|\\u\p{XDigit}{4}|\\U\p{XDigit}{8}|\\(?s:.)?|[^\\]+"
)

# Valid numeric escapes, excluding lone surrogates and code points outside the Unicode range.
_VALID_UTF16 = rf"^(?:{_SURROGATE_PAIR}|\\u(?![dD][89a-fA-F]))"
_VALID_UTF32 = r"^\\U(?!0000[dD][89a-fA-F])00(?:0.|10)"
_UTF32_BE_BOM = b"\x00\x00\xfe\xff"


def format_iri(iri: Column) -> Column:
    """Wrap the IRI in angle brackets, replacing forbidden characters with numeric escapes."""
    forbidden = f"[{FORBIDDEN_IN_IRI}]"

    def escape(character: Column) -> Column:
        numeric_escape = F.format_string("\\u%04X", F.ascii(character))
        return F.when(character.rlike(forbidden), numeric_escape).otherwise(character)

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(iri, F.lit("(?s)."), 0), escape), ""
    )
    return F.concat(
        F.lit("<"), F.when(iri.rlike(forbidden), escaped).otherwise(iri), F.lit(">")
    )


def format_literal(text: Column) -> Column:
    """Format the text as a single-line, double-quoted literal. JSON escapes have the same meaning in RDF."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unescape(text: Column) -> Column:
    """Decode backslash escapes, returning null if any escape is invalid."""
    escapes = F.create_map(*map(F.lit, chain.from_iterable(LITERAL_ESCAPES.items())))

    def decode(token: Column) -> Column:
        code_units = F.unhex(F.translate(token, "\\uU", ""))
        return (
            F.when(~token.startswith("\\"), token)
            .when(
                F.length(token) <= 2,
                F.try_element_at(escapes, F.substring(token, 2, 1)),
            )
            .when(token.rlike(_VALID_UTF16), F.decode(code_units, "UTF-16BE"))
            .when(
                token.rlike(_VALID_UTF32),
                F.decode(F.concat(F.lit(_UTF32_BE_BOM), code_units), "UTF-32"),
            )
        )

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_ESCAPE_OR_TEXT_PATTERN), 0), decode
    )
    decoded = F.when(F.forall(tokens, F.isnotnull), F.array_join(tokens, ""))
    return F.when(text.contains("\\"), decoded).otherwise(text)
