"""Parse hand-written Turtle files, one file per row and many files per task.

Supported: ``@prefix`` lines, prefixed names, absolute IRIs, ``a``, ``;`` and ``,`` lists, comments, and single-line
double-quoted literals with a datatype or language. Any other syntax invalidates the whole file. Prefixes make
Turtle files non-splittable, so use N-Triples for bulk data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chalkreel.functions.rdf_terms import FORBIDDEN_IN_IRI, LITERAL_ESCAPES

_TYPE_PREDICATE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

_NUMERIC_ESCAPE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_NAME_PART = r"(?:[\w:\-\u00B7\u0300-\u1FFF\u3001-\uD7FF]|%[0-9A-Fa-f]{2}|\\[-_~.!$&'()*+,;=/?\#@%])"
_TOKEN = re.compile(
    rf"""
      (?P<space>    [ \t\r\n]+ | \#[^\r\n]* )
    | (?P<iri>      <(?:[^{FORBIDDEN_IN_IRI}]|{_NUMERIC_ESCAPE})*> )
    | (?P<literal>  "(?:[^"\\\r\n]|\\[tbnrf"'\\]|{_NUMERIC_ESCAPE})*" )
    | (?P<at_word>  @[A-Za-z]+(?:-[A-Za-z0-9]+)* )
    | (?P<name>     (?:[^\W\d_](?:\.*[\w-])*)? : (?:(?!-){_NAME_PART}(?:\.*{_NAME_PART})*)? )
    | (?P<mark>     \^\^ | [.;,] | a\b )
    | (?P<other>    . )
    """,
    re.VERBOSE | re.DOTALL,
)
_ESCAPE = re.compile(rf"{_NUMERIC_ESCAPE}|\\.")

_COLUMNS = ("s", "p", "o", "o_is_iri", "o_datatype", "o_lang", "error")
_TRIPLES_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: pa.bool_() if name == "o_is_iri" else pa.string() for name in _COLUMNS}
    )
)


def parse_turtle_files(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per triple. An invalid file yields one row with an ``error`` and no triple."""

    @F.arrow_udf(from_arrow_type(_TRIPLES_ARROW_TYPE))
    def parse_turtle(contents: pa.Array) -> pa.Array:
        triple_arrays = [
            pa.array([_try_parse_triples(content.as_py())], _TRIPLES_ARROW_TYPE)
            for content in contents
        ]
        return pa.concat_arrays(triple_arrays)

    passthrough_columns = [column for column in files_df.columns if column != "content"]
    return files_df.select(*passthrough_columns, F.inline(parse_turtle("content")))


def _try_parse_triples(text: str) -> list[tuple]:
    try:
        return [(*triple, None) for triple in _TurtleParser(text).triples()]
    except ValueError as error:
        return [(None,) * 6 + (str(error),)]


def _unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        escape = match.group()
        return (
            chr(int(escape[2:], 16))
            if len(escape) > 2
            else LITERAL_ESCAPES.get(escape[1], escape[1])
        )

    # Round-trip through UTF-16 to combine surrogate pairs and reject unpaired surrogates.
    return (
        _ESCAPE.sub(decode_escape, text)
        .encode("utf-16", "surrogatepass")
        .decode("utf-16")
        if "\\" in text
        else text
    )


class _TurtleParser:
    """Parser for a single Turtle file, with one token of lookahead."""

    def __init__(self, text: str):
        matches = _TOKEN.finditer(text.removeprefix("\ufeff"))
        self._tokens = (
            (m.lastgroup, m.group(), m.start())
            for m in matches
            if m.lastgroup != "space"
        )
        self._end = ("end", "", len(text))
        self._prefixes: dict[str, str] = {}
        self._kind, self._text, self._offset = next(self._tokens, self._end)

    def triples(self) -> Iterator[tuple]:
        while self._kind != "end":
            if self._skip("@prefix"):
                self._declare_prefix()
            else:
                yield from self._statement()
            if not self._skip("."):
                raise self._expected("'.'")

    def _declare_prefix(self) -> None:
        prefix, _, local_name = self._take("name").partition(":")
        if local_name:
            raise self._expected("a prefix that ends in ':'")
        self._prefixes[prefix] = _unescape(self._take("iri")[1:-1])

    def _statement(self) -> Iterator[tuple]:
        subject = self._iri()
        has_more_predicates = True
        while has_more_predicates:
            predicate = _TYPE_PREDICATE if self._skip("a") else self._iri()
            yield subject, predicate, *self._object()
            while self._skip(","):
                yield subject, predicate, *self._object()
            has_more_predicates = False
            while self._skip(";"):
                has_more_predicates = self._text != "."

    def _object(self) -> tuple:
        if self._kind != "literal":
            return self._iri(), True, None, None
        text = _unescape(self._take("literal")[1:-1])
        if self._kind == "at_word":
            return text, False, None, self._take("at_word")[1:]
        return text, False, self._iri() if self._skip("^^") else None, None

    def _iri(self) -> str:
        if self._kind != "name":
            return _unescape(self._take("iri")[1:-1])
        prefix, _, local_name = self._text.partition(":")
        if prefix not in self._prefixes:
            raise self._expected("a declared prefix")
        self._take("name")
        return self._prefixes[prefix] + _unescape(local_name)

    def _take(self, kind: str) -> str:
        if self._kind != kind:
            raise self._expected(f"a token of kind {kind}")
        token_text = self._text
        self._kind, self._text, self._offset = next(self._tokens, self._end)
        return token_text

    def _skip(self, text: str) -> bool:
        return self._text == text and bool(self._take(self._kind))

    def _expected(self, description: str) -> ValueError:
        return ValueError(
            f"expected {description} at character {self._offset}, found {self._text[:40] or 'the end'!r}"
        )
