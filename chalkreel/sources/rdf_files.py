"""Read and write RDF files. Exports use N-Triples, a splittable subset of Turtle with one triple per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.rdf_terms import format_iri, format_literal, unescape
from chalkreel.functions.text import null_if_empty
from chalkreel.sources.json_files import read_whole_files
from chalkreel.sources.turtle import parse_turtle_files

TRIPLE_COLUMNS = ["s", "p", "o", "o_is_iri", "o_datatype", "o_lang"]

_NTRIPLES_LINE_PATTERN = (
    r'(?s)\A\s*<([^>]*)>\s*<([^>]*)>\s*(?=(.))(?:<([^>]*)>|"((?:[^"\\]++|\\.)*+)"'
    r"(?:\^\^<([^>]*)>|@([A-Za-z]+(?:-[A-Za-z0-9]+)*))?)\s*\.\s*(?:#.*)?\z"
)
# Lines never contain a newline, so a single match can emit all fields delimited by newlines: the object's
# opening character, then subject, predicate, object, datatype and language.
_NTRIPLES_LINE_REPLACEMENT = "$3\n$1\n$2\n$4$5\n$6\n$7"


def write_rdf(triples_df: DataFrame, path: str) -> DataFrame:
    """Write triples to a new directory as UTF-8 N-Triples, then read them back."""
    s, p, o, datatype = (F.col(name) for name in ("s", "p", "o", "o_datatype"))
    suffix = F.coalesce(
        F.concat(F.lit("@"), "o_lang"),
        F.concat(F.lit("^^"), format_iri(datatype)),
        F.lit(""),
    )
    object_term = F.when(F.col("o_is_iri"), format_iri(o)).otherwise(
        F.concat(format_literal(o), suffix)
    )
    triples_df.select(
        F.concat_ws(" ", format_iri(s), format_iri(p), object_term, F.lit("."))
    ).write.text(path)
    return read_ntriples(triples_df.sparkSession, path)


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Read triples from N-Triples files. A malformed line fails the job instead of being silently dropped."""
    lines_df = spark.read.text(path).filter(r"NOT value RLIKE r'\A\s*(#|\z)'")
    parsed_df = lines_df.withColumn(
        "parts",
        F.split(
            F.regexp_replace(
                "value", _NTRIPLES_LINE_PATTERN, _NTRIPLES_LINE_REPLACEMENT
            ),
            "\n",
        ),
    )
    parse_error = F.expr("raise_error('Not a triple: ' || value)")
    s, p, o, datatype = (
        F.coalesce(unescape(F.get("parts", index)), parse_error)
        for index in (1, 2, 3, 4)
    )
    is_iri = F.expr("parts[0] = '<'")
    language = F.get("parts", 5)
    return parsed_df.select(
        s, p, o, is_iri, null_if_empty(datatype), null_if_empty(language)
    ).toDF(*TRIPLE_COLUMNS)


def read_turtle(spark: SparkSession, path: str) -> DataFrame:
    """Read triples from Turtle files. An invalid file fails the job instead of being silently dropped."""
    parsed_df = parse_turtle_files(read_whole_files(spark, path))
    return parsed_df.filter(
        "assert_true(error IS NULL, file_name || ': ' || error) IS NULL"
    ).select(*TRIPLE_COLUMNS)


def read_rdf(
    spark: SparkSession, path: str, graph: str, syntax: str = "ntriples"
) -> DataFrame:
    """Read and deduplicate ``ntriples`` or ``turtle`` triples, returning them as triples table rows for ``graph``."""
    reader = {"ntriples": read_ntriples, "turtle": read_turtle}[syntax]
    return (
        reader(spark, path)
        .distinct()
        .select(F.lit(graph).alias("graph"), *TRIPLE_COLUMNS)
    )
