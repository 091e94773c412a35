from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chalkreel.plans.graph.exchange import export_comment_graph, load_graph_files
from chalkreel.sources.rdf_files import read_ntriples, read_rdf, read_turtle, write_rdf
from chalkreel.sources.turtle import parse_turtle_files
from chalkreel.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    rows_of,
    get_shared_tables_dir,
    staged,
)

SCHEMA = (
    "s string, p string, o string, o_is_iri boolean, o_datatype string, o_lang string"
)
PREFIX = "@prefix x: <http://x/> .\n"


def parse(spark, *texts):
    return parse_turtle_files(
        spark.createDataFrame(list(enumerate(texts)), "file_id int, content string")
    )


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.text(), min_size=60, max_size=100, unique=True))
@example(
    [
        "",
        '"',
        "\\",
        "\\n",
        "\\u0041",
        'a" .\n<x> <y> "b',
        "\r\n\t\b\f\x00",
        "[x]",
        " 👏🏽",
        "$1",
        '"' * 30_000,
    ]
)
def test_arbitrary_terms_round_trip_through_both_readers(
    spark, tmp_path_factory, texts
):
    object_types = [
        (True, None, None),
        (False, None, None),
        (False, "http://x/a type", None),
        (False, None, "en-GB"),
    ]
    triples = [
        (f"http://x/{text}", "http://x/p", text, *object_type)
        for text in texts
        for object_type in object_types
    ]
    path = str(tmp_path_factory.mktemp("rdf") / "triples")
    assert_same_rows(
        rows_of(write_rdf(spark.createDataFrame(triples, SCHEMA), path)), triples
    )
    assert_same_rows(rows_of(read_turtle(spark, path)), triples)


def test_reads_ntriples_from_other_writers(spark, tmp_path):
    lines = [
        "# comment",
        "",
        r'<http://s>	<http://p> "é👏\U0001F44F\'\\t"@es . # "note" .',
    ] * 2
    (tmp_path / "good.nt").write_text("\n".join(lines))
    assert rows_of(read_rdf(spark, str(tmp_path / "good.nt"), "kb")) == [
        ("kb", "http://s", "http://p", "é👏👏'\\t", False, None, "es")
    ]


# Synthetic, deliberately malformed input.
@pytest.mark.parametrize(
    "line",
    [
        "<http://s> <http://p> .",
        r'<http://s> <http://p> "\q" .',
        r'<http://s> <http://p> "\uD83D" .',
    ],
)
def test_read_ntriples_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "bad.nt").write_text(line)
    with pytest.raises(SparkRuntimeException, match="Not a triple"):
        read_ntriples(spark, str(tmp_path / "bad.nt")).collect()


def test_parses_turtle_lists_comments_and_punctuation(spark):
    text = PREFIX + (
        'x:a.b x:p "v ; , . # \\"q\\""@en-GB, "1"^^x:int ;; # a comment; with "quotes\n'
        "  x:q <http://y/#frag;a,b> ; .\n"
        "@prefix x: <http://other/> . @prefix : <http://empty/> .\n"
        "x:1_-z a :c\\,d."
    )
    assert rows_of(parse(spark, text).drop("file_id", "error")) == [
        (
            "http://other/1_-z",
            "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
            "http://empty/c,d",
            True,
            None,
            None,
        ),
        ("http://x/a.b", "http://x/p", "1", False, "http://x/int", None),
        ("http://x/a.b", "http://x/p", 'v ; , . # "q"', False, None, "en-GB"),
        ("http://x/a.b", "http://x/q", "http://y/#frag;a,b", True, None, None),
    ]


def test_single_parse_error_invalidates_turtle_file(spark):
    # Synthetic, deliberately malformed input.
    invalid_statements = [
        "x:a x:p x:b",
        "x:a x:p y:b .",
        'x:a x:p "open .',
        'x:a x:p "two\nlines" .',
        'x:a x:p "\\q" .',
        "x:a x:p x:b , .",
        '"text" x:p x:b .',
        "x:a x:p <http://a b> .",
        'x:a x:p "1"^^"t" .',
        "x:a .",
        "x:a x:p x:b x:c .",
        "@prefix y: <http://y/>",
    ]
    parsed_df = parse(
        spark,
        *(f"{PREFIX}x:s x:p x:o .\n{statement}" for statement in invalid_statements),
    )
    assert rows_of(parsed_df.selectExpr("file_id", "s", "error IS NOT NULL")) == [
        (n, None, True) for n in range(len(invalid_statements))
    ]


def test_load_inserts_only_triples_missing_from_local_graph(spark, tables, output_dir):
    base_triple = {"s": "http://x/s", "p": "http://x/p", "o_is_iri": False}
    data = tables(
        triples=[{"graph": "local", **base_triple, "o": "old"}] * 2
        + [{"graph": "kb", **base_triple, "o": "new"}],
        staged_files=[
            staged("turtle", PREFIX + 'x:s x:p "old", "old"@en, "new", "new" .'),
            staged("turtle", 'x:s x:p "lost" .'),
        ],
    )
    loaded_rows = rows_of(
        load_graph_files(spark, data, output_dir=output_dir), "o", "o_lang", "is_new"
    )
    assert loaded_rows == [
        ("new", None, True),
        ("old", "en", True),
        ("old", None, False),
    ]
    reloaded_rows = rows_of(
        load_graph_files(spark, data, output_dir=output_dir), "o", "o_lang", "is_new"
    )
    assert reloaded_rows == [(*row[:2], False) for row in loaded_rows]
    warehouse = Warehouse(spark, output_dir)
    assert rows_of(warehouse.read("triples").filter("graph = 'kb'"), "o") == [("new",)]
    assert rows_of(warehouse.read("rejected_triples"), "file_id") == [(2,)]


def test_load_rejects_only_truncated_files_in_shared_dataset(spark, output_dir):
    data = get_shared_tables_dir("sf0.1")
    assert (
        not load_graph_files(spark, data, output_dir=output_dir)
        .filter("is_new")
        .isEmpty()
    )
    truncated_files_sql = r"""
        SELECT file_id FROM staged_files
        WHERE kind = 'turtle' AND NOT regexp_matches(content, '\.( #.*)?\s+$')
        ORDER BY file_id
    """
    rejected_df = Warehouse(spark, output_dir).read("rejected_triples")
    assert (
        rows_of(rejected_df, "file_id")
        == connect_duckdb(data).execute(truncated_files_sql).fetchall()
    )


def test_export_uses_namespaces_from_session_config(spark, settings, tables):
    with settings({"spark.chalkreel.namespace.vg": "https://mine.example/"}):
        exported_df = export_comment_graph(spark, tables(video_comments=[{"id": "m"}]))
    assert set(rows_of(exported_df, "s")) == {("https://mine.example/comment_m",)}
