from __future__ import annotations

import pytest

from chalkreel.plans.graph.exchange import sync_catalog_graph
from chalkreel.plans.graph.questions import graph_videos_to_table
from chalkreel.sources.warehouse import Warehouse
from chalkreel.vocabulary import Namespaces
from tests.support import assert_matches_sql, rows_of
from tests.test_loading import fail_on_table

IRI = Namespaces().iri


def make_local_triple(subject, predicate, value, **overrides):
    return {
        "graph": "local",
        "s": IRI(f"vg:{subject}"),
        "p": IRI(predicate),
        "o": value,
        "o_is_iri": False,
        **overrides,
    }


def test_sync_removes_stale_triples_keeps_manual_triples_and_is_idempotent(
    spark, tables, output_dir, monkeypatch
):
    def write_catalog(view_count):
        return tables(
            channels=[{"id": "c1", "language": "es"}],
            videos=[{"id": "v1", "title_raw": "Tides", "view_count": view_count}],
            triples=[
                *stale,
                *retained,
                retained[0],
                *[{**stale[0], "graph": "kb"}] * 2,
            ],
        )

    stale = [
        make_local_triple("video_v1", "wdt:P5436", "7"),
        make_local_triple("video_v1", "wdt:P1476", "Tides", o_lang="en"),
        make_local_triple("video_v1", "wdt:P10649", "1", o_datatype=IRI("xsd:integer")),
    ]
    retained = [
        make_local_triple("video_v1", "wdt:P1476", "Tides"),
        make_local_triple("video_gone", "wdt:P5436", "3"),
        make_local_triple("channel_c1", "wdt:P910", "by hand"),
        make_local_triple("channel_c1", "owl:sameAs", IRI("wd:Q1"), o_is_iri=True),
    ]
    result = sync_catalog_graph(spark, data := write_catalog(7), output_dir=output_dir)
    assert_matches_sql(result, "sync_catalog_graph", data)
    for change, triples in {"removed": stale, "kept": retained}.items():
        assert rows_of(result.filter(result.change == change), "p", "o") == sorted(
            (t["p"], t["o"]) for t in triples
        )

    version = Warehouse(spark, output_dir).version("triples")
    assert set(
        rows_of(sync_catalog_graph(spark, data, output_dir=output_dir), "change")
    ) == {("kept",)}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        fail_on_table(patch, "graph_sync_reports")
        sync_catalog_graph(spark, write_catalog(8), output_dir=output_dir)
    assert Warehouse(spark, output_dir).version("triples") == version

    sync_catalog_graph(spark, write_catalog(8), output_dir=output_dir)
    assert rows_of(graph_videos_to_table(spark, output_dir), "title", "views") == [
        ("Tides", 8)
    ]
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.read("triples").filter("graph = 'kb'").count() == 2
    reports = warehouse.read("graph_sync_reports")
    assert rows_of(reports, "added", "removed", "kept") == [
        (0, 0, 10),
        (1, 1, 9),
        (6, 3, 4),
    ]
