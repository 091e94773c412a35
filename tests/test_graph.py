from __future__ import annotations

import random
from collections import defaultdict

import pytest

from chalkreel import vocabulary as v
from chalkreel.jobs import discover_jobs
from chalkreel.operators.components import connected_components
from chalkreel.operators.reachability import compute_hop_distances
from chalkreel.plans.graph import questions
from chalkreel.vocabulary import Namespaces
from tests.support import assert_matches_sql, rows_of, write_tables

iri = Namespaces().iri


def make_iri_triple(graph, subject, predicate, obj):
    return {
        "graph": graph,
        "s": iri(subject),
        "p": iri(predicate),
        "o": iri(obj),
        "o_is_iri": True,
    }


def literal(graph, subject, predicate, text, language=None):
    return {
        "graph": graph,
        "s": iri(subject),
        "p": iri(predicate),
        "o": text,
        "o_is_iri": False,
        "o_lang": language,
    }


def channel(name, subscribers):
    return [
        make_iri_triple("local", f"vg:{name}", v.TYPE, v.CHANNEL),
        make_iri_triple("local", f"vg:{name}", v.SAME_AS, f"wd:{name}"),
        literal("local", f"vg:{name}", v.SUBSCRIBERS, str(subscribers)),
    ]


@pytest.fixture(scope="module")
def tangled_graph(tmp_path_factory):
    """Build a small graph whose properties may be missing, duplicated, multi-valued, mistyped or in the wrong graph."""
    rng = random.Random(1)
    channels, videos, categories = (
        [f"vg:{kind}_{n}" for n in range(count)]
        for kind, count in [("channel", 25), ("video", 90), ("category", 3)]
    )
    entities = [f"wd:E{n}" for n in range(30)]
    countries = [f"wd:C{n}" for n in range(6)]
    texts = ["A", "a", "É", ""]
    counts = ["9", "10", "+10", "010", "0", "-3", "nan", "1.0", "9" * 19]
    triple_specs = [
        (
            "local",
            channels,
            {
                v.TYPE: [v.CHANNEL],
                v.NAME: texts,
                v.SUBSCRIBERS: counts,
                v.SAME_AS: entities + categories,
            },
        ),
        (
            "local",
            videos,
            {
                v.TYPE: [v.VIDEO],
                v.TITLE: texts,
                v.PUBLISHER: channels,
                v.MAIN_CATEGORY: categories,
            },
        ),
        ("local", videos, dict.fromkeys([v.VIEWS, v.LIKES, v.COMMENT_COUNT], counts)),
        ("local", categories, {v.TITLE: texts}),
        (
            "kb",
            entities + countries,
            dict.fromkeys(
                [v.LABEL, v.DESCRIPTION, v.SOCIAL_HANDLE, v.BIRTH_DATE], texts
            ),
        ),
        ("kb", entities[::2], {v.CREATOR[0]: entities, v.CITIZENSHIP: countries}),
        (
            "kb",
            entities[::3],
            {v.CREATOR[2]: entities, v.PLACE[1]: countries, v.UNIVERSITY: countries},
        ),
        ("kb", countries, {v.CONTINENT: ["wd:Q46", "wd:Q458", "wd:Q15", "wd:Q48"]}),
        ("pedia", entities[::4], {v.SAME_AS: entities}),
    ]
    triples = []
    for graph, subjects, properties in triple_specs:
        for subject in subjects:
            for predicate, values in properties.items():
                for value in rng.choices(values, k=rng.choice([0, 1, 1, 1, 2, 3])):
                    language = rng.choice(["en", "en", "en-GB", None])
                    triple = (
                        make_iri_triple(graph, subject, predicate, value)
                        if ":" in value
                        else literal(graph, subject, predicate, value, language)
                    )
                    corruption = rng.choice(
                        [{}] * 20
                        + [
                            {"graph": "other"},
                            {"o_is_iri": not triple["o_is_iri"], "o_lang": None},
                        ]
                    )
                    triples.append({**triple, **corruption})
    video_rows = [
        {"id": str(n), "view_count": rng.choice([9, 10, None])} for n in range(10, 100)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangled"), triples=triples, videos=video_rows
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if job.__module__ == questions.__name__
    ],
)
def test_graph_queries_match_reference_sql_on_dirty_data(spark, tangled_graph, name):
    result = getattr(questions, name)(spark, tangled_graph)
    assert result.collect()
    assert_matches_sql(result, name, tangled_graph)


def test_country_resolves_from_creators_then_entity_then_places(spark, tables):
    facts = [
        ("wd:spain", v.CONTINENT, "wd:Q46"),
        ("wd:spain", v.CONTINENT, "wd:Q458"),
        ("wd:peru", v.CONTINENT, "wd:Q18"),
        ("wd:ana", v.CITIZENSHIP, "wd:spain"),
        ("wd:creator_wins", v.CREATOR[0], "wd:ana"),
        ("wd:creator_wins", v.CITIZENSHIP, "wd:peru"),
        ("wd:both", v.CREATOR[1], "wd:ana"),
        ("wd:both", v.CREATOR[2], "wd:stateless"),
        ("wd:both", v.PLACE[0], "wd:peru"),
        ("wd:citizen", v.CITIZENSHIP, "wd:peru"),
        ("wd:citizen", v.PLACE[2], "wd:spain"),
    ]
    subscribers = [
        ("creator_wins", 1),
        ("both", 9),
        ("both", 10),
        ("citizen", 100),
        ("nowhere", 1000),
    ]
    channels = [
        triple for name, count in subscribers for triple in channel(name, count)
    ]
    data = tables(triples=channels + [make_iri_triple("kb", *fact) for fact in facts])
    assert rows_of(questions.subscribers_by_continent(spark, data)) == [
        ("America", 2, 110),
        ("Europe", 2, 11),
    ]
    assert rows_of(
        questions.subscribers_by_continent(spark, data, groups={"Union": ["wd:Q458"]})
    ) == [("Union", 2, 11)]


def test_untyped_publisher_has_top_video_but_is_not_counted_as_channel(spark, tables):
    video_links = [
        (v.TYPE, v.VIDEO),
        (v.PUBLISHER, "vg:untyped"),
        (v.MAIN_CATEGORY, "vg:science"),
    ]
    literal_properties = [
        ("vg:clip", v.TITLE),
        ("vg:clip", v.VIEWS),
        ("vg:science", v.TITLE),
        ("vg:untyped", v.NAME),
    ]
    data = tables(
        triples=[
            *channel("untyped", 5)[1:],
            *(make_iri_triple("local", "vg:clip", *fact) for fact in video_links),
            *(literal("local", *fact, "7") for fact in literal_properties),
            make_iri_triple("kb", "wd:untyped", v.CITIZENSHIP, "wd:spain"),
            make_iri_triple("kb", "wd:spain", v.CONTINENT, "wd:Q46"),
        ]
    )
    assert rows_of(questions.top_video_per_continent_category(spark, data)) == [
        ("Europe", "7", "7", "7", 7)
    ]
    assert questions.subscribers_by_continent(spark, data).isEmpty()


def test_query_options_filter_and_limit_results(spark, tangled_graph):
    filtered = questions.top_video_per_channel_category(
        spark, tangled_graph, exclude=["A", ""]
    )
    assert set(rows_of(filtered, "channel_name")) == {("a",), ("É",)}
    entities = rows_of(
        questions.link_external_facts(spark, tangled_graph, prefix=iri("wd:E1")),
        "entity",
    )
    assert entities and all(entity.startswith(iri("wd:E1")) for (entity,) in entities)
    assert (
        questions.linked_labels(
            spark, tangled_graph, preview=True, preview_rows=2
        ).count()
        == 2
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [f"c{n:03d}" for n in range(300)]
    star = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "s0") for leaf in star),
        ("c001", "c000"),
        ("self", "self"),
    ]
    nodes_by_component = defaultdict(set)
    graph = spark.createDataFrame(edges, "src string, dst string")
    for node, component in connected_components(graph).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {"self"},
    ]


@pytest.mark.parametrize("edges_per_part", [1, 1_000])
def test_hop_distances_use_shortest_path_and_break_ties_by_min_origin(
    spark, edges_per_part
):
    chain = [f"n{n}" for n in range(19)]
    edges = [
        *zip(chain, chain[1:]),
        ("n18", "n0"),
        ("side", "x"),
        ("x", "y"),
        ("y", "n3"),
        ("y", "n2"),
        ("unreached", "alone"),
    ]
    sources = [("n0", "m"), ("n0", "z"), ("side", "a")]
    distances = compute_hop_distances(
        spark.createDataFrame(edges * 2, "src string, dst string"),
        spark.createDataFrame(sources, "node string, origin string"),
        edges_per_part,
    )
    expected = [
        (node, "m" if hops < 3 else "a", hops) for hops, node in enumerate(chain)
    ]
    expected += [("side", "a", 0), ("x", "a", 1), ("y", "a", 2)]
    assert rows_of(distances) == sorted(expected)


@pytest.mark.parametrize("stride", [1, 3])
def test_hop_distances_match_bfs_with_back_edges_across_strides(spark, stride):
    rng = random.Random(0)
    edges = [(node, rng.randrange(node + 1)) for node in range(60) for _ in range(2)]
    edges += [(node, node + rng.randint(1, 6)) for node in range(60) for _ in range(2)]
    sources = [(0, "c"), (1, "a"), (2, "b"), (2, "d")]
    expected, frontier, hops = {}, sources, 0
    while frontier:
        level = dict(sorted(frontier, reverse=True))
        expected |= {node: (node, origin, hops) for node, origin in level.items()}
        frontier, hops = [
            (dst, level[src])
            for src, dst in edges
            if src in level and dst not in expected
        ], hops + 1
    edges = spark.createDataFrame(edges, "src long, dst long")
    sources = spark.createDataFrame(sources, "node long, origin string")
    assert hops > 10 and rows_of(
        compute_hop_distances(edges, sources, stride=stride)
    ) == sorted(expected.values())
