from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from chalkreel.llm.jobs import URL_RULES, url_verdicts
from chalkreel.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, rows_of


def _create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    )


def _build_reference_templates(pages):
    """Return the expected URL template for each (path, label) pair of a single host."""
    normalized_paths = [re.sub("[0-9]+", "#", path).split("/") for path, _ in pages]
    support = Counter(
        key for segments in normalized_paths for key in enumerate(segments)
    )
    paths = [
        tuple(
            seg if support[depth, seg] >= 3 or seg in ("", "#") else "*"
            for depth, seg in enumerate(segments)
        )
        for segments in normalized_paths
    ]

    def get_subtree_labels(node):
        return [
            label
            for path, (_, label) in zip(paths, pages)
            if path[: len(node)] == node and label is not None
        ]

    @cache
    def get_node_name(node):
        parent, depth = node[:-1], len(node) - 1
        siblings = {
            path[depth]
            for path in paths
            if len(path) > depth and path[:depth] == parent
        }
        branches = {
            segment: labels
            for segment in siblings
            if (labels := get_subtree_labels((*parent, segment)))
        }
        spam_rate = sum(map(sum, branches.values())) / max(
            1, sum(map(len, branches.values()))
        )
        mergeable = [
            segment
            for segment, labels in branches.items()
            if abs(sum(labels) - len(labels) * spam_rate)
            <= 1.96 * (len(labels) * spam_rate * (1 - spam_rate)) ** 0.5
        ]
        return (
            f"{{{min(mergeable)}..{max(mergeable)}}}"
            if node[-1] in mergeable and len(mergeable) > 1
            else node[-1]
        )

    return [
        "/".join(get_node_name(path[: depth + 1]) for depth in range(len(path)))
        for path in paths
    ]


def test_templates_and_verdicts_match_reference_tree_per_host(spark):
    rng, rows, expected = random.Random(0), [], []
    for host, num_pages in {"large.org": 400, "middle.org": 60, "small.org": 6}.items():
        pages = []
        for _ in range(num_pages):
            segments = [
                "ads",
                "docs",
                "blog",
                "",
                f"p{rng.randrange(99)}",
                "7",
                "".join(rng.choices("uvwxyz", k=2)),
            ]
            path = "/" + "/".join(rng.choices(segments, k=rng.randint(1, 3)))
            is_spam = rng.random() < (0.95 if path.startswith("/ads") else 0.2)
            pages.append((path, is_spam if rng.random() < 0.8 else None))
        templates = _build_reference_templates(pages)
        for (path, label), template in zip(pages, templates):
            labels = [
                spam
                for (_, spam), other in zip(pages, templates)
                if other == template and spam is not None
            ]
            purity = (sum(labels) + 1) / (len(labels) + 2)
            expected.append(
                (len(rows), template, purity, BLOCK if purity >= 0.8 else ALLOW)
            )
            rows.append((len(rows), f"http://{host}{path}", label))
    assert {verdict for *_, verdict in expected} == {ALLOW, BLOCK}
    result = classify_urls(_create_pages_df(spark, rows), unwanted=F.col("spam"))
    assert_same_rows(
        rows_of(result, "page_id", "template", "purity", "verdict"), expected
    )


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    deep_path = "/a" * 2_000
    cases = {
        "https://Example.COM/en/1?x=/es/": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://net/es/\n://b": ("net", "/es/\n://b", "net/es/", BLOCK),
        "http://Ä.net:80/fr/": ("Ä.net:80", "/fr/", None, ALLOW),
        "http://tie.org/x": ("tie.org", "/x", "tie.org/", BLOCK),
        f"http://deep.org{deep_path}": ("deep.org", deep_path, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    rules = [*URL_RULES, Rule(ALLOW, "tie.org", "/"), Rule(BLOCK, "tie.org", "/")]
    result = classify_urls(
        _create_pages_df(spark, [(*row, None) for row in rows]), rules
    )
    assert_same_rows(
        rows_of(result, "page_id", "host", "path", "rule", "verdict"),
        [(n, *cases[url]) for n, url in rows],
    )


def test_templates_are_generalized_merged_and_blocked_by_purity(spark):
    # Synthetic sites. Each tag has too few labels to be blocked on its own, and each user has a unique name.
    labelled = [
        (f"http://shop.org/tag/{tag}/{n}", True)
        for tag in ("pills", "loans", "bets")
        for n in (1, 2)
    ]
    labelled += [(f"http://shop.org/item/{n}.html", False) for n in range(20)]
    labelled += [
        (f"http://forum.org/u/{'x' * n}/{page}", page == "links")
        for n in range(1, 11)
        for page in ("links", "posts")
    ]
    labelled += [("http://tiny.org/1", True)]
    unlabelled = {
        **{
            f"http://shop.org/tag/{tag}/77": (BLOCK, "/tag/{bets..pills}/#", 7 / 8)
            for tag in ("pills", "loans", "bets")
        },
        **{
            f"http://shop.org/tag/books/{n}": (ALLOW, "/tag/books/#", 0.5)
            for n in range(3)
        },
        "http://shop.org/item/999.html": (ALLOW, "/item/#.html", 1 / 22),
        "http://shop.org/item/3f2a9c1e-77b0-4d5e-a1b2": (ALLOW, "/item/?", 0.5),
        "http://forum.org/u/newcomer/links": (BLOCK, "/u/*/links", 11 / 12),
        "http://forum.org/u/newcomer/posts": (ALLOW, "/u/*/posts", 1 / 12),
        "http://other.org/tag/pills/1": (ALLOW, "/*/*/#", 0.5),
        "http://tiny.org/2": (ALLOW, "/#", 2 / 3),
    }
    rows = [
        *((n, url, None) for n, url in enumerate(unlabelled)),
        *((-1, *row) for row in labelled),
    ]
    result = classify_urls(
        _create_pages_df(spark, rows), unwanted=F.col("spam")
    ).filter("page_id >= 0")
    assert rows_of(result, "page_id", "verdict", "template", "purity") == [
        (
            n,
            verdict,
            template,
            pytest.approx(purity),
        )
        for n, (verdict, template, purity) in enumerate(unlabelled.values())
    ]


def test_rule_labels_propagate_to_unmatched_pages(spark):
    rows = [(year, f"http://news.org/{year}/ads", None) for year in range(2015, 2022)]
    result = classify_urls(
        _create_pages_df(spark, rows), [Rule(BLOCK, "news.org", "/201")]
    )
    assert rows_of(result.filter("rule IS NULL"), "page_id", "verdict") == [
        (2020, BLOCK),
        (2021, BLOCK),
    ]


def test_unlabelled_templates_inherit_purity_from_large_host(spark, tmp_path):
    sections = ["a.net/es", "a.net/fr", "a.net/de", "b.net/de"]
    rows = [(n, f"http://{sections[n % 4]}/{n}", None) for n in range(40)]
    _create_pages_df(spark, rows).select("page_id", "url").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    unmatched_df = url_verdicts(spark, str(tmp_path)).filter("rule IS NULL")
    expected = [("a.net", BLOCK, 21 / 22), ("b.net", ALLOW, 0.5)] * 10
    assert_same_rows(rows_of(unmatched_df, "host", "verdict", "purity"), expected)


def test_back_off_uses_nearest_labelled_ancestor(spark):
    rows = [(-1, f"http://shop.org/tag/pills/{n}", True) for n in range(6)]
    rows += [(-1, f"http://shop.org/item/old/{n}", False) for n in range(20)]
    rows += [
        (n, f"http://shop.org/{path}/1", None)
        for n, path in enumerate(["tag/bets", "item/new", "help"])
    ] * 3
    result = classify_urls(
        _create_pages_df(spark, rows), unwanted=F.col("spam"), back_off=True
    ).filter("page_id >= 0")
    expected = [(0, BLOCK, 7 / 8), (1, ALLOW, 1 / 22), (2, ALLOW, 7 / 28)] * 3
    assert_same_rows(rows_of(result, "page_id", "verdict", "purity"), expected)


def test_handles_empty_input(spark):
    assert not classify_urls(_create_pages_df(spark, []), URL_RULES).collect()
