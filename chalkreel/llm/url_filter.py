"""Allow or block pages by URL, using explicit rules and falling back to a path-template tree.

The paths of each host form a tree of segments. Templates are built and scored in three steps:

1. Replace variable segments with wildcards: ``#`` for a number, ``?`` for a long hexadecimal ID, and ``*`` for a
   segment that is rare for that host and depth.
2. Merge sibling branches, including their subtrees, if a z-test finds no significant difference between their
   unwanted-page rates and their parent's. The merged branch is written ``{first..last}``. Unlabelled branches are
   never merged.
3. Block a template if the smoothed unwanted rate of its labelled pages is high. An unlabelled template can back off
   to its nearest labelled ancestor, up to the host.

All levels are processed at once, so there is no depth limit. The implementation uses only built-in expressions and
operates on counts per distinct path shape, so a very large host does not become a hot key.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.rows import stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = r"(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+(?![^/.])"


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    min_support: int = 3,
    max_z: float = 1.96,
    smoothing: float = 2.0,
    min_purity: float = 0.8,
    back_off: bool = False,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    The longest matching rule takes precedence, and block rules win ties. A page with no matching rule is blocked if
    its template's ``purity`` is at least ``min_purity``. Purity is the fraction of unwanted pages after adding
    ``smoothing`` pseudo-counts, half of them unwanted, so it is 0.5 without labels. Labels come from the boolean
    expression ``unwanted``, falling back to the matching rule where it is null or omitted. With ``back_off``, an
    unlabelled template inherits the purity of all pages under its longest labelled prefix, so if nearly all of a
    host's labelled pages are unwanted, its unlabelled branches are blocked too.

    The host is lowercased (ASCII only) and keeps any port. A null URL, or one without ``://``, has an empty host and
    path. Duplicate rows are counted separately.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        (F.lit(None) if unwanted is None else unwanted)
        .cast("boolean")
        .alias("unwanted"),
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _LONG_ID_PATTERN, "?"), "[0-9]+", "#"
    )
    urls = urls.withColumns({"rule": _longest_matching_rule(rules), "shape": shape})

    label = F.coalesce("unwanted", F.col("rule.verdict") == BLOCK)
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    templates = stored(
        _merge_similar_branches(
            stored(_build_initial_templates(stored(shapes), min_support)), max_z
        )
    )
    purity = (F.sum("bad") + smoothing / 2) / (F.sum("labelled") + smoothing)
    purities = stored(templates.groupBy("host", "template").agg(purity.alias("purity")))
    if back_off:
        inherited = purities.join(
            stored(_inherit_purity(templates, purity)), ["host", "template"], "left"
        )
        purities = stored(
            inherited.selectExpr(
                "host", "template", "coalesce(inherited, purity) AS purity"
            )
        )
    shape_lookup = stored(
        templates.join(purities, ["host", "template"]).select(
            "host", "leaf", "template", "purity"
        )
    )

    scored_urls = urls.withColumn("leaf", F.xxhash64("shape")).join(
        shape_lookup, ["host", "leaf"]
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    )
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_initial_templates(shapes: DataFrame, min_support: int) -> DataFrame:
    """Build an initial ``template`` for each path shape. Downstream steps identify the shape by its hash, ``leaf``."""
    leaves = shapes.withColumn("leaf", F.xxhash64("shape"))
    segments = leaves.selectExpr(
        "*", "posexplode(split(shape, '/')) AS (depth, segment)"
    ).drop("shape")
    support = segments.groupBy("host", "depth", "segment").agg(
        F.sum("pages").alias("support")
    )
    joined = segments.join(
        stored(support.filter(F.col("support") >= min_support)),
        ["host", "depth", "segment"],
        "left",
    )
    return _reassemble_paths(
        joined,
        F.expr("if(support IS NOT NULL OR segment IN ('', '#', '?'), segment, '*')"),
    )


def _merge_similar_branches(leaves: DataFrame, max_z: float) -> DataFrame:
    struct_sql = "struct(depth, segment, xxhash64(depth, substring_index(template, '/', depth)) AS parent)"
    segments = leaves.selectExpr(
        "*",
        f"inline(transform(split(template, '/'), (segment, depth) -> {struct_sql}))",
    )
    keys = ["host", "parent"]
    branches = stored(
        segments.filter("labelled > 0")
        .groupBy(*keys, "segment")
        .agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
    )
    parent_rates = stored(
        branches.groupBy(*keys).agg(F.expr("sum(k) / sum(n) AS rate"))
    )
    similar_branches = branches.join(parent_rates, keys).filter(
        F.expr("pow(k - n * rate, 2)") <= max_z**2 * F.expr("n * rate * (1 - rate)")
    )
    bounds = similar_branches.groupBy(*keys).agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    merged = similar_branches.join(
        stored(bounds.filter("first < last")), keys
    ).selectExpr(*keys, "segment", "concat('{', first, '..', last, '}') AS merged")
    return _reassemble_paths(
        segments.join(stored(merged), [*keys, "segment"], "left"),
        F.coalesce("merged", "segment"),
    )


def _inherit_purity(leaves: DataFrame, purity: Column) -> DataFrame:
    """For each unlabelled ``template``, return the purity ``inherited`` from its nearest labelled ancestor."""
    counts = leaves.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )
    struct_sql = "struct(depth, xxhash64(depth, substring_index(template, '/', depth)) AS prefix)"
    prefixes = counts.selectExpr(
        "*",
        f"inline(transform(sequence(0, size(split(template, '/'))), depth -> {struct_sql}))",
    )
    subtrees = stored(
        prefixes.filter("labelled > 0")
        .groupBy("host", "prefix")
        .agg(purity.alias("purity"))
    )
    ancestors = prefixes.filter("labelled = 0").join(subtrees, ["host", "prefix"])
    return ancestors.groupBy("host", "template").agg(
        F.max_by("purity", "depth").alias("inherited")
    )


def _reassemble_paths(segments: DataFrame, segment_expr: Column) -> DataFrame:
    """Build each leaf's ``template`` by concatenating the values of ``segment_expr`` in depth order."""
    ordered = F.sort_array(
        F.collect_list(F.struct("depth", segment_expr.alias("segment")))
    )
    return segments.groupBy("host", "leaf", "labelled", "bad").agg(
        F.array_join(ordered.segment, "/").alias("template")
    )
