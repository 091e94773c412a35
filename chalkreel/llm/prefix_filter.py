"""Prefix filtering: use the rarest shingles to separate heavily overlapping texts, such as pages sharing boilerplate.

With shingles sorted from rare to common, two similar sets must overlap early (Bayardo, Ma and Srikant, 2007). At
threshold ``t``, the suffix starting at their first common shingle covers at least ``t`` of the larger set and
``2t / (1 + t)`` of the smaller. That shingle is therefore in the *probing prefix* of both sets, and in the shorter
*indexing prefix* (the ``leads`` column) of one.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkreel.llm.rows import make_row_udf, stored
from chalkreel.llm.words import Words, distinct
from chalkreel.operators.components import connected_components


def find_candidate_groups(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Assign a candidate group id (``circle``) to each ``unit`` whose binary ``text`` may be similar to another.

    Every text must contain at least one word. Two units whose ``width``-word shingle sets meet the Jaccard
    ``threshold`` are always in the same group.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingle_udf = make_row_udf(
        partial(_shingle_hashes, width), "array<bigint>", run_once=True
    )
    shingle_sets = stored(texts.select("unit", shingle_udf("text").alias("shingles")))
    postings = shingle_sets.selectExpr(
        "unit", "decimal(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = stored(postings.groupBy("shingle").count().filter("count > 1"))

    # Shingles unique to a unit are its rarest, so they sort before all shared shingles and need no ranking.
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("unit").orderBy(F.desc("count"), "shingle"))
        .cast("decimal")
    )
    ranked = postings.join(shared_shingles, "shingle").withColumn(
        "following", suffix_length
    )
    prefixes = stored(
        ranked.filter(f"{denominator} * following >= {numerator} * size").selectExpr(
            "unit",
            "shingle",
            f"{denominator + numerator} * following >= {2 * numerator} * size AS leads",
        )
    )
    representatives = stored(
        prefixes.filter("leads").groupBy("shingle").agg(F.min("unit").alias("dst"))
    )
    edges = (
        prefixes.join(representatives, "shingle")
        .selectExpr("unit AS src", "dst")
        .filter("src != dst")
        .distinct()
    )
    return connected_components(stored(edges)).selectExpr(
        "node AS unit", "component AS circle"
    )


def _shingle_hashes(width: int, text: bytes) -> np.ndarray:
    words = Words(text)
    return distinct(words.shingles(min(width, len(words)))).view(np.int64)
