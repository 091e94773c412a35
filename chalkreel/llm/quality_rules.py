"""Unsupervised quality filtering using two fixed rules and outlier detection per language and source.

Each text is reduced map-side to a few counts. These are transformed into a feature vector and scored by Mahalanobis
distance from a robust estimate for the document's group. Content that is normal in one source, such as symbols in
mathematics, can therefore be rejected in another, and common junk is still detected as long as it makes up less than
half of its group. Only built-in expressions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from chalkreel.llm.rows import doc_id, stored, text_or_empty

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
# Expected rejection rate for a normally distributed group.
OUTLIER_RATE = 0.001
# Minimum number of documents for a group to get its own estimate.
MIN_GROUP = 30

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


class Statistic(NamedTuple):
    """An SQL ``formula`` over text counts, with a minimum standard deviation that applies even to constant groups."""

    formula: str
    least_spread: float


# Square roots and logarithms stabilise the variance of ratios and lengths. A single statistic rejects a document at
# about five standard deviations.
STATISTICS = {
    "word_length": Statistic("ln(word_chars / n_words)", 0.1),
    "vocabulary": Statistic("log1p(n_distinct_words) / log1p(n_words)", 0.05),
    "line_breaks": Statistic("sqrt(n_lines / n_words)", 0.1),
    "symbols": Statistic("sqrt(n_symbols / word_chars)", 0.04),
    "punctuation": Statistic("sqrt(n_punctuation / word_chars)", 0.06),
    "capitals": Statistic("sqrt(n_capitals / word_chars)", 0.08),
    "digits": Statistic("sqrt(n_digits / word_chars)", 0.1),
    "repeated_lines": Statistic("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": Statistic("sqrt(n_repeat_words / n_words)", 0.15),
}


def apply_quality_rules(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    outlier_rate: float = OUTLIER_RATE,
    min_group_size: int = MIN_GROUP,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept``, ``distance`` and reference ``pool``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them fall in a repeated n-gram. Such documents are rejected and excluded from fitting. The rest are kept unless
    their squared ``distance`` exceeds the chi-squared quantile for ``outlier_rate``. Length is not a feature, so very
    long documents are not penalised.

    A group with fewer than ``min_group_size`` passing documents falls back to shorter prefixes of ``group_by``, and
    finally to the whole corpus. If that is also too small, only the base rules apply and ``distance`` is null.
    Null is a valid language or source, a null text has no words, and duplicate rows are each counted. Other columns
    are ignored, and empty input returns no rows.
    """
    failed_expr = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    scaled_exprs = (
        f"if(base_failed, NULL, {formula} / {scale}D) AS {name}"
        for name, (formula, scale) in STATISTICS.items()
    )
    counts = compute_text_counts(
        docs.select(
            doc_id(),
            _peer_groups(group_by).alias("pools"),
            text_or_empty().alias("text"),
        )
    )
    points = (
        stored(counts)
        .withColumn("base_failed", F.expr(failed_expr))
        .selectExpr("*", *scaled_exprs)
    )

    reference_groups = stored(
        _select_reference_groups(points.filter("NOT base_failed"), min_group_size)
    )
    members = points.filter("NOT base_failed").select(
        F.explode("pools").alias("pool"), *STATISTICS
    )
    estimator = RobustCovariance(list(STATISTICS))
    estimates = estimator.fit(
        members.join(stored(reference_groups.select("pool").distinct()), "pool")
    )

    distances = estimator.with_distances(
        points.join(reference_groups, "pools", "left"), estimates, "left"
    )
    is_inlier = f"coalesce(squared_distance <= {chi_squared_quantile(1 - outlier_rate, len(STATISTICS))}D, true)"
    result_exprs = (
        "base_failed",
        f"NOT base_failed AND {is_inlier} AS kept",
        "round(sqrt(squared_distance), 6) AS distance",
    )
    return distances.selectExpr(
        "doc_id", *BASE_COUNTS, *result_exprs, "if(base_failed, NULL, pool) AS pool"
    )


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the counts used by the rules and statistics.

    Words are split on ASCII whitespace and lines on line feeds, and both are compared exactly. Lines with no words
    are ignored. ``n_repeat_words`` counts the words covered by any occurrence of a repeated ``WINDOW``-word n-gram.
    """
    other_cols = [column for column in df.columns if column != "text"]
    tokenised = df.selectExpr(
        *other_cols,
        f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}') AS lines",
        # Removing whitespace and lowercase letters leaves a short string that is cheap to scan several times.
        r"regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '') AS rest",
    )
    # Each match consumes one word and captures its n-gram in a lookahead. Anchoring to the previous match stops the
    # search as soon as too few words remain.
    ngram_pattern = r"\G(?=(" + "[^ ]+ " * WINDOW + "))[^ ]+ "
    derived_cols = {
        "windows": f"regexp_extract_all(concat_ws(' ', words, ''), r'{ngram_pattern}', 1)",
        "by_window": """
            CASE WHEN size(array_distinct(windows)) < size(windows)
                 THEN sort_array(transform(windows, (content, start) -> struct(content, start))) END
        """,
        "starts": """
            sort_array(filter(
                by_window, (own, n) -> own.content IN (get(by_window, n - 1).content, get(by_window, n + 1).content)
            ).start)
        """,
    }
    for name, expr in derived_cols.items():
        tokenised = tokenised.withColumn(name, F.expr(expr))

    newly_covered = (
        f"transform(starts, (start, n) -> least({WINDOW}, start - get(starts, n - 1)))"
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(rest, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"coalesce(aggregate({newly_covered}, 0, (total, more) -> total + more), 0)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": r"regexp_count(rest, r'\p{L}')",
        "n_digits": r"regexp_count(rest, r'\p{N}')",
        "n_punctuation": r"regexp_count(rest, r'[^\p{L}\p{N}#*$%&|<>]')",
    }
    return tokenised.selectExpr(
        *other_cols,
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )


def _peer_groups(group_by: Sequence[str]) -> Column:
    """The names of the sets of documents that a row belongs to, narrowest first: ``["en","news"]`` to ``[]``."""
    values = F.array(*(F.col(column).cast("string") for column in group_by)).cast(
        "array<string>"
    )
    return F.array(
        *(
            F.to_json(F.slice(values, 1, prefix_len))
            for prefix_len in range(len(group_by), -1, -1)
        )
    )


def _select_reference_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """For each ``pools`` array, select the most specific ``pool`` with at least ``min_group_size`` rows, if any."""
    groups = stored(points.groupBy("pools").count()).selectExpr(
        "*", "posexplode(pools) AS (width, pool)"
    )
    eligible = stored(
        groups.groupBy("pool")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_group_size)
    )
    return (
        groups.join(eligible, "pool")
        .groupBy("pools")
        .agg(F.min_by("pool", "width").alias("pool"))
    )
