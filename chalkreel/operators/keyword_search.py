"""Keyword search for a whole table of requests at once, ranked by BM25 (Robertson and Zaragoza, 2009).

Statistics are per field and always come from the whole corpus, whatever part of it is searched. Searches return
*hits*: ``request_id``, ``rank``, the document's ``id`` and its ``score``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.text import tokens
from chalkreel.operators.ranking import SCORE_SCALE, top_k_hits, top_k_per_group
from chalkreel.operators.skew import splittable_join
from chalkreel.operators.term_index import Corpus
from chalkreel.scratch import checkpoint, materialize_scratch_table

BM25_K1 = 1.2
B = 0.75

# Field weights when a search is mainly about a title, and when it is mainly about a topic.
TITLE_BOOSTS = {"title_raw": 2.0, "topic": 1.0}
TOPIC_BOOSTS = {"topic": 2.0, "description": 1.0, "title_raw": 1.0}

# A more-like-this search uses this many of the seed's terms, and a hit must hold this percentage of them.
MAX_SEED_TERMS = 50
MIN_MATCH_PERCENT = 30

# Scores this close may round to a tie, which the lower one can win by its id.
_TIE_TOLERANCE = 2 / SCORE_SCALE


def idf(doc_freq: Column, field_docs: Column) -> Column:
    """How rare a term is that ``doc_freq`` of ``field_docs`` documents hold; always positive."""
    return F.log(1 + (field_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def search_videos_text(
    corpus: Corpus,
    queries: DataFrame,
    boosts: Mapping[str, float] = TITLE_BOOSTS,
    k: int = 10,
) -> DataFrame:
    """The best videos for the ``text`` of each ``request_id``. A video scores as its best boosted field does.

    Common terms are scored only for candidates, by MaxScore (Turtle and Flood, 1995). Statistics alone give a score
    that ``k`` videos are sure to reach, and the terms that together cannot reach it are *optional*. The others are
    scored first. A video stays a candidate only if all optional terms could still lift it to the ``k``-th best score.
    """
    words = queries.select("request_id", F.explode(tokens("text")).alias("term"))
    counted = words.groupBy("request_id", "term").agg(F.count("*").alias("repeats"))
    known = _apply_field_boosts(
        counted.join(corpus.statistics(counted.select("term")), "term"), boosts
    )
    terms = materialize_scratch_table(
        _with_optional_terms(_apply_idf_weights(known), k)
    )

    def per_field(value: str) -> dict[str, str]:
        return {
            column: f"if(field = 'videos.{column}', {value}, NULL)" for column in boosts
        }

    gains = per_field("gain")
    slacks = per_field("slack")
    best_field = f"greatest(0D, {', '.join(boosts)}) AS score"
    reach = ", ".join(
        f"sum({gains[column]}) + max({slacks[column]})" for column in boosts
    )
    figures = [
        *(f"sum({gains[column]}) AS {column}" for column in boosts),
        f"greatest(0D, {reach}) AS reach",
    ]
    essential = _matches(corpus, terms.filter("NOT optional"))
    so_far = checkpoint(
        essential.groupBy("request_id", "id").agg(*map(F.expr, figures))
    )

    last_hits = top_k_hits(so_far.selectExpr("request_id", "id", best_field), k).filter(
        f"rank = {k}"
    )
    compared = splittable_join(
        so_far, last_hits.select("request_id", "score"), "request_id", "left"
    )
    candidates = materialize_scratch_table(
        compared.filter(f"score IS NULL OR reach >= score - {_TIE_TOLERANCE}D").drop(
            "score", "reach"
        )
    )
    rest = _matches(
        corpus, terms.filter("optional"), candidates.select("request_id", "id")
    )
    parts = candidates.union(
        rest.selectExpr("request_id", "id", *gains.values())
    ).groupBy("request_id", "id")
    scores = (
        parts.sum(*boosts)
        .toDF(*candidates.columns)
        .selectExpr("request_id", "id", best_field)
    )
    return top_k_hits(scores, k)


def similar_videos_in_channel(
    corpus: Corpus,
    anchors: DataFrame,
    boosts: Mapping[str, float] = TITLE_BOOSTS,
    k: int = 10,
) -> DataFrame:
    """The videos of each anchor's channel that are worded most like it, field against field, scores summed.

    ``anchors`` holds a ``request_id`` and the columns of its video, which competes like any other.
    """
    fields = [
        part for column in boosts for part in (F.lit(f"videos.{column}"), F.col(column))
    ]
    texts = anchors.select(
        "request_id",
        "id_channel",
        F.stack(F.lit(len(boosts)), *fields).alias("field", "text"),
    )
    words = texts.withColumn("term", F.explode(tokens("text"))).withColumnRenamed(
        "id_channel", "parent_id"
    )
    terms = words.groupBy("request_id", "parent_id", "field", "term").agg(
        F.count("*").alias("repeats")
    )
    known = terms.join(corpus.statistics(terms.select("term")), ["field", "term"])
    matches = _matches(
        corpus,
        materialize_scratch_table(
            _apply_idf_weights(_apply_field_boosts(known, boosts))
        ),
    )
    return top_k_hits(
        matches.groupBy("request_id", "id").agg(F.sum("gain").alias("score")), k
    )


def find_neighbour_videos(corpus: Corpus, anchors: DataFrame, k: int = 10) -> DataFrame:
    """The ``request_id`` and ``id_video`` of ``similar_videos_in_channel``, less the anchor itself."""
    similar = similar_videos_in_channel(corpus, anchors, k=k)
    return similar.join(anchors, ["request_id", "id"], "left_anti").selectExpr(
        "request_id", "id AS id_video"
    )


def build_seed_texts(
    anchors: DataFrame, comments: DataFrame, max_comments: int = 80
) -> DataFrame:
    """Seed texts for each anchor video: its lowest-id comments or, if none of them has text, its title and topic."""
    requested = anchors.selectExpr("id AS id_video").distinct()
    discussions = splittable_join(
        comments.select("id", "id_video", "text"), requested, "id_video"
    )
    first = top_k_per_group(discussions, ["id_video"], ["id"], max_comments).filter(
        "text != ''"
    )
    seeds = anchors.join(first.selectExpr("id_video AS id", "text"), "id", "left")
    return seeds.selectExpr(
        "request_id", "coalesce(text, concat_ws(' ', title_raw, topic)) AS text"
    )


def select_significant_terms(
    corpus: Corpus, seeds: DataFrame, max_terms: int = MAX_SEED_TERMS
) -> DataFrame:
    """The terms that set each request's seed ``text`` rows apart: frequent there and rare among comments.

    ``required`` says how many of them a comment must hold to be like the seed.
    """
    words = seeds.select("request_id", F.explode(tokens("text")).alias("term"))
    pooled = materialize_scratch_table(
        words.groupBy("request_id", "term").agg(F.count("*").alias("pooled"))
    )
    known = pooled.join(
        corpus.statistics(pooled.select("term")).filter(
            "field = 'video_comments.text'"
        ),
        "term",
    )
    interest = F.expr("pooled * (1 + ln((field_docs + 1) / (doc_freq + 1)))")
    chosen = top_k_per_group(
        known, ["request_id"], [interest.desc(), "term"], max_terms
    ).drop("rank")
    required = f"greatest(1, count(*) OVER (PARTITION BY request_id) * {MIN_MATCH_PERCENT} div 100)"
    return chosen.withColumn("required", F.expr(required))


def search_comments_by_terms(
    corpus: Corpus, terms: DataFrame, videos: DataFrame, k: int = 50
) -> DataFrame:
    """The best comments for ``telling_terms`` on the videos (``request_id``, ``id_video``) allowed per request."""
    scoped = terms.join(videos.withColumnRenamed("id_video", "parent_id"), "request_id")
    scores = (
        _matches(
            corpus,
            materialize_scratch_table(
                _apply_idf_weights(scoped.withColumn("emphasis", F.lit(1.0)))
            ),
        )
        .groupBy("request_id", "id")
        .agg(F.sum("gain").alias("score"), F.expr("count(*) >= max(required) AS alike"))
    )
    return top_k_hits(scores.filter("alike").drop("alike"), k)


def _apply_field_boosts(terms: DataFrame, boosts: Mapping[str, float]) -> DataFrame:
    """Add ``emphasis``, a term's repeats times the boost of its field, and drop fields without a boost."""
    boost = F.coalesce(
        *(
            F.when(F.col("field") == f"videos.{column}", boost)
            for column, boost in boosts.items()
        )
    )
    return terms.withColumn("emphasis", boost * F.col("repeats")).filter(
        "emphasis IS NOT NULL"
    )


def _apply_idf_weights(terms: DataFrame) -> DataFrame:
    return terms.withColumn(
        "weight", F.col("emphasis") * idf(F.col("doc_freq"), F.col("field_docs"))
    )


def _bm25_score_expr(freq: str, length: str) -> str:
    return f"weight * {freq} * ({BM25_K1}D + 1) / ({freq} + {BM25_K1}D * (1 - {B}D + {B}D * {length} / avg_length))"


def _with_optional_terms(terms: DataFrame, k: int) -> DataFrame:
    """Mark the terms that are ``optional``, and add as ``slack`` the most that those of a field can add together."""
    assured = f"max(if(doc_freq >= {k}, {_bm25_score_expr('1', 'max_length')}, 0)) OVER (PARTITION BY request_id)"
    ceiling = f"weight * ({BM25_K1}D + 1)"
    of_field = "PARTITION BY request_id, field"
    with_all_weaker = f"sum({ceiling}) OVER ({of_field} ORDER BY weight)"
    marked = terms.selectExpr(
        "*", f"{with_all_weaker} < {assured} - {_TIE_TOLERANCE}D AS optional"
    )
    return marked.selectExpr(
        "*", f"sum(if(optional, {ceiling}, 0)) OVER ({of_field}) AS slack"
    )


def _matches(
    corpus: Corpus, terms: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """One row per weighted request term and document holding it, with the ``gain`` that it adds to its score.

    Terms match only their request's ``candidates``, if given, or only under their ``parent_id``, if they have one.
    They should be written out: if they prove small they are broadcast, and no posting is shuffled by term.
    """
    if candidates is not None:
        postings = corpus.postings(terms.select("term"), candidates.select("id"))
        scope = ["request_id"]
        postings = postings.join(candidates, "id")
    else:
        scope = ["parent_id"] if "parent_id" in terms.columns else []
        postings = corpus.postings(
            terms.select("term"), terms.select(*scope) if scope else None
        )
    return postings.join(terms, [*scope, "field", "term"]).withColumn(
        "gain", F.expr(_bm25_score_expr("freq", "length"))
    )
