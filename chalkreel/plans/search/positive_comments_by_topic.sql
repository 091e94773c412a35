WITH scores AS (
    SELECT request_id, id, coalesce(list_cosine_similarity(query, vector) + 1, 0) AS score, text, sentiment_score,
           coalesce(like_count, 0) AS like_count
    FROM {{vector_requests}}
    JOIN {{comments_with_vectors}}
      ON sentiment_score >= coalesce(min_sentiment, 1) AND coalesce(like_count, 0) >= coalesce(min_likes, 5)
    WHERE kind = 'theme' AND query IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, round(score - 1, 3) AS similarity, count(*) OVER (PARTITION BY request_id) AS total,
       if(length(text) > 100, left(text, 100) || '...', text) AS preview, sentiment_score, like_count
FROM scores
QUALIFY rank <= 20
