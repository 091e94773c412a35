WITH scores AS (
    SELECT request_id, id, (1 + list_cosine_similarity(query, title_vector)) / 2 AS score, title_raw, id_channel
    FROM {{vector_requests}} JOIN {{videos_with_vectors}} ON query IS NOT NULL AND title_vector IS NOT NULL
    WHERE kind = 'title'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       * EXCLUDE (request_id)
FROM scores
QUALIFY rank <= 10
