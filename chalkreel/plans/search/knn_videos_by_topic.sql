WITH scores AS (
    SELECT request_id, id, (1 + list_cosine_similarity(query, topic_vector)) / 2 AS score, title_raw, id_channel
    FROM {{vector_requests}} r
    JOIN {{videos_with_vectors}} v
      ON (coalesce(channel_id, '') = '' OR channel_id = id_channel)
     AND (coalesce(r.language, '') = '' OR r.language = v.language)
    WHERE kind = 'topic' AND query IS NOT NULL AND topic_vector IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       * EXCLUDE (request_id)
FROM scores
QUALIFY rank <= 10
