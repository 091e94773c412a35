WITH titled AS (FROM {{videos_with_vectors}} WHERE title_vector IS NOT NULL)
SELECT request_id, anchor.id AS id_video, other.id AS id_similar,
       (1 + list_cosine_similarity(anchor.title_vector, other.title_vector)) / 2 AS score, other.title_raw
FROM search_requests
JOIN titled anchor ON kind = 'video' AND anchor.id = anchor_id
JOIN titled other ON other.id != anchor.id
WHERE other.id IN (SELECT id_video FROM {{allow_listed_videos}})
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, other.id) = 1
