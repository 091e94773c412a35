WITH by_meaning AS {{knn_videos_by_topic}},
words AS (
    SELECT request_id, unnest(regexp_extract_all(lower(topic), '[\p{L}\p{M}\p{N}_]+')) AS term
    FROM search_requests ANTI JOIN by_meaning USING (request_id)
    WHERE kind = 'topic'
),
per_field AS (
    SELECT request_id, id, sum(bm25) * if(field = 'videos.topic', 2, 1) AS score
    FROM words JOIN {{scored_postings}} USING (term)
    WHERE field IN ('videos.title_raw', 'videos.topic', 'videos.description')
    GROUP BY request_id, id, field
)
SELECT *, 'vector' AS method FROM by_meaning
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, title_raw, id_channel, 'keyword'
FROM (SELECT request_id, id, max(score) AS score FROM per_field GROUP BY ALL) JOIN videos USING (id)
QUALIFY rank <= 10
