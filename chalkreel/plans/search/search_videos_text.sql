WITH words AS (
    SELECT request_id, unnest(regexp_extract_all(lower(concat(title, chr(10), topic)), '[\p{L}\p{M}\p{N}_]+')) AS term
    FROM search_requests
    WHERE kind = 'title'
),
per_field AS (
    SELECT request_id, id, sum(bm25) * if(field = 'videos.title_raw', 2, 1) AS score
    FROM words JOIN {{scored_postings}} USING (term)
    WHERE field IN ('videos.title_raw', 'videos.topic')
    GROUP BY request_id, id, field
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, title_raw, id_channel
FROM (SELECT request_id, id, max(score) AS score FROM per_field GROUP BY ALL) JOIN videos USING (id)
QUALIFY rank <= 10
