-- For each request that names a video or a comment: the comments on neighbouring videos that are most like it.
WITH first_comments AS (
    SELECT id_video, text FROM video_comments QUALIFY row_number() OVER (PARTITION BY id_video ORDER BY id) <= 80
),
seeds AS (
    SELECT request_id, text FROM search_requests JOIN video_comments ON kind = 'comment' AND id = anchor_id
    UNION ALL
    SELECT request_id, text FROM search_requests JOIN first_comments ON kind = 'video' AND id_video = anchor_id
    UNION ALL
    SELECT request_id, title_raw || ' ' || videos.topic
    FROM search_requests JOIN videos ON kind = 'video' AND id = anchor_id
    WHERE id NOT IN (SELECT id_video FROM first_comments WHERE text != '')
),
postings AS (FROM {{scored_postings}} WHERE field = 'video_comments.text'),
chosen AS (
    SELECT request_id, term
    FROM (SELECT request_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+')) AS term FROM seeds)
    JOIN (SELECT DISTINCT term, n, df FROM postings) USING (term)
    GROUP BY request_id, term, n, df
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) * (1 + ln((n + 1) / (df + 1))) DESC, term
    ) <= 50
),
scores AS (
    SELECT request_id, kind, c.id, id_video, text, sum(bm25) AS score, count(*) AS held
    FROM {{channel_neighbours}} neighbour
    JOIN chosen USING (request_id)
    JOIN video_comments c ON id_video = neighbour.id
    JOIN postings p ON p.id = c.id AND p.term = chosen.term
    WHERE NOT is_anchor
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, id_video, text, kind
FROM scores
WHERE held >= (SELECT 3 * count(*) // 10 FROM chosen WHERE chosen.request_id = scores.request_id)
QUALIFY rank <= 50
