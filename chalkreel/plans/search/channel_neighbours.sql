-- For each request that names a video or a comment on one: the best videos of that video's channel.
WITH anchors AS (
    SELECT request_id, kind, v.id AS anchor, id_channel
    FROM search_requests
    LEFT JOIN video_comments c ON c.id = anchor_id
    JOIN videos v ON v.id = CASE kind WHEN 'video' THEN anchor_id WHEN 'comment' THEN c.id_video END
),
postings AS (FROM {{scored_postings}} WHERE field IN ('videos.title_raw', 'videos.topic')),
scores AS (
    SELECT request_id, kind, anchor, v.id, title_raw, v.id_channel,
           sum(asked.tf * found.bm25 * if(found.field = 'videos.title_raw', 2, 1)) AS score
    FROM anchors
    JOIN postings asked ON asked.id = anchor
    JOIN postings found ON found.field = asked.field AND found.term = asked.term
    JOIN videos v ON v.id = found.id AND v.id_channel = anchors.id_channel
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, title_raw, id_channel, id = anchor AS is_anchor, kind
FROM scores
QUALIFY rank <= 10
