-- How often each document holds each term in each field.
WITH texts AS (
    SELECT 'videos.title_raw' AS field, id, title_raw AS text FROM videos
    UNION ALL SELECT 'videos.topic', id, topic FROM videos
    UNION ALL SELECT 'videos.description', id, description FROM videos
    UNION ALL SELECT 'video_comments.text', id, text FROM video_comments
    UNION ALL SELECT 'channels.name', id, name FROM channels
    UNION ALL SELECT 'channels.description', id, description FROM channels
)
SELECT field, id, term, count(*) AS tf
FROM (SELECT field, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+')) AS term FROM texts)
GROUP BY ALL
