WITH staged_videos AS (
    SELECT file_id, pos, r->>'video_id' AS id, r->>'title' AS title, r->>'id_channel' AS id_channel,
           r->>'video_category_id' AS id_category
    FROM {{staged_records}}
    WHERE kind = 'videos'
),
judged AS (
    SELECT 'videos' AS source, file_id AS source_id, pos, id, count(id) OVER (PARTITION BY id) AS copies,
           [if(id IN (SELECT id FROM videos), 'stored_id', NULL),
            if(title IS NULL, 'null_title', NULL),
            CASE WHEN id_channel IS NULL THEN 'null_channel'
                 WHEN id_channel NOT IN (SELECT id FROM channels) THEN 'unknown_channel' END,
            if(id_category IS NOT NULL AND id_category NOT IN (SELECT id FROM categories), 'unknown_category', NULL)
           ] AS rules
    FROM staged_videos
    UNION ALL
    SELECT 'comments', row_no, 0, id, count(id) OVER (PARTITION BY id),
           [if(id IN (SELECT id FROM video_comments), 'stored_id', NULL),
            if(sentiment_score IS NULL, 'null_sentiment', NULL),
            CASE WHEN id_video IS NULL THEN 'null_video'
                 WHEN id_video NOT IN (SELECT id FROM videos) THEN 'unknown_video' END]
    FROM (SELECT DISTINCT * FROM comment_feed)
)
SELECT source, source_id, pos, rule, id
FROM judged, unnest(rules || [if(id IS NULL, 'null_id', NULL), if(copies > 1, 'repeated_id', NULL)]) t(rule)
WHERE rule IS NOT NULL
