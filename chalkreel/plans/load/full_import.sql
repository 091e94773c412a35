WITH staged AS {{staged_records}},
stored AS (
    SELECT 'categories' AS table_name, id FROM categories
    UNION ALL SELECT 'channels', id FROM channels
    UNION ALL SELECT 'videos', id FROM videos
    UNION ALL SELECT 'video_comments', id FROM video_comments
),
-- One row per record read; its id is null if it is rejected.
category_records AS (SELECT r->>'id' AS id FROM staged WHERE kind = 'categories'),
channel_records AS (SELECT if(accepted, id, NULL) AS id FROM {{screened_channels}}),
video_records AS (
    SELECT CASE WHEN (r->>'title') IS NOT NULL
                 AND (r->>'id_channel') IN (SELECT id FROM channels UNION FROM channel_records)
                 AND ((r->>'video_category_id') IS NULL
                      OR (r->>'video_category_id') IN (SELECT id FROM categories UNION FROM category_records))
                THEN r->>'video_id' END AS id
    FROM staged
    WHERE kind = 'videos'
),
comment_records AS (
    SELECT CASE WHEN sentiment_score IS NOT NULL AND id_video IN (SELECT id FROM videos UNION FROM video_records)
                THEN nullif(id, '') END AS id
    FROM {{typed_feed}}
),
records AS (
    SELECT 'categories' AS table_name, id FROM category_records
    UNION ALL SELECT 'channels', id FROM channel_records
    UNION ALL SELECT 'videos', id FROM video_records
    UNION ALL SELECT 'video_comments', id FROM comment_records
),
counts AS (
    SELECT t.table_name,
           count(r.table_name) AS n_read,
           count(r.table_name) - count(r.id) AS rejected,
           count(DISTINCT r.id) FILTER (s.id IS NULL) AS inserted,
           (SELECT count(*) FROM stored WHERE stored.table_name = t.table_name) AS before
    FROM (VALUES ('categories'), ('channels'), ('videos'), ('video_comments')) t(table_name)
    LEFT JOIN records r ON r.table_name = t.table_name
    LEFT JOIN stored s ON s.table_name = t.table_name AND s.id = r.id
    GROUP BY t.table_name
)
SELECT * EXCLUDE (before),
       n_read - rejected - inserted AS repeated,
       before + inserted AS total,
       if(n_read = 0, 0, 100 * inserted / n_read) AS success_rate,
       if(table_name = 'categories', NULL, total) AS documents
FROM counts
