WITH stored AS (
    SELECT 'category' AS entity, id, false AS has_children FROM categories
    UNION ALL SELECT 'channel', id, id IN (SELECT id_channel FROM videos) FROM channels
    UNION ALL SELECT 'video', id, id IN (SELECT id_video FROM video_comments) FROM videos
),
latest AS (
    SELECT r->>'entity' AS entity, r->>'old_id' AS id, r->>'new_id' AS new_id
    FROM {{staged_records}}
    WHERE kind = 'key_changes'
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY file_id DESC, pos DESC) = 1
),
judged AS (
    SELECT entity, id, new_id,
           if(new_id IS NULL,
              has_children,
              count(*) OVER (PARTITION BY entity, new_id) > 1
              OR EXISTS (FROM stored s WHERE s.entity = latest.entity AND s.id = new_id)) AS refused
    FROM latest JOIN stored USING (entity, id)
),
outcome AS (
    SELECT entity, id AS old_id, if(NOT judged.refused, new_id, id) AS result,
           coalesce(judged.refused, false) AS refused
    FROM stored LEFT JOIN judged USING (entity, id)
)
SELECT if(entity = 'category', 'categories', 'channels') AS table_name, old_id, result AS id,
       NULL::VARCHAR AS parent_id, NULL::VARCHAR AS id_category, refused
FROM outcome
WHERE entity != 'video' AND result IS NOT NULL
UNION ALL
SELECT 'videos', own.old_id, own.result, coalesce(channel.result, id_channel),
       if(category.old_id IS NULL, id_category, category.result), own.refused
FROM videos
JOIN outcome own ON own.entity = 'video' AND own.old_id = id AND own.result IS NOT NULL
LEFT JOIN outcome channel ON channel.entity = 'channel' AND channel.old_id = id_channel
LEFT JOIN outcome category ON category.entity = 'category' AND category.old_id = id_category
UNION ALL
SELECT 'video_comments', id, id, coalesce(result, id_video), NULL, false
FROM video_comments LEFT JOIN outcome ON entity = 'video' AND old_id = id_video
