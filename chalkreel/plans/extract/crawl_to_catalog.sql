WITH offered AS (
    SELECT 'categories' AS table_name, id, title AS text_value, NULL::BIGINT AS number_value FROM {{extract_categories}}
    UNION ALL
    SELECT 'channels', request_key, items[1]->>'$.snippet.title',
           coalesce((items[1]->>'$.statistics.subscriberCount')::BIGINT, 0)
    FROM {{current_pages}}
    WHERE endpoint = 'channels'
      AND (items[1]->>'$.snippet.title') != '' AND (items[1]->>'$.snippet.thumbnails.high.url') != ''
),
stored(table_name, id, text_value, number_value) AS (
    SELECT 'categories', id, name, NULL FROM categories
    UNION ALL
    SELECT 'channels', id, name, subscriber_count FROM channels
),
parents AS (
    SELECT table_name, id, if(s.id IS NULL, 'inserted', 'updated') AS outcome, o.text_value, o.number_value
    FROM offered o LEFT JOIN stored s USING (table_name, id)
    UNION ALL
    SELECT table_name, id, 'kept', text_value, number_value FROM stored ANTI JOIN offered USING (table_name, id)
)
SELECT *, NULL::VARCHAR AS id_channel FROM parents
UNION ALL
SELECT 'videos', id, 'kept', title_raw, view_count, id_channel FROM videos
UNION ALL
SELECT 'videos', video_id, 'inserted', coalesce(item->>'$.snippet.title', ''),
       coalesce((item->>'$.statistics.viewCount')::BIGINT, 0), min(id_channel)
FROM {{channel_uploads}} JOIN {{educational_videos}} USING (video_id)
WHERE video_id NOT IN (SELECT id FROM videos)
  AND id_channel IN (SELECT id FROM parents WHERE table_name = 'channels')
  AND (item->>'$.snippet.categoryId') IN (SELECT id FROM parents WHERE table_name = 'categories')
GROUP BY ALL
