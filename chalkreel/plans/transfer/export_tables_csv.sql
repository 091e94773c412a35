SELECT 'categories' AS table_name, id, name AS text_value, NULL::BIGINT AS number_value, NULL::TIMESTAMP AS published_at
FROM categories
UNION ALL SELECT 'channels', id, description, subscriber_count, NULL FROM channels
UNION ALL SELECT 'videos', id, description, view_count, published_at FROM videos
UNION ALL SELECT 'video_comments', id, text, like_count, published_at::TIMESTAMP FROM video_comments
