WITH names AS (
    SELECT unnest(items) AS category
    FROM {{current_pages}}
    WHERE endpoint = 'categories' AND request_key = 'ES' AND page_token IS NULL
)
SELECT id_channel,
       video_id,
       coalesce(item->>'$.snippet.title', '') AS title,
       coalesce(item->>'$.snippet.description', '') AS description,
       coalesce(item->>'$.snippet.defaultAudioLanguage', item->>'$.snippet.defaultLanguage', '') AS language,
       coalesce(item->>'$.snippet.publishedAt', '') AS published_at,
       coalesce((item->>'$.statistics.viewCount')::BIGINT, 0) AS view_count,
       (item->>'$.statistics.likeCount')::BIGINT AS like_count,
       (item->>'$.statistics.commentCount')::BIGINT AS comment_count,
       duration,
       item->>'$.snippet.thumbnails.default.url' AS thumbnail,
       coalesce(array_to_string(item->>'$.snippet.tags[*]', '|'), '') AS tags,
       item->>'$.snippet.categoryId' AS video_category_id,
       coalesce(category->>'$.snippet.title', 'Desconocido') AS video_category
FROM {{channel_uploads}}
JOIN {{educational_videos}} USING (video_id)
LEFT JOIN names ON (category->>'$.id') = (item->>'$.snippet.categoryId')
