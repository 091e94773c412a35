-- All that summarize_channel_videos returns but the summary, whose wording is the model's.
WITH pages AS {{current_pages}},
handles AS (
    SELECT request_key, items[1]->>'$.id' AS id FROM pages WHERE endpoint = 'channel_by_handle' AND page_token IS NULL
),
wanted AS (
    SELECT coalesce(preferred.id, other.id)
    FROM channel_keys
    LEFT JOIN handles preferred ON preferred.request_key = regexp_replace(prefer, '^@', '')
    LEFT JOIN handles other ON other.request_key = regexp_replace(fallback, '^@', '')
)
SELECT DISTINCT id_channel,
       video_id AS id,
       coalesce(item->>'$.snippet.title', '') AS title,
       coalesce(item->>'$.snippet.description', '') AS description
FROM (SELECT request_key AS id_channel, unnest(items) AS hit FROM pages WHERE endpoint = 'video_search')
JOIN {{educational_videos}} ON video_id = (hit->>'$.id.videoId')
WHERE id_channel IN (FROM wanted)
