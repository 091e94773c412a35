WITH answers AS (
    SELECT endpoint, request_key, items[1] AS item FROM {{current_pages}} WHERE page_token IS NULL AND len(items) > 0
),
attempts AS (
    SELECT display_name, 1 AS attempt, prefer AS key FROM channel_keys
    UNION ALL SELECT display_name, 2, fallback FROM channel_keys
),
found AS (
    SELECT display_name, attempt, coalesce(direct.item->>'$.id', searched.item->>'$.id.channelId') AS id
    FROM attempts
    LEFT JOIN answers direct
      ON direct.endpoint = if(key LIKE '@%', 'channel_by_handle', 'channel_by_username')
     AND direct.request_key = if(key LIKE '@%', key[2:], key)
    LEFT JOIN answers searched ON searched.endpoint = 'channel_search' AND searched.request_key = key
),
profiles AS (
    SELECT display_name,
           id,
           coalesce(item->>'$.snippet.title', '') AS name,
           coalesce(item->>'$.snippet.defaultLanguage', '') AS language,
           coalesce(item->>'$.snippet.description', '') AS description,
           coalesce((item->>'$.statistics.subscriberCount')::BIGINT, 0) AS subscriber_count,
           coalesce(item->>'$.snippet.thumbnails.high.url', '') AS banner,
           coalesce(item->>'$.snippet.customUrl', '') AS custom_url,
           custom_url AS handle
    FROM found JOIN answers ON endpoint = 'channels' AND request_key = id
    QUALIFY row_number() OVER (PARTITION BY display_name ORDER BY attempt) = 1
)
SELECT * FROM (SELECT display_name FROM channel_keys) LEFT JOIN profiles USING (display_name)
