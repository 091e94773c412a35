SELECT item->>'$.id' AS id,
       coalesce(item->>'$.snippet.title', '') AS title,
       coalesce((item->>'$.snippet.assignable')::BOOLEAN, false) AS assignable,
       coalesce(item->>'$.snippet.channelId', '') AS channel_id
FROM (
    SELECT unnest(items) AS item
    FROM {{current_pages}}
    WHERE endpoint = 'categories' AND request_key = 'ES' AND page_token IS NULL
)
