WITH items AS (
    SELECT fetched_at, page_id, unnest(json_extract(if(json_valid(body), body, NULL), '$.items[*]')) AS item
    FROM api_pages
    WHERE endpoint = 'videos' AND status = 200
),
observations AS (
    SELECT item->>'id' AS video_id, fetched_at, page_id,
           coalesce((item->>'$.statistics.viewCount')::BIGINT, 0) AS views,
           (item->>'$.statistics.likeCount')::BIGINT AS likes,
           (item->>'$.statistics.commentCount')::BIGINT AS comments
    FROM items
)
SELECT video_id,
       max(fetched_at) AS last_fetched,
       last(views ORDER BY fetched_at, page_id) AS view_count,
       last(likes ORDER BY fetched_at, page_id) AS like_count,
       last(comments ORDER BY fetched_at, page_id) AS comment_count,
       view_count - first(views ORDER BY fetched_at, page_id) AS view_growth,
       count(DISTINCT fetched_at) AS n_fetches
FROM observations
GROUP BY video_id
