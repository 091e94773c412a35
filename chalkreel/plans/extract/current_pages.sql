-- The newest good page of each request.
SELECT endpoint, request_key, page_token, fetched_at, page_id,
       json_extract(if(json_valid(body), body, NULL), '$.items[*]') AS items
FROM api_pages
WHERE status = 200 AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, page_token ORDER BY fetched_at DESC, page_id DESC) = 1
