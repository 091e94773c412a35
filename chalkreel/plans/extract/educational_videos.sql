-- Each video's newest item, if that puts it in an educational category.
WITH items AS (
    SELECT fetched_at, page_id, unnest(items) AS item FROM {{current_pages}} WHERE endpoint = 'videos'
),
newest AS (
    SELECT item, item->>'$.contentDetails.duration' AS iso
    FROM items
    QUALIFY row_number() OVER (PARTITION BY item->>'$.id' ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT item->>'$.id' AS video_id,
       item,
       CASE WHEN regexp_full_match(iso, replace('P(#W)?(#D)?(T(#H)?(#M)?(#S)?)?', '#', '\d+(\.\d+)?'))
                 AND right(iso, 1) NOT IN ('P', 'T')
            THEN trunc(list_sum([
                     part[:-2]::DOUBLE * MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[right(part, 1)]
                     FOR part IN regexp_extract_all(iso, '[\d.]+[WDHMS]')]))::BIGINT
       END AS duration
FROM newest
WHERE (item->>'$.snippet.categoryId') IN ('27', '28', '35')
