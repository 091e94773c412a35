WITH staged AS {{staged_records}},
latest AS (
    SELECT r->>'id' AS id, r->>'summary' AS merged
    FROM staged
    WHERE kind = 'summaries' AND merged IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, pos DESC) = 1
)
SELECT file_id, pos, r->>'video_id' AS video_id,
       coalesce(merged, r->>'summary', 'No summary avaliable') AS summary,
       CASE WHEN merged IS NOT NULL THEN 'merged'
            WHEN (r->>'summary') IS NOT NULL THEN 'own'
            ELSE 'placeholder' END AS source,
       (4 - list_count([r->>'view_count', r->>'like_count', r->>'comment_count', r->>'duration']))::INT AS zero_filled
FROM staged LEFT JOIN latest ON id = (r->>'video_id')
WHERE kind = 'videos'
