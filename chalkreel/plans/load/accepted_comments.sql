-- The first accepted feed row of each comment id.
SELECT *
FROM {{typed_feed}}
WHERE id != '' AND sentiment_score IS NOT NULL AND id_video IN (SELECT id FROM videos)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
