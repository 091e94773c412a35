-- The distinct rows of the comment feed with typed values; an unreadable date or score is null.
SELECT row_no,
       id,
       coalesce(text, '') AS text,
       try_cast(regexp_extract(split_part(published_at, 'T', 1), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS published_on,
       coalesce(try_cast(trunc(try_cast(
           regexp_extract(trim(like_count), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) AS BIGINT), 0
       ) AS like_count,
       try_cast(regexp_extract(sentiment_score, '^(\d+)(\.0+)?$', 1) AS INT) AS sentiment_score,
       id_video,
       received_at
FROM (SELECT DISTINCT * FROM comment_feed)
