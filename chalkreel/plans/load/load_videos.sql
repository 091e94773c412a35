WITH first_accepted AS (
    SELECT r
    FROM {{staged_records}}
    WHERE kind = 'videos'
      AND (r->>'video_id') IS NOT NULL
      AND (r->>'title') IS NOT NULL
      AND (r->>'id_channel') IN (SELECT id FROM channels)
      AND ((r->>'video_category_id') IS NULL OR (r->>'video_category_id') IN (SELECT id FROM categories))
    QUALIFY row_number() OVER (PARTITION BY r->>'video_id' ORDER BY file_id, pos) = 1
),
typed AS (
    SELECT r,
           [coalesce(CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT)
                          WHEN json_type(value) = 'DOUBLE' THEN try_cast(trunc(value::DOUBLE) AS BIGINT)
                          WHEN regexp_full_match(value->>'$', ' *[+-]?\d+ *') THEN try_cast(value->>'$' AS BIGINT)
                     END, 0)
            FOR value IN json_extract(r, ['view_count', 'like_count', 'comment_count', 'duration'])] AS numbers,
           CASE WHEN json_type(r, 'published_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try(make_timestamp(((r->>'published_at')::DECIMAL(18, 3) * 1000::HUGEINT)::BIGINT))
                WHEN regexp_matches(r->>'published_at', '^\d{4}-\d\d-\d\d[T ].*[+-]')
                THEN timezone('UTC', try_cast(r->>'published_at' AS TIMESTAMPTZ))
                WHEN regexp_matches(r->>'published_at', '^\d{4}-\d\d-\d\d($|[T ]\d)')
                THEN try_cast(r->>'published_at' AS TIMESTAMP)
           END AS published
    FROM first_accepted
)
SELECT *, false AS is_new FROM videos
UNION ALL
SELECT r->>'video_id',
       r->>'title',
       r->>'title',
       if(json_exists(r, 'description'), r->>'description', ''),
       if(year(published) BETWEEN 1 AND 9999, published, TIMESTAMP '2025-11-01'),
       if(json_exists(r, 'language'), r->>'language', 'en'),
       if(json_type(r, 'duration') = 'NULL', NULL, numbers[4]),
       numbers[1],
       numbers[2],
       if(json_type(r, '$.thumbnails.default.url') = 'VARCHAR',
          r->>'$.thumbnails.default.url',
          'No thumbnail available'),
       numbers[3],
       left(coalesce(nullif(r->>'summary', ''), r->>'title'), 500),
       r->>'id_channel',
       r->>'video_category_id',
       true
FROM typed
WHERE (r->>'video_id') NOT IN (SELECT id FROM videos)
