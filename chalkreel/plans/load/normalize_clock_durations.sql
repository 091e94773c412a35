WITH durations AS (
    SELECT file_id, pos, r->>'video_id' AS video_id, json_type(r, 'duration') AS json_kind,
           [trunc(try_cast(regexp_extract(trim(part), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE))
            FOR part IN string_split(r->>'duration', ':')] AS parts
    FROM {{staged_records}}
    WHERE kind = 'videos'
)
SELECT file_id, pos, video_id,
       coalesce(try_cast(CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN parts[1]
                              WHEN len(parts) = 3 THEN parts[1] * 3600 + parts[2] * 60 + parts[3]
                         END AS BIGINT), 0) AS duration_seconds
FROM durations
