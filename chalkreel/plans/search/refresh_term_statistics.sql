WITH comments AS (
    SELECT id, text, true AS was_stored FROM video_comments
    UNION ALL SELECT id, text, false FROM {{accepted_comments}} ANTI JOIN video_comments USING (id)
),
held AS (
    SELECT DISTINCT id, was_stored, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+')) AS term FROM comments
)
SELECT term, count(*) FILTER (was_stored) AS df_before, count(*) AS df_after,
       ln(1 + ((SELECT count(DISTINCT id) FROM held) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
FROM held
GROUP BY term
