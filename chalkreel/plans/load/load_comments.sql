SELECT *, false AS is_new FROM video_comments
UNION ALL
SELECT id, text, coalesce(published_on, DATE '2025-11-01'), like_count, sentiment_score, id_video, true
FROM {{accepted_comments}} ANTI JOIN video_comments USING (id)
