SELECT id, row_no, text, coalesce(published_on, DATE '2025-11-01') AS published_at,
       like_count, sentiment_score, id_video
FROM {{accepted_comments}} ANTI JOIN video_comments USING (id)
