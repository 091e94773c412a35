SELECT id, text, published_at, id_video, coalesce(like_count, 0) AS like_count,
       count(*) OVER (PARTITION BY text) AS copies
FROM video_comments
QUALIFY copies > 1
