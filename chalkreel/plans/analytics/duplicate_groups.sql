SELECT text, count(*) AS n, min(published_at) AS first_date, max(published_at) AS last_date,
       string_agg(DISTINCT id_video, ',' ORDER BY id_video) AS videos, count(DISTINCT id_video) AS n_videos,
       avg(coalesce(like_count, 0)) AS avg_likes
FROM video_comments
GROUP BY text
HAVING n > 1
