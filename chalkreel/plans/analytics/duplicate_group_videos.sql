SELECT text, id_video, count(*) AS n_on_video, (sum(count(*)) OVER copies)::BIGINT AS n, count(*) OVER copies AS n_videos
FROM video_comments
GROUP BY text, id_video
WINDOW copies AS (PARTITION BY text)
QUALIFY n > 1
