SELECT ['00-06', '06-12', '12-18', '18-24'][hour(local_time) // 6 + 1] AS slot,
       count(*) AS num_videos,
       round(avg(like_count / nullif(comment_count, 0)), 2) AS avg_ratio,
       round(stddev_samp(like_count / nullif(comment_count, 0)), 2) AS sd_ratio,
       round(100 * sum(like_count) / count(like_count)) / 100 AS avg_likes,
       round(stddev_samp(like_count), 2) AS sd_likes,
       round(100 * sum(comment_count) / count(comment_count)) / 100 AS avg_comments,
       round(stddev_samp(comment_count), 2) AS sd_comments
FROM (SELECT *, timezone('Europe/Madrid', timezone('UTC', published_at)) AS local_time FROM videos)
WHERE published_at IS NOT NULL
GROUP BY slot
