SELECT name AS channel,
       round(100 * sum(duration) / (60 * count(*))) / 100 AS avg_dur_min,
       round(100 * sum(like_count) / count(*)) / 100 AS avg_likes,
       round(100 * sum(comment_count) / count(*)) / 100 AS avg_comments,
       avg_dur_min / nullif(avg_likes, 0) AS ratio_likes,
       avg_dur_min / nullif(avg_comments, 0) AS ratio_comments
FROM videos JOIN channels ON channels.id = id_channel
WHERE duration IS NOT NULL AND like_count IS NOT NULL AND comment_count IS NOT NULL
GROUP BY name
