SELECT name AS channel, round(nullif(corr(c.like_count, sentiment_score), 'NaN'), 3) AS r_pearson, count(*) AS n
FROM video_comments c JOIN videos v ON v.id = id_video JOIN channels ON channels.id = id_channel
WHERE c.like_count IS NOT NULL
GROUP BY name
HAVING n >= 30
