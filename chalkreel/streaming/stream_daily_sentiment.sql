SELECT id_channel, published_on, count(*) AS n,
       count(*) FILTER (sentiment_score <= 2) AS n_negative,
       count(*) FILTER (received_at::DATE > published_on) AS n_late,
       avg(sentiment_score) AS avg_sentiment
FROM {{accepted_comments}} JOIN videos ON videos.id = id_video
GROUP BY ALL
